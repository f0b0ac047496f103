"""Lake and warehouse jobs: snapshot, landing, inventory, publish, counts, full refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.operators import billing, changes, inventory, lending, sentiment, star_schema
from lakemarts.operators.records import union_all
from lakemarts.plans import analysis
from lakemarts.schemas import SOURCE_TABLES, SOURCES
from lakemarts.session import join_path, run_concurrently, work_dir
from lakemarts.sources import compaction, lake, warehouse
from lakemarts.sources.tables import read_source

DEFAULT_DATABASE = "lake_marts"
STAR_DATABASE = "lake_star"


def snapshot_ingest(spark: SparkSession, root: str, lake_root: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Copy the seven source tables whole into the raw zone; rows landed per table."""
    lake_root = lake_root or work_dir(spark, "snapshot_ingest")
    sources = {n: read_source(spark, root, n) for n in SOURCE_TABLES}
    return lake.snapshot_ingest(spark, sources, lake_root, fmt)


def raw_landing(spark: SparkSession, root: str, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Land the posts table in ``fmt`` (replacing the folder) and read it back."""
    target = target or join_path(work_dir(spark, "raw_landing"), "social_posts")
    return lake.land_table(spark, read_source(spark, root, "social_posts"), target, fmt)


def lake_inventory(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Snapshot the sources, then list which raw-zone datasets exist and their rows."""
    lake_root = lake_root or work_dir(spark, "lake_inventory")
    snapshot_ingest(spark, root, lake_root).collect()
    return lake.lake_inventory(spark, lake_root)


def lake_compaction(spark: SparkSession, lake_root: str, target_bytes: int = compaction.TARGET_BYTES) -> DataFrame:
    """Merge the small files of the seven raw-zone datasets, and report rows and files per dataset.

    Returns ``(table_name, records, files_before, files_after, small_files)``; at most one file below
    half of ``target_bytes`` is left. Read the datasets with ``compaction.read_dataset`` from then on.
    """

    def one(table: str) -> DataFrame:
        path = lake.raw_dataset_path(lake_root, table)
        before, _ = compaction.file_counts(spark, path, target_bytes)
        compaction.compact(spark, path, target_bytes)
        after, small = compaction.file_counts(spark, path, target_bytes)
        return compaction.read_dataset(spark, path, SOURCES[table]).agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(table).alias("table_name"),
            "records",
            *[F.lit(n).cast("long").alias(c) for c, n in (("files_before", before), ("files_after", after), ("small_files", small))],
        )

    return union_all(run_concurrently([lambda t=t: one(t) for t in SOURCE_TABLES]))


def _published(out: analysis.AnalysisOutput) -> dict[str, DataFrame]:
    return {t: out.results[r] for t, r in warehouse.WAREHOUSE_TABLES.items()}


def warehouse_publish(
    spark: SparkSession, root: str, database: str = DEFAULT_DATABASE, lake_root: str | None = None
) -> DataFrame:
    """Run the analysis over ``root`` and publish its four results as catalog tables."""
    lake_root = lake_root or work_dir(spark, "warehouse_publish")
    tables = {n: read_source(spark, root, n) for n in analysis.INPUTS}
    out = analysis.analyse(spark, tables, lake_root)
    return warehouse.publish(spark, _published(out), database, join_path(lake_root, "warehouse"))


def warehouse_counts(
    spark: SparkSession, root: str, database: str = DEFAULT_DATABASE, lake_root: str | None = None
) -> DataFrame:
    """Publish the four warehouse tables from ``root`` and count their rows through the catalog."""
    warehouse_publish(spark, root, database, lake_root).collect()
    return warehouse.table_counts(spark, database, list(warehouse.WAREHOUSE_TABLES))


def full_refresh(
    spark: SparkSession, root: str, database: str = DEFAULT_DATABASE, lake_root: str | None = None
) -> DataFrame:
    """Daily end-to-end run: snapshot, analyse the landed copies, publish, count.

    Every step replaces its output, and catalog tables switch to a new version only after
    it is completely written, so a rerun after a stop leaves the same four tables.
    """
    lake_root = lake_root or work_dir(spark, "full_refresh")
    snapshot_ingest(spark, root, lake_root).collect()
    landed = lake.read_raw_tables(spark, lake_root, {n: SOURCES[n] for n in SOURCE_TABLES})
    landed["sentiment_lexicon"] = read_source(spark, root, "sentiment_lexicon")
    out = analysis.analyse(spark, landed, lake_root)
    warehouse.publish(spark, _published(out), database, join_path(lake_root, "warehouse"))
    return warehouse.table_counts(spark, database, list(warehouse.WAREHOUSE_TABLES))


def warehouse_reconciliation(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Compare each warehouse table row by row with what the sources in ``root`` call for.

    Returns per table the rows expected and found, those missing and those in surplus.
    """
    t = {n: read_source(spark, root, n) for n in analysis.INPUTS}
    expected = {
        "dim_medicines": inventory.with_stock_status(t["medicines"]),
        "fact_billing": billing.billing_fact(t["hospital_bills"], t["insurance_claims"]),
        "fact_loan_risk": lending.loan_fact(t["loan_applicants"], t["loan_details"], t["loan_history"]),
        "fact_sentiment": sentiment.post_sentiment(t["social_posts"], t["sentiment_lexicon"]),
    }

    def one(table: str) -> DataFrame:
        found = changes.reconcile(expected[table], spark.table(f"`{database}`.`{table}`"))
        return found.select(F.lit(table).alias("table_name"), *found.columns)

    return union_all(run_concurrently([lambda t=t: one(t) for t in expected]))


def snapshot_changes(spark: SparkSession, earlier_root: str, later_root: str) -> DataFrame:
    """Records added, changed or deleted between two folders of source tables, and in which columns."""
    before, after = ({n: read_source(spark, root, n) for n in SOURCE_TABLES} for root in (earlier_root, later_root))
    return changes.snapshot_changes(before, after)


def star_schema_build(
    spark: SparkSession, root: str, database: str = STAR_DATABASE, location: str | None = None
) -> DataFrame:
    """Publish five fact and six dimension tables over all domains; rows per table."""
    location = location or work_dir(spark, "star_schema_build")
    tables = {f.source: read_source(spark, root, f.source) for f in star_schema.FACTS.values()}
    return star_schema.build(spark, tables, database, location)
