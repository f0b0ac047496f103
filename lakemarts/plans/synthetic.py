"""Synthetic-record jobs: sizes come from the source tables, rows from the seeded generators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.operators import linked, synthetic
from lakemarts.operators.records import union_all
from lakemarts.schemas import SOURCE_TABLES
from lakemarts.session import join_path, run_concurrently, work_dir
from lakemarts.sources.lake import write_table
from lakemarts.sources.tables import read_source, table_path

# Source table whose row count sets the size of each generated domain.
SIZE_FROM = {
    "HEALTHCARE": "medicines",
    "BANKING": "loan_details",
    "SOCIAL_MEDIA": "social_posts",
    "HEALTHCARE_BILLING": "hospital_bills",
}


def _size(spark, root, table) -> int:
    return read_source(spark, root, table).count()


def generate_inventory(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many synthetic medicine records as medicines has rows."""
    return synthetic.generate_inventory(spark, _size(spark, root, "medicines"), seed)


def generate_loans(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many synthetic loan records as loan_details has rows."""
    return synthetic.generate_loans(spark, _size(spark, root, "loan_details"), seed)


def generate_posts(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many synthetic post records as social_posts has rows."""
    return synthetic.generate_posts(spark, _size(spark, root, "social_posts"), seed)


def generate_bills(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many synthetic bill records as hospital_bills has rows."""
    return synthetic.generate_bills(spark, _size(spark, root, "hospital_bills"), seed)


def synthetic_records(spark: SparkSession, root: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Generate and write the four domains; records per domain read back, plus a TOTAL row."""
    out_dir = out_dir or work_dir(spark, "synthetic_records")
    parts = []
    for domain, gen in synthetic.GENERATORS.items():
        path = join_path(out_dir, synthetic.DATASETS[domain])
        write_table(gen(spark, _size(spark, root, SIZE_FROM[domain]), seed), path)
        parts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("records")).select(F.lit(domain).alias("domain"), "records")
        )
    per_domain = union_all(parts)
    return per_domain.rollup("domain").agg(F.sum("records").cast("long").alias("records")).select(
        F.coalesce("domain", F.lit("TOTAL")).alias("domain"), "records"
    )


def linked_synthetic_sources(
    spark: SparkSession, root: str, seed: int = 42, hot_one_in: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Write seven linked source tables as large as those in ``root``; how their keys and references spread.

    ``out_dir`` can then be given to other jobs as their folder of source tables, apart from the
    word list, which isn't generated. One row in ``hot_one_in`` has the same reference.
    """
    out_dir = out_dir or work_dir(spark, "linked_synthetic_sources")
    counts = run_concurrently([lambda t=t: _size(spark, root, t) for t in SOURCE_TABLES])
    tables = linked.linked_sources(spark, dict(zip(SOURCE_TABLES, counts)), seed, hot_one_in)
    run_concurrently([lambda t=t: write_table(tables[t], table_path(out_dir, t)) for t in SOURCE_TABLES])
    return linked.reference_groups({t: read_source(spark, out_dir, t) for t in SOURCE_TABLES})
