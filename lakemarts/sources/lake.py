"""The lake's raw and result zones: landing tables, reading them back, listing what landed.

Every write replaces the target folder (``mode("overwrite")``) and raises on failure.
Parquet is the default format. Headered CSV is supported with settings that round-trip free
text exactly: fields are quoted with doubled quotes, outer spaces are kept, line breaks
inside fields are read with ``multiLine``, timestamps keep microseconds, and a quoted empty
string stays an empty string while an empty unquoted field is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lakemarts.session import join_path, run_concurrently

RAW_ZONE = "raw"
RESULTS_ZONE = "results"

# Source table -> raw-zone domain folder; each table is its own dataset inside its folder.
RAW_FOLDERS = {
    "medicines": "healthcare/medicines",
    "hospital_bills": "healthcare/billing",
    "insurance_claims": "healthcare/billing",
    "loan_applicants": "banking/loans",
    "loan_details": "banking/loans",
    "loan_history": "banking/loans",
    "social_posts": "social/sentiment",
}

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DATE_FORMAT = "yyyy-MM-dd"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "dateFormat": DATE_FORMAT,
}

# Unquoted empty fields are null. The reader's null marker is a NUL character so that a
# quoted empty field ("") is read as an empty string; only a field holding exactly one NUL
# character would be mistaken for null.
CSV_READ_OPTIONS = {
    **CSV_WRITE_OPTIONS,
    "multiLine": "true",
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}


def raw_dataset_path(lake_root: str, table: str) -> str:
    return join_path(lake_root, RAW_ZONE, RAW_FOLDERS[table], table)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by=None) -> None:
    """Write ``df`` to ``path`` in ``fmt`` ("parquet" or "csv"), replacing what was there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        writer.format(fmt).save(path)


def read_table(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    infer: bool = False,
) -> DataFrame:
    """Read a landed dataset. CSV takes a declared ``schema`` or, with ``infer``, types from the data."""
    if fmt == "csv":
        reader = spark.read.options(**CSV_READ_OPTIONS)
        if schema is not None:
            reader = reader.schema(schema)
        elif infer:
            reader = reader.option("inferSchema", "true")
        return reader.csv(path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(path)


def read_csv_inferred(spark: SparkSession, path: str, declared: T.StructType | None = None) -> DataFrame:
    """Read a headered CSV landing with column types taken from the data.

    The data alone may suggest another type than the source had: small ids look like ``int``, and
    a name like 007 like a number. So columns that ``declared`` names are read with its type.
    """
    df = read_table(spark, path, "csv", infer=True)
    known = {f.name: f for f in declared.fields} if declared else {}
    schema = T.StructType([known.get(f.name, f) for f in df.schema.fields])
    return df if schema == df.schema else read_table(spark, path, "csv", schema=schema)


def land_table(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the landed rows read back with its schema."""
    write_table(df, path, fmt)
    return read_table(spark, path, fmt, schema=df.schema)


def snapshot_ingest(
    spark: SparkSession, sources: dict[str, DataFrame], lake_root: str, fmt: str = "parquet"
) -> DataFrame:
    """Land each source table whole under its raw-zone domain folder.

    Tables land concurrently. Returns ``(table_name, domain_folder, records)`` with the rows
    read back from each landed dataset (for Parquet the count comes from file footers).
    """

    def land(name: str, df: DataFrame) -> DataFrame:
        path = raw_dataset_path(lake_root, name)
        write_table(df, path, fmt)
        landed = read_table(spark, path, fmt, schema=df.schema)
        return landed.agg(F.count(F.lit(1)).alias("records")).select(
            F.lit(name).alias("table_name"), F.lit(RAW_FOLDERS[name]).alias("domain_folder"), "records"
        )

    counts = run_concurrently([lambda n=n, d=d: land(n, d) for n, d in sources.items()])
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def read_raw_tables(
    spark: SparkSession, lake_root: str, schemas: dict[str, T.StructType], fmt: str = "parquet"
) -> dict[str, DataFrame]:
    """The landed copies of the tables named in ``schemas``, read with those schemas."""
    return {n: read_table(spark, raw_dataset_path(lake_root, n), fmt, schema=s) for n, s in schemas.items()}


def _listing(spark: SparkSession, root: str) -> DataFrame:
    try:
        return (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", "length")
        )
    except AnalysisException:
        return spark.createDataFrame([], "path string, length long")


def lake_inventory(
    spark: SparkSession, lake_root: str, manifest: dict[str, str] | None = None, fmt: str = "parquet"
) -> DataFrame:
    """One row per manifest entry: ``(table_name, domain_folder, present, rows)``.

    Files are listed once for the whole raw zone (paths and sizes only, never contents).
    A dataset is present when it holds at least one data file; absent datasets get a row
    with ``present`` false and 0 rows.
    """
    manifest = manifest or RAW_FOLDERS
    raw_root = join_path(lake_root, RAW_ZONE)
    files = _listing(spark, raw_root)
    dataset = F.regexp_extract(F.col("path"), r"/" + RAW_ZONE + r"/([^/]+/[^/]+/[^/]+)/", 1)
    per_dataset = files.select(dataset.alias("dataset")).groupBy("dataset").agg(F.count(F.lit(1)).alias("files"))
    entries = spark.createDataFrame(
        [(t, f, f"{f}/{t}") for t, f in manifest.items()], "table_name string, domain_folder string, dataset string"
    )
    listed = entries.join(per_dataset, "dataset", "left").select(
        "table_name", "domain_folder", (F.coalesce("files", F.lit(0)) > 0).alias("present")
    )
    present = [r.table_name for r in listed.where("present").select("table_name").collect()]
    counts = [
        read_table(spark, join_path(raw_root, manifest[t], t), fmt)
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), "rows")
        for t in present
    ]
    rows = spark.createDataFrame([], "table_name string, rows long")
    for c in counts:
        rows = rows.unionByName(c)
    return listed.join(rows, "table_name", "left").select(
        "table_name", "domain_folder", "present", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
