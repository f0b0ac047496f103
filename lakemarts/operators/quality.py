"""Data quality of the source tables: validation with quarantine, deduplication, key profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.operators.records import union_all
from lakemarts.schemas import require_columns
from lakemarts.session import join_path, run_concurrently

# Key column of each source table.
KEYS = {
    "medicines": "medicine_id",
    "hospital_bills": "bill_id",
    "insurance_claims": "claim_id",
    "loan_applicants": "applicant_id",
    "loan_details": "loan_id",
    "loan_history": "applicant_id",
    "social_posts": "post_id",
}

# Reference column of a child table -> (parent table, parent key).
REFERENCES = {
    "insurance_claims": ("bill_id", "hospital_bills", "bill_id"),
    "loan_details": ("applicant_id", "loan_applicants", "applicant_id"),
    "loan_history": ("applicant_id", "loan_applicants", "applicant_id"),
}

NULL_KEY, REPEATED_ROW, NULL_REFERENCE, MISSING_PARENT = (
    "null_key",
    "repeated_row",
    "null_reference",
    "missing_parent",
)


def applicable_checks(tables) -> list[tuple[str, str]]:
    out = []
    for t in tables:
        out += [(t, NULL_KEY), (t, REPEATED_ROW)]
        if t in REFERENCES:
            out += [(t, NULL_REFERENCE), (t, MISSING_PARENT)]
    return out


def _parent_keys(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(F.col(key).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()


def required_columns(name: str) -> list[str]:
    """The key and reference columns of a source table."""
    return [KEYS[name]] + ([REFERENCES[name][0]] if name in REFERENCES else [])


def flag_table(name: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of ``df`` with ``_copies`` (multiplicity) and one boolean per check.

    Identical rows are collapsed by a hash aggregation on all columns, so a group of copies
    of any size becomes one row (partial aggregation merges copies before the shuffle).
    """
    key = KEYS[name]
    require_columns(df, required_columns(name), name)
    cols = df.columns
    g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    g = g.withColumn(f"_{NULL_KEY}", F.col(key).isNull()).withColumn(
        f"_{REPEATED_ROW}", F.col("_copies") > 1
    )
    if name in REFERENCES:
        ref, parent, parent_key = REFERENCES[name]
        keys = _parent_keys(tables[parent], parent_key)
        g = g.join(keys, g[ref] == keys["_parent_key"], "left")
        g = g.withColumn(f"_{NULL_REFERENCE}", F.col(ref).isNull()).withColumn(
            f"_{MISSING_PARENT}", F.col(ref).isNotNull() & F.col("_parent_key").isNull()
        ).drop("_parent_key")
    return g


def quarantine_rows(name: str, flagged: DataFrame, data_cols: list[str]) -> DataFrame:
    """``(table_name, check_name, copies, record)`` for every distinct failing row and check.

    ``copies`` is how many input rows fail that check (all copies, or all but one for
    repeated rows); ``record`` is the row as JSON. A distinct row is stored once however many
    copies it has.
    """
    checks = [NULL_KEY, REPEATED_ROW] + ([NULL_REFERENCE, MISSING_PARENT] if name in REFERENCES else [])
    record = F.to_json(F.struct(*[F.col(c) for c in data_cols]))
    parts = []
    for check in checks:
        copies = F.col("_copies") - 1 if check == REPEATED_ROW else F.col("_copies")
        parts.append(
            flagged.where(F.col(f"_{check}")).select(
                F.lit(name).alias("table_name"),
                F.lit(check).alias("check_name"),
                copies.cast("long").alias("copies"),
                record.alias("record"),
            )
        )
    return union_all(parts)


def passing_rows(name: str, flagged: DataFrame, data_cols: list[str]) -> DataFrame:
    """One copy of every row that fails no check, in the table's own columns."""
    cond = ~F.col(f"_{NULL_KEY}")
    if name in REFERENCES:
        cond = cond & ~F.col(f"_{NULL_REFERENCE}") & ~F.col(f"_{MISSING_PARENT}")
    return flagged.where(cond).select(*data_cols)


def source_validation(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Validate the source tables, write quarantine and passing rows, and count failures.

    Writes ``<out_dir>/quarantine/table_name=<table>`` (failing rows) and
    ``<out_dir>/passed/<table>``; tables are validated concurrently. Returns
    ``(table_name, check_name, failed)`` for every applicable check, zero counts included,
    read back from what was written.
    """
    quarantine_path = join_path(out_dir, "quarantine")

    def validate(name: str, df: DataFrame) -> None:
        flagged = flag_table(name, df, tables).persist()
        passing_rows(name, flagged, df.columns).write.mode("overwrite").parquet(join_path(out_dir, "passed", name))
        quarantine_rows(name, flagged, df.columns).drop("table_name").write.mode("overwrite").parquet(
            join_path(quarantine_path, f"table_name={name}")
        )
        flagged.unpersist()

    for name, df in tables.items():
        require_columns(df, required_columns(name), name)
    run_concurrently([lambda n=n, d=d: validate(n, d) for n, d in tables.items()])
    written = spark.read.parquet(quarantine_path)
    counts = written.groupBy("table_name", "check_name").agg(F.sum("copies").alias("failed"))
    checks = spark.createDataFrame(applicable_checks(tables), "table_name string, check_name string")
    return checks.join(counts, ["table_name", "check_name"], "left").select(
        "table_name", "check_name", F.coalesce("failed", F.lit(0)).cast("long").alias("failed")
    )


def dedup_table(name: str, df: DataFrame) -> DataFrame:
    """Drop repeated rows: posts keep their earliest delivery per ``post_id``; other tables
    keep one row per group of identical rows."""
    if name == "social_posts":
        first = df.groupBy("post_id").agg(F.min_by(F.struct(*df.columns), "ingested_at").alias("_r"))
        return first.select("_r.*")
    return df.dropDuplicates()


def raw_dedup(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write a deduplicated copy of each table to ``<out_dir>/<table>`` (tables run
    concurrently); report rows in and out."""

    def dedup(name: str, df: DataFrame) -> tuple[str, DataFrame, DataFrame]:
        path = join_path(out_dir, name)
        dedup_table(name, df).write.mode("overwrite").parquet(path)
        return name, df, spark.read.parquet(path)

    rows = run_concurrently([lambda n=n, d=d: dedup(n, d) for n, d in tables.items()])
    counted = union_all(
        [
            src.agg(F.count(F.lit(1)).alias("rows_in")).select(
                F.lit(name).alias("table_name"), "rows_in", F.lit(None).cast("long").alias("rows_out")
            )
            for name, src, _ in rows
        ]
        + [
            out.agg(F.count(F.lit(1)).alias("rows_out")).select(
                F.lit(name).alias("table_name"), F.lit(None).cast("long").alias("rows_in"), "rows_out"
            )
            for name, _, out in rows
        ]
    )
    return counted.groupBy("table_name").agg(
        F.max("rows_in").alias("rows_in"), F.max("rows_out").alias("rows_out")
    )


# Columns profiled by :func:`join_key_profile`: (table, column, parent table, parent column).
PROFILED = [
    ("medicines", "medicine_id", None, None),
    ("hospital_bills", "bill_id", None, None),
    ("insurance_claims", "claim_id", None, None),
    ("insurance_claims", "bill_id", "hospital_bills", "bill_id"),
    ("loan_applicants", "applicant_id", None, None),
    ("loan_details", "loan_id", None, None),
    ("loan_details", "applicant_id", "loan_applicants", "applicant_id"),
    ("loan_history", "applicant_id", "loan_applicants", "applicant_id"),
    ("social_posts", "post_id", None, None),
]


def key_profile(table: str, column: str, df: DataFrame, parent: DataFrame | None, parent_key: str | None) -> DataFrame:
    """Nulls, distinct values, repeated values and parentless values of one key column."""
    values = df.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    if parent is not None:
        keys = _parent_keys(parent, parent_key)
        values = values.join(keys, values["_v"] == keys["_parent_key"], "left")
        unmatched = F.sum(
            F.when(F.col("_v").isNotNull() & F.col("_parent_key").isNull(), 1).otherwise(0)
        ).cast("long")
    else:
        unmatched = F.lit(None).cast("long")
    return values.agg(
        F.sum("_n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count("_v").alias("distinct_keys"),
        F.count(F.when(F.col("_v").isNotNull() & (F.col("_n") > 1), 1)).alias("repeated_keys"),
        unmatched.alias("unmatched"),
    ).select(F.lit(f"{table}.{column}").alias("column_name"), "*")


def join_key_profile(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        [
            key_profile(t, c, tables[t], tables[p] if p else None, pk)
            for t, c, p, pk in PROFILED
        ]
    )
