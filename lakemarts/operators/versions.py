"""A table that keeps every earlier version of its rows as whole snapshots arrive.

The table's folder holds, per snapshot, the versions that ended with it and those still open::

    <table>/versions/taken=2025-01-02/state=closed/...
    <table>/versions/taken=2025-01-02/state=open/...
    <table>/taken/...                                  the snapshots that are complete

A snapshot is compared with the open versions of the one before it. Nothing stored is changed,
and a snapshot counts only from when it is complete, so one that stopped half-way is taken in
again. Open versions of earlier snapshots are no longer read and may be removed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemarts.session import join_path
from lakemarts.streaming.common import read_if_there

TAKEN = T.StructType().add("day", "date")


def snapshots_taken(spark: SparkSession, table_dir: str) -> list[dt.date]:
    """Days of the snapshots taken in, in order."""
    found = read_if_there(spark, join_path(table_dir, "taken"), TAKEN)
    return sorted({r.day for r in found.collect()}) if found is not None else []


def _stored(spark: SparkSession, table_dir: str, columns: T.StructType) -> DataFrame:
    fields = [*columns.fields, *(T.StructField(n, T.DateType()) for n in ("valid_from", "valid_to", "taken"))]
    schema = T.StructType([*fields, T.StructField("state", T.StringType())])
    return spark.read.schema(schema).parquet(join_path(table_dir, "versions"))


def take_snapshot(snapshot: DataFrame, day: dt.date, table_dir: str, key: str) -> None:
    """Bring the table up to date with the whole ``snapshot`` of ``day``.

    Rows equal in ``key``, which is never null, are copies. A snapshot that was taken in before
    changes nothing; one older than the latest is refused.
    """
    spark = snapshot.sparkSession
    taken = snapshots_taken(spark, table_dir)
    if day in taken:
        return
    if taken and day < taken[-1]:
        raise ValueError(f"snapshot of {day} is older than that of {taken[-1]}, which is already in")
    row = F.struct(*snapshot.columns)
    now = snapshot.dropDuplicates([key]).select(key, row.alias("_now"))
    if taken:
        before = _stored(spark, table_dir, snapshot.schema).where(
            (F.col("taken") == taken[-1]) & (F.col("state") == "open")
        )
        both = before.select(key, row.alias("_before"), "valid_from").join(now, key, "full")
    else:
        both = now.select(key, F.lit(None).cast(snapshot.schema).alias("_before"), F.lit(None).alias("valid_from"), "_now")
    unchanged = F.col("_before").eqNullSafe(F.col("_now"))
    never = F.lit(None).cast("date")

    def version(row: str, start, end):
        return F.struct(F.col(row).alias("row"), start.cast("date").alias("valid_from"), end.alias("valid_to"))

    versions = F.array_compact(
        F.array(
            F.when(
                F.col("_before").isNotNull(),
                version("_before", F.col("valid_from"), F.when(unchanged, never).otherwise(F.lit(day))),
            ),
            F.when(F.col("_now").isNotNull() & ~unchanged, version("_now", F.lit(day), never)),
        )
    )
    (
        both.select(F.explode(versions).alias("v"))
        .select("v.row.*", "v.valid_from", "v.valid_to")
        .withColumn("state", F.when(F.col("valid_to").isNull(), "open").otherwise("closed"))
        .write.mode("overwrite")
        .partitionBy("state")
        .parquet(join_path(table_dir, "versions", f"taken={day}"))
    )
    spark.createDataFrame([(day,)], TAKEN).coalesce(1).write.mode("append").parquet(join_path(table_dir, "taken"))


def read_versions(spark: SparkSession, table_dir: str, columns: T.StructType) -> DataFrame:
    """Every version: ``columns``, ``valid_from``, and ``valid_to``, which is null for open ones."""
    taken = snapshots_taken(spark, table_dir)
    if not taken:
        raise ValueError(f"no snapshot has been taken into {table_dir}")
    complete = F.col("taken").isin(taken)
    current = (F.col("state") == "closed") | (F.col("taken") == taken[-1])
    return _stored(spark, table_dir, columns).where(complete & current).drop("taken", "state")
