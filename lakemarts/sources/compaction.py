"""Merge the small Parquet files that frequent deliveries leave in a dataset into few large ones.

Beside its data files, a compacted dataset has a folder that Spark's readers skip::

    <dataset>/_compaction/plans/run=<id>/...     the files to merge, by group
    <dataset>/_compaction/merged/run=<id>/...    one file per group
    <dataset>/_compaction/done/...               the runs that are complete

No file is changed, moved or removed. :func:`read_dataset` reads merged files in place of those they
were made from as soon as their run is complete, and readers of the plain folder go on reading the
files as delivered. So both find each row exactly once, wherever a run may stop. Files delivered
later are simply there, and landing the dataset anew removes all that compaction added.

Plans name files by their full path, so a compacted dataset can't be moved as a folder; write what
:func:`read_dataset` gives instead. Datasets partitioned by folder names aren't supported.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemarts.session import join_path
from lakemarts.streaming.common import read_if_there

TARGET_BYTES = 128 * 1024 * 1024

FILES = "path string, uri string, bytes long"
PLAN = T.StructType().add("group", "integer").add("path", "string").add("uri", "string").add("bytes", "long").add("run", "string")
DONE = T.StructType().add("run", "string")


def _data_files(spark: SparkSession, folder: str) -> DataFrame:
    """Parquet files in and below ``folder``: ``(path, uri, bytes)``; contents aren't read."""
    try:
        found = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.parquet")
            .load(folder)
        )
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], FILES)
        raise
    return found.select("path", F.col("_metadata.file_path").alias("uri"), F.col("length").alias("bytes"))


def _complete_plans(spark: SparkSession, dataset: str) -> tuple[list[str], DataFrame | None]:
    done = read_if_there(spark, join_path(dataset, "_compaction", "done"), DONE)
    runs = sorted({r.run for r in done.collect()}) if done is not None else []
    if not runs:
        return runs, None
    return runs, spark.read.schema(PLAN).parquet(join_path(dataset, "_compaction", "plans")).where(F.col("run").isin(runs))


def live_files(spark: SparkSession, dataset: str) -> DataFrame:
    """The files that hold the dataset's rows now: ``(path, uri, bytes)``."""
    files = _data_files(spark, dataset)
    runs, plans = _complete_plans(spark, dataset)
    for run in runs:
        files = files.unionByName(_data_files(spark, join_path(dataset, "_compaction", "merged", f"run={run}")))
    return files if plans is None else files.join(plans.select("path"), "path", "left_anti")


def replaced_files(spark: SparkSession, dataset: str) -> DataFrame:
    """The files that :func:`read_dataset` no longer needs: ``(path, bytes)``.

    Their owner may remove them once nothing reads the plain folder any more.
    """
    _, plans = _complete_plans(spark, dataset)
    return spark.createDataFrame([], "path string, bytes long") if plans is None else plans.select("path", "bytes")


def read_dataset(spark: SparkSession, dataset: str, schema: T.StructType | None = None) -> DataFrame:
    """The rows of a dataset, read from its merged files where there are any."""
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", "true")
    paths = [r.path for r in live_files(spark, dataset).select("path").collect()]
    return reader.parquet(*paths) if paths else reader.parquet(dataset)


def merge_plan(files: DataFrame, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Which of ``files`` to merge: ``(group, path, uri, bytes)``, two or more files per group.

    Files below half of ``target_bytes`` are laid end to end and cut where one begins beyond the next
    multiple of the target. So a group has less than one and a half times the target, and all
    groups but the last have over half of it.
    """
    along = Window.orderBy("path")
    small = files.where(F.col("bytes") < target_bytes / 2)
    begins = F.sum("bytes").over(along) - F.col("bytes")
    cut = small.withColumn("cut", F.call_function("div", begins, F.lit(target_bytes).cast("long")))
    together = cut.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("cut"))).where("members > 1")
    return together.select((F.dense_rank().over(Window.orderBy("cut")) - 1).alias("group"), "path", "uri", "bytes")


def _merge_once(spark: SparkSession, dataset: str, target_bytes: int) -> bool:
    """One run: plan, merge, and declare complete. False if there is nothing to merge."""
    planned = merge_plan(live_files(spark, dataset), target_bytes)
    if planned.isEmpty():
        return False
    run = uuid.uuid4().hex
    plan_path, merged_path = (join_path(dataset, "_compaction", part, f"run={run}") for part in ("plans", "merged"))
    planned.coalesce(1).write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    paths = [r.path for r in plan.select("path").collect()]
    groups = plan.agg(F.max("group")).first()[0] + 1
    rows = spark.read.option("mergeSchema", "true").parquet(*paths)
    columns = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    placed = rows.select(columns, F.col("_metadata.file_path").alias("uri")).join(plan.select("uri", "group"), "uri")
    # A partition per group gives a file per group. This codec seldom makes rows larger than they were.
    placed.repartitionById(groups, F.col("group")).select("row.*").write.option("compression", "zstd").option(
        "maxRecordsPerFile", 0
    ).parquet(merged_path)
    spark.createDataFrame([(run,)], DONE).coalesce(1).write.mode("append").parquet(join_path(dataset, "_compaction", "done"))
    return True


def compact(spark: SparkSession, dataset: str, target_bytes: int = TARGET_BYTES) -> None:
    """Merge small files until at most one is left that is below half of ``target_bytes``.

    Merged files may come out smaller than what went in, so there can be several runs. Each leaves
    fewer files, and a dataset with one small file or none stays as it is.
    """
    while _merge_once(spark, dataset, target_bytes):
        pass


def file_counts(spark: SparkSession, dataset: str, target_bytes: int = TARGET_BYTES) -> tuple[int, int]:
    """How many files hold the dataset's rows now, and how many of them are small."""
    return tuple(
        live_files(spark, dataset).agg(F.count(F.lit(1)), F.count(F.when(F.col("bytes") < target_bytes / 2, 1))).first()
    )
