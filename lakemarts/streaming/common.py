"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


# Delivery files taken into one micro-batch at most, so that a backfill comes in steps.
MAX_FILES = 1_000
# Tasks among which a stream deals the keys that it remembers, at least. A stream keeps the number it
# began with, and the more rows a backfill has, the more memory each task takes.
STATE_PARTITIONS = 96


def read_deliveries(
    spark: SparkSession, source_dir: str, schema: T.StructType, max_files_per_trigger: int = MAX_FILES
) -> DataFrame:
    """Stream the Parquet delivery files of ``source_dir``, oldest file first.

    Files are taken however old they are: by default, Spark ignores those a week older than
    the newest one it has seen.
    """
    return (
        spark.readStream.schema(schema)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )


def first_deliveries(stream: DataFrame, key: str, order: str) -> DataFrame:
    """Keep only the first delivery of each ``key``: the one with the smallest ``order``.

    An aggregation remembers each key with the times of the first and last micro-batch that had
    it. They are equal only for keys that are new in the current one, and these rows are
    passed on. Needs output mode ``update``.
    """
    columns = stream.columns
    now = stream.withColumn("_batch_time", F.current_timestamp())
    seen = now.groupBy(key).agg(
        F.min_by(F.struct(*columns), order).alias("_first"),
        F.min("_batch_time").alias("_since"),
        F.max("_batch_time").alias("_until"),
    )
    return seen.where(F.col("_since") == F.col("_until")).select("_first.*")


def read_if_there(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet data at ``path``, or None if there is no such path. Other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def run(writer, available_now: bool = True) -> StreamingQuery:
    """Start a stream writer; with ``available_now`` it processes what is there and stops."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_to_end(writer) -> None:
    """Process everything available, then stop; raise if the query failed."""
    _finish(run(writer, available_now=True))


def run_stateful_to_end(spark: SparkSession, writer) -> None:
    """:func:`run_to_end` for a stream that remembers keys, in STATE_PARTITIONS tasks or more."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(max(int(before), STATE_PARTITIONS)))
    try:
        query = run(writer, available_now=True)  # copies the settings of the session
    finally:
        spark.conf.set(name, before)
    _finish(query)
