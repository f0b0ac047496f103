"""Streaming jobs over post deliveries: labelling, daily brand counts, landing and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemarts.functions import rules, text
from lakemarts.operators.sentiment import utc_day
from lakemarts.schemas import SOCIAL_POSTS
from lakemarts.session import join_path
from lakemarts.streaming.common import first_deliveries, read_deliveries, read_if_there, run_stateful_to_end, run_to_end

LABELLED_COLUMNS = ["post_id", "brand", "user_name", "posted_at", "ingested_at", "sentiment"]


def _label(stream: DataFrame, lexicon: DataFrame) -> DataFrame:
    return text.score(stream, "post_text", text.collect_lexicon(lexicon), None, "sentiment", rules.SENTIMENT_THRESHOLD)


def labelled_first_deliveries(spark: SparkSession, source_dir: str, lexicon: DataFrame) -> DataFrame:
    """First delivery of each post, labelled, as a stream (scoring happens before the shuffle)."""
    stream = read_deliveries(spark, source_dir, SOCIAL_POSTS)
    return first_deliveries(_label(stream, lexicon).select(*LABELLED_COLUMNS), "post_id", "ingested_at")


def post_sentiment_stream(
    spark: SparkSession, source_dir: str, lexicon: DataFrame, sink_dir: str, checkpoint_dir: str
) -> None:
    """Label posts as they arrive and store each post once, at its first delivery.

    Each micro-batch has a folder of its own, ``<sink_dir>/batch=<id>``. One that is repeated
    after a stop replaces its folder, so posts are neither lost nor repeated.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(join_path(sink_dir, f"batch={batch_id}"))

    out = labelled_first_deliveries(spark, source_dir, lexicon)
    writer = out.writeStream.outputMode("update").foreachBatch(write)
    run_stateful_to_end(spark, writer.option("checkpointLocation", checkpoint_dir))


def read_labelled(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The posts that :func:`post_sentiment_stream` has labelled so far."""
    return spark.read.parquet(sink_dir).select(*LABELLED_COLUMNS)


def _is_late(allowance_days: int):
    limit_days = F.date_add(utc_day("posted_at"), 1 + allowance_days)
    limit_micros = F.unix_date(limit_days).cast("long") * F.lit(86_400_000_000)
    return F.unix_micros("ingested_at") > limit_micros


def counts_path(out_dir: str) -> str:
    return join_path(out_dir, "counts")


def late_path(out_dir: str) -> str:
    return join_path(out_dir, "late")


def brand_sentiment_stream(
    spark: SparkSession,
    source_dir: str,
    lexicon: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    allowance_days: int = 3,
) -> None:
    """Running daily counts of first deliveries per brand and sentiment.

    Late first deliveries go to ``<out_dir>/late/batch=<id>``. The counts live in
    ``<out_dir>/counts/batch=<id>``: each micro-batch merges its counts into the previous
    version and writes a new one, so state survives restarts and a replayed batch rewrites
    the same version. The table is bounded by brands x days x labels, not by posts.
    """
    firsts = labelled_first_deliveries(spark, source_dir, lexicon)

    def merge(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        late = _is_late(allowance_days)
        batch = batch.withColumn("_late", late).persist()
        batch.where("_late").drop("_late").write.mode("overwrite").parquet(
            join_path(late_path(out_dir), f"batch={batch_id}")
        )
        fresh = (
            batch.where(~F.col("_late") & F.col("brand").isNotNull())
            .select("brand", utc_day("posted_at").alias("day"), "sentiment")
            .groupBy("brand", "day", "sentiment")
            .agg(F.count(F.lit(1)).alias("posts"))
        )
        previous = latest_counts(s, out_dir, before=batch_id)
        if previous is not None:
            fresh = fresh.unionByName(previous).groupBy("brand", "day", "sentiment").agg(
                F.sum("posts").cast("long").alias("posts")
            )
        # Not coalesced, which would have one task do the aggregation of all partitions.
        fresh.repartition(1).write.mode("overwrite").parquet(join_path(counts_path(out_dir), f"batch={batch_id}"))
        batch.unpersist()

    writer = firsts.writeStream.outputMode("update").foreachBatch(merge)
    run_stateful_to_end(spark, writer.option("checkpointLocation", checkpoint_dir))


COUNTS = (
    T.StructType()
    .add("brand", "string")
    .add("day", "date")
    .add("sentiment", "string")
    .add("posts", "long")
    .add("batch", "long")
)


def latest_counts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest counts version (older than batch ``before`` if given), or None."""
    versions = read_if_there(spark, counts_path(out_dir), COUNTS)
    if versions is None:
        return None
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    newest = versions.agg(F.max("batch")).first()[0]
    if newest is None:
        return None
    return versions.where(F.col("batch") == newest).drop("batch")


def incremental_ingest(spark: SparkSession, source_dir: str, raw_dir: str, checkpoint_dir: str) -> None:
    """Append every delivery, unchanged, to the raw-zone posts folder exactly once."""
    stream = read_deliveries(spark, source_dir, SOCIAL_POSTS)
    run_to_end(stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).option("path", raw_dir))


def _latest(deliveries: DataFrame) -> DataFrame:
    """The latest delivery of each post."""
    order = F.struct("ingested_at", "post_text", "annotated_sentiment")
    row = F.max_by(F.struct(*SOCIAL_POSTS.fieldNames()), order)
    return deliveries.groupBy("post_id").agg(row.alias("_row")).select("_row.*")


def merge_posts(spark: SparkSession, batch: DataFrame, table_dir: str) -> None:
    """Merge a batch of post deliveries into the current-posts table by ``post_id``.

    The latest delivery of each post in the batch is appended; which one is current is found on
    reading. Nothing stored is ever replaced, so a stop at any point loses nothing, and merging
    the same batch again changes nothing. :func:`compact_posts` removes what is out of date.
    """
    _latest(batch).write.mode("append").parquet(table_dir)


def post_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str) -> None:
    """Keep the current-posts table up to date by merging each micro-batch of deliveries."""
    stream = read_deliveries(spark, source_dir, SOCIAL_POSTS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_posts(batch.sparkSession, batch, table_dir)

    run_to_end(stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir))


def read_current_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per post: its latest delivery."""
    return _latest(spark.read.schema(SOCIAL_POSTS).parquet(table_dir))


def compact_posts(spark: SparkSession, table_dir: str, new_dir: str) -> None:
    """Write the current posts alone to the new folder ``new_dir``, for merging to go on there."""
    read_current_posts(spark, table_dir).write.mode("errorifexists").parquet(new_dir)
