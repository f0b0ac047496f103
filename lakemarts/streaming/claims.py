"""Streaming reconciliation of insurance claims against hospital bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.functions import rules
from lakemarts.schemas import INSURANCE_CLAIMS
from lakemarts.session import join_path, materialize
from lakemarts.streaming.common import read_deliveries, run_to_end


def tiered_path(out_dir: str) -> str:
    return join_path(out_dir, "tiered")


def quarantine_path(out_dir: str) -> str:
    return join_path(out_dir, "quarantine")


def claim_anomaly_stream(
    spark: SparkSession, source_dir: str, bills: DataFrame, out_dir: str, checkpoint_dir: str
) -> None:
    """Tier claims against their bills as they arrive; quarantine claims whose bill is unknown.

    Claims sharing a ``claim_id`` are copies, so the stream keeps one per id with
    ``dropDuplicates`` (state in the checkpoint). The distinct bills are prepared once per
    run. Each micro-batch is joined to them (planned per batch, so adaptive execution picks the
    join strategy) and written to
    ``tiered/batch=<id>`` and ``quarantine/batch=<id>``; a replayed batch replaces its own
    folders, so restarts neither lose nor repeat claims.
    """
    claims = read_deliveries(spark, source_dir, INSURANCE_CLAIMS).dropDuplicates(["claim_id"])
    known = materialize(
        bills.select("bill_id", "bill_amount")
        .where(F.col("bill_id").isNotNull())
        .dropDuplicates(["bill_id"])
        .withColumn("_known", F.lit(True))
    )

    def write(claims_batch: DataFrame, batch_id: int) -> None:
        batch = claims_batch.join(known, "bill_id", "left").persist()
        matched = batch.where(F.col("_known").isNotNull()).select(
            "claim_id",
            "bill_id",
            "bill_amount",
            "claimed_amount",
            rules.billing_difference().alias("difference"),
            rules.anomaly_tier(rules.gap_percent()).alias("anomaly_flag"),
        )
        orphans = batch.where(F.col("_known").isNull()).select(
            *INSURANCE_CLAIMS.fieldNames(),
            F.when(F.col("bill_id").isNull(), "NULL_BILL_ID").otherwise("UNKNOWN_BILL").alias("reason"),
        )
        matched.write.mode("overwrite").parquet(join_path(tiered_path(out_dir), f"batch={batch_id}"))
        orphans.write.mode("overwrite").parquet(join_path(quarantine_path(out_dir), f"batch={batch_id}"))
        batch.unpersist()

    run_to_end(claims.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir))


def read_tiered(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(tiered_path(out_dir)).drop("batch")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(quarantine_path(out_dir)).drop("batch")
