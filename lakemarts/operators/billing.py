"""Hospital billing: bill-claim reconciliation, anomaly tiers and coverage bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions import rules
from lakemarts.operators.orphans import without_bill
from lakemarts.schemas import BILLING_RESULT_COLUMNS
from lakemarts.session import materialize


def bill_claim_join(bills: DataFrame, claims: DataFrame) -> DataFrame:
    """Every bill paired with every claim of equal ``bill_id`` (inner equi-join).

    Null or unmatched keys give no pair and repeated rows multiply, as an inner join does.
    ``bill_id`` appears once; a claim column whose name clashes with a bill column is
    prefixed with ``claim_`` (the claim's ``insurer`` becomes ``claim_insurer``).
    """
    renamed = [
        F.col(c).alias(f"claim_{c}") if c in bills.columns else F.col(c)
        for c in claims.columns
        if c != "bill_id"
    ]
    return bills.join(claims.select("bill_id", *renamed), "bill_id", "inner")


def billing_pairs(bills: DataFrame, claims: DataFrame) -> DataFrame:
    """Bill-claim pairs with ``difference`` and ``anomaly_flag``."""
    return bill_claim_join(bills, claims).withColumns(
        {
            "difference": rules.billing_difference(),
            "anomaly_flag": rules.anomaly_tier(rules.gap_percent()),
        }
    )


def billing_gap(bills: DataFrame, claims: DataFrame) -> DataFrame:
    return bill_claim_join(bills, claims).select(
        "bill_id",
        "claim_id",
        "bill_amount",
        "claimed_amount",
        rules.billing_difference().alias("difference"),
    )


def billing_anomalies(bills: DataFrame, claims: DataFrame) -> DataFrame:
    return billing_pairs(bills, claims).select(
        "bill_id", "claim_id", "bill_amount", "claimed_amount", "difference", "anomaly_flag"
    )


def billing_fact(bills: DataFrame, claims: DataFrame) -> DataFrame:
    """The seven-column billing result table."""
    return billing_pairs(bills, claims).select(*BILLING_RESULT_COLUMNS)


def billing_summary(pairs: DataFrame) -> DataFrame:
    """Pairs per anomaly tier; takes the output of :func:`billing_pairs` or :func:`billing_fact`."""
    return pairs.groupBy("anomaly_flag").agg(F.count(F.lit(1)).alias("count"))


def billing_anomalies_by_department(bills: DataFrame, claims: DataFrame) -> DataFrame:
    return (
        billing_pairs(bills, claims)
        .groupBy("department", "anomaly_flag")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def claim_coverage(bills: DataFrame, claims: DataFrame) -> DataFrame:
    """Each pair banded HIGH / MEDIUM / NORMAL by the share of the bill the claim covers."""
    cov = rules.claim_coverage()
    return bill_claim_join(bills, claims).select(
        "bill_id",
        "claim_id",
        "bill_amount",
        "claimed_amount",
        cov.alias("coverage"),
        rules.coverage_band(cov).alias("coverage_band"),
    )


def claim_coverage_summary(bills: DataFrame, claims: DataFrame) -> DataFrame:
    return (
        claim_coverage(bills, claims)
        .groupBy("coverage_band")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def orphan_claims(bills: DataFrame, claims: DataFrame) -> DataFrame:
    """Distinct claims whose ``bill_id`` is null or matches no bill, with the reason."""
    distinct_claims = claims.select(
        "claim_id", "bill_id", "claimed_amount", "received_at"
    ).dropDuplicates()
    return without_bill(distinct_claims, bills).select(
        "claim_id",
        "bill_id",
        "claimed_amount",
        "received_at",
        F.when(F.col("bill_id").isNull(), "NULL_BILL_ID").otherwise("UNKNOWN_BILL").alias("reason"),
    )


def unclaimed_bills(bills: DataFrame, claims: DataFrame) -> DataFrame:
    """Distinct bills that no claim references."""
    claimed = claims.select("bill_id").where(F.col("bill_id").isNotNull())
    return (
        bills.select("bill_id", "patient_name", "insurer", "bill_amount", "bill_date")
        .dropDuplicates()
        .join(claimed, "bill_id", "left_anti")
    )


def bill_claim_totals(bills: DataFrame, claims: DataFrame) -> DataFrame:
    """Each bill against the total of its distinct claims, with the tier of the remaining gap.

    Claims are aggregated per bill before the join, so a bill with thousands of claims is one
    row on each side of the join. Amounts are added as decimals, so that the order of the rows
    can't move a gap across the edge of a tier.
    """
    per_bill = (
        claims.select("bill_id", "claim_id", "claimed_amount")
        .where(F.col("bill_id").isNotNull())
        .dropDuplicates(["bill_id", "claim_id"])
        .groupBy("bill_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum(F.col("claimed_amount").cast("decimal(20,4)")).cast("double").alias("claimed_total"),
        )
    )
    distinct_bills = bills.select("bill_id", "bill_amount").dropDuplicates()
    gap = rules.gap_percent("bill_amount", "claimed_total")
    return distinct_bills.join(per_bill, "bill_id").select(
        "bill_id",
        "bill_amount",
        "claims",
        "claimed_total",
        rules.billing_difference("bill_amount", "claimed_total").alias("difference"),
        rules.anomaly_tier(gap).alias("anomaly_flag"),
    )


def bill_amount_quantiles(bills: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50 / p90 / p99 of bill amounts per department over distinct bill rows.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about 1/accuracy of the
    group size), merged across partitions, so no group is ever gathered in one place.
    """
    distinct_bills = bills.select("bill_id", "department", "bill_amount").dropDuplicates()
    q = F.percentile_approx("bill_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        distinct_bills.where(F.col("bill_amount").isNotNull())
        .groupBy("department")
        .agg(q.alias("_q"))
        .select(
            "department",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def insurer_key(col="insurer"):
    """Insurer name compared without outer spaces and case (the claims carry such variants)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def insurer_claim_summary(claims: DataFrame) -> DataFrame:
    """Per insurer (trimmed, lower-cased; null its own group) and claim status: distinct
    claims, distinct bills claimed against, and the claimed total over distinct claims."""
    distinct_claims = claims.select(
        "claim_id", "bill_id", insurer_key("insurer").alias("insurer"), "claim_status", "claimed_amount"
    ).dropDuplicates(["claim_id"])
    return distinct_claims.groupBy("insurer", "claim_status").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_distinct("bill_id").alias("bills"),
        F.sum(F.col("claimed_amount").cast("decimal(20,4)")).cast("double").alias("claimed_total"),
    )


def late_claim_arrivals(claims: DataFrame, days: int = 2) -> DataFrame:
    """Per insurer and month of filing, the claims received more than ``days`` x 24 hours later.

    Repeated rows of a claim count once. Claims without an insurer are a group of their own.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    late = claims.where(delay > days * 86_400_000_000).dropDuplicates(["claim_id"])
    month = F.trunc(F.date_from_unix_date(F.floor(F.unix_micros("submitted_at") / 86_400_000_000).cast("int")), "month")
    return late.groupBy(insurer_key().alias("insurer"), month.alias("month")).agg(
        F.count(F.lit(1)).alias("late_claims"),
        F.sum(F.col("claimed_amount").cast("decimal(20,4)")).cast("double").alias("held_back_amount"),
    )


# Rank error of the middles: one in so many rows.
MIDDLE_ACCURACY = 10_000


def billing_outliers(bills: DataFrame, k: float = 10.0) -> DataFrame:
    """Every bill with a known amount, and whether it is far out of line with its peers.

    Peers are the bills of the same department and treatment, null being a value of its own. A
    bill is out of line if it is more than ``k`` times as far from the peers' median as they are
    in the median. Both medians come from quantile sketches, which are merged across tasks, so
    a treatment that holds most bills is no burden; their ranks are right to 1 in MIDDLE_ACCURACY.
    Repeated rows count once.
    """
    peers = ["department", "treatment"]
    known = bills.dropDuplicates(["bill_id"]).where(F.col("bill_amount").isNotNull()).select("bill_id", *peers, "bill_amount")

    def with_middle(rows: DataFrame, amount, name: str) -> DataFrame:
        middles = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in peers]).agg(F.percentile_approx(amount, 0.5, MIDDLE_ACCURACY).alias(name))
        same = rows["department"].eqNullSafe(middles["_department"]) & rows["treatment"].eqNullSafe(middles["_treatment"])
        return rows.join(middles, same).drop("_department", "_treatment")

    away = F.abs(F.col("bill_amount") - F.col("peer_median"))
    rows = with_middle(materialize(known), F.col("bill_amount"), "peer_median")
    rows = with_middle(rows, away, "peer_deviation")
    return rows.withColumn("out_of_line", away > F.lit(float(k)) * F.col("peer_deviation"))
