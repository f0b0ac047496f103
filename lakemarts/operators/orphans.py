"""Claims without a bill, and the bills they most likely belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemarts.operators.sentiment import utc_day

# A claim is filed on the day of its bill or up to so many days later.
FILING_DAYS = 30
# Amounts are sorted in bands, so many for each doubling, so that no day is sorted in one task.
BANDS_PER_DOUBLING = 32


def without_bill(claims: DataFrame, bills: DataFrame) -> DataFrame:
    """Rows of ``claims`` whose ``bill_id`` is null or occurs in no bill.

    Rows without a ``bill_id`` don't take part in the join, where they would all meet in one task.
    """
    known = bills.select("bill_id").where(F.col("bill_id").isNotNull())
    unmatched = claims.where(F.col("bill_id").isNotNull()).join(known, "bill_id", "left_anti")
    return claims.where(F.col("bill_id").isNull()).unionByName(unmatched.select(claims.columns))


def _band(amount: Column) -> Column:
    return F.when(amount > 1, F.floor(F.log2(amount) * BANDS_PER_DOUBLING)).otherwise(0)


def orphan_claim_candidates(bills: DataFrame, claims: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` likeliest bills for each claim without one: ``claim_id, place, bill_id, bill_date, bill_amount``.

    A bill is a candidate if the claim was filed within FILING_DAYS of it, and if it covers the
    claim. The less of it would stay unclaimed, the likelier it is; then later bills come first, then
    smaller ids. Repeated rows count once. Claims without an amount or a candidate give no row.

    Bills are ranked by amount within their day. A claim finds its place in the ranking of each day
    it may belong to, and takes the next ``k`` bills there by their rank. So no claim is compared
    with all bills of a day.
    """
    dated = bills.dropDuplicates(["bill_id"]).select("bill_id", F.col("bill_date").alias("day"), F.col("bill_amount").alias("amount"))
    dated = dated.where(F.col("bill_id").isNotNull() & F.col("day").isNotNull() & F.col("amount").isNotNull() & ~F.isnan("amount"))
    orphans = without_bill(claims.select("claim_id", "bill_id", "claimed_amount", "submitted_at"), bills).dropDuplicates(["claim_id"])
    filed = utc_day("submitted_at")
    wanted = orphans.where(F.col("claimed_amount").isNotNull() & ~F.isnan("claimed_amount")).select(
        "claim_id",
        F.explode(F.sequence(F.date_sub(filed, FILING_DAYS), filed)).alias("day"),
        F.col("claimed_amount").alias("amount"),
    )
    rows = dated.unionByName(wanted, allowMissingColumns=True).withColumn("band", _band(F.col("amount")))

    # How many bills of the day come before a row: those in lower bands, and those before it in its own.
    is_bill = F.col("bill_id").isNotNull().cast("long")
    bands = rows.groupBy("day", "band").agg(F.sum(is_bill).alias("bills"))
    lower = Window.partitionBy("day").orderBy("band").rowsBetween(Window.unboundedPreceding, -1)
    bands = bands.select("day", "band", F.coalesce(F.sum("bills").over(lower), F.lit(0)).alias("lower"))
    # Null ids, which are those of claims, come first among equal amounts.
    before = Window.partitionBy("day", "band").orderBy("amount", F.col("bill_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("before", F.coalesce(F.sum(is_bill).over(before), F.lit(0))).join(bands, ["day", "band"])
    ranked = ranked.select("claim_id", "bill_id", "day", "amount", (F.col("lower") + F.col("before")).alias("rank"))

    offered = ranked.where(F.col("bill_id").isNotNull()).drop("claim_id")
    places = ranked.where(F.col("bill_id").isNull()).select(
        "claim_id", "day", F.explode(F.sequence(F.col("rank"), F.col("rank") + (k - 1))).alias("rank")
    )
    likeliest = Window.partitionBy("claim_id").orderBy("amount", F.col("day").desc(), "bill_id")
    found = places.join(offered, ["day", "rank"]).withColumn("place", F.row_number().over(likeliest))
    return found.where(F.col("place") <= k).select(
        "claim_id", "place", "bill_id", F.col("day").alias("bill_date"), F.col("amount").alias("bill_amount")
    )
