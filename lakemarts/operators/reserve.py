"""Forecast of what insurers will still be asked to pay, by the chain-ladder method."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemarts.operators.sentiment import utc_day


def _month(day: Column) -> Column:
    """Months since the year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def claims_reserve(bills: DataFrame, claims: DataFrame, as_of: datetime.date = datetime.date(2024, 12, 31)) -> DataFrame:
    """Per billing month ``claimed_to_date``, ``expected_total`` and ``still_to_come``, as known on ``as_of``.

    ``as_of`` is the last day of a month. How claims of older months grew from one month after the
    bill to the next tells how those of younger months will. Repeated rows count once. Bills dated
    later, and claims received later or without a known bill, are left out.

    Claims are added up per billing month and lag first; all that follows has a row for each
    pair of months.
    """
    last = as_of.year * 12 + as_of.month - 1
    dated = bills.where(F.col("bill_date") <= F.lit(as_of)).select("bill_id", _month(F.col("bill_date")).alias("month")).dropDuplicates(["bill_id"])
    received = utc_day("received_at")
    known = claims.where((received <= F.lit(as_of)) & F.col("bill_id").isNotNull()).dropDuplicates(["claim_id"])
    # Decimals, so that the order of the rows has no influence.
    amount = F.col("claimed_amount").cast("decimal(20,4)")
    came = known.select("bill_id", amount.alias("amount"), received.alias("received")).join(dated, "bill_id")
    came = came.groupBy("month", F.greatest(_month(F.col("received")) - F.col("month"), F.lit(0)).alias("lag")).agg(F.sum("amount").alias("amount"))

    months = dated.select("month").distinct().withColumn("age", last - F.col("month"))
    so_far = Window.partitionBy("month").orderBy("lag")
    grid = months.withColumn("lag", F.explode(F.sequence(F.lit(0), F.col("age")))).join(came, ["month", "lag"], "left")
    grid = grid.withColumn("total", F.coalesce(F.sum("amount").over(so_far), F.lit(0)).cast("double"))
    grid = grid.withColumn("next", F.lead("total").over(so_far))

    ratio = F.sum("next") / F.nullif(F.sum("total"), F.lit(0.0))
    growth = grid.where(F.col("next").isNotNull()).groupBy("lag").agg(F.coalesce(ratio, F.lit(1.0)).alias("growth"))
    latest = grid.where(F.col("lag") == F.col("age")).select("month", "age", "total")
    later = latest.join(growth, F.col("lag") >= F.col("age"), "left").groupBy("month", "total").agg(F.coalesce(F.product("growth"), F.lit(1.0)).alias("growth"))
    expected = F.col("total") * F.col("growth")
    return later.select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("bill_month"),
        F.round("total", 2).alias("claimed_to_date"),
        F.round(expected, 2).alias("expected_total"),
        F.round(expected - F.col("total"), 2).alias("still_to_come"),
    )
