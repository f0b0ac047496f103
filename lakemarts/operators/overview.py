"""Monthly key figures of billing, lending and social posts, side by side."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.functions import rules
from lakemarts.operators.sentiment import post_sentiment, utc_day

COUNTS = ["bills", "claims", "loans", "posts", "negative_posts"]
AMOUNTS = ["billed_amount", "claimed_amount", "loan_amount"]


def _per_month(rows: DataFrame, day: Column, **figures: Column) -> DataFrame:
    return rows.groupBy(F.trunc(day, "month").alias("month")).agg(*[f.alias(n) for n, f in figures.items()])


def _total(amount: str) -> Column:
    return F.sum(F.col(amount).cast("decimal(20,4)"))


def monthly_domain_overview(
    bills: DataFrame, claims: DataFrame, loans: DataFrame, posts: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Per month (UTC): bills, claims, loans and posts, their amounts, and the negative posts.

    Each id counts once, a post at its first delivery. Figures are 0 where a month has none.

    Every domain is reduced to its months before they are put side by side. Posts are labelled
    where they lie, so their text is never shuffled.
    """
    every = F.count(F.lit(1))
    labelled = post_sentiment(posts.select("post_id", "post_text", "posted_at", "ingested_at"), lexicon)
    first = labelled.groupBy("post_id").agg(
        F.min_by(F.struct("posted_at", "sentiment"), "ingested_at").alias("_first")
    )
    domains = [
        _per_month(
            bills.select("bill_id", "bill_date", "bill_amount").dropDuplicates(["bill_id"]),
            F.col("bill_date"),
            bills=every,
            billed_amount=_total("bill_amount"),
        ),
        _per_month(
            claims.select("claim_id", "submitted_at", "claimed_amount").dropDuplicates(["claim_id"]),
            utc_day("submitted_at"),
            claims=every,
            claimed_amount=_total("claimed_amount"),
        ),
        _per_month(
            loans.select("loan_id", "applied_on", "loan_amount").dropDuplicates(["loan_id"]),
            F.col("applied_on"),
            loans=every,
            loan_amount=_total("loan_amount"),
        ),
        _per_month(
            first.select("_first.*"),
            utc_day("posted_at"),
            posts=every,
            negative_posts=F.count_if(F.col("sentiment") == rules.NEGATIVE),
        ),
    ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), domains)
    sums = {n: F.coalesce(F.sum(n), F.lit(0)).cast("long") for n in COUNTS}
    sums |= {n: F.coalesce(F.sum(n).cast("double"), F.lit(0.0)) for n in AMOUNTS}
    order = ["bills", "billed_amount", "claims", "claimed_amount", "loans", "loan_amount", "posts", "negative_posts"]
    return together.groupBy("month").agg(*[sums[n].alias(n) for n in order])
