"""Days on which the public mood about a brand turned."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions import rules
from lakemarts.operators.sentiment import utc_day

# Days with posts that show how a brand is usually spoken of.
BASE_DAYS = 60
# A day's deviation counts as far as it exceeds SLACK standard deviations; a sum beyond LIMIT is a turn.
SLACK, LIMIT = 0.75, 10.0


def daily_mood(labelled: DataFrame) -> DataFrame:
    """``brand, day, posts, negatives`` of posts that have a ``sentiment``.

    A post counts once, as it first came. Brands are compared in lower case without outer spaces.
    """
    seen = F.struct(
        F.lower(F.trim("brand")).alias("brand"), utc_day("posted_at").alias("day"), (F.col("sentiment") == rules.NEGATIVE).alias("negative")
    )
    posts = labelled.groupBy("post_id").agg(F.min_by(seen, "ingested_at").alias("seen")).select("seen.*")
    return posts.where(F.col("brand").isNotNull()).groupBy("brand", "day").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if("negative").alias("negatives")
    )


def turns(days: list, posts: list[int], negatives: list[int]) -> Iterator[tuple]:
    """``(direction, began_on, detected_on, base_share)`` for each turn in one brand's days, in order."""
    start = 0
    while start + BASE_DAYS < len(days):
        first = start + BASE_DAYS
        base = (sum(negatives[start:first]) + 1) / (sum(posts[start:first]) + 2)
        sums, began = {"RISE": 0.0, "FALL": 0.0}, {}
        start = len(days)
        for i in range(first, len(days)):
            z = (negatives[i] - posts[i] * base) / (posts[i] * base * (1 - base)) ** 0.5
            for direction, off in (("RISE", z), ("FALL", -z)):
                if sums[direction] == 0:
                    began[direction] = days[i]
                sums[direction] = max(0.0, sums[direction] + off - SLACK)
            over = [d for d in sums if sums[d] > LIMIT]
            if over:
                yield over[0], began[over[0]], days[i], base
                start = i + 1
                break


def brand_sentiment_shifts(labelled: DataFrame) -> DataFrame:
    """Turns in the share of negative posts per brand: ``brand, direction, began_on, detected_on, base_share``.

    The first BASE_DAYS days with posts set the usual share. From then on two sums collect what
    exceeds it and what falls short of it. A turn is reported when one passes LIMIT, and the next day
    begins anew. Posts are counted per day first, so a task holds no more than one row a day of a brand.
    """

    def find(brand: pd.DataFrame) -> pd.DataFrame:
        brand = brand.sort_values("day")
        found = turns(*(brand[c].tolist() for c in ("day", "posts", "negatives")))
        rows = [(brand["brand"].iloc[0], *turn) for turn in found]
        return pd.DataFrame(rows, columns=["brand", "direction", "began_on", "detected_on", "base_share"])

    schema = "brand string, direction string, began_on date, detected_on date, base_share double"
    return daily_mood(labelled).groupBy("brand").applyInPandas(find, schema)
