"""Joins in which one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks over which the rows of one key are spread.
SHARES = 32


def join_totals(rows: DataFrame, totals: DataFrame, keys: list[str], spread_by: str) -> DataFrame:
    """``rows`` with the columns of ``totals``, which has one row per value of ``keys``.

    Null keys are equal to each other. ``totals`` is repeated SHARES times, and each row looks
    its key up in the share that ``spread_by`` gives, so no key meets in a single task. Rows
    whose key isn't in ``totals`` are left out.
    """
    shares = F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1)))
    right = totals.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in totals.columns if c not in keys], shares.alias("_share"))
    left = rows.withColumn("_spread", F.pmod(F.xxhash64(spread_by), F.lit(SHARES)).cast("int"))
    same = left["_spread"] == right["_share"]
    for k in keys:
        same &= left[k].eqNullSafe(right[f"_{k}"])
    return left.join(right, same).drop("_spread", "_share", *[f"_{k}" for k in keys])


# More rows than one in so many make a key a frequent one, so there are fewer frequent keys than this.
ONE_IN = 1_000


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], rows_of: int) -> DataFrame:
    """``rows`` with the columns of ``counted``, one row per value of ``keys`` with its number of rows ``n``.

    ``rows_of`` is the number of all rows. Frequent keys are looked up where the rows lie, as
    fewer than ONE_IN can exist; the others are shuffled. ``rows`` is read twice, so it should be
    stored. Rows whose key is null or isn't in ``counted`` are left out.
    """
    frequent = F.col("n") * ONE_IN > F.lit(rows_of)
    hot = F.broadcast(counted.where(frequent))
    spread = rows.join(hot, keys)
    shuffled = rows.join(hot.select(*keys), keys, "left_anti").join(counted.where(~frequent), keys)
    return spread.unionByName(shuffled)
