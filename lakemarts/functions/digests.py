"""Digests of rows and of sets of rows that depend neither on row order nor on file layout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOW_HALF = (1 << 32) - 1


def row_digest(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes ``_h1`` and ``_h2`` of a row, equal for equal rows.

    Hash functions pass over nulls, so which columns are null is hashed, too.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(F.lit(seed), *columns, nulls).alias(f"_h{seed}") for seed in (1, 2)]


def rows_digest() -> list[Column]:
    """Aggregates over ``_h1`` and ``_h2`` that are equal for equal multisets of rows: their number
    and the sums of all four halves, which can't overflow below two billion rows a group."""
    halves = [(h, part) for h in ("_h1", "_h2") for part in ("low", "high")]
    half = lambda h, part: F.col(h).bitwiseAND(F.lit(LOW_HALF)) if part == "low" else F.shiftrightunsigned(h, 32)
    return [F.count(F.lit(1)).alias("_rows"), *[F.sum(half(h, part)).alias(f"{h}_{part}") for h, part in halves]]
