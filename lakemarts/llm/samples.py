"""Samples to learn from: bounded for common languages, complete for rare ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 1 << 30


def bounded_by_language(texts: DataFrame, key: Column | str, most: int) -> DataFrame:
    """All rows of each ``lang`` that has up to ``most``, and about ``most`` random ones of others.

    Rows with equal ``key`` are drawn together. Rows without a language are left out.
    """
    texts = texts.where(F.col("lang").isNotNull())
    rows = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    taken = F.lit(STEPS)
    for lang, n in rows.where(F.col("n") > most).collect():
        taken = F.when(F.col("lang") == lang, STEPS * most // n).otherwise(taken)
    return texts.where(F.pmod(F.xxhash64(key), F.lit(STEPS)) < taken)
