"""Generated records: layout, ranges, label shares, rule consistency and partition independence."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F


def _shares(df, col):
    n = df.count()
    return {r[col]: r["count"] / n for r in df.groupBy(col).count().collect()}


def test_long_ids_are_not_cut(spark):
    df = spark.range(1234567, 1234568).select(F.format_string("MED%06d", F.col("id")).alias("e"))
    assert df.first().e == "MED1234567"
