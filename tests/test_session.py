"""Session helpers: single-pass checkpoints and concurrent independent actions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakemarts.session import materialize, run_concurrently, shared_dir, work_dir


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).withColumn("sq", F.col("id") * F.col("id")).where("id % 3 = 0")
    out = materialize(df)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "Filter" not in plan
    assert not df.is_cached


def test_run_concurrently_returns_in_order_and_raises(spark):
    results = run_concurrently([lambda i=i: spark.range(i).count() for i in range(5)])
    assert results == [0, 1, 2, 3, 4]

    def boom():
        raise ValueError("made-up failure for the test")

    with pytest.raises(ValueError, match="made-up"):
        run_concurrently([lambda: 1, boom])


def test_work_dirs_are_fresh_and_under_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))
