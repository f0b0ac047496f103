"""Reports kept up to date from changes against reports computed afresh, after random changes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakemarts.operators import  sentiment, upkeep


def kept(spark, store, batch):
    rows = upkeep.kept_reports(spark, store).where(F.col("batch") == batch).collect()
    found = {(r.report, r.label, r.group_name): (r.records, r.avg_credit_score, r.avg_income) for r in rows}
    assert len(found) == len(rows)
    return found


def test_a_batch_that_stopped_half_way_is_taken_in_again(spark, testdata, scratch, monkeypatch):
    rows = spark.read.parquet(os.path.join(testdata, "odd", "hospital_bills.parquet")).withColumn("_weight", F.lit(1))
    claims = spark.read.parquet(os.path.join(testdata, "odd", "insurance_claims.parquet")).withColumn("_weight", F.lit(1))
    lexicon = spark.read.parquet(os.path.join(testdata, "odd", "sentiment_lexicon.parquet"))
    changes, store = {"hospital_bills": rows, "insurance_claims": claims}, os.path.join(scratch, "store")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(upkeep, "joined_changes", stop)
        with pytest.raises(RuntimeError):
            upkeep.take_in(spark, store, 1, changes, lexicon)
    assert upkeep.batches_taken(spark, store) == []
    upkeep.take_in(spark, store, 1, changes, lexicon)
    pairs = rows.drop("_weight").join(claims.select("bill_id"), "bill_id").count()
    assert sum(n for n, *_ in kept(spark, store, 1).values()) == pairs
