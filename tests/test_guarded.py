"""Guarded snapshots: folders are replaced as a whole or not at all, and rejected rows stay for inspection."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakemarts.operators import linked
from lakemarts.schemas import SOURCE_TABLES
from lakemarts.sources import guarded, lake

SIZES = dict(zip(SOURCE_TABLES, [100, 200, 300, 80, 100, 90, 100]))


@pytest.fixture(scope="module")
def tables(spark):
    return linked.linked_sources(spark, SIZES, partitions=1)


def _taken(spark, tables, lake_root):
    found = guarded.take_snapshot(spark, tables, lake_root).collect()
    return {r.table_name: (r.failed_checks, r.replaced, r.records) for r in found}


def test_only_whole_folders_that_pass_are_replaced(spark, tables, scratch):
    lake.snapshot_ingest(spark, tables, scratch).collect()
    limits = {"medicines": 79, "social_posts": 80}
    today = {n: t.limit(limits.get(n, SIZES[n] - 1)) for n, t in tables.items()}
    # 16 of 299 references are null, which is over 5 %.
    claims = today["insurance_claims"].withColumn("_n", F.monotonically_increasing_id())
    today["insurance_claims"] = claims.withColumn("bill_id", F.when(F.col("_n") >= 16, F.col("bill_id"))).drop("_n")
    today["hospital_bills"], today["loan_applicants"] = tables["hospital_bills"], tables["loan_applicants"]
    assert _taken(spark, today, scratch) == {
        "medicines": (["too_few_rows"], False, 100),
        "hospital_bills": ([], False, 200),
        "insurance_claims": (["broken_references"], False, 300),
        "loan_applicants": ([], True, 80),
        "loan_details": ([], True, 99),
        "loan_history": ([], True, 89),
        "social_posts": ([], True, 80),
    }
    checks = spark.read.parquet(os.path.join(scratch, "snapshot_checks"))
    rejected = checks.where("table_name = 'medicines'").first()
    assert spark.read.parquet(rejected.path).count() == 79
    # The next snapshot is compared with what readers find now.
    again = _taken(spark, {**tables, "social_posts": tables["social_posts"].limit(64)}, scratch)
    assert again["social_posts"] == ([], True, 64)
    assert again["medicines"] == ([], True, 100)


def test_first_snapshot_and_empty_tables(spark, tables, scratch):
    empty = {n: t.limit(0) for n, t in tables.items()}
    assert set(map(str, _taken(spark, empty, scratch).values())) == {"([], True, 0)"}
    orphans = {**tables, "loan_applicants": empty["loan_applicants"]}
    found = _taken(spark, orphans, scratch)
    assert found["loan_history"] == (["broken_references"], False, 0)
    assert found["hospital_bills"] == ([], True, 200)
