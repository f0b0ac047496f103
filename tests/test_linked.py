"""Linked source tables: unique keys, fitting references, hot parents, and other jobs run on them."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakemarts.operators import linked
from lakemarts.plans import healthcare, reference_sql, synthetic
from lakemarts.schemas import SOURCE_TABLES, SOURCES
from tests.compare import compare

SIZES = dict(zip(SOURCE_TABLES, [130, 400, 700, 90, 333, 250, 500]))


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_keys_are_unique_and_depend_on_seed_and_name(spark, size):
    keys = [
        [r.k for r in spark.range(size).select(linked.scrambled(F.col("id"), size, seed, name).alias("k")).collect()]
        for seed, name in [(1, "a"), (2, "a"), (1, "b")]
    ]
    assert all(len(set(k)) == size and min(k) > 0 for k in keys)
    assert size < 17 or len({tuple(k) for k in keys}) == 3


@pytest.mark.parametrize("rows, parents, one_in", [(1, 1, 10), (95, 1000, 10), (1000, 12, 10), (1001, 10, 10), (50, 3, 10), (70, 9, 1), (0, 0, 4), (999, 40, 2)])
def test_hot_parent_has_its_share_and_none_has_more(spark, rows, parents, one_in):
    found = spark.range(rows).select(linked.parent_number(F.col("id"), rows, parents, one_in, parents // 2).alias("p")).collect()
    groups = Counter(r.p for r in found)
    assert all(0 <= p < parents for p in groups)
    if rows:
        share = min(one_in, parents)
        assert groups[parents // 2] == -(-rows // share) == max(groups.values())


def test_references_without_parents_are_refused():
    with pytest.raises(ValueError, match="empty table"):
        linked.parent_number(F.lit(0), 5, 0, 10)
    with pytest.raises(ValueError, match="1 or more"):
        linked.parent_number(F.lit(0), 5, 5, 0)


def test_same_rows_at_any_partitioning_in_the_declared_columns(spark):
    one, other, seeded = (linked.linked_sources(spark, SIZES, seed, partitions=p) for seed, p in [(5, 1), (5, 7), (6, 1)])
    for name in SOURCE_TABLES:
        assert [(f.name, f.dataType) for f in one[name].schema] == [(f.name, f.dataType) for f in SOURCES[name]]
        rows = Counter(one[name].collect())
        assert sum(rows.values()) == SIZES[name]
        assert rows == Counter(other[name].collect()) != Counter(seeded[name].collect())


def test_claims_fit_their_bills(spark):
    tables = linked.linked_sources(spark, SIZES)
    pairs = tables["insurance_claims"].alias("c").join(tables["hospital_bills"].alias("b"), "bill_id")
    assert pairs.count() == SIZES["insurance_claims"]
    wrong = (F.col("claimed_amount") > F.col("bill_amount")) | (F.to_date("submitted_at") < F.col("bill_date")) | ~F.col("c.insurer").eqNullSafe(F.col("b.insurer"))
    assert pairs.where(wrong).count() == 0


def test_loans_and_history_have_different_hot_applicants(spark):
    tables = linked.linked_sources(spark, SIZES)
    hottest = [tables[t].groupBy("applicant_id").count().orderBy(F.desc("count")).first().applicant_id for t in ("loan_details", "loan_history")]
    assert hottest[0] != hottest[1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_writes_tables_that_other_jobs_read(spark, testdata, scratch, folder):
    root = os.path.join(testdata, folder)
    compare(synthetic.linked_synthetic_sources(spark, root, out_dir=scratch), root, reference_sql("linked_synthetic_sources"))
    claims = spark.read.parquet(os.path.join(scratch, "insurance_claims.parquet")).count()
    assert healthcare.bill_claim_join(spark, scratch).count() == claims
    assert healthcare.orphan_claims(spark, scratch).count() == 0
