"""Queries without a reference statement, checked against brute force on the test tables."""

from __future__ import annotations

import os

import duckdb
from pyspark.sql import functions as F

from lakemarts.plans import cross_domain, healthcare
from lakemarts.sources.tables import read_source


def _con(root):
    con = duckdb.connect()
    for t in ["hospital_bills", "social_posts", "medicines", "loan_details", "insurance_claims"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def test_bill_amount_quantiles_rank_within_one_percent(spark, testdata):
    for folder in ["sf0.01", "odd"]:
        root = os.path.join(testdata, folder)
        con = _con(root)
        amounts = {}
        for dept, amt in con.execute(
            "SELECT department, bill_amount FROM (SELECT DISTINCT * FROM hospital_bills) WHERE bill_amount IS NOT NULL"
        ).fetchall():
            amounts.setdefault(dept, []).append(amt)
        got = {r.department: r for r in healthcare.bill_amount_quantiles(spark, root).collect()}
        assert set(got) == set(amounts)
        for dept, values in amounts.items():
            values.sort()
            n = len(values)
            for q, v in [(0.5, got[dept].p50), (0.9, got[dept].p90), (0.99, got[dept].p99)]:
                ranks = [i + 1 for i, x in enumerate(values) if x == v]
                assert ranks, (dept, q, v)
                assert min(abs(r - q * n) for r in ranks) <= max(1.0, 0.01 * n), (dept, q, v, n)


def test_common_records_cover_every_domain_row(spark, testdata):
    root = os.path.join(testdata, "odd")
    recs = cross_domain.common_records(spark, root)
    assert len(recs.columns) == 13
    counts = {r.domain: r["count"] for r in recs.groupBy("domain").count().collect()}
    flags = {r.domain: r["count"] for r in cross_domain.anomaly_flags(spark, root).groupBy("domain").count().collect()}
    assert counts == flags
    mismatched = recs.join(
        cross_domain.anomaly_flags(spark, root).groupBy("domain").agg(F.sum("anomaly_flag").alias("a")), "domain"
    ).groupBy("domain", "a").agg(F.sum("anomaly_flag").alias("b")).where("a != b").count()
    assert mismatched == 0
