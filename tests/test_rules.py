"""Business rules at, below and above each threshold, with nulls and zero divisors."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakemarts.functions import rules, text
from lakemarts.operators import billing, inventory, lending, sentiment
from lakemarts.schemas import SENTIMENT_LEXICON


def test_stock_and_inventory_status(spark):
    rows = [(5, dt.date(2023, 12, 31)), (19, dt.date(2024, 1, 1)), (20, dt.date(2024, 1, 1)),
            (149, dt.date(2024, 6, 1)), (150, dt.date(2023, 12, 31)), (None, None), (-3, None)]
    df = spark.createDataFrame(rows, "stock_quantity int, expiry_date date")
    got = [(r.a, r.b) for r in df.select(rules.stock_status().alias("a"), rules.inventory_status().alias("b")).collect()]
    assert got == [("LOW STOCK", "Expired"), ("LOW STOCK", "Low Stock"), ("LOW STOCK", "In Stock"),
                   ("LOW STOCK", "In Stock"), ("SUFFICIENT", "Expired"), ("SUFFICIENT", "In Stock"),
                   ("LOW STOCK", "Low Stock")]
    later = df.select(rules.inventory_status(as_of="2024-06-02").alias("s")).collect()
    assert later[3].s == "Expired"


def test_billing_tiers_and_coverage(spark):
    rows = [(100.0, 90.0, 10.0, "NORMAL", "NORMAL"), (100.0, 89.99, 10.01, "MEDIUM ANOMALY", "NORMAL"),
            (100.0, 80.0, 20.0, "MEDIUM ANOMALY", "NORMAL"), (100.0, 79.99, 20.01, "HIGH ANOMALY", "NORMAL"),
            (502.0, 401.6, 100.4, "MEDIUM ANOMALY", "NORMAL"), (503.0, 402.4, 100.6, "HIGH ANOMALY", "NORMAL"),
            (100.0, 75.0, 25.0, "HIGH ANOMALY", "NORMAL"), (100.0, 56.0, 44.0, "HIGH ANOMALY", "MEDIUM"),
            (100.0, 55.0, 45.0, "HIGH ANOMALY", "HIGH"), (100.0, 150.0, -50.0, "NORMAL", "NORMAL"),
            (0.0, 10.0, -10.0, "NORMAL", "NORMAL"), (100.0, None, None, "NORMAL", "NORMAL"),
            (-100.0, 10.0, -110.0, "HIGH ANOMALY", "HIGH")]
    df = spark.createDataFrame(rows, "bill_amount double, claimed_amount double, d double, tier string, band string")
    out = df.select(
        rules.billing_difference().alias("difference"),
        rules.anomaly_tier().alias("tier"),
        rules.coverage_band(rules.claim_coverage()).alias("band"),
        "d", F.col("tier").alias("want_tier"), F.col("band").alias("want_band"),
    ).collect()
    for r in out:
        assert r.difference == r.d and r.tier == r.want_tier and r.band == r.want_band, r


def test_loan_risk_tiers(spark):
    rows = [(599, 0, "HIGH RISK"), (600, 0, "MEDIUM RISK"), (699, 0, "MEDIUM RISK"), (700, 0, "LOW RISK"),
            (800, 1, "MEDIUM RISK"), (800, 2, "HIGH RISK"), (None, 2, "HIGH RISK"), (650, None, "MEDIUM RISK"),
            (None, None, "LOW RISK")]
    df = spark.createDataFrame(rows, "credit_score int, previous_defaults int, want string")
    assert all(r.got == r.want for r in df.select(rules.risk_level().alias("got"), "want").collect())


def test_scorecard(spark):
    rows = [(420000.0, 12, 1200000.0, 750, 2, 35000.0, 0.35, 0, "LOW"),
            (420048.0, 12, 1200000.0, 749, 3, 35004.0, 0.35, 3, "LOW"),
            (600000.0, 12, 1200000.0, 649, 0, 50000.0, 0.5, 4, "MEDIUM"),
            (720000.0, 12, 1200000.0, 650, 7, 60000.0, 0.6, 7, "MEDIUM"),
            (720000.0, 12, 1200000.0, 549, 6, 60000.0, 0.6, 8, "HIGH"),
            (720000.0, 12, 1200000.0, 550, 7, 60000.0, 0.6, 8, "HIGH"),
            (720000.0, 0, 1200000.0, 549, 7, None, None, 6, "MEDIUM"),
            (720000.0, 12, 0.0, None, None, 60000.0, None, 0, "LOW")]
    schema = ("loan_amount double, tenure_months int, income double, credit_score int, missed_payments int, "
              "e double, d double, p int, b string")
    out = lending.with_scorecard(spark.createDataFrame(rows, schema)).collect()
    for r in out:
        assert (r.emi, r.dti, r.risk_points, r.risk_band) == (r.e, r.d, r.p, r.b), r


def test_join_fan_out_and_null_keys(spark):
    bills = spark.createDataFrame([(1, 100.0), (2, 100.0), (None, 100.0)], "bill_id long, bill_amount double")
    claims = spark.createDataFrame([(10, 1, 50.0), (11, 1, 60.0), (12, 3, 1.0), (13, None, 1.0)],
                                   "claim_id long, bill_id long, claimed_amount double")
    pairs = billing.billing_pairs(bills, claims).collect()
    assert sorted(r.claim_id for r in pairs) == [10, 11]
    apps = spark.createDataFrame([(1, 700, 10.0), (2, 700, 20.0)], "applicant_id long, credit_score int, income double")
    loans = spark.createDataFrame([(1, 100, 5.0), (1, 101, 6.0), (2, 102, 7.0)], "applicant_id long, loan_id long, loan_amount double")
    hist = spark.createDataFrame([(1, 0), (1, 2)], "applicant_id long, previous_defaults int")
    rows = lending.loan_risk_rows(apps, loans, hist)
    assert rows.count() == 4
    prof = {r.risk_level: r.total for r in lending.risk_profile(rows).collect()}
    assert prof == {"LOW RISK": 2, "HIGH RISK": 2}
    exp = lending.applicant_exposure(apps, loans, hist).collect()
    assert [(r.applicant_id, r.loans, r.total_loan_amount, r.worst_risk_level) for r in exp] == [(1, 2, 11.0, "HIGH RISK")]


def _test_lexicon(spark):
    # A small word list made up for the test.
    rows = [("great", "polar", 0.8), ("good", "polar", 0.6), ("okay", "polar", 0.1), ("meh", "polar", -0.1),
            ("terrible", "polar", -1.0), ("very", "intensifier", 1.5), ("not", "negator", -0.5),
            ("fine", "polar", 0.2), ("average", "polar", -0.05), ("decent", "polar", 0.15)]
    return spark.createDataFrame(rows, SENTIMENT_LEXICON)


SENTIMENT_ROWS = [
    ("A great buy!", 0.8, "POSITIVE"),
    ("Very good start", 0.9, "POSITIVE"),
    ("very great", 1.0, "POSITIVE"),
    ("not very good", -0.45, "NEGATIVE"),
    ("Terrible app, not good", -0.65, "NEGATIVE"),
    ("okay okay okay", 0.1, "NEUTRAL"),
    ("meh", -0.1, "NEUTRAL"),
    ("Looking at the catalogue", 0.0, "NEUTRAL"),
    (None, 0.0, "NEUTRAL"),
    ("", 0.0, "NEUTRAL"),
    ("GOOD😀good…naïve 123good", 0.6, "POSITIVE"),
    # 0.2 - 0.05 + 0.15 sums to a double slightly above 0.3, so the double mean exceeds 0.1
    ("fine average decent", 0.1, "NEUTRAL"),
    ("not so very good", 0.9, "POSITIVE"),
    ("not so good", -0.3, "NEGATIVE"),
]


def test_sentiment_rows(spark):
    posts = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(SENTIMENT_ROWS)], "post_id long, post_text string")
    out = sentiment.score_posts(posts, _test_lexicon(spark)).orderBy("post_id").collect()
    got = [(r.polarity, r.sentiment) for r in out]
    for (t, pol, lab), (p, s) in zip(SENTIMENT_ROWS, got):
        assert abs(p - pol) < 1e-9 and s == lab, (t, p, s)


def test_claim_totals_keep_their_tier_in_any_order(spark):
    """Three claims that leave a gap of exactly 20 %: doubles would add up differently."""
    from itertools import permutations

    from lakemarts.operators import billing

    bills = spark.createDataFrame([(1, 822.75)], "bill_id long, bill_amount double")
    for amounts in permutations([649.38, 7.80, 1.02]):
        claims = spark.createDataFrame([(1, i, a) for i, a in enumerate(amounts)], "bill_id long, claim_id long, claimed_amount double")
        row = billing.bill_claim_totals(bills, claims.repartition(3)).first()
        assert (row.claimed_total, row.anomaly_flag) == (658.2, "MEDIUM ANOMALY")


def test_loans_without_applicant_id_are_listed_without_a_join(spark):
    from lakemarts.operators import lending

    people = spark.createDataFrame([(1,), (2,)], "applicant_id long")
    loans = spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, None), (14, None)], "loan_id long, applicant_id long")
    history = spark.createDataFrame([(1,), (1,), (3,)], "applicant_id long")
    found = {tuple(r) for r in lending.loans_without_history(people, loans, history).collect()}
    assert found == {(11, 2, "NO_HISTORY"), (12, 3, "NO_APPLICANT"), (13, None, "NO_APPLICANT"), (14, None, "NO_APPLICANT")}


def test_a_word_list_of_any_size_gives_the_same_scores(spark):
    """5,000 more words, made up for the test, change nothing for texts without them."""
    from lakemarts.operators import sentiment

    schema = "word string, kind string, weight double"
    few = [("great", "polar", 0.8), ("bad", "polar", -0.7), ("very", "intensifier", 1.5), ("not", "negator", -0.5)]
    more = few + [(f"zz{chr(97 + i % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i // 676)}", "polar", 0.5) for i in range(5000)]
    posts = spark.createDataFrame([("very great, not bad",), ("zzaaa great",), (None,), ("plain",)], "post_text string")
    scores = [
        [r.polarity for r in sentiment.with_polarity(posts, spark.createDataFrame(rows, schema)).collect()] for rows in (few, more)
    ]
    assert scores[0] == [0.675, 0.8, 0.0, 0.0]
    assert scores[1] == [0.675, 0.65, 0.0, 0.0]
