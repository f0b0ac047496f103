"""Reports without the joined rows against the same reports over the joined rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakemarts.functions import rules
from lakemarts.operators import lending, loan_reports
from lakemarts.schemas import LOAN_APPLICANTS, LOAN_DETAILS, LOAN_HISTORY


def test_reports_of_an_applicant_with_very_many_rows(spark):
    """One made-up applicant with 20,000 loans and 20,000 credit reports: 400 million joined rows."""
    people = [(1, "a", 900000.0, 710, None, None, None), (2, "b", None, None, None, None, None), (3, "c", 1.0, 800, None, None, None)]
    applicants = spark.createDataFrame(people, LOAN_APPLICANTS)
    many = spark.range(20_000)
    loans = many.select(
        F.col("id").alias("loan_id"), F.lit(1).cast("long").alias("applicant_id"), F.lit(1000.0).alias("loan_amount"),
        F.when(F.col("id") % 2 == 0, "Car Loan").alias("loan_purpose"), F.lit(12).alias("tenure_months"), F.lit("x").alias("bank"), F.current_date().alias("applied_on"),
    ).union(spark.createDataFrame([(-1, 2, None, None, 0, "x", None), (-2, None, 5.0, None, 1, "x", None)], LOAN_DETAILS))
    history = many.select(
        F.lit(1).cast("long").alias("applicant_id"), (F.col("id") % 4).cast("int").alias("previous_defaults"), F.lit(9).alias("missed_payments"), F.current_date().alias("reported_on")
    ).union(spark.createDataFrame([(2, None, None, None), (None, 5, 1, None)], LOAN_HISTORY))
    three = applicants, loans, history
    quarter = 100_000_000
    counts = {rules.HIGH_RISK: 2 * quarter, rules.MEDIUM_RISK: quarter, rules.LOW_RISK: quarter + 1}
    assert dict(map(tuple, loan_reports.risk_distribution(*three).collect())) == counts
    profile = {r.risk_level: tuple(r)[1:] for r in loan_reports.risk_profile(*three).collect()}
    assert profile == {level: (710.0, 900000.0, n) for level, n in counts.items()}
    bands = dict(map(tuple, loan_reports.scorecard_distribution(*three).collect()))
    assert bands == {rules.MEDIUM: 4 * quarter, rules.LOW: 1}
    purposes = {(r.loan_purpose, r.risk_level): (r.rows, r.amount) for r in loan_reports.loan_risk_by_purpose(*three).collect()}
    assert purposes["Car Loan", rules.HIGH_RISK] == (quarter, 1000.0 * quarter)
    assert purposes[None, rules.LOW_RISK] == (quarter // 2 + 1, 500.0 * quarter)


def test_reports_equal_those_over_joined_rows(spark, testdata):
    three = [spark.read.parquet(f"{testdata}/odd/{t}.parquet") for t in ("loan_applicants", "loan_details", "loan_history")]
    joined = lending.loan_risk_rows(*three)
    pairs = [
        (loan_reports.risk_distribution(*three), lending.risk_distribution(joined)),
        (loan_reports.scorecard_distribution(*three), lending.loan_scorecard(*three).groupBy("risk_band").count()),
    ]
    for found, expected in pairs:
        assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
