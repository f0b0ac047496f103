"""Reports over joined loan rows, made without the joined rows.

A joined row is an applicant with one of their loans and one of their credit reports. Reports
only count such rows or add up their columns, so loans and credit reports are first reduced to
counts and sums per applicant, and these are multiplied. An applicant with a thousand loans and a
thousand credit reports gives a few rows here, not a million, and no task gets more of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions import rules


def _matched(loans: DataFrame, reports: DataFrame) -> DataFrame:
    """Counted loans with counted credit reports; ``_joined`` is how many joined rows each row stands for."""
    return loans.join(reports, "applicant_id").withColumn("_joined", F.col("_loans") * F.col("_reports"))


def _counted(rows: DataFrame, name: str, *columns, **sums) -> DataFrame:
    """Rows per applicant and value of ``columns``, which takes few values for one applicant."""
    known = rows.where(F.col("applicant_id").isNotNull())
    return known.groupBy("applicant_id", *columns).agg(F.count(F.lit(1)).alias(name), *[F.sum(c).alias(n) for n, c in sums.items()])


def _tiered(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    reports = _counted(history, "_reports", "previous_defaults")
    people = applicants.select("applicant_id", "credit_score", "income")
    return _matched(people.join(loans, "applicant_id"), reports).withColumn("risk_level", rules.risk_level())


def risk_distribution(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """Joined rows per risk tier."""
    rows = _tiered(applicants, _counted(loans, "_loans"), history)
    return rows.groupBy("risk_level").agg(F.sum("_joined").alias("count"))


def risk_profile(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """Per tier: mean score and income over the joined rows that have one, and the joined rows."""
    rows = _tiered(applicants, _counted(loans, "_loans"), history)

    def mean(column):
        known = F.sum(F.when(F.col(column).isNotNull(), F.col("_joined")))
        return (F.sum(F.col(column) * F.col("_joined")) / known).cast("double").alias(f"avg_{column}")

    return rows.groupBy("risk_level").agg(mean("credit_score"), mean("income"), F.sum("_joined").alias("total"))


def loan_risk_by_purpose(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """Per loan purpose and tier: joined rows and the loan amounts they carry."""
    rows = _tiered(applicants, _counted(loans, "_loans", "loan_purpose", _amount="loan_amount"), history)
    return rows.groupBy("loan_purpose", "risk_level").agg(
        F.sum("_joined").alias("rows"), F.sum(F.col("_amount") * F.col("_reports")).alias("amount")
    )


def scorecard_distribution(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """Joined rows per scorecard band.

    A loan's points depend on the applicant's income, so each loan meets its applicant first;
    loans and credit reports are then counted by their points.
    """
    nothing = F.lit(None).cast("int")
    own = loans.join(applicants.select("applicant_id", "credit_score", "income"), "applicant_id")
    own = own.withColumn("dti", rules.debt_to_income(rules.monthly_instalment()))
    scored = _counted(own.withColumn("_points", rules.risk_points(missed=nothing)), "_loans", "_points")
    missed = history.withColumn("_more", rules.risk_points(score=nothing, dti=nothing))
    rows = _matched(scored, _counted(missed, "_reports", "_more"))
    band = rules.scorecard_band(F.col("_points") + F.col("_more"))
    return rows.groupBy(band.alias("risk_band")).agg(F.sum("_joined").alias("count"))
