"""Banking jobs: applicants, loans and credit history, read from a folder of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemarts.operators import lending, loan_reports
from lakemarts.sources.tables import read_source


def _three(spark, root):
    return (
        read_source(spark, root, "loan_applicants"),
        read_source(spark, root, "loan_details"),
        read_source(spark, root, "loan_history"),
    )


def loan_profile_join(spark: SparkSession, root: str) -> DataFrame:
    """Each applicant with each of their loans and credit-history rows."""
    return lending.loan_profile_join(*_three(spark, root))


def loan_risk(spark: SparkSession, root: str) -> DataFrame:
    """Every joined row tiered HIGH / MEDIUM / LOW RISK."""
    return lending.loan_risk(*_three(spark, root))


def risk_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows per risk tier."""
    return loan_reports.risk_distribution(*_three(spark, root))


def risk_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per tier: mean credit score, mean income and joined rows."""
    return loan_reports.risk_profile(*_three(spark, root))


def loan_fact(spark: SparkSession, root: str) -> DataFrame:
    """The eight-column banking result table."""
    return lending.loan_fact(*_three(spark, root))


def loan_risk_by_purpose(spark: SparkSession, root: str) -> DataFrame:
    """Per loan purpose and tier: joined rows and the amount they carry."""
    return loan_reports.loan_risk_by_purpose(*_three(spark, root))


def loan_affordability(spark: SparkSession, root: str) -> DataFrame:
    """Instalment and debt-to-income of each loan with a known applicant."""
    return lending.loan_affordability(
        read_source(spark, root, "loan_applicants"), read_source(spark, root, "loan_details")
    )


def loan_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Every joined row scored 0-9 and banded HIGH / MEDIUM / LOW."""
    return lending.loan_scorecard(*_three(spark, root))


def scorecard_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Joined rows per scorecard band."""
    return loan_reports.scorecard_distribution(*_three(spark, root))


def loans_without_history(spark: SparkSession, root: str) -> DataFrame:
    """Loans the risk analysis drops, with the reason."""
    return lending.loans_without_history(*_three(spark, root))


def applicant_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per applicant: loans, total borrowed and worst risk tier."""
    return lending.applicant_exposure(*_three(spark, root))


def loan_risk_at_application(spark: SparkSession, root: str) -> DataFrame:
    """Each loan tiered once, by what was known on the day of application."""
    return lending.loan_risk_at_application(*_three(spark, root))
