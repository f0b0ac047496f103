"""Lending: applicant-loan-history profiles, risk tiers, affordability and the scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakemarts.functions import rules
from lakemarts.schemas import LOAN_RESULT_COLUMNS


def loan_profile_join(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """Every applicant with each of their loans and each of their credit-history rows.

    Two inner equi-joins on the same key: all three inputs are partitioned by
    ``applicant_id`` once and both joins reuse that partitioning.
    """
    return applicants.join(loans, "applicant_id", "inner").join(history, "applicant_id", "inner")


def loan_risk_rows(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """Joined rows plus ``risk_level``."""
    return loan_profile_join(applicants, loans, history).withColumn(
        "risk_level", rules.risk_level()
    )


def loan_risk(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    return loan_risk_rows(applicants, loans, history).select(
        "applicant_id", "loan_id", "credit_score", "previous_defaults", "risk_level"
    )


def loan_fact(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """The eight-column banking result table, duplicates kept."""
    return loan_risk_rows(applicants, loans, history).select(*LOAN_RESULT_COLUMNS)


def risk_distribution(rows: DataFrame) -> DataFrame:
    """Joined rows per risk tier; takes rows carrying ``risk_level``."""
    return rows.groupBy("risk_level").agg(F.count(F.lit(1)).alias("count"))


def risk_profile(rows: DataFrame) -> DataFrame:
    """Per tier: unrounded mean score and income, and the number of joined rows."""
    return rows.groupBy("risk_level").agg(
        F.avg("credit_score").alias("avg_credit_score"),
        F.avg("income").alias("avg_income"),
        F.count(F.lit(1)).alias("total"),
    )


def loan_affordability(applicants: DataFrame, loans: DataFrame) -> DataFrame:
    """Instalment without interest and debt-to-income for each loan with a known applicant."""
    emi = rules.monthly_instalment()
    return (
        loans.select("loan_id", "applicant_id", "loan_amount", "tenure_months")
        .join(applicants.select("applicant_id", "income"), "applicant_id", "inner")
        .withColumn("emi", emi)
        .select(
            "loan_id",
            "applicant_id",
            "loan_amount",
            "tenure_months",
            "income",
            "emi",
            rules.debt_to_income(F.col("emi")).alias("dti"),
        )
    )


def with_scorecard(rows: DataFrame) -> DataFrame:
    """Add ``emi``, ``dti``, ``risk_points`` and ``risk_band`` (the generator's rule)."""
    return (
        rows.withColumn("emi", rules.monthly_instalment())
        .withColumn("dti", rules.debt_to_income(F.col("emi")))
        .withColumn("risk_points", rules.risk_points())
        .withColumn("risk_band", rules.scorecard_band(F.col("risk_points")))
    )


def loan_scorecard(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    return with_scorecard(loan_profile_join(applicants, loans, history)).select(
        "applicant_id", "loan_id", "credit_score", "dti", "missed_payments", "risk_points", "risk_band"
    )


def loans_without_history(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """Loans that yield no joined row, with the reason (NO_APPLICANT or NO_HISTORY).

    Both lookups are left joins against distinct key sets, so no loan row is multiplied. Loans
    without an applicant id need no lookup; in a join, they would all go to one task.
    """
    nobody = loans.where(F.col("applicant_id").isNull()).select(
        "loan_id", "applicant_id", F.lit("NO_APPLICANT").alias("reason")
    )
    known = applicants.select("applicant_id").distinct().withColumn("_has_applicant", F.lit(True))
    reported = history.select("applicant_id").distinct().withColumn("_has_history", F.lit(True))
    joined = (
        loans.where(F.col("applicant_id").isNotNull())
        .select("loan_id", "applicant_id")
        .join(known, "applicant_id", "left")
        .join(reported, "applicant_id", "left")
    )
    missing = joined.where(F.col("_has_applicant").isNull() | F.col("_has_history").isNull()).select(
        "loan_id",
        "applicant_id",
        F.when(F.col("_has_applicant").isNull(), "NO_APPLICANT").otherwise("NO_HISTORY").alias("reason"),
    )
    return missing.unionByName(nobody)


def applicant_exposure(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """Per applicant with a joined row: distinct loans, total borrowed and worst risk tier.

    Loans and history rows are aggregated per applicant *before* joining, so an applicant with
    many loans and many history rows never fans out into their product. The worst tier over
    the joined rows only depends on the applicant's score and on whether any history row has
    more than one default or exactly one default.
    """
    # loan_id is the table's unique key, so a plain count and sum are over distinct loans
    # (and need one shuffle instead of the two a distinct count plans)
    per_loans = (
        loans.where(F.col("applicant_id").isNotNull())
        .groupBy("applicant_id")
        .agg(
            F.count("loan_id").alias("loans"),
            F.sum("loan_amount").alias("total_loan_amount"),
        )
    )
    per_history = history.groupBy("applicant_id").agg(
        F.max(F.coalesce(F.col("previous_defaults") > 1, F.lit(False))).alias("_many"),
        F.max(F.coalesce(F.col("previous_defaults") == 1, F.lit(False))).alias("_one"),
    )
    s = F.col("credit_score")
    worst = (
        F.when((s < rules.RISK_HIGH_SCORE) | F.col("_many"), rules.HIGH_RISK)
        .when((s < rules.RISK_MEDIUM_SCORE) | F.col("_one"), rules.MEDIUM_RISK)
        .otherwise(rules.LOW_RISK)
    )
    return (
        applicants.select("applicant_id", "credit_score")
        .join(per_loans, "applicant_id")
        .join(per_history, "applicant_id")
        .select("applicant_id", "loans", "total_loan_amount", worst.alias("worst_risk_level"))
    )


def loan_risk_at_application(applicants: DataFrame, loans: DataFrame, history: DataFrame) -> DataFrame:
    """Each loan of a known applicant, tiered by the credit report known on the day of application.

    That is the applicant's latest report up to the day, and of several on one day the one with
    the most defaults. Loans without an earlier report are tiered by credit score alone.

    Reports and applications are reduced to one row per applicant and day before they are put in
    order, so an applicant's group has at most two rows a day, however many loans they have.
    """
    reports = (
        history.where(F.col("applicant_id").isNotNull() & F.col("reported_on").isNotNull())
        .groupBy("applicant_id", "reported_on")
        .agg(F.max("previous_defaults").alias("previous_defaults"))
        .select(
            "applicant_id",
            F.col("reported_on").alias("applied_on"),
            F.lit(False).alias("_asked"),
            F.struct("reported_on", "previous_defaults").alias("_report"),
        )
    )
    asked = (
        loans.where(F.col("applicant_id").isNotNull())
        .select("applicant_id", "applied_on")
        .distinct()
        .withColumn("_asked", F.lit(True))
    )
    so_far = (
        Window.partitionBy("applicant_id")
        .orderBy("applied_on", "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    known = (
        reports.unionByName(asked, allowMissingColumns=True)
        .withColumn("_report", F.last("_report", ignorenulls=True).over(so_far))
        .where("_asked")
        .select("applicant_id", "applied_on", "_report.*")
    )
    return (
        loans.select("loan_id", "applicant_id", "applied_on")
        .join(applicants.select("applicant_id", "credit_score"), "applicant_id")
        .join(known, ["applicant_id", "applied_on"], "left")
        .select(
            "loan_id",
            "applicant_id",
            "applied_on",
            "credit_score",
            "reported_on",
            "previous_defaults",
            rules.risk_level().alias("risk_level"),
        )
    )
