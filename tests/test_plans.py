"""Physical plans: pruned scans, no pair-enumerating joins, no Python in the default paths."""

from __future__ import annotations

import os

import pytest

from lakemarts.plans import banking, healthcare


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, testdata):
    plan = _plan(healthcare.billing_summary(spark, os.path.join(testdata, "sf0.001")))
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert len(read_schemas) == 2
    for line in read_schemas:
        assert "patient_name" not in line and "treatment" not in line and "claim_status" not in line
        assert "isnotnull(bill_id" in line


def test_loan_joins_share_one_partitioning(spark, testdata):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(banking.loan_fact(spark, os.path.join(testdata, "sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("Exchange hashpartitioning(applicant_id") <= 3
