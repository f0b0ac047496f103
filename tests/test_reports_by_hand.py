"""Reports whose expected rows were worked out by hand, over small made-up tables."""

from __future__ import annotations

import datetime as dt

from lakemarts.operators import inventory, lending
from lakemarts.schemas import LOAN_APPLICANTS, LOAN_DETAILS, LOAN_HISTORY, MEDICINES


def _table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in rows], schema)


def test_stock_transfer_plan(spark):
    def line(i, name, branch, units, expiry=None):
        return dict(medicine_id=i, medicine_name=name, branch=branch, stock_quantity=units, expiry_date=expiry)

    rows = [
        line(1, "A", "b1", 250), line(2, "A", " B2", 100), line(3, "A", "b3", 80), line(4, "A", "b4", 170),
        line(4, "A", "b4", 170),  # a copy
        line(5, "A", "b0", 900, dt.date(2023, 12, 31)), line(6, "A", "b5", 150), line(7, "A", None, 900),
        line(8, "B", "b1", -10), line(9, "B", "B1 ", 20), line(10, "B", "b2", 290),
        line(11, "C", "b1", 500), line(12, "D", "b1", None), line(13, None, "b1", 3),
        # Both sides' ranges end at the same unit.
        line(14, "E", "b1", 160), line(15, "E", "b2", 140), line(16, "E", "b3", 155), line(17, "E", "b4", 145),
    ]
    got = {tuple(r) for r in inventory.stock_transfer_plan(_table(spark, MEDICINES, rows)).collect()}
    assert got == {
        ("A", "b1", "b2", 50), ("A", "b1", "b3", 50), ("A", "b4", "b3", 20),
        ("B", "b2", "b1", 140),
        ("E", "b1", "b2", 10), ("E", "b3", "b4", 5),
    }


def test_loan_risk_at_application(spark):
    def day(n):
        return dt.date(2024, 1, n)

    applicants = [dict(applicant_id=1, credit_score=800), dict(applicant_id=2, credit_score=None)]
    loans = [
        dict(loan_id=i, applicant_id=a, applied_on=day(d))
        for i, a, d in [(1, 1, 1), (2, 1, 5), (3, 1, 6), (4, 1, 6), (5, 2, 9), (6, 3, 9), (7, None, 9)]
    ]
    history = [
        dict(applicant_id=a, reported_on=day(d), previous_defaults=n)
        for a, d, n in [(1, 5, 1), (1, 5, None), (1, 5, 1), (1, 6, None), (1, 7, 9), (None, 1, 9), (3, 1, 9)]
    ]
    got = lending.loan_risk_at_application(
        _table(spark, LOAN_APPLICANTS, applicants),
        _table(spark, LOAN_DETAILS, loans),
        _table(spark, LOAN_HISTORY, history),
    )
    assert {(r.loan_id, r.reported_on, r.previous_defaults, r.risk_level) for r in got.collect()} == {
        (1, None, None, "LOW RISK"),
        (2, day(5), 1, "MEDIUM RISK"),
        (3, day(6), None, "LOW RISK"),
        (4, day(6), None, "LOW RISK"),
        (5, None, None, "LOW RISK"),
    }
