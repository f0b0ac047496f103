"""Outlying bills against medians computed over all peers."""

from __future__ import annotations

import os

import pytest

from lakemarts.operators import billing
from lakemarts.plans import healthcare
from lakemarts.schemas import HOSPITAL_BILLS


def is_middle(value, numbers):
    below, above = (sum(n < value for n in numbers), sum(n > value for n in numbers))
    return max(below, above) <= 0.51 * len(numbers)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_medians_and_flags_fit_the_peers(spark, testdata, folder):
    root = os.path.join(testdata, folder)
    rows = healthcare.billing_outliers(spark, root).collect()
    bills = spark.read.parquet(os.path.join(root, "hospital_bills.parquet")).distinct().where("bill_amount is not null")
    assert {r.bill_id: r.bill_amount for r in rows} == {r.bill_id: r.bill_amount for r in bills.collect()}
    assert len(rows) == bills.count()
    peers = {}
    for r in rows:
        peers.setdefault((r.department, r.treatment), []).append(r)
    for group in peers.values():
        (median, deviation), *others = {(r.peer_median, r.peer_deviation) for r in group}
        assert not others
        assert is_middle(median, [r.bill_amount for r in group])
        assert is_middle(deviation, [abs(r.bill_amount - median) for r in group])
        assert all(r.out_of_line == (abs(r.bill_amount - median) > 10 * deviation) for r in group)


def test_planted_outlier_equal_bills_and_empty_table(spark):
    amounts = [100.0, 101.0, 99.0, 102.0, 98.0, 5000.0, None]
    rows = [(i, None, None, "Ward", None, None, a, None) for i, a in enumerate(amounts)] + [(50 + i, None, "x", None, None, None, 7.0, None) for i in range(3)]
    found = billing.billing_outliers(spark.createDataFrame(rows + rows[:4], HOSPITAL_BILLS)).collect()
    assert len(found) == 9 and [r.bill_id for r in found if r.out_of_line] == [5]
    assert billing.billing_outliers(spark.createDataFrame([], HOSPITAL_BILLS)).collect() == []
