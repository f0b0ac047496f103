"""Bills proposed for claims without one, where one day and one missing reference hold most rows."""

from __future__ import annotations

import datetime
import random

from lakemarts.operators import orphans
from lakemarts.schemas import HOSPITAL_BILLS, INSURANCE_CLAIMS


def test_candidates_equal_a_plain_search(spark):
    draw = random.Random(8)
    first = datetime.date(2024, 3, 1)
    some_day = lambda: first + datetime.timedelta(days=draw.choice([0, 0, draw.randint(0, 70)]))
    amounts = [None, float("nan"), -5.0, 0.0, 1.0, 100.0, 100.0, 100.01, 128.0, 5e5]
    amount = lambda: draw.choice([draw.choice(amounts), round(draw.uniform(50, 3000), 2)])
    bills = [{"bill_id": i, "bill_date": some_day(), "bill_amount": amount()} for i in range(400)]
    claims = [
        {"claim_id": i, "bill_id": draw.choice([None, None, 9999, 5]), "claimed_amount": amount(),
         "submitted_at": datetime.datetime.combine(some_day(), datetime.time(23, 59), datetime.timezone.utc)}
        for i in range(200)
    ]
    table = lambda rows, schema: spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows + rows[:50]], schema)
    found = orphans.orphan_claim_candidates(table(bills, HOSPITAL_BILLS), table(claims, INSURANCE_CLAIMS), k=4).collect()
    expected = set()
    for c in claims:
        if c["bill_id"] == 5 or c["claimed_amount"] is None:
            continue
        fitting = [
            (b["bill_amount"], -b["bill_date"].toordinal(), b["bill_id"]) for b in bills
            if b["bill_amount"] is not None and b["bill_amount"] >= c["claimed_amount"]
            and 0 <= (c["submitted_at"].date() - b["bill_date"]).days <= 30
        ]
        expected |= {(c["claim_id"], place, f[2]) for place, f in enumerate(sorted(fitting)[:4], 1)}
    assert len(found) == len(expected) and {(r.claim_id, r.place, r.bill_id) for r in found} == expected
