"""Property tests on small generated tables: counts add up, risk is monotone, partitioning
does not change results."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakemarts.operators import billing, lending

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

amount = st.one_of(st.none(), st.sampled_from([0.0, -5.0]), st.floats(min_value=0.01, max_value=1e6, allow_nan=False))
key = st.one_of(st.none(), st.integers(min_value=1, max_value=6))


def _gap_tier(bill, claim):
    if bill is None or claim is None or bill == 0:
        return "NORMAL"
    gap = (bill - claim) / bill * 100.0
    return "HIGH ANOMALY" if gap > 20 else "MEDIUM ANOMALY" if gap > 10 else "NORMAL"


@SETTINGS
@given(
    bills=st.lists(st.tuples(key, amount), max_size=12),
    claims=st.lists(st.tuples(key, amount), max_size=16),
)
def test_billing_summary_matches_brute_force(spark, bills, claims):
    b = spark.createDataFrame(bills, "bill_id long, bill_amount double")
    c = spark.createDataFrame([(i, k, a) for i, (k, a) in enumerate(claims)], "claim_id long, bill_id long, claimed_amount double")
    got = {r.anomaly_flag: r["count"] for r in billing.billing_summary(billing.billing_pairs(b, c)).collect()}
    want = Counter(
        _gap_tier(ba, ca) for bk, ba in bills for ck, ca in claims if bk is not None and bk == ck
    )
    assert got == dict(want)


score = st.one_of(st.none(), st.integers(min_value=300, max_value=900))
defaults = st.one_of(st.none(), st.integers(min_value=0, max_value=5))
RANK = {"LOW RISK": 1, "MEDIUM RISK": 2, "HIGH RISK": 3}


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(min_value=300, max_value=900), defaults, st.integers(min_value=1, max_value=200)), min_size=1, max_size=20))
def test_lower_score_never_lowers_risk(spark, rows):
    from lakemarts.functions import rules

    data = [(s, d, max(300, s - k)) for s, d, k in rows]
    df = spark.createDataFrame(data, "s int, d int, lower int")
    out = df.select(
        rules.risk_level("s", "d").alias("a"), rules.risk_level("lower", "d").alias("b")
    ).collect()
    assert all(RANK[r.b] >= RANK[r.a] for r in out)


@SETTINGS
@given(
    apps=st.lists(st.tuples(st.integers(min_value=1, max_value=5), score), max_size=6, unique_by=lambda t: t[0]),
    loans=st.lists(st.tuples(key, amount), max_size=10),
    hist=st.lists(st.tuples(st.integers(min_value=1, max_value=5), defaults), max_size=10),
    parts=st.integers(min_value=1, max_value=5),
)
def test_loan_rows_independent_of_partitioning(spark, apps, loans, hist, parts):
    a = spark.createDataFrame([(i, s, 1000.0 * i) for i, s in apps], "applicant_id long, credit_score int, income double")
    l = spark.createDataFrame([(n, k, v) for n, (k, v) in enumerate(loans)], "loan_id long, applicant_id long, loan_amount double")
    h = spark.createDataFrame(hist, "applicant_id long, previous_defaults int")
    base = sorted(map(tuple, lending.loan_risk(a, l, h).collect()), key=repr)
    split = sorted(map(tuple, lending.loan_risk(a.repartition(parts), l.repartition(parts), h.repartition(parts)).collect()), key=repr)
    assert base == split
    expected = sum(
        1 for ai, _ in apps for _, (lk, _) in enumerate(loans) for hk, _ in hist if lk == ai and hk == ai
    )
    assert len(base) == expected
