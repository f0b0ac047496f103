"""Business rules as Spark Column expressions.

Two rule sets exist. The daily analysis job labels stock, bills, loans and posts one way;
the synthetic-data generator labels its records another way. Both are here, under different
names, and both keep whole-stage code generation (no Python per row).

Null inputs fall through to the harmless label: a comparison with null is not true, so
``when`` moves on to the next branch.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label strings, exact including case.
LOW_STOCK = "LOW STOCK"
SUFFICIENT = "SUFFICIENT"
EXPIRED = "Expired"
LOW_STOCK_INVENTORY = "Low Stock"
IN_STOCK = "In Stock"
HIGH_ANOMALY = "HIGH ANOMALY"
MEDIUM_ANOMALY = "MEDIUM ANOMALY"
NORMAL = "NORMAL"
HIGH_RISK = "HIGH RISK"
MEDIUM_RISK = "MEDIUM RISK"
LOW_RISK = "LOW RISK"
HIGH = "HIGH"
MEDIUM = "MEDIUM"
LOW = "LOW"
POSITIVE = "POSITIVE"
NEGATIVE = "NEGATIVE"
NEUTRAL = "NEUTRAL"

# Default thresholds of the analysis job.
STOCK_THRESHOLD = 150
ANOMALY_HIGH_PCT = 20
ANOMALY_MEDIUM_PCT = 10
RISK_HIGH_SCORE = 600
RISK_MEDIUM_SCORE = 700
SENTIMENT_THRESHOLD = 0.1

# Default thresholds of the generator's rules.
INVENTORY_AS_OF = "2024-01-01"
INVENTORY_LOW_STOCK = 20
COVERAGE_HIGH_BELOW = 0.56
COVERAGE_MEDIUM_BELOW = 0.75


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


# ---- analysis job rules -------------------------------------------------------------


def stock_status(quantity="stock_quantity", threshold: int = STOCK_THRESHOLD) -> Column:
    """``LOW STOCK`` below ``threshold`` units (negatives included), else ``SUFFICIENT``."""
    return F.when(_col(quantity) < threshold, LOW_STOCK).otherwise(SUFFICIENT)


def gap_percent(bill="bill_amount", claim="claimed_amount") -> Column:
    """Unclaimed share of the bill in percent: ``(bill - claim) / bill * 100``, unrounded.

    Computed in double, in that order; null for a null amount or a zero bill (no error).
    """
    b = _col(bill).cast("double")
    c = _col(claim).cast("double")
    return F.try_divide(b - c, b) * F.lit(100.0)


def billing_difference(bill="bill_amount", claim="claimed_amount") -> Column:
    """Signed bill minus claim, rounded to 2 places, halves away from zero."""
    return F.round(_col(bill).cast("double") - _col(claim).cast("double"), 2)


def anomaly_tier(
    gap: Column | None = None,
    high: float = ANOMALY_HIGH_PCT,
    medium: float = ANOMALY_MEDIUM_PCT,
) -> Column:
    """``HIGH ANOMALY`` above ``high`` percent, ``MEDIUM ANOMALY`` above ``medium``, else ``NORMAL``.

    The gap is signed, so an over-claimed bill is ``NORMAL``; a null gap is ``NORMAL``.
    """
    g = gap_percent() if gap is None else gap
    return F.when(g > high, HIGH_ANOMALY).when(g > medium, MEDIUM_ANOMALY).otherwise(NORMAL)


def risk_level(
    score="credit_score",
    defaults="previous_defaults",
    high_score: int = RISK_HIGH_SCORE,
    medium_score: int = RISK_MEDIUM_SCORE,
) -> Column:
    """Loan risk tier from credit score and previous defaults (first match wins)."""
    s, d = _col(score), _col(defaults)
    return (
        F.when((s < high_score) | (d > 1), HIGH_RISK)
        .when((s < medium_score) | (d == 1), MEDIUM_RISK)
        .otherwise(LOW_RISK)
    )


def risk_rank(level: Column) -> Column:
    """Order of risk tiers: 3 for HIGH RISK, 2 for MEDIUM RISK, 1 for LOW RISK."""
    return F.when(level == HIGH_RISK, 3).when(level == MEDIUM_RISK, 2).otherwise(1)


def rank_to_risk(rank: Column) -> Column:
    return F.when(rank == 3, HIGH_RISK).when(rank == 2, MEDIUM_RISK).otherwise(LOW_RISK)


def sentiment_label(polarity: Column, threshold: float = SENTIMENT_THRESHOLD) -> Column:
    """``POSITIVE`` above ``threshold``, ``NEGATIVE`` below ``-threshold``, else ``NEUTRAL``."""
    return (
        F.when(polarity > threshold, POSITIVE)
        .when(polarity < -threshold, NEGATIVE)
        .otherwise(NEUTRAL)
    )


# ---- generator rules ------------------------------------------------------------------


def inventory_status(
    quantity="stock_quantity",
    expiry="expiry_date",
    as_of=INVENTORY_AS_OF,
    low: int = INVENTORY_LOW_STOCK,
) -> Column:
    """``Expired`` if expiry is before ``as_of``; else ``Low Stock`` below ``low``; else ``In Stock``.

    An item expiring on the as-of date is not expired; null expiry is never expired and
    null stock is never low.
    """
    return (
        F.when(_col(expiry) < _date(as_of), EXPIRED)
        .when(_col(quantity) < low, LOW_STOCK_INVENTORY)
        .otherwise(IN_STOCK)
    )


def monthly_instalment(amount="loan_amount", tenure="tenure_months") -> Column:
    """Amount over tenure without interest, 2 places, halves to even; null for a zero tenure."""
    return F.bround(F.try_divide(_col(amount).cast("double"), _col(tenure).cast("double")), 2)


def debt_to_income(emi: Column, income="income") -> Column:
    """The rounded instalment times 12 over yearly income, 4 places, halves to even."""
    return F.bround(F.try_divide(emi * F.lit(12.0), _col(income).cast("double")), 4)


def risk_points(score="credit_score", dti="dti", missed="missed_payments") -> Column:
    """Three-factor scorecard, 0 to 9 points; a null input adds nothing."""
    s, d, m = _col(score), _col(dti), _col(missed)
    score_part = F.when(s < 550, 3).when(s < 650, 2).when(s < 750, 1).otherwise(0)
    dti_part = F.when(d > 0.5, 3).when(d > 0.35, 2).otherwise(0)
    missed_part = F.when(m > 6, 3).when(m > 2, 2).otherwise(0)
    return (score_part + dti_part + missed_part).cast("int")


def scorecard_band(points: Column) -> Column:
    """``HIGH`` at 8 points or more, ``MEDIUM`` at 4 or more, else ``LOW``."""
    return F.when(points >= 8, HIGH).when(points >= 4, MEDIUM).otherwise(LOW)


def claim_coverage(bill="bill_amount", claim="claimed_amount") -> Column:
    """Share of the bill the claim covers; null for a null amount or a zero bill."""
    return F.try_divide(_col(claim).cast("double"), _col(bill).cast("double"))


def coverage_band(
    coverage: Column,
    high_below: float = COVERAGE_HIGH_BELOW,
    medium_below: float = COVERAGE_MEDIUM_BELOW,
) -> Column:
    """``HIGH`` below 0.56 coverage, ``MEDIUM`` below 0.75, else ``NORMAL`` (null is ``NORMAL``)."""
    return (
        F.when(coverage < high_below, HIGH)
        .when(coverage < medium_below, MEDIUM)
        .otherwise(NORMAL)
    )


# Statuses the generator flags as anomalies, per domain.
ANOMALOUS_STATUS = {
    "HEALTHCARE": [EXPIRED, LOW_STOCK_INVENTORY],
    "BANKING": [HIGH],
    "SOCIAL_MEDIA": [NEGATIVE],
    "HEALTHCARE_BILLING": [HIGH, MEDIUM],
}


def anomaly_flag(domain="domain", status="status") -> Column:
    """1 when ``status`` is an anomalous status of ``domain``, else 0."""
    d, s = _col(domain), _col(status)
    expr = F.lit(0)
    for dom, statuses in ANOMALOUS_STATUS.items():
        expr = F.when((d == dom) & s.isin(statuses), 1).otherwise(expr)
    return expr.cast("int")
