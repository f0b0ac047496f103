"""Healthcare jobs: pharmacy stock and hospital billing, read from a folder of source tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from lakemarts.functions import rules
from lakemarts.operators import billing, inventory, orphans, reserve
from lakemarts.sources.tables import read_source


def _medicines(spark, root):
    return read_source(spark, root, "medicines")


def _bills_claims(spark, root):
    return read_source(spark, root, "hospital_bills"), read_source(spark, root, "insurance_claims")


def stock_status(spark: SparkSession, root: str) -> DataFrame:
    """Every medicines row with LOW STOCK / SUFFICIENT by the 150-unit threshold."""
    return inventory.with_stock_status(_medicines(spark, root))


def stock_summary(spark: SparkSession, root: str) -> DataFrame:
    """Medicine rows per stock status."""
    return inventory.stock_summary(inventory.with_stock_status(_medicines(spark, root)))


def stock_by_branch(spark: SparkSession, root: str) -> DataFrame:
    """Medicine rows per branch and stock status, ordered by branch."""
    return inventory.stock_by_branch(inventory.with_stock_status(_medicines(spark, root)))


def inventory_status(spark: SparkSession, root: str, as_of=rules.INVENTORY_AS_OF) -> DataFrame:
    """Every medicines row labelled Expired / Low Stock / In Stock as of a date."""
    return inventory.inventory_status(_medicines(spark, root), as_of)


def inventory_status_by_branch(spark: SparkSession, root: str, as_of=rules.INVENTORY_AS_OF) -> DataFrame:
    """Medicine rows per branch and inventory status."""
    return inventory.inventory_status_by_branch(_medicines(spark, root), as_of)


def inventory_value_by_branch(spark: SparkSession, root: str, as_of=rules.INVENTORY_AS_OF) -> DataFrame:
    """Per branch: distinct lines, units, stock value and expired value."""
    return inventory.inventory_value_by_branch(_medicines(spark, root), as_of)


def bill_claim_join(spark: SparkSession, root: str) -> DataFrame:
    """Every bill paired with every claim filed against it."""
    return billing.bill_claim_join(*_bills_claims(spark, root))


def billing_gap(spark: SparkSession, root: str) -> DataFrame:
    """Signed, rounded bill-minus-claim amount for every pair."""
    return billing.billing_gap(*_bills_claims(spark, root))


def billing_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Every pair tiered HIGH ANOMALY / MEDIUM ANOMALY / NORMAL."""
    return billing.billing_anomalies(*_bills_claims(spark, root))


def billing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Bill-claim pairs per anomaly tier."""
    return billing.billing_summary(billing.billing_pairs(*_bills_claims(spark, root)))


def billing_fact(spark: SparkSession, root: str) -> DataFrame:
    """The seven-column billing result table."""
    return billing.billing_fact(*_bills_claims(spark, root))


def billing_anomalies_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per department and anomaly tier."""
    return billing.billing_anomalies_by_department(*_bills_claims(spark, root))


def claim_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every pair banded by the share of the bill the claim covers."""
    return billing.claim_coverage(*_bills_claims(spark, root))


def claim_coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per coverage band."""
    return billing.claim_coverage_summary(*_bills_claims(spark, root))


def orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims whose bill is missing or null."""
    return billing.orphan_claims(*_bills_claims(spark, root))


def unclaimed_bills(spark: SparkSession, root: str) -> DataFrame:
    """Bills that no claim references."""
    return billing.unclaimed_bills(*_bills_claims(spark, root))


def bill_claim_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each bill against the total of its claims, with the gap's tier."""
    return billing.bill_claim_totals(*_bills_claims(spark, root))


def bill_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of bill amounts per department."""
    return billing.bill_amount_quantiles(read_source(spark, root, "hospital_bills"))


def insurer_claim_summary(spark: SparkSession, root: str) -> DataFrame:
    """Claims, bills and claimed total per insurer and claim status."""
    return billing.insurer_claim_summary(read_source(spark, root, "insurance_claims"))


def expiring_stock_by_branch(spark: SparkSession, root: str, as_of=rules.INVENTORY_AS_OF, days: int = 90) -> DataFrame:
    """Per branch, stock lines and value expiring within 90 days after the as-of date."""
    return inventory.expiring_stock_by_branch(_medicines(spark, root), as_of, days)


def branch_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Branch spellings that differ only in case or outer spaces, with their rows."""
    return inventory.branch_name_variants(_medicines(spark, root))


def late_claim_arrivals(spark: SparkSession, root: str, days: int = 2) -> DataFrame:
    """Claims that reached the lake days after filing, per insurer and month."""
    return billing.late_claim_arrivals(read_source(spark, root, "insurance_claims"), days)


def stock_transfer_plan(spark: SparkSession, root: str, as_of=rules.INVENTORY_AS_OF) -> DataFrame:
    """Units of each medicine that well-stocked branches send to understocked ones."""
    return inventory.stock_transfer_plan(_medicines(spark, root), as_of)


def billing_outliers(spark: SparkSession, root: str, k: float = 10.0) -> DataFrame:
    """Bills far out of line with others for the same treatment in the same department, for audit."""
    return billing.billing_outliers(read_source(spark, root, "hospital_bills"), k)


def orphan_claim_candidates(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The bills that each claim without a bill most likely belongs to, so that clerks can repair it."""
    return orphans.orphan_claim_candidates(*_bills_claims(spark, root), k)


def claims_reserve(spark: SparkSession, root: str, as_of: datetime.date = datetime.date(2024, 12, 31)) -> DataFrame:
    """Per billing month, what insurers were asked to pay so far and what is still to come."""
    return reserve.claims_reserve(*_bills_claims(spark, root), as_of)
