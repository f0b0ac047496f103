"""Cross-domain records: row counts, domain totals, anomaly flags and the common record layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions import rules
from lakemarts.operators import billing, inventory, lending, sentiment

HEALTHCARE, BANKING, SOCIAL_MEDIA, HEALTHCARE_BILLING = (
    "HEALTHCARE",
    "BANKING",
    "SOCIAL_MEDIA",
    "HEALTHCARE_BILLING",
)


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, records)`` for each named table, repeated rows counted each time.

    Each count is a global aggregate (partial counts per partition, one row per table), and
    the union runs as a single job.
    """
    return union_all(
        [
            df.agg(F.count(F.lit(1)).alias("records")).select(
                F.lit(name).alias("table_name"), F.col("records")
            )
            for name, df in tables.items()
        ]
    )


# Which source tables make up each domain in the analysis job's totals.
DOMAIN_TOTAL_TABLES = {
    "healthcare": ["medicines", "hospital_bills"],
    "banking": ["loan_applicants"],
    "social": ["social_posts"],
}


def domain_totals(tables: dict[str, DataFrame], mapping=None) -> DataFrame:
    """Records per domain (by ``mapping``, table lists per domain) plus a ``total`` row."""
    mapping = mapping or DOMAIN_TOTAL_TABLES
    tagged = union_all(
        [
            tables[t].agg(F.count(F.lit(1)).alias("records")).select(
                F.lit(domain).alias("domain"), "records"
            )
            for domain, names in mapping.items()
            for t in names
        ]
    )
    return (
        tagged.rollup("domain")
        .agg(F.sum("records").cast("long").alias("records"))
        .select(F.coalesce("domain", F.lit("total")).alias("domain"), "records")
    )


def _flagged(domain: str, df: DataFrame, entity: str, status: str) -> DataFrame:
    return df.select(
        F.lit(domain).alias("domain"),
        F.col(entity).cast("long").alias("entity_id"),
        F.col(status).alias("status"),
        rules.anomaly_flag(F.lit(domain), F.col(status)).alias("anomaly_flag"),
    )


def anomaly_flags(
    medicines: DataFrame,
    bills: DataFrame,
    claims: DataFrame,
    applicants: DataFrame,
    loans: DataFrame,
    history: DataFrame,
    posts: DataFrame,
    lexicon: DataFrame,
    as_of=rules.INVENTORY_AS_OF,
) -> DataFrame:
    """One row per record of the four domains, flagged 1/0 by its generator-rule status."""
    stock = inventory.inventory_status(medicines, as_of)
    loans_scored = lending.loan_scorecard(applicants, loans, history)
    labelled = sentiment.post_sentiment(posts.select("post_id", "post_text"), lexicon)
    covered = billing.claim_coverage(bills, claims)
    return union_all(
        [
            _flagged(HEALTHCARE, stock, "medicine_id", "inventory_status"),
            _flagged(BANKING, loans_scored, "loan_id", "risk_band"),
            _flagged(SOCIAL_MEDIA, labelled, "post_id", "sentiment"),
            _flagged(HEALTHCARE_BILLING, covered, "claim_id", "coverage_band"),
        ]
    )


def anomaly_rates(flags: DataFrame) -> DataFrame:
    """Per domain: records, flagged anomalies and their share."""
    return flags.groupBy("domain").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("anomaly_flag").cast("long").alias("anomalies"),
        (F.sum("anomaly_flag") / F.count(F.lit(1))).cast("double").alias("anomaly_rate"),
    )


def _record(domain, record_id, record_date, entity_id, entity_name, category, branch,
            supplier, quantity, unit_price, expiry_date, status):
    def c(x, t):
        if x is None:
            return F.lit(None).cast(t)
        return (F.col(x) if isinstance(x, str) else x).cast(t)

    return [
        c(record_id, "long").alias("record_id"),
        F.lit(domain).alias("domain"),
        c(record_date, "date").alias("record_date"),
        c(entity_id, "string").alias("entity_id"),
        c(entity_name, "string").alias("entity_name"),
        c(category, "string").alias("category"),
        c(branch, "string").alias("branch"),
        c(supplier, "string").alias("supplier"),
        c(quantity, "int").alias("quantity"),
        c(unit_price, "double").alias("unit_price"),
        c(expiry_date, "date").alias("expiry_date"),
        c(status, "string").alias("status"),
        rules.anomaly_flag(F.lit(domain), c(status, "string")).alias("anomaly_flag"),
    ]


def common_records(
    medicines: DataFrame,
    bills: DataFrame,
    claims: DataFrame,
    applicants: DataFrame,
    loans: DataFrame,
    history: DataFrame,
    posts: DataFrame,
    lexicon: DataFrame,
    as_of=rules.INVENTORY_AS_OF,
) -> DataFrame:
    """All four domains in the 13-column common record layout, labelled by the generator rules.

    Medicines map one row each; loans one row per applicant-loan-history row; posts one row
    each with the polarity as ``unit_price``; bills one row per bill-claim pair. Columns a
    domain has no value for are typed nulls. ``(domain, record_id)`` identifies a record
    only where the source key is unique.
    """
    med = medicines.withColumn(
        "_status", rules.inventory_status("stock_quantity", "expiry_date", as_of)
    ).select(
        *_record(HEALTHCARE, "medicine_id", sentiment.utc_day("updated_at"),
                 "medicine_id", "medicine_name", "category", "branch", "supplier",
                 "stock_quantity", "unit_price", "expiry_date", "_status")
    )
    joined = lending.with_scorecard(lending.loan_profile_join(applicants, loans, history))
    bank = joined.select(
        *_record(BANKING, "loan_id", "applied_on", "applicant_id", "applicant_name",
                 "loan_purpose", "bank", "state", "tenure_months", "loan_amount", None,
                 "risk_band")
    )
    soc = sentiment.score_posts(posts, lexicon, "_pol", "_sent").select(
        *_record(SOCIAL_MEDIA, "post_id", sentiment.utc_day("posted_at"), "post_id", "brand",
                 "platform", "city", "user_name", None, "_pol", None, "_sent")
    )
    pairs = billing.bill_claim_join(bills, claims).withColumn(
        "_band", rules.coverage_band(rules.claim_coverage())
    )
    bill = pairs.select(
        *_record(HEALTHCARE_BILLING, "claim_id", "bill_date", "bill_id", "department",
                 "insurer", "hospital", "patient_name", None, "bill_amount", None, "_band")
    )
    return union_all([med, bank, soc, bill])


def rule_crosstab(
    medicines: DataFrame,
    bills: DataFrame,
    claims: DataFrame,
    applicants: DataFrame,
    loans: DataFrame,
    history: DataFrame,
    as_of=rules.INVENTORY_AS_OF,
) -> DataFrame:
    """Counts of (analysis label, generator label) per subject: stock, billing and loans."""
    stock = medicines.select(
        F.lit("stock").alias("subject"),
        rules.stock_status().alias("analysis_label"),
        rules.inventory_status("stock_quantity", "expiry_date", as_of).alias("generator_label"),
    )
    pairs = billing.bill_claim_join(bills, claims).select(
        F.lit("billing").alias("subject"),
        rules.anomaly_tier(rules.gap_percent()).alias("analysis_label"),
        rules.coverage_band(rules.claim_coverage()).alias("generator_label"),
    )
    joined = lending.with_scorecard(lending.loan_profile_join(applicants, loans, history))
    loan_rows = joined.select(
        F.lit("loans").alias("subject"),
        rules.risk_level().alias("analysis_label"),
        F.col("risk_band").alias("generator_label"),
    )
    return (
        union_all([stock, pairs, loan_rows])
        .groupBy("subject", "analysis_label", "generator_label")
        .agg(F.count(F.lit(1)).alias("count"))
    )
