"""Cross-domain jobs: counts, totals, anomaly flags, the common layout and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemarts.functions import rules
from lakemarts.operators import overview, pseudonyms, quality, records
from lakemarts.schemas import SOURCE_TABLES
from lakemarts.session import work_dir
from lakemarts.sources.tables import read_source, read_sources, table_path

_ALL = [
    "medicines",
    "hospital_bills",
    "insurance_claims",
    "loan_applicants",
    "loan_details",
    "loan_history",
    "social_posts",
    "sentiment_lexicon",
]


def _tables(spark, root, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    return {n: read_source(spark, root, n) for n in names}


def _ordered(spark, root):
    return [read_source(spark, root, n) for n in _ALL]


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each of the seven source tables."""
    return records.table_counts(_tables(spark, root))


def domain_totals(spark: SparkSession, root: str) -> DataFrame:
    """Healthcare, banking, social and overall record totals, as the analysis job reports them."""
    return records.domain_totals(
        _tables(spark, root, ["medicines", "hospital_bills", "loan_applicants", "social_posts"])
    )


def anomaly_flags(spark: SparkSession, root: str, as_of=rules.INVENTORY_AS_OF) -> DataFrame:
    """Every record of the four domains flagged 1/0 by its generator-rule status."""
    return records.anomaly_flags(*_ordered(spark, root), as_of=as_of)


def anomaly_rates_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Per domain: records, anomalies and their share."""
    return records.anomaly_rates(records.anomaly_flags(*_ordered(spark, root)))


def common_records(spark: SparkSession, root: str) -> DataFrame:
    """All four domains in the 13-column common record layout."""
    return records.common_records(*_ordered(spark, root))


def rule_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Analysis-job labels against generator labels for stock, billing and loans."""
    return records.rule_crosstab(*_ordered(spark, root)[:6])


def source_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the seven sources, quarantine failing rows and count failures per check.

    Fails if a file lacks a key or reference column: reading it with the declared schema would
    only fill that column with nulls.
    """
    for name in SOURCE_TABLES:
        quality.require_columns(spark.read.parquet(table_path(root, name)), quality.required_columns(name), name)
    out_dir = out_dir or work_dir(spark, "source_validation")
    return quality.source_validation(spark, _tables(spark, root), out_dir)


def raw_dedup(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write deduplicated copies of the seven sources; rows in and out per table."""
    out_dir = out_dir or work_dir(spark, "raw_dedup")
    return quality.raw_dedup(spark, _tables(spark, root), out_dir)


def join_key_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, distinct, repeated and parentless values of every key and reference column."""
    return quality.join_key_profile(_tables(spark, root))


def monthly_domain_overview(spark: SparkSession, root: str) -> DataFrame:
    """Monthly key figures of billing, lending and social posts, side by side."""
    names = ["hospital_bills", "insurance_claims", "loan_details", "social_posts", "sentiment_lexicon"]
    return overview.monthly_domain_overview(*read_sources(spark, root, *names))


def pseudonymised_copy(spark: SparkSession, root: str, key: bytes, out_dir: str | None = None) -> DataFrame:
    """Copy bills, applicants and posts with tokens for the names; the token of every row."""
    out_dir = out_dir or work_dir(spark, "pseudonymised_copy")
    return pseudonyms.pseudonymised_copy(spark, _tables(spark, root, list(pseudonyms.PERSON_COLUMNS)), key, out_dir)
