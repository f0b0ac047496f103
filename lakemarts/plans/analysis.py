"""The daily all-domain analysis job and its four parts.

Labels medicine stock, bill-claim pairs, loan rows and posts, writes the four result
datasets under ``<lake_root>/results`` (each replacing its previous content), and produces
the summary reports from what was written, so every join runs once per run however many
reports read its result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.operators import billing, inventory, lending, records, sentiment
from lakemarts.schemas import SOURCE_TABLES, SOURCES
from lakemarts.session import join_path, run_concurrently, work_dir
from lakemarts.sources import lake
from lakemarts.sources.lake import RESULTS_ZONE, read_table, write_table
from lakemarts.sources.tables import read_source

MEDICINES_RESULT = "healthcare/medicines"
BILLING_RESULT = "healthcare/billing"
BANKING_RESULT = "banking"
SOCIAL_RESULT = "social"
RESULTS = [MEDICINES_RESULT, BILLING_RESULT, BANKING_RESULT, SOCIAL_RESULT]

INPUTS = [
    "medicines",
    "hospital_bills",
    "insurance_claims",
    "loan_applicants",
    "loan_details",
    "loan_history",
    "social_posts",
    "sentiment_lexicon",
]


@dataclass
class AnalysisOutput:
    """Written results (read back), the reports produced from them, and rows per result."""

    results: dict[str, DataFrame] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)

    def counts(self) -> DataFrame:
        return records.union_all(
            [
                df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(name).alias("result"), "records")
                for name, df in self.results.items()
            ]
        )


def result_path(lake_root: str, result: str) -> str:
    return join_path(lake_root, RESULTS_ZONE, result)


def report_path(lake_root: str, report: str) -> str:
    return join_path(lake_root, RESULTS_ZONE, "reports", report)


def _write_result(spark, df: DataFrame, lake_root: str, result: str, fmt: str) -> DataFrame:
    path = result_path(lake_root, result)
    write_table(df, path, fmt)
    return read_table(spark, path, fmt, schema=df.schema)


def _write_reports(spark, reports: dict[str, DataFrame], lake_root: str) -> dict[str, DataFrame]:
    out = {}
    for name, df in reports.items():
        path = report_path(lake_root, name)
        write_table(df.coalesce(1), path, "parquet")
        out[name] = spark.read.parquet(path)
    return out


def analyse_inventory(spark, medicines: DataFrame, lake_root: str, fmt="parquet", out=None) -> AnalysisOutput:
    out = out or AnalysisOutput()
    written = _write_result(spark, inventory.with_stock_status(medicines), lake_root, MEDICINES_RESULT, fmt)
    out.results[MEDICINES_RESULT] = written
    out.reports.update(
        _write_reports(
            spark,
            {
                "stock_summary": inventory.stock_summary(written),
                "stock_by_branch": inventory.stock_by_branch(written),
            },
            lake_root,
        )
    )
    return out


def analyse_billing(spark, bills: DataFrame, claims: DataFrame, lake_root: str, fmt="parquet", out=None) -> AnalysisOutput:
    out = out or AnalysisOutput()
    written = _write_result(spark, billing.billing_fact(bills, claims), lake_root, BILLING_RESULT, fmt)
    out.results[BILLING_RESULT] = written
    out.reports.update(_write_reports(spark, {"billing_summary": billing.billing_summary(written)}, lake_root))
    return out


def analyse_loans(spark, applicants, loans, history, lake_root: str, fmt="parquet", out=None) -> AnalysisOutput:
    out = out or AnalysisOutput()
    written = _write_result(spark, lending.loan_fact(applicants, loans, history), lake_root, BANKING_RESULT, fmt)
    out.results[BANKING_RESULT] = written
    out.reports.update(
        _write_reports(
            spark,
            {
                "risk_distribution": lending.risk_distribution(written),
                "risk_profile": lending.risk_profile(written),
            },
            lake_root,
        )
    )
    return out


def analyse_posts(spark, posts, lexicon, lake_root: str, fmt="parquet", out=None) -> AnalysisOutput:
    out = out or AnalysisOutput()
    written = _write_result(spark, sentiment.post_sentiment(posts, lexicon), lake_root, SOCIAL_RESULT, fmt)
    out.results[SOCIAL_RESULT] = written
    out.reports.update(_write_reports(spark, {"brand_sentiment": sentiment.brand_sentiment(written)}, lake_root))
    return out


def analyse(spark: SparkSession, tables: dict[str, DataFrame], lake_root: str, fmt: str = "parquet") -> AnalysisOutput:
    """Run all four parts over ``tables`` (the seven sources plus the lexicon), concurrently."""
    out = AnalysisOutput()
    t = tables
    run_concurrently(
        [
            lambda: analyse_inventory(spark, t["medicines"], lake_root, fmt, out),
            lambda: analyse_billing(spark, t["hospital_bills"], t["insurance_claims"], lake_root, fmt, out),
            lambda: analyse_loans(
                spark, t["loan_applicants"], t["loan_details"], t["loan_history"], lake_root, fmt, out
            ),
            lambda: analyse_posts(spark, t["social_posts"], t["sentiment_lexicon"], lake_root, fmt, out),
        ]
    )
    out.results = {r: out.results[r] for r in RESULTS}
    out.reports.update(
        _write_reports(
            spark,
            {
                "domain_totals": records.domain_totals(
                    {n: tables[n] for n in ["medicines", "hospital_bills", "loan_applicants", "social_posts"]}
                )
            },
            lake_root,
        )
    )
    return out


def _lake(spark, lake_root, name):
    return lake_root or work_dir(spark, name)


def domain_analytics(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Run the daily analysis over the lake's copies of the tables; rows written per result.

    The seven tables in ``root`` are landed in the lake first. The word list is read from ``root``.
    """
    lake_root = _lake(spark, lake_root, "domain_analytics")
    lake.snapshot_ingest(spark, {n: read_source(spark, root, n) for n in SOURCE_TABLES}, lake_root).collect()
    tables = lake.read_raw_tables(spark, lake_root, {n: SOURCES[n] for n in SOURCE_TABLES})
    tables["sentiment_lexicon"] = read_source(spark, root, "sentiment_lexicon")
    return analyse(spark, tables, lake_root).counts()


def inventory_analytics(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Label stock, write the medicines result and its two reports; returns the written result."""
    out = analyse_inventory(spark, read_source(spark, root, "medicines"), _lake(spark, lake_root, "inventory_analytics"))
    return out.results[MEDICINES_RESULT]


def billing_analytics(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Pair and tier bills, write the billing result and its report; returns the written result."""
    out = analyse_billing(
        spark,
        read_source(spark, root, "hospital_bills"),
        read_source(spark, root, "insurance_claims"),
        _lake(spark, lake_root, "billing_analytics"),
    )
    return out.results[BILLING_RESULT]


def loan_analytics(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Join and tier loans, write the banking result and its reports; returns the written result."""
    out = analyse_loans(
        spark,
        read_source(spark, root, "loan_applicants"),
        read_source(spark, root, "loan_details"),
        read_source(spark, root, "loan_history"),
        _lake(spark, lake_root, "loan_analytics"),
    )
    return out.results[BANKING_RESULT]


def sentiment_analytics(spark: SparkSession, root: str, lake_root: str | None = None) -> DataFrame:
    """Label posts, write the social result and its report; returns the written result."""
    out = analyse_posts(
        spark,
        read_source(spark, root, "social_posts"),
        read_source(spark, root, "sentiment_lexicon"),
        _lake(spark, lake_root, "sentiment_analytics"),
    )
    return out.results[SOCIAL_RESULT]
