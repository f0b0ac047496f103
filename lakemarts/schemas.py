"""Declared schemas of the source tables, the result tables and the common record."""

from __future__ import annotations

from pyspark.sql import types as T

MEDICINES = T.StructType(
    [
        T.StructField("medicine_id", T.LongType()),
        T.StructField("medicine_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("stock_quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

HOSPITAL_BILLS = T.StructType(
    [
        T.StructField("bill_id", T.LongType()),
        T.StructField("patient_name", T.StringType()),
        T.StructField("treatment", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("hospital", T.StringType()),
        T.StructField("insurer", T.StringType()),
        T.StructField("bill_amount", T.DoubleType()),
        T.StructField("bill_date", T.DateType()),
    ]
)

INSURANCE_CLAIMS = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("bill_id", T.LongType()),
        T.StructField("insurer", T.StringType()),
        T.StructField("claimed_amount", T.DoubleType()),
        T.StructField("claim_status", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LOAN_APPLICANTS = T.StructType(
    [
        T.StructField("applicant_id", T.LongType()),
        T.StructField("applicant_name", T.StringType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("employment_type", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

LOAN_DETAILS = T.StructType(
    [
        T.StructField("loan_id", T.LongType()),
        T.StructField("applicant_id", T.LongType()),
        T.StructField("loan_amount", T.DoubleType()),
        T.StructField("loan_purpose", T.StringType()),
        T.StructField("tenure_months", T.IntegerType()),
        T.StructField("bank", T.StringType()),
        T.StructField("applied_on", T.DateType()),
    ]
)

LOAN_HISTORY = T.StructType(
    [
        T.StructField("applicant_id", T.LongType()),
        T.StructField("previous_defaults", T.IntegerType()),
        T.StructField("missed_payments", T.IntegerType()),
        T.StructField("reported_on", T.DateType()),
    ]
)

SOCIAL_POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("brand", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("post_text", T.StringType()),
        T.StructField("posted_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("annotated_sentiment", T.StringType()),
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]
)

SOURCES: dict[str, T.StructType] = {
    "medicines": MEDICINES,
    "hospital_bills": HOSPITAL_BILLS,
    "insurance_claims": INSURANCE_CLAIMS,
    "loan_applicants": LOAN_APPLICANTS,
    "loan_details": LOAN_DETAILS,
    "loan_history": LOAN_HISTORY,
    "social_posts": SOCIAL_POSTS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}

# The seven tables extracted from the operational databases (the lexicon is reference data).
SOURCE_TABLES = [
    "medicines",
    "hospital_bills",
    "insurance_claims",
    "loan_applicants",
    "loan_details",
    "loan_history",
    "social_posts",
]

# One layout for synthetic records of every domain.
COMMON_RECORD = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("domain", T.StringType()),
        T.StructField("record_date", T.DateType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("entity_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("branch", T.StringType()),
        T.StructField("supplier", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("anomaly_flag", T.IntegerType()),
    ]
)

BILLING_RESULT_COLUMNS = [
    "bill_id",
    "patient_name",
    "treatment",
    "bill_amount",
    "claimed_amount",
    "difference",
    "anomaly_flag",
]

LOAN_RESULT_COLUMNS = [
    "applicant_id",
    "applicant_name",
    "income",
    "credit_score",
    "loan_amount",
    "loan_purpose",
    "previous_defaults",
    "risk_level",
]


def require_columns(df, columns, table: str) -> None:
    """Raise a ValueError naming every required column that ``df`` lacks."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required column(s): {', '.join(missing)}")
