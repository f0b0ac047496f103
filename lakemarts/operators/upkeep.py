"""Daily reports kept up to date from changed source rows alone.

A change is a source row with ``_weight``: 1 for a row that came, -1 for one that went, and both
for a corrected one; repeats may share a row with a larger weight. Reports are counts and sums,
so a batch of changes adds to them what its own rows give, with their weights:

* counts over one table only need the changed rows;
* counts over joined tables also need the rows that the changed ones meet. For these the store
  keeps the join columns of all changes so far, and weights multiply in the join.

The store's folder holds, per batch, those columns, the reports after it, and a list of complete
batches. A batch that stopped half-way isn't listed, so taking it in again starts it afresh; one
that is listed changes nothing when it comes again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemarts.functions import rules
from lakemarts.operators import sentiment
from lakemarts.operators.records import union_all
from lakemarts.schemas import SOURCES
from lakemarts.session import join_path, run_concurrently
from lakemarts.streaming.common import read_if_there

# What the store remembers of each joined table; the first column joins.
REMEMBERED = {
    "hospital_bills": ["bill_id", "bill_amount"],
    "insurance_claims": ["bill_id", "claimed_amount"],
    "loan_applicants": ["applicant_id", "credit_score", "income"],
    "loan_details": ["applicant_id"],
    "loan_history": ["applicant_id", "previous_defaults"],
}
TAKEN = T.StructType().add("batch", "integer")
FIGURES = ["records", "scores", "score_rows", "incomes", "income_rows"]
REPORT = "report string, label string, group_name string, records long, scores long, score_rows long, incomes decimal(38,4), income_rows long, batch int"


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The changes that turn the rows of ``before`` into those of ``after``, repeats included."""
    both = before.withColumn("_weight", F.lit(-1)).unionByName(after.withColumn("_weight", F.lit(1)))
    return both.groupBy(*before.columns).agg(F.sum("_weight").cast("int").alias("_weight")).where("_weight != 0")


def _remembered(name: str, changes: DataFrame) -> DataFrame:
    columns = REMEMBERED[name]
    rows = changes.where(F.col(columns[0]).isNotNull()).groupBy(*columns)
    return rows.agg(F.sum("_weight").cast("long").alias("n")).where("n != 0")


def joined_changes(tables: list[tuple[DataFrame, DataFrame]], on: str) -> DataFrame:
    """Changes of the inner join of tables, each given as its rows so far and its changed rows.

    Each table's changes meet the tables before it as they were and those after it as they are
    now, so every changed combination is counted once. ``n`` is its weight.
    """
    terms = []
    for i, (_, changed) in enumerate(tables):
        term = changed
        for j, (before, now) in enumerate(tables):
            if j != i:
                other = before if j < i else before.unionByName(now)
                term = term.join(other.withColumnRenamed("n", "_n"), on).withColumn("n", F.col("n") * F.col("_n")).drop("_n")
        terms.append(term)
    return union_all(terms)


def _report(rows: DataFrame, name: str, label, group=None, n="n", score=None, income=None) -> DataFrame:
    """What changed rows add to a report's figures."""
    nothing = F.lit(None)
    n = F.col(n).cast("long")
    score, income = (nothing.cast(t) if c is None else F.col(c) for c, t in ((score, "int"), (income, "double")))
    return (
        rows.groupBy(label.alias("label"), (nothing.cast("string") if group is None else F.col(group)).alias("group_name"))
        .agg(
            F.sum(n).alias("records"),
            F.coalesce(F.sum(score * n), F.lit(0)).alias("scores"),
            F.coalesce(F.sum(F.when(score.isNotNull(), n)), F.lit(0)).alias("score_rows"),
            F.coalesce(F.sum((income.cast("decimal(18,4)") * n).cast("decimal(38,4)")), F.lit(0)).cast("decimal(38,4)").alias("incomes"),
            F.coalesce(F.sum(F.when(income.isNotNull(), n)), F.lit(0)).alias("income_rows"),
        )
        .select(F.lit(name).alias("report"), "label", "group_name", *FIGURES)
    )


def batches_taken(spark: SparkSession, store: str) -> list[int]:
    """Numbers of the complete batches, in order."""
    found = read_if_there(spark, join_path(store, "taken"), TAKEN)
    return sorted({r.batch for r in found.collect()}) if found is not None else []


def take_in(spark: SparkSession, store: str, batch: int, changes: dict[str, DataFrame], lexicon: DataFrame) -> None:
    """Bring the reports in ``store`` up to date with a batch of ``changes`` per source table.

    Tables without changes may be left out. Batches come in rising order; one that was taken in
    before changes nothing, and one older than the latest is refused.
    """
    taken = batches_taken(spark, store)
    if batch in taken:
        return
    if taken and batch < taken[-1]:
        raise ValueError(f"batch {batch} is older than batch {taken[-1]}, which is already in")
    empty = lambda name: spark.createDataFrame([], SOURCES[name]).withColumn("_weight", F.lit(1))
    now = {name: changes.get(name, empty(name)) for name in [*REMEMBERED, "medicines", "social_posts"]}

    def remember(name: str) -> tuple[DataFrame, DataFrame]:
        path = join_path(store, "changes", name)
        changed = _remembered(name, now[name])
        schema = T.StructType([*changed.schema.fields, T.StructField("batch", T.IntegerType())])
        here = join_path(path, f"batch={batch}")
        changed.write.mode("overwrite").parquet(here)
        so_far = spark.read.schema(schema).parquet(path).where(F.col("batch").isin(taken)).drop("batch")
        return so_far, spark.read.schema(changed.schema).parquet(here)

    known = dict(zip(REMEMBERED, run_concurrently([lambda n=n: remember(n) for n in REMEMBERED])))
    pairs = joined_changes([known["hospital_bills"], known["insurance_claims"]], "bill_id")
    loans = joined_changes([known[n] for n in ("loan_applicants", "loan_details", "loan_history")], "applicant_id")
    posts = sentiment.post_sentiment(now["social_posts"].where(F.col("brand").isNotNull()), lexicon)
    added = [
        _report(now["medicines"], "stock_by_branch", rules.stock_status("stock_quantity"), "branch", "_weight"),
        _report(pairs, "billing_summary", rules.anomaly_tier()),
        _report(loans, "risk_profile", rules.risk_level(), score="credit_score", income="income"),
        _report(posts, "brand_sentiment", F.col("sentiment"), "brand", "_weight"),
    ]
    if taken:
        added.append(_versions(spark, store).where(F.col("batch") == taken[-1]).drop("batch"))
    sums = union_all(added).groupBy("report", "label", "group_name").agg(*[F.sum(c).alias(c) for c in FIGURES])
    sums = sums.where("records != 0").withColumn("incomes", F.col("incomes").cast("decimal(38,4)"))
    sums.coalesce(1).write.mode("overwrite").parquet(join_path(store, "reports", f"batch={batch}"))
    spark.createDataFrame([(batch,)], TAKEN).coalesce(1).write.mode("append").parquet(join_path(store, "taken"))


def _versions(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(REPORT).parquet(join_path(store, "reports"))


def kept_reports(spark: SparkSession, store: str) -> DataFrame:
    """The reports after each batch: ``(batch, report, label, group_name, records, avg_credit_score, avg_income)``."""
    mean = lambda total, rows: F.try_divide(F.col(total).cast("double"), F.col(rows))
    return _versions(spark, store).where(F.col("batch").isin(batches_taken(spark, store))).select(
        "batch",
        "report",
        "label",
        "group_name",
        "records",
        mean("scores", "score_rows").alias("avg_credit_score"),
        mean("incomes", "income_rows").alias("avg_income"),
    )
