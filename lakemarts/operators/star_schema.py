"""Facts of all four domains that refer to shared dimensions.

A member's key is made from the member itself: a date's is the number yyyymmdd, and a name's is
the MD5 digest of its lower-case form without outer spaces. So members keep their keys from run
to run, whatever data comes in, and facts get theirs where they lie, without a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.operators.sentiment import utc_day
from lakemarts.session import join_path, run_concurrently
from lakemarts.sources import warehouse

# Keys of the members that stand for null.
NO_DATE = 0
NO_NAME = "none"


@dataclass(frozen=True)
class Fact:
    """Where a fact's rows come from, and which dimension each replaced column refers to."""

    source: str
    key: str
    members: dict[str, str]
    first_by: str | None = None  # of several rows of a key, the one with the smallest value here


FACTS = {
    "fact_stock": Fact("medicines", "medicine_id", {"branch": "dim_branch"}),
    "fact_bill": Fact(
        "hospital_bills",
        "bill_id",
        {"bill_date": "dim_date", "hospital": "dim_hospital", "insurer": "dim_insurer"},
    ),
    "fact_claim": Fact("insurance_claims", "claim_id", {"submitted_at": "dim_date", "insurer": "dim_insurer"}),
    "fact_loan": Fact("loan_details", "loan_id", {"applied_on": "dim_date", "bank": "dim_bank"}),
    "fact_post": Fact("social_posts", "post_id", {"posted_at": "dim_date", "brand": "dim_brand"}, "ingested_at"),
}


def _rows(fact: Fact, source: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of one row per key."""
    if fact.first_by is None:
        return source.select(fact.key, *[c for c in columns if c != fact.key]).dropDuplicates([fact.key])
    return source.groupBy(fact.key).agg(F.min_by(F.struct(*columns), fact.first_by).alias("_row")).select("_row.*")


def _member(source: DataFrame, column: str, dimension: str) -> Column:
    if dimension != "dim_date":
        return F.lower(F.trim(column))
    return F.col(column) if source.schema[column].dataType.typeName() == "date" else utc_day(column)


def _member_key(member: Column, dimension: str) -> Column:
    if dimension == "dim_date":
        return F.coalesce(F.year(member) * 10_000 + F.month(member) * 100 + F.day(member), F.lit(NO_DATE))
    return F.coalesce(F.md5(member), F.lit(NO_NAME))


def fact_table(fact: Fact, source: DataFrame) -> DataFrame:
    """One row per key, with ``<column>_key`` in place of each column that a dimension holds."""
    return _rows(fact, source, source.columns).select(
        *[
            _member_key(_member(source, c, fact.members[c]), fact.members[c]).alias(f"{c}_key")
            if c in fact.members
            else F.col(c)
            for c in source.columns
        ]
    )


def dimension_table(dimension: str, tables: dict[str, DataFrame]) -> DataFrame:
    """``(key, member)`` for each distinct value that the dimension's facts have."""
    found = [
        _rows(fact, tables[fact.source], [column]).select(_member(tables[fact.source], column, dimension).alias("member"))
        for fact in FACTS.values()
        for column, of in fact.members.items()
        if of == dimension
    ]
    members = reduce(DataFrame.unionByName, found).distinct()
    return members.select(_member_key(F.col("member"), dimension).alias("key"), "member")


def keys_without_member(facts: dict[str, DataFrame], dimensions: dict[str, DataFrame]) -> DataFrame:
    """``(fact, column, key)`` for each key in a fact that its dimension lacks."""
    lacking = [
        facts[name]
        .select(F.col(f"{column}_key").alias("key"))
        .distinct()
        .join(dimensions[dimension], "key", "left_anti")
        .select(F.lit(name).alias("fact"), F.lit(column).alias("column"), F.col("key").cast("string").alias("key"))
        for name, fact in FACTS.items()
        for column, dimension in fact.members.items()
    ]
    return reduce(DataFrame.unionByName, lacking)


def build(spark: SparkSession, tables: dict[str, DataFrame], database: str, location: str) -> DataFrame:
    """Write the five fact and six dimension tables and publish them in ``database``.

    Tables are switched to their new versions only after every fact key has been found in its
    dimension; otherwise, the error names one that is missing. Returns ``(table_name, records)``.
    """
    dimensions = sorted({d for fact in FACTS.values() for d in fact.members.values()})
    made = {name: fact_table(fact, tables[fact.source]) for name, fact in FACTS.items()}
    made |= {name: dimension_table(name, tables) for name in dimensions}
    versions = dict(
        zip(made, run_concurrently([lambda n=n: warehouse.write_version(made[n], location, n) for n in made]))
    )
    written = {name: spark.read.schema(made[name].schema).parquet(path) for name, path in versions.items()}
    lacking = keys_without_member(written, written).first()
    if lacking is not None:
        raise ValueError(f"{lacking.fact} has a {lacking.column} key without a member: {lacking.key}")
    warehouse.ensure_database(spark, database, join_path(location, f"{database}.db"))
    for name, path in versions.items():
        warehouse.point_table(spark, database, name, path)
    return warehouse.table_counts(spark, database, list(versions))
