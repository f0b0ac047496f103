"""Catalog tables for the warehouse: publish results and count their rows.

A table is published by writing its rows to a new, uniquely named version folder and then
replacing the catalog entry, a view of that folder, by one statement, also when columns change. Readers see either the old or the new version,
never a half-written one, and a failed run leaves the previous table in place. Version
folders of earlier runs are kept; retiring them is an operational choice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.session import join_path, run_concurrently

# Warehouse table -> the analysis result it holds.
WAREHOUSE_TABLES = {
    "dim_medicines": "healthcare/medicines",
    "fact_billing": "healthcare/billing",
    "fact_loan_risk": "banking",
    "fact_sentiment": "social",
}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote(database)}"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def write_version(df: DataFrame, location: str, table: str) -> str:
    """Write ``df`` to a new, uniquely named version folder of ``table``; return its path."""
    version = join_path(location, table, f"v-{uuid.uuid4().hex}")
    df.write.mode("errorifexists").parquet(version)
    return version


def point_table(spark: SparkSession, database: str, table: str, version: str) -> str:
    """Make ``database.table`` read the fully written ``version`` folder.

    A stored table of that name gives way to the view. It is kept under a new name, as its files
    aren't this run's to remove.
    """
    full = f"{_quote(database)}.{_quote(table)}"
    if spark.catalog.tableExists(full) and spark.catalog.getTable(full).tableType != "VIEW":
        spark.sql(f"ALTER TABLE {full} RENAME TO {_quote(database)}.{_quote(f'{table}_before_{uuid.uuid4().hex[:8]}')}")
    spark.sql(f"CREATE OR REPLACE VIEW {full} AS SELECT * FROM parquet.{_quote(version)}")
    return version


def publish_table(spark: SparkSession, df: DataFrame, database: str, table: str, location: str) -> str:
    """Write ``df`` as a new version under ``location`` and make ``database.table`` point at it."""
    return point_table(spark, database, table, write_version(df, location, table))


def table_counts(spark: SparkSession, database: str, tables) -> DataFrame:
    """``(table_name, records)`` read through the catalog."""
    parts = [
        spark.table(f"{_quote(database)}.{_quote(t)}")
        .agg(F.count(F.lit(1)).alias("records"))
        .select(F.lit(t).alias("table_name"), "records")
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish(
    spark: SparkSession, results: dict[str, DataFrame], database: str, location: str
) -> DataFrame:
    """Publish ``results`` (warehouse table name -> rows) into ``database``; return their counts.

    All versions are written (concurrently) before any table is switched, so a failed write
    leaves every table as it was.
    """
    ensure_database(spark, database, join_path(location, f"{database}.db"))
    names = list(results)
    versions = run_concurrently([lambda t=t: write_version(results[t], location, t) for t in names])
    for table, version in zip(names, versions):
        point_table(spark, database, table, version)
    return table_counts(spark, database, names)
