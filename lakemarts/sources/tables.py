"""Read the source tables of the lake with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemarts.schemas import SOURCES
from lakemarts.session import join_path


def table_path(root: str, name: str) -> str:
    """Location of source table ``name`` under ``root`` (one Parquet dataset per table)."""
    return join_path(root, f"{name}.parquet")


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read source table ``name`` from ``root`` with its declared schema.

    Parquet column pruning and filter pushdown apply: callers that select a few columns
    read only those.
    """
    if name not in SOURCES:
        raise KeyError(f"unknown source table {name!r}")
    return spark.read.schema(SOURCES[name]).parquet(table_path(root, name))


def read_sources(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Read several source tables; returns them in the order asked."""
    return [read_source(spark, root, n) for n in names]
