"""Snapshots that replace the raw zone's tables only where they pass checks.

A snapshot is written beside the raw zone and checked there. The tables of a domain folder are then
accepted together, by a single small file, or not at all::

    <lake>/snapshots/run=<id>/<domain folder>/<table>/...    every snapshot, rejected ones too
    <lake>/snapshot_checks/run=<id>/...                      what was checked, and where the rows are
    <lake>/accepted/<domain folder>/...                      which run each folder is read from

:func:`read_current` reads the latest accepted tables, or those landed in the raw zone before any was.
Rejected tables stay where they are for inspection, and a run that stops part way changes no folder
or some as a whole. One snapshot is taken at a time.
"""

from __future__ import annotations

import uuid
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemarts.operators.quality import REFERENCES
from lakemarts.operators.records import union_all
from lakemarts.schemas import SOURCES
from lakemarts.session import join_path, run_concurrently
from lakemarts.sources.lake import RAW_FOLDERS, raw_dataset_path
from lakemarts.streaming.common import read_if_there

# A table may have this share of its earlier rows at least, and of broken references at most.
LEAST_PERCENT_OF_ROWS = 80
MOST_PERCENT_BROKEN = 5

TOO_FEW_ROWS, BROKEN_REFERENCES = "too_few_rows", "broken_references"

ACCEPTED = T.StructType().add("number", "long").add("run", "string")
CHECKED = "table_name string, domain_folder string, failed_checks array<string>, replaced boolean, path string"


def _accepted(spark: SparkSession, lake_root: str, folder: str) -> tuple[int, str | None]:
    """Number and run of the latest snapshot accepted for a domain folder."""
    found = read_if_there(spark, join_path(lake_root, "accepted", folder), ACCEPTED)
    return max(((r.number, r.run) for r in found.collect()), default=(0, None)) if found is not None else (0, None)


def _snapshot_path(lake_root: str, run: str, table: str) -> str:
    return join_path(lake_root, "snapshots", f"run={run}", RAW_FOLDERS[table], table)


def read_current(spark: SparkSession, lake_root: str, *tables: str) -> list[DataFrame]:
    """Source tables as last accepted; those of one domain folder are always from one snapshot.

    A table that was never landed is empty.
    """
    runs = {folder: _accepted(spark, lake_root, folder)[1] for folder in {RAW_FOLDERS[t] for t in tables}}

    def one(table: str) -> DataFrame:
        run = runs[RAW_FOLDERS[table]]
        path = _snapshot_path(lake_root, run, table) if run else raw_dataset_path(lake_root, table)
        found = read_if_there(spark, path, SOURCES[table])
        return spark.createDataFrame([], SOURCES[table]) if found is None else found

    return [one(t) for t in tables]


def broken_references(rows: DataFrame, column: str, parents: DataFrame, key: str) -> int:
    """How many rows have a null reference or one without a parent; rows are counted per value first."""
    groups = rows.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    known = parents.select(F.col(key).alias("_value")).distinct()
    return groups.join(known, "_value", "left_anti").agg(F.coalesce(F.sum("_rows"), F.lit(0))).first()[0]


def take_snapshot(spark: SparkSession, tables: dict[str, DataFrame], lake_root: str) -> DataFrame:
    """Write a snapshot of all source tables, and let it replace the domain folders that pass.

    Returns ``(table_name, domain_folder, failed_checks, replaced, records)``, where ``records`` are the
    rows that readers find afterwards. Repeated rows count each time.
    """
    run = uuid.uuid4().hex
    paths = {t: _snapshot_path(lake_root, run, t) for t in tables}
    run_concurrently([lambda t=t: tables[t].write.parquet(paths[t]) for t in tables])
    now = {t: spark.read.schema(SOURCES[t]).parquet(paths[t]) for t in tables}
    before = dict(zip(tables, read_current(spark, lake_root, *tables)))

    def failed(table: str) -> list[str]:
        rows, found = now[table].count(), []
        if table in REFERENCES:
            column, parent, key = REFERENCES[table]
            if 100 * broken_references(now[table], column, now[parent], key) > MOST_PERCENT_BROKEN * rows:
                found.append(BROKEN_REFERENCES)
        if 100 * rows < LEAST_PERCENT_OF_ROWS * before[table].count():
            found.append(TOO_FEW_ROWS)
        return found

    failures = dict(zip(tables, run_concurrently([lambda t=t: failed(t) for t in tables])))
    folders = defaultdict(list)
    for table in tables:
        folders[RAW_FOLDERS[table]].append(table)
    passed = {folder: not any(failures[t] for t in members) for folder, members in folders.items()}
    checked = spark.createDataFrame(
        [(t, RAW_FOLDERS[t], failures[t], passed[RAW_FOLDERS[t]], paths[t]) for t in tables], CHECKED
    )
    checked.coalesce(1).write.parquet(join_path(lake_root, "snapshot_checks", f"run={run}"))
    for folder in (f for f, fine in passed.items() if fine):
        marker = spark.createDataFrame([(_accepted(spark, lake_root, folder)[0] + 1, run)], ACCEPTED)
        marker.coalesce(1).write.mode("append").parquet(join_path(lake_root, "accepted", folder))
    counts = [
        df.agg(F.count(F.lit(1)).alias("records")).select(F.lit(t).alias("table_name"), "records")
        for t, df in zip(tables, read_current(spark, lake_root, *tables))
    ]
    return checked.drop("path").join(union_all(counts), "table_name")
