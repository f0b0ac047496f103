"""Compaction: the same rows in fewer files, for both kinds of readers, wherever a run stops."""

from __future__ import annotations

import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakemarts.plans import lake_jobs
from lakemarts.schemas import SOURCE_TABLES
from lakemarts.sources import compaction, lake
from lakemarts.sources.tables import read_source


def _deliver(spark, path, number, rows):
    made = spark.range(rows).select(
        (F.col("id") % 7).alias("id"),
        F.when(F.col("id") % 3 != 0, F.sha2(F.concat_ws("-", F.lit(number), F.col("id")), 512)).alias("text"),
    )
    made.coalesce(1).write.mode("append").parquet(path)


@pytest.fixture()
def dataset(spark, scratch):
    path = os.path.join(scratch, "raw zone", "posts")
    for number, rows in enumerate([40, 300, 0, 90, 2000, 60, 250, 300, 10, 400, 120, 350]):
        _deliver(spark, path, number, rows)
    return path


def _rows(df):
    return Counter(df.collect())


def _live(spark, path):
    return {r.path: r.bytes for r in compaction.live_files(spark, path).collect()}


@pytest.mark.parametrize("target", [40_000, 1_000_000_000])
def test_same_rows_in_fewer_files_of_the_target_size(spark, dataset, target):
    rows, before = _rows(spark.read.parquet(dataset)), _live(spark, dataset)
    assert len(before) == 12
    compaction.compact(spark, dataset, target)
    after = _live(spark, dataset)
    assert _rows(compaction.read_dataset(spark, dataset)) == rows == _rows(spark.read.parquet(dataset))
    assert len(after) < len(before)
    assert sum(size < target / 2 for size in after.values()) <= 1
    assert {p for p, size in before.items() if size >= target / 2} <= set(after)
    assert all(size < 2 * target for p, size in after.items() if p not in before)
    assert compaction.file_counts(spark, dataset, target) == (len(after), sum(s < target / 2 for s in after.values()))
    compaction.compact(spark, dataset, target)
    assert _live(spark, dataset) == after
    gone = {r.path for r in compaction.replaced_files(spark, dataset).collect()}
    assert set(before) - set(after) <= gone and not gone & set(after)


@pytest.mark.parametrize("missing", [["done"], ["done", "merged"]])
def test_each_row_is_found_once_after_a_stop(spark, dataset, missing):
    rows = _rows(spark.read.parquet(dataset))
    compaction.compact(spark, dataset)
    for part in missing:  # what a run that stopped before these steps leaves behind
        shutil.rmtree(os.path.join(dataset, "_compaction", part))
    assert len(_live(spark, dataset)) == 12
    assert _rows(compaction.read_dataset(spark, dataset)) == rows == _rows(spark.read.parquet(dataset))
    compaction.compact(spark, dataset)
    assert _rows(compaction.read_dataset(spark, dataset)) == rows
    assert len(_live(spark, dataset)) == 1


def test_later_deliveries_are_read_and_merged_too(spark, dataset):
    compaction.compact(spark, dataset)
    _deliver(spark, dataset, 99, 50)
    rows = _rows(spark.read.parquet(dataset))
    assert _rows(compaction.read_dataset(spark, dataset)) == rows
    assert len(_live(spark, dataset)) == 2
    compaction.compact(spark, dataset)
    assert _rows(compaction.read_dataset(spark, dataset)) == rows
    assert len(_live(spark, dataset)) == 1


def test_columns_added_later_are_kept(spark, scratch):
    path = os.path.join(scratch, "t")
    spark.sql("SELECT 1L AS id, 'x' AS `group`").coalesce(1).write.parquet(path)
    spark.sql("SELECT 2L AS id, 'y' AS `group`, 0.5D AS `a.b`").coalesce(1).write.mode("append").parquet(path)
    compaction.compact(spark, path)
    found = compaction.read_dataset(spark, path)
    assert found.columns == ["id", "group", "a.b"]
    assert {tuple(r) for r in found.collect()} == {(1, "x", None), (2, "y", 0.5)}


def test_groups_by_size(spark):
    sizes = [30, 30, 45, 10, 200, 49, 49, 20, 50]
    files = spark.createDataFrame([(f"f{i}", f"f{i}", s) for i, s in enumerate(sizes)], compaction.FILES)
    found = {}
    for r in compaction.merge_plan(files, 100).collect():
        found.setdefault(r.group, set()).add(r.path)
    assert found == {0: {"f0", "f1", "f2"}, 1: {"f3", "f5", "f6"}}


def test_job_keeps_the_rows_of_every_dataset(spark, testdata, scratch):
    tables = {n: read_source(spark, os.path.join(testdata, "odd"), n) for n in SOURCE_TABLES}
    for name, table in tables.items():
        table.repartition(4).write.parquet(lake.raw_dataset_path(scratch, name))
    found = {r.table_name: r[1:] for r in lake_jobs.lake_compaction(spark, scratch).collect()}
    assert found == {name: (table.count(), 4, 1, 1) for name, table in tables.items()}
    for name, table in tables.items():
        assert _rows(compaction.read_dataset(spark, lake.raw_dataset_path(scratch, name), table.schema)) == _rows(table)
