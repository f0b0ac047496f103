"""Landing, CSV round trips, the raw-zone inventory, catalog publishing and the daily jobs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakemarts.operators import quality
from lakemarts.plans import analysis, cross_domain, lake_jobs
from lakemarts.schemas import LOAN_APPLICANTS, SOCIAL_POSTS, SOURCE_TABLES
from lakemarts.sources import lake, warehouse
from lakemarts.sources.tables import read_source
from tests.compare import assert_same_rows, duckdb_rows


def _posts_with_awkward_text(spark):
    ts = dt.datetime(2024, 3, 1, 12, 30, 15, 123456)
    # Invented post rows for the test: quotes, commas, line breaks, tabs, outer spaces,
    # emoji, non-ASCII letters, empty text, null text and the strings NA / null / None.
    texts = [
        'He said "great", then left',
        "line one\nline two\r\nline three",
        "\ttabbed\t and  spaced  ",
        "  leading and trailing  ",
        "naïve café 😀 déjà vu",
        "",
        None,
        "NA",
        "null",
        "None",
        '"',
        ",,,",
    ]
    rows = [
        (i, "Brand_A" if i % 2 else None, "web", None, f"user_{i}", t, ts, ts + dt.timedelta(minutes=i), None)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SOCIAL_POSTS)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_landing_round_trip_keeps_awkward_text(spark, scratch, fmt):
    df = _posts_with_awkward_text(spark)
    back = lake.land_table(spark, df, os.path.join(scratch, "posts"), fmt)
    assert back.schema == df.schema
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, df.collect()), key=lambda r: r[0]
    )


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_overwrite_leaves_only_new_rows(spark, scratch, fmt):
    path = os.path.join(scratch, "result")
    lake.write_table(spark.range(10).withColumn("v", F.lit("old")), path, fmt)
    lake.write_table(spark.range(3).withColumn("v", F.lit("new")), path, fmt)
    back = lake.read_table(spark, path, fmt, schema=spark.range(1).withColumn("v", F.lit("x")).schema)
    assert sorted((r.id, r.v) for r in back.collect()) == [(0, "new"), (1, "new"), (2, "new")]


def test_csv_inferred_scan_returns_source_values(spark, testdata, scratch):
    src = read_source(spark, os.path.join(testdata, "sf0.001"), "loan_applicants")
    path = os.path.join(scratch, "applicants")
    lake.write_table(src, path, "csv")
    back = lake.read_csv_inferred(spark, path, declared=LOAN_APPLICANTS)
    assert back.columns == src.columns
    types = dict(back.dtypes)
    assert types["applicant_id"] == "bigint" and types["credit_score"] == "int"
    assert types["income"] == "double" and types["created_at"] == "timestamp"
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, src.collect()), key=lambda r: r[0]
    )


def test_snapshot_rerun_and_inventory_with_missing_and_empty(spark, testdata, scratch):
    root = os.path.join(testdata, "sf0.001")
    counts = {r.table_name: r.records for r in lake_jobs.snapshot_ingest(spark, root, scratch).collect()}
    again = {r.table_name: r.records for r in lake_jobs.snapshot_ingest(spark, root, scratch).collect()}
    _, expected = duckdb_rows(root, open(os.path.join(os.path.dirname(analysis.__file__), "source_counts.sql")).read())
    assert counts == again == dict(expected)
    empty = read_source(spark, root, "loan_history").limit(0)
    lake.write_table(empty, lake.raw_dataset_path(scratch, "loan_history"))
    manifest = dict(lake.RAW_FOLDERS, missing_table="banking/loans")
    inv = {r.table_name: (r.present, r.rows) for r in lake.lake_inventory(spark, scratch, manifest).collect()}
    assert inv["missing_table"] == (False, 0)
    assert inv["loan_history"][1] == 0
    assert inv["medicines"] == (True, counts["medicines"])


def test_warehouse_publish_replaces_tables(spark, scratch):
    db = "lakemarts_test_wh"
    first = {"t_one": spark.range(5), "t_two": spark.range(2)}
    warehouse.publish(spark, first, db, scratch).collect()
    counts = {r.table_name: r.records for r in warehouse.publish(spark, {"t_one": spark.range(3), "t_two": spark.range(2)}, db, scratch).collect()}
    assert counts == {"t_one": 3, "t_two": 2}
    changed = spark.range(4).withColumn("extra", F.lit("x"))
    warehouse.publish(spark, {"t_one": changed}, db, scratch).collect()
    assert spark.table(f"{db}.t_one").columns == ["id", "extra"]
    assert spark.table(f"{db}.t_one").count() == 4


def test_source_validation_quarantines_and_counts(spark, testdata, scratch):
    root = os.path.join(testdata, "odd")
    out = {(r.table_name, r.check_name): r.failed for r in cross_domain.source_validation(spark, root, scratch).collect()}
    sql = open(os.path.join(os.path.dirname(analysis.__file__), "source_validation.sql")).read()
    _, expected = duckdb_rows(root, sql)
    assert out == {(t, c): n for t, c, n in expected}
    q = spark.read.parquet(os.path.join(scratch, "quarantine"))
    assert q.where("table_name = 'insurance_claims' AND check_name = 'missing_parent'").count() > 0
    passed = spark.read.parquet(os.path.join(scratch, "passed", "insurance_claims"))
    assert passed.where(F.col("bill_id").isNull()).count() == 0


def test_source_validation_fails_on_missing_column(spark, scratch):
    bad = {"medicines": spark.range(3).withColumnRenamed("id", "not_the_key")}
    with pytest.raises(ValueError, match="medicine_id"):
        quality.source_validation(spark, bad, scratch)


def test_publishing_other_columns_replaces_the_table_at_once(spark, scratch):
    from lakemarts.sources import warehouse

    name = "columns_change"
    warehouse.publish(spark, {"facts": spark.createDataFrame([(1,)], "a int")}, name, scratch)
    warehouse.publish(spark, {"facts": spark.createDataFrame([("x", 2.0), ("y", 3.0)], "b string, c double")}, name, scratch)
    assert spark.table(f"{name}.facts").columns == ["b", "c"]
    assert spark.table(f"{name}.facts").count() == 2


def test_inferred_scan_keeps_text_that_looks_like_other_types(spark, scratch):
    # Invented applicants whose names and states look like numbers, dates and truth values.
    looks = [("007", "1.50"), ("042", "2.00")], [("2024-01-01", "true"), ("2024-02-02", "false")]
    for i, pairs in enumerate(looks):
        rows = [(n, name, 1.0, 600, state, None, None) for n, (name, state) in enumerate(pairs)]
        path = os.path.join(scratch, str(i))
        lake.write_table(spark.createDataFrame(rows, LOAN_APPLICANTS), path, "csv")
        back = lake.read_csv_inferred(spark, path, declared=LOAN_APPLICANTS)
        assert back.schema == LOAN_APPLICANTS
        assert sorted(map(tuple, back.collect())) == rows


def test_publishing_replaces_a_stored_table_and_keeps_its_files(spark, scratch):
    location = os.path.join(scratch, "warehouse")
    warehouse.ensure_database(spark, "stored_before", os.path.join(location, "stored_before.db"))
    spark.range(5).write.saveAsTable("stored_before.facts")
    for rows in (3, 4):
        warehouse.publish(spark, {"facts": spark.range(rows)}, "stored_before", location)
        assert spark.table("stored_before.facts").count() == rows
    others = [t.name for t in spark.catalog.listTables("stored_before") if t.name != "facts"]
    assert len(others) == 1 and spark.table(f"stored_before.{others[0]}").count() == 5


def test_validation_fails_without_a_required_column(spark, testdata, scratch):
    root = os.path.join(testdata, "sf0.001")
    for name in SOURCE_TABLES:
        table = spark.read.parquet(os.path.join(root, f"{name}.parquet"))
        table.drop("bill_id" if name == "insurance_claims" else "").write.parquet(os.path.join(scratch, f"{name}.parquet"))
    with pytest.raises(ValueError, match="insurance_claims lacks required column.*bill_id"):
        cross_domain.source_validation(spark, scratch, os.path.join(scratch, "out"))
