"""Star schema: every fact key has its member, and members keep their keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakemarts.operators import star_schema
from lakemarts.sources.tables import read_source


@pytest.fixture(scope="module")
def tables(spark, testdata):
    root = os.path.join(testdata, "odd")
    return {f.source: read_source(spark, root, f.source) for f in star_schema.FACTS.values()}


def test_counts_members_and_values(spark, tables, scratch):
    counts = {r.table_name: r.records for r in star_schema.build(spark, tables, "star_test", scratch).collect()}
    assert len(counts) == 11
    for name, fact in star_schema.FACTS.items():
        source, stored = tables[fact.source], spark.table(f"star_test.{name}")
        assert counts[name] == source.select(fact.key).distinct().count()
        for column, dimension in fact.members.items():
            assert column not in stored.columns and f"{column}_key" in stored.columns
            members = spark.table(f"star_test.{dimension}")
            assert members.count() == members.select("key").distinct().count() == members.distinct().count()
            joined = stored.join(members, stored[f"{column}_key"] == members["key"])
            assert joined.count() == counts[name]
    back = spark.table("star_test.fact_bill").join(
        spark.table("star_test.dim_insurer"), F.col("insurer_key") == F.col("key")
    )
    wanted = tables["hospital_bills"].select("bill_id", F.lower(F.trim("insurer"))).distinct()
    assert back.select("bill_id", "member").exceptAll(wanted).isEmpty()
    used = {r[0] for t in ("bill", "claim") for r in spark.table(f"star_test.fact_{t}").select("insurer_key").collect()}
    assert used == {r.key for r in spark.table("star_test.dim_insurer").collect()}


def test_members_keep_their_keys_when_data_changes(spark, tables):
    before = {r.member: r.key for r in star_schema.dimension_table("dim_branch", tables).collect()}
    fewer = tables | {"medicines": tables["medicines"].where(F.col("medicine_id") % 3 == 0)}
    new = fewer["medicines"].limit(1).withColumn("branch", F.lit(" A New Branch"))
    more = fewer | {"medicines": fewer["medicines"].unionByName(new.withColumn("medicine_id", F.lit(-1).cast("long")))}
    after = {r.member: r.key for r in star_schema.dimension_table("dim_branch", more).collect()}
    assert "a new branch" in after and "a new branch" not in before
    assert all(before[m] == k for m, k in after.items() if m in before)


def test_a_key_without_member_is_reported(spark, tables):
    made = {n: star_schema.fact_table(f, tables[f.source]) for n, f in star_schema.FACTS.items()}
    made |= {
        d: star_schema.dimension_table(d, tables)
        for d in ("dim_branch", "dim_date", "dim_hospital", "dim_insurer", "dim_bank", "dim_brand")
    }
    assert star_schema.keys_without_member(made, made).isEmpty()
    made["dim_bank"] = made["dim_bank"].limit(1)
    assert {r.fact for r in star_schema.keys_without_member(made, made).collect()} == {"fact_loan"}
