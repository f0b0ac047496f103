"""Tokens for names: stable under a key, different across tables, and nothing else changes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lakemarts.operators import pseudonyms
from lakemarts.plans import cross_domain
from lakemarts.sources.tables import read_source

# Made up for the tests.
KEY = b"a key for tests"


def _tokens(spark, names, table="hospital_bills", key=KEY):
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    found = rows.select("i", pseudonyms.person_token("name", table, key).alias("t")).collect()
    return [t for _, t in sorted((r.i, r.t) for r in found)]


def test_which_names_are_the_same(spark):
    # Invented names.
    same = ["Ada  Møller", " ada møller", "ADA MØLLER "]
    tokens = _tokens(spark, [*same, "Ada Moller", None, ""])
    assert len(set(tokens[:3])) == 1 and tokens[4] is None
    assert len(set(tokens)) == 4
    assert tokens == _tokens(spark, [*same, "Ada Moller", None, ""])
    assert not set(_tokens(spark, same, table="social_posts")) & set(tokens)
    assert not set(_tokens(spark, same, key=b"another key")) & set(tokens)


def test_copies_keep_rows_and_other_columns(spark, testdata, scratch):
    root = os.path.join(testdata, "odd")
    out = cross_domain.pseudonymised_copy(spark, root, KEY, scratch)
    assert out.columns == ["table_name", "record_id", "person_token"]
    total = 0
    for table, (_, name) in pseudonyms.PERSON_COLUMNS.items():
        source, copy = read_source(spark, root, table), spark.read.parquet(os.path.join(scratch, table))
        assert copy.columns == source.columns
        assert copy.drop(name).exceptAll(source.drop(name)).isEmpty()
        assert source.drop(name).exceptAll(copy.drop(name)).isEmpty()
        assert copy.where(F.col(name).isNotNull() & (F.length(name) != 64)).isEmpty()
        total += source.count()
    assert out.count() == total


def test_the_key_shows_in_no_plan_and_must_not_be_empty(spark, scratch):
    rows = spark.createDataFrame([("x",)], "name string").select(pseudonyms.person_token("name", "social_posts", KEY))
    plan = rows._jdf.queryExecution().toString()
    assert KEY.decode() not in plan and KEY.hex() not in plan.lower()
    with pytest.raises(ValueError):
        pseudonyms.pseudonymised_copy(spark, {}, b"", scratch)
