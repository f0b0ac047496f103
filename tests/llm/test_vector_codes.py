"""Vector codes against comparing every part with every entry, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemarts.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks of whole-number vectors in order of their ids."""
    cut = np.array(vectors).reshape(len(vectors), parts, -1)
    books = cut[:entries].swapaxes(0, 1).copy()
    for turn in range(rounds + 1):
        away = ((cut[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = away.argmin(axis=2)
        if turn == rounds:
            return codes, away.min(axis=2).sum(axis=1), books
        for part in range(parts):
            for entry in range(books.shape[1]):
                mine = cut[codes[:, part] == entry, part]
                if len(mine):
                    books[part, entry] = mine.sum(axis=0) // len(mine)


def made_up_vectors(rows, width, seed=3):
    """Clusters, many equal vectors and many ties."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, width))
    vectors = centres[draw.integers(0, 6, rows)] + draw.normal(scale=0.2, size=(rows, width))
    vectors[rows // 2 : rows // 2 + rows // 3] = vectors[0]
    vectors[-10:] = np.round(vectors[-10:])
    return vectors.astype(np.float32)


def test_codes_equal_those_of_all_comparisons(spark):
    vectors = made_up_vectors(300, 8)
    rows = [(i * 2, v.tolist(), i % 3 or None, "clash") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [1.0] * 4]
    rows += [(1000 + i, v, 1, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, SCHEMA).drop("code").repartition(5)
    done, books = vector_codes.compress(table, parts=4, entries=16, rounds=6)
    whole = np.floor(vectors.astype(np.float64) * 4096).astype(np.int64)
    codes, errors, expected = plain_codes(whole, 4, 16, 6)
    assert np.array_equal(books, expected)
    found = {r.vec_id: (list(r.code), r.error) for r in done.collect()}
    assert found == {i * 2: (codes[i].tolist(), errors[i]) for i in range(300)}


@pytest.mark.parametrize("seed", range(8))
def test_nearest_entry_with_ties_and_equal_entries(seed):
    draw = np.random.default_rng(seed)
    points = draw.integers(-3, 4, (500, 2))
    entries = draw.integers(-3, 4, (12, 2))
    away = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    for held_by in (np.zeros(500, np.int64), draw.integers(0, 12, 500)):
        codes, errors = vector_codes.nearest_entries(points, held_by, entries)
        assert np.array_equal(codes, away.argmin(axis=1))
        assert np.array_equal(errors, away.min(axis=1))


def test_fewer_rows_than_entries_and_repeated_rows(spark):
    table = spark.createDataFrame([(1, [0.5] * 8), (2, [1.5] * 8), (2, [1.5] * 8)], "vec_id long, embedding array<float>")
    done, books = vector_codes.compress(table)
    assert books.shape == (8, 3, 1)
    assert sorted((r.vec_id, r.error) for r in done.collect()) == [(1, 0), (2, 0), (2, 0)]


def test_empty_table_and_unequal_parts(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    done, books = vector_codes.compress(empty)
    assert done.columns == ["vec_id", "label", "code", "error"] and done.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1.0] * 9)], "vec_id long, embedding array<float>"))


def test_label_totals_of_the_whole_table(spark, testdata):
    for folder in ("odd", "sf0.01"):
        rows = vector_codes.compressed_embeddings(spark, f"{testdata}/{folder}").collect()
        kept = spark.read.parquet(f"{testdata}/{folder}/embeddings.parquet").where(F.col("embedding").isNotNull())
        assert len(rows) == kept.count()
        labels = {r.vec_id: r.label for r in kept.select("vec_id", "label").collect()}
        total = {}
        for r in rows:
            total[labels[r.vec_id]] = total.get(labels[r.vec_id], 0) + r.error
        assert all(r.label_error == total[labels[r.vec_id]] for r in rows)
        assert len({r.codebooks_sha256 for r in rows}) == 1
