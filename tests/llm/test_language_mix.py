"""Language mixtures on held-out texts of made-up languages and on the test tables."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemarts.llm import language_mix

SOUNDS = {"aa": "ka lo mi ne tu", "bb": "sch pfe gro zen und", "cc": "eau oui que lle tre"}


def sentence(lang, words, draw):
    sounds = SOUNDS[lang].split()
    return " ".join("".join(draw.choice(sounds) for _ in range(draw.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def languages(spark):
    draw = random.Random(1)
    rows = [(sentence(lang, 40, draw), lang) for lang in SOUNDS for _ in range(40)]
    return language_mix.learn(spark.createDataFrame([*rows, (None, "aa"), ("123", "dd"), ("kalo", None)], "text string, lang string"))


def test_shares_of_mixed_texts(languages):
    draw = random.Random(2)
    assert languages.names == ["aa", "bb", "cc"]
    for lang in SOUNDS:
        assert languages.shares(sentence(lang, 60, draw)) == {lang: 1.0}
    shares = languages.shares(sentence("aa", 150, draw) + " " + sentence("cc", 60, draw))
    assert list(shares) == ["aa", "cc"]
    assert sum(shares.values()) == pytest.approx(1)
    assert 0.4 < shares["aa"] < 0.85
    assert set(languages.shares(" ".join(sentence(lang, 80, draw) for lang in SOUNDS))) == set(SOUNDS)


def test_rare_languages_are_learnt_in_full(spark):
    draw = random.Random(4)
    rows = [(sentence(lang, 20, draw), lang) for lang, n in [("aa", 3000), ("bb", 3)] for _ in range(n)]
    df = spark.createDataFrame(rows, "text string, lang string")
    few, every = (language_mix.learn(df, training_texts=n) for n in (100, 10_000))
    assert few.names == ["aa", "bb"]
    assert np.array_equal(few.chances[:, 1], every.chances[:, 1])
    assert not np.array_equal(few.chances[:, 0], every.chances[:, 0])


def test_shares_are_the_likeliest(languages):
    """The mixture found is as likely as any on a fine grid."""
    draw = random.Random(3)
    grams, counts = language_mix.trigrams(sentence("aa", 50, draw) + " " + sentence("bb", 30, draw))
    chances = languages.chances[grams][:, :2]
    _, found = language_mix._mixture(chances, counts.astype(float))
    grid = max(float(counts @ np.log(chances @ np.array([w, 1 - w]))) for w in np.linspace(0.001, 0.999, 999))
    assert found > grid - 0.01


def test_odd_texts(spark, languages):
    rows = [(1, None), (2, ""), (3, "12 345 !?"), (4, "²½ \U0001f600"), (5, "kalomi"), (5, "kalomi"), (None, "KALOMI " * 5000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, found string")
    found = language_mix.identify_documents(docs, languages).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 4 + [("aa", 1.0)] * 3
    assert found[-1].held_out is False
    kept = language_mix.documents_in_one_language(docs, languages)
    assert kept.columns == docs.columns and kept.count() == 3
    assert language_mix.identify_documents(docs.limit(0), languages).collect() == []
    nothing = language_mix.learn(docs.select("text", F.lit(None).cast("string").alias("lang")))
    assert nothing.names == [] and nothing.shares("kalo") == {}


def test_held_out_accuracy(spark, testdata):
    root = os.path.join(testdata, "sf0.01")
    found = language_mix.document_languages(spark, root)
    rows = found.join(spark.read.parquet(root + "/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == 1000
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    right = [r.lang == r.lang_pred for r in rows if r.held_out]
    assert sum(right) / len(right) > 0.97
