"""Likeness of fingerprints against the true share of common shingles."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakemarts.llm import minhash


def shared(one, other):
    """The true share of five-word shingles."""
    sets = []
    for text in (one, other):
        words = text.split()
        width = min(5, len(words))
        sets.append({tuple(words[i : i + width]) for i in range(len(words) - width + 1)})
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def made_up_pairs():
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    for size in (6, 20, 60, 300, 3000):
        for kept in (0.0, 0.3, 0.7, 0.9, 1.0):
            for _ in range(8):
                words = [word() for _ in range(size)]
                cut = int(kept * size)
                yield " ".join(words), " ".join(words[:cut] + [word() for _ in range(size - cut)])


def test_likeness_estimates_the_share(spark):
    pairs = list(made_up_pairs())
    rows = [(i, a, b) for i, (a, b) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    df = df.select("id", minhash.fingerprint("a").alias("a"), minhash.fingerprint("b").alias("b"))
    found = {r.id: r.likeness for r in df.select("id", minhash.likeness("a", "b").alias("likeness")).collect()}
    errors = [found[i] - shared(a, b) for i, (a, b) in enumerate(pairs)]
    large = [e for e, (a, _) in zip(errors, pairs) if len(a) > 250]
    assert max(map(abs, large)) < 0.12
    assert abs(sum(errors) / len(errors)) < 0.02  # no bias


def test_texts_of_one_shingle():
    prints = [minhash.fingerprint_of(f"only {i} words".encode()) for i in range(200)]
    assert minhash.EMPTY not in prints and len(set(prints)) == 200
    digits = np.array([np.frombuffer(p.encode(), np.uint8) for p in prints])
    near = np.concatenate([minhash.likeness_of(digits, np.roll(digits, shift, axis=0)) for shift in range(1, 100)])
    assert near.max() < 0.08 and near.mean() < 0.01


def test_odd_texts(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (6, "one two"), (7, "x " * 50_000)]
    df = spark.createDataFrame(rows, "id int, text string").select("id", minhash.fingerprint("text").alias("f"))
    prints = {r.id: r.f for r in df.collect()}
    assert prints[1] == prints[2] == prints[3] == minhash.EMPTY and prints[4] == prints[5]
    assert all(len(f) == minhash.BINS for f in prints.values())
    both = df.crossJoin(df.selectExpr("id as other", "f as g")).select("id", "other", minhash.likeness("f", "g").alias("l"))
    near = {(r.id, r.other): r.l for r in both.collect()}
    assert near[1, 2] == near[4, 5] == near[7, 7] == 1.0
    assert near[1, 4] == near[6, 1] == 0.0
    assert near[4, 6] == pytest.approx(0, abs=0.1)
    nothing = spark.createDataFrame([(None, prints[4])], "a string, b string")
    assert nothing.select(minhash.likeness("a", "b")).first()[0] is None
