"""SimHash fingerprints and groups against a brute-force version on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakemarts.llm import simhash

SCHEMA = "doc_id long, text string, bits string"


def plain_fingerprint(text, width):
    """Bit by bit, as the definition reads."""
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + width]) for i in range(len(words) - width + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius):
    """Smallest id reachable over links, found by comparing every pair."""
    ids = sorted(prints)
    lead = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= radius and lead[b] < lead[a]:
                    lead[a], changed = lead[b], True
    return lead


def made_up_texts():
    draw = random.Random(7)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(1, 6)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 60))) for _ in range(60)]
    near = [t.split(" ") for t in texts[:30]]
    for words in near:
        words[draw.randrange(len(words))] = word()
    odd = [None, "", " \t\n", "One", "one", "one two", "a b c", "Aİ b\x1fc", "x " * 3000]
    return texts + [" ".join(w) for w in near] + texts[:10] + odd


def test_documents_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i * 3, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    expected = {i * 3: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    lead = plain_groups(expected, 2)
    rows = simhash.near_duplicates(docs, shingle_words=3, radius=2).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.bits % (1 << 64) for r in rows} == expected
    assert {r.doc_id: r.component_id for r in rows} == lead


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("block", [8, 8_192])
def test_links_join_the_same_groups_as_all_pairs(spark, monkeypatch, radius, block):
    """Chains of fingerprints a bit or two apart, also where tiles are cut into blocks."""
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
    draw = random.Random(radius)
    bits = {draw.getrandbits(64) for _ in range(30)} | {0, (1 << 64) - 1}
    for start in list(bits)[:12]:
        for _ in range(12):
            for _ in range(draw.randint(1, 3)):
                start ^= 1 << draw.randrange(64)
            bits.add(start)
    expected = plain_groups({b: b for b in bits}, radius)
    signed = np.array(sorted(bits), dtype=np.uint64).view(np.int64).tolist()
    found = simhash.links(spark.createDataFrame([(b,) for b in signed], "bits long"), radius).collect()
    lead = {b: b for b in bits}
    for _ in bits:
        for r in found:
            a, b = r.src % (1 << 64), r.dst % (1 << 64)
            lead[a] = lead[b] = min(lead[a], lead[b])
    assert lead == expected
    assert all((r.src ^ r.dst) != 0 for r in found)


def test_a_group_of_near_copies_gives_few_links(spark):
    centre = 0x0F0F_1234_5678_9ABC
    bits = {centre} | {centre ^ (1 << a) ^ (1 << b) for a in range(63) for b in range(63) if a != b}
    signed = np.array(sorted(bits), dtype=np.uint64).view(np.int64).tolist()
    found = simhash.links(spark.createDataFrame([(b,) for b in signed], "bits long"), 2)
    assert found.count() < 40 * len(bits)


def test_filter_keeps_one_document_per_group(spark):
    rows = [(1, "same text here now", "x"), (2, "same text here now", "y"), (3, "quite another one indeed", None)]
    rows += [(3, "quite another one indeed", None), (None, "same text here now", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 3]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []
    assert simhash.without_near_duplicates(docs).select(F.count("*")).first()[0] == 0
