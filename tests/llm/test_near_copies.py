"""Near-copy groups against comparing all pairs of full shingle sets, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakemarts.llm import near_copies

SCHEMA = "doc_id long, text string, same string"
SPACES = "\t\n\x0b\x0c\r"


def plain_shingles(text, width=2):
    text = "".join(c.lower() if "A" <= c <= "Z" else " " if c in SPACES else c for c in text or "")
    words = [w for w in text.split(" ") if w]
    return {" ".join(words[i : i + width]) for i in range(len(words) - width + 1)} or ({" ".join(words)} if words else set())


def plain_groups(texts, percent=80):
    """``{id: (set size, smallest id reachable)}``, found by comparing every pair."""
    sets = {i: plain_shingles(t) for i, t in texts.items()}
    lead = {i: i for i in texts}
    near = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(lead[a], lead[b])
            if lead[a] != low or lead[b] != low:
                lead[a] = lead[b] = low
                changed = True
    return {i: (len(sets[i]), lead[i]) for i in texts}


def made_up_texts():
    draw = random.Random(11)
    word = lambda: "".join(draw.choice("abcdeéß") for _ in range(draw.randint(2, 7)))
    texts = [" ".join(word() for _ in range(draw.randint(1, 200))) for _ in range(40)]

    def edited(text, share):
        words = text.split(" ")
        return " ".join(word() if draw.random() < share else w for w in words)

    near = [edited(t, share) for t in texts[:25] for share in (0.02, 0.05, 0.1)]
    # Copies of one text that are linked with it but hardly with each other; it comes last.
    centre = " ".join(word() for _ in range(300))
    crowd = [edited(centre, 0.045) for _ in range(60)]
    chain = [" ".join(word() for _ in range(120))]
    for _ in range(12):
        chain.append(edited(chain[-1], 0.04))
    odd = [None, "", " \t\n", "One", "one", "one\x0btwo", "a b c d e f", "a b c d e f g", "Aİ b\x1fc", "aİ b\x1fc", "x " * 5000]
    return texts + near + crowd + [centre] + chain + texts[:10] + odd


def test_groups_match_brute_force(spark):
    texts = {i * 3: t for i, t in enumerate(made_up_texts())}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], SCHEMA).repartition(5)
    rows = near_copies.near_copies(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts)


def test_links_that_stars_miss_are_found_in_small_blocks(spark, monkeypatch):
    """Also where large buckets are cut into blocks and stars into shares."""
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", 8)
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 2_000)
    monkeypatch.setattr(near_copies, "STAR_ROWS", 5)
    texts = dict(enumerate(made_up_texts()[115:]))
    rows = near_copies.near_copies(spark.createDataFrame([(i, t, None) for i, t in texts.items()], SCHEMA)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == plain_groups(texts)


def test_a_star_has_no_more_links_than_its_bucket_rows(spark):
    rows = [(b, i) for b in range(5) for i in range(b * 50, b * 50 + 40)] + [(9, i) for i in range(3000)]
    found = near_copies.star_edges(spark.createDataFrame(rows, "bucket long, id long").repartition(7)).collect()
    assert len(found) <= len(rows)
    lead = list(range(3000))
    for _ in range(3):
        for r in sorted(found):
            lead[r.b] = min(lead[r.b], lead[r.a])
    assert set(lead) == {0}


def test_links_of_a_block_lead_to_the_smallest_id():
    near = np.zeros((3, 4), bool)
    near[0, [1, 2]] = near[1, [2, 3]] = True
    src, dst = near_copies.spanning_links(near, np.array([7, 5, 9]), np.array([1, 8, 3, 4]))
    assert sorted(zip(src, dst)) == [(3, 4), (3, 5), (3, 7), (3, 8)]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signatures_estimate_the_overlap(size):
    draw = np.random.default_rng(size)
    apart = []
    for _ in range(200):
        hashes = np.unique(draw.integers(0, 1 << 63, size + size // 3, dtype=np.uint64) * np.uint64(2))
        one, other = near_copies.signature_of(hashes[:size]), near_copies.signature_of(np.sort(hashes[size // 3 :]))
        apart.append(np.mean(np.frombuffer(one, np.uint8) != np.frombuffer(other, np.uint8)))
    true = 1 - (size - size // 3) / (size + size // 3)
    assert abs(np.mean(apart) - true) < 0.03


def test_rows_without_id_repeated_rows_and_empty_table(spark):
    rows = [(2, "the very same words", None), (None, "the very same words", None), (2, "the very same words", None), (5, None, None)]
    found = near_copies.near_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == [(0, 3, 0), (2, 3, 2), (2, 3, 2), (5, 0, 5)]
    assert near_copies.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []
