"""Divergence of sources against plain counting, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lakemarts.llm import source_audit

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SCHEMA = "text string, lang string, source string, term string"


def plain_terms(text):
    return ["".join(c.lower() if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def plain_divergence(rows, min_documents, top):
    counts, documents = {}, {}
    for text, lang, source, *_ in rows:
        lang, source, terms = lang or "", source or "", plain_terms(text)
        counts.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    out = set()
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        p = {s: shares(c) for s, c in sources.items()}
        q = shares(sum(sources.values(), Counter()))
        for s in sources:
            apart = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            over = [(p[s][t] - q[t], t.encode()) for t in kept if sources[s][t]]
            over = sorted((-f, t) for f, t in over if f > 0)[:top]
            for part, found in (("pair", sorted(apart)), ("term", over)):
                out |= {(lang, s, part, item.decode(), -f, i) for i, (f, item) in enumerate(found, 1)}
    return out


def made_up_rows(seed):
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcXYZéß字") for _ in range(draw.randint(1, 4))) for _ in range(150)]
    rows = []
    for _ in range(250):
        source = draw.choice(["s1", "s2", "s3", "S1", None])
        some = words[: draw.choice([20, 150])]
        text = draw.choice([" ", "-", "1", "\x7f"]).join(draw.choices(some, k=draw.randint(0, 60)))
        rows.append((text, draw.choice(["en", "en", "de", None, ""]), source, "clash"))
    rows += [(None, "xx", "only", None), ("", "xx", None, None), ("rare words", "yy", "alone", None)]
    return rows + rows[:20] + [("same page " * 3000, "en", "s2", None)]


@pytest.mark.parametrize("cells", [1 << 20, 60])
def test_divergence_matches_plain_counting(spark, monkeypatch, cells):
    """Also where the terms of a language are dealt into many blocks."""
    monkeypatch.setattr(source_audit, "BLOCK_CELLS", cells)
    rows = made_up_rows(cells)
    found = source_audit.divergence(spark.createDataFrame(rows, SCHEMA), min_documents=4).collect()
    assert {tuple(r) for r in found} == plain_divergence(rows, 4, source_audit.TOP_TERMS)
    assert len(found) == len({tuple(r) for r in found})


def test_counts_are_handed_on_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "HELD_TERMS", 5)
    rows = made_up_rows(5)
    found = source_audit.term_counts(spark.createDataFrame(rows, SCHEMA), 1).collect()
    expected = Counter()
    for text, lang, source, _ in rows:
        expected.update((lang or "", source or "", t) for t in plain_terms(text))
    assert {(r.lang, r.source, r.term): r.occurrences for r in found} == expected


def test_shares_of_very_large_counts():
    import numpy as np

    counts, total = [0, 3, 10**13, 10**14], 3 * 10**14
    expected = [1 + 10**9 * (c + 5) // total for c in counts]
    assert source_audit.share(np.array(counts), np.array([total] * 4)).tolist() == expected


def test_empty_table(spark):
    assert source_audit.divergence(spark.createDataFrame([], SCHEMA)).collect() == []
