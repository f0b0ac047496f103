"""Packing: tokens against the tokenizer itself, plans against the true optimum."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakemarts.llm import packing
from lakemarts.llm.tokenizing import SpacelessEncoder, tokenizer_path


@pytest.fixture(scope="module")
def definition():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return packing.read_definition()


# Made-up text with marks, numbers, contractions, accents (also as combining marks), rare white
# space, emoji and the written form of a special token.
ODD = (
    "The cat's tail, isn't it? A.B.C. ... x　y 12,345.67 café, café. İstanbul ß. \U0001f600\U0001f600! "
    "<|endoftext|> <|ENDOFTEXT|> \x1cword\x85next don't. 'S 's. ́a a ́ HELLO, hello.. foo!. end,\n\n- x_y __ ǅ."
)


def test_memory_gives_the_ids_of_whole_texts(definition, spark, testdata):
    tokenizer, encoder = Tokenizer.from_str(definition), SpacelessEncoder(definition)
    docs = spark.read.parquet(os.path.join(testdata, "sf0.001", "documents.parquet")).select("text").collect()
    for text in [ODD, "", " ", *(r.text for r in docs)]:
        ids = np.frombuffer(encoder.encode(text.encode()), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def fewest(lengths, capacity):
    """The true optimum, by trying every place for every piece."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def place(at, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if at == len(lengths):
            best = len(rooms)
            return
        for i in {r: i for i, r in enumerate(rooms) if r >= lengths[at]}.values():
            place(at + 1, rooms[:i] + [rooms[i] - lengths[at]] + rooms[i + 1 :])
        place(at + 1, [*rooms, capacity - lengths[at]])

    place(0, [])
    return best


def test_reduction_keeps_the_optimum():
    draw, reduced = random.Random(3), 0
    for _ in range(400):
        capacity = draw.randint(6, 40)
        low = draw.randint(1, max(1, capacity // 3))
        lengths = [draw.randint(low, capacity) for _ in range(draw.randint(1, 9))]
        left = packing._Lengths(Counter(lengths))
        fixed = packing.reduce_instance(left, capacity)
        rest = list(left.counts.elements())
        reduced += len(lengths) - len(rest)
        assert sum(n for _, n in fixed) + fewest(rest, capacity) == fewest(lengths, capacity), lengths
    assert reduced > 1000


def test_plan_places_every_piece_once():
    draw = random.Random(5)
    for _ in range(60):
        counts = {draw.randint(1, 100): draw.randint(1, 50) for _ in range(draw.randint(1, 60))}
        plan = packing.plan_sequences(counts, 100)
        placed = Counter()
        for lengths, times in plan:
            assert times > 0 and 0 < sum(lengths) <= 100
            for length in lengths:
                placed[length] += times
        assert placed == counts
        tokens = sum(length * n for length, n in counts.items())
        assert sum(n for _, n in plan) <= 11 / 9 * max(tokens / 100, sum(n for k, n in counts.items() if k > 50)) + 1
    assert packing.plan_sequences({}, 100) == []
    with pytest.raises(ValueError):
        packing.plan_sequences({101: 1}, 100)


def test_documents_are_whole_in_their_sequences(spark, definition):
    tokenizer = Tokenizer.from_str(definition)
    draw = random.Random(1)
    texts = {i: " ".join(draw.choice(["one", "two", "Three.", "café"]) for _ in range(draw.randint(0, 60))) for i in range(80)}
    texts |= {100: None, 101: "", 102: "one " * 500, 103: "one " * 500}
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, definition, capacity=64).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for doc_id, parts in pieces.items():
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        parts.sort(key=lambda r: r.piece)
        assert [p.piece for p in parts] == list(range(len(parts)))
        assert [p.start for p in parts] == list(range(0, len(ids), 64))
        for p in parts:
            part = np.array(ids[p.start : p.start + 64], "<u4")
            assert (p.length, p.ids_crc32) == (len(part), zlib.crc32(part.tobytes()))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_repeated_and_null_ids_and_an_empty_table(spark, definition):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (None, None)], schema)
    rows = packing.pack_documents(docs, definition, capacity=8).collect()
    assert len(rows) == 4 and len({(r.sequence_id, r.offset) for r in rows}) == 4
    assert packing.pack_documents(spark.createDataFrame([], schema), definition).collect() == []
