"""Token counts against the encodings of the ``tokenizers`` library."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from lakemarts.llm import token_counts
from lakemarts.llm.token_counts import TokenCounter, UnigramVocabulary
from lakemarts.llm.tokenizing import tokenizer_path


def library_tokenizer(vocabulary):
    tokenizer = Tokenizer(models.Unigram(list(vocabulary.pieces), vocabulary.unknown, True))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    return tokenizer


BYTES = [(f"<0x{b:02X}>", -50.0) for b in range(256)]
# Few different scores, so that many ways to cut a text tie.
TIES = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("▁a", -3.0), ("bb", -1.0), ("abab", -4.0)]
VOCABULARIES = [
    UnigramVocabulary((("<unk>", 0.0), *BYTES, *TIES), 0),
    UnigramVocabulary((("<unk>", 0.0), *BYTES, *TIES, ("a▁b", -2.0), ("b\nb", -1.0)), 0),
]


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
@settings(max_examples=400, deadline=None)
@given(text=st.text("ab \né\U0001f600", max_size=30))
def test_ties_and_unknown_characters(vocabulary, text):
    expected = len(library_tokenizer(vocabulary).encode(text).ids)
    assert TokenCounter(vocabulary).count(text) == expected


@pytest.fixture(scope="module")
def vocabulary():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return token_counts.read_vocabulary(tokenizer_path("piece_bpe_32k.model"))


def test_documents_have_the_tokens_of_the_library(spark, testdata, vocabulary):
    docs = spark.read.parquet(os.path.join(testdata, "sf0.001", "documents.parquet"))
    texts = {r.doc_id: r.text for r in docs.collect()}
    tokenizer = library_tokenizer(vocabulary)
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()}
    assert found == {i: len(tokenizer.encode(t).ids) for i, t in texts.items()}


def test_odd_rows(spark, vocabulary):
    draw = random.Random(1)
    long = " ".join(draw.choice(["word", "你好", "\U00013080"]) for _ in range(20_000))
    rows = [(1, None), (2, ""), (3, " "), (4, "a\n\n b"), (4, "a\n\n b"), (None, long)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in rows], "doc_id long, text string, n_tokens int")
    tokenizer = library_tokenizer(vocabulary)
    found = [r.n_tokens for r in token_counts.count_tokens(docs, vocabulary).collect()]
    assert found == [len(tokenizer.encode(t).ids) if t else 0 for _, t in rows]
    assert token_counts.count_tokens(docs.limit(0), vocabulary).collect() == []
