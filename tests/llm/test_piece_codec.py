"""The rebuilt tokenizer against the ``sentencepiece`` library, and exact round trips."""

from __future__ import annotations

import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemarts.llm import piece_codec
from lakemarts.llm.tokenizing import tokenizer_path


def model_bytes():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def codecs():
    data = model_bytes()
    return piece_codec.PieceCodec(data), sentencepiece.SentencePieceProcessor(model_proto=data)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(blacklist_categories=["Cs"]) | st.sampled_from(" \n\tabeThné▁"), max_size=60))
def test_any_text_gives_the_same_ids(codecs, text):
    codec, library = codecs
    assert codec.encode([text]) == [library.encode(text)]


def test_documents_round_trip(spark, testdata, codecs):
    _, library = codecs
    docs = spark.read.parquet(os.path.join(testdata, "sf0.001", "documents.parquet"))
    data = model_bytes()
    rows = piece_codec.encode_documents(docs, data).join(docs, "doc_id")
    rows = rows.withColumn("again", piece_codec.decoded(rows["ids"], data)).collect()
    assert len(rows) == 200
    for r in rows:
        assert r.ids == library.encode(r.text) and r.n_tokens == len(r.ids)
        assert r.exact and r.again == r.text


def test_unigram_models_use_their_scores():
    """The same pieces, declared as a unigram model (made up for the test)."""
    model = piece_codec.parse_model(model_bytes())
    model.trainer_spec.model_type = piece_codec.UNIGRAM
    for at, piece in enumerate(model.pieces):
        if piece.type == piece_codec.NORMAL:
            piece.score = -8.0 - at / 4096  # exact in single precision, as the library adds them
    model.normalizer_spec.remove_extra_whitespaces = True
    data = model.SerializeToString()
    texts = ["Plain words here", "  more   of them ", "café \U00013080 x"]
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    tokenizer = piece_codec.build_tokenizer(data)
    assert [tokenizer.encode(t, add_special_tokens=False).ids for t in texts] == library.encode(texts)


def test_a_difference_is_reported(codecs):
    """A model whose merges are in another order (made up for the test)."""
    model = piece_codec.parse_model(model_bytes())
    for piece in model.pieces:
        if piece.type == piece_codec.NORMAL:
            piece.score = -40_000 - piece.score
    with pytest.raises(ValueError, match="differs"):
        piece_codec.check_parity(codecs[0], model.SerializeToString(), ["A plain sentence"])


def test_odd_rows(spark):
    data = model_bytes()
    rows = [(1, None), (2, ""), (3, " "), (3, " "), (None, "word \U00013080 " * 5000)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, ids string")
    found = piece_codec.encode_documents(docs, data).collect()
    assert [r.n_tokens > 0 for r in found] == [False, False, True, True, True]
    assert all(r.exact for r in found)
    assert piece_codec.encode_documents(docs.limit(0), data).collect() == []
