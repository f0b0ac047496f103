"""SentencePiece models run by the ``tokenizers`` library.

A model file is a protobuf message. Its normaliser, space marker, pieces with their scores and
byte fallback are rebuilt as a ``tokenizers`` pipeline, which encodes batches of texts on
several threads. Before a process encodes anything, it compares the pipeline with the
``sentencepiece`` library on texts that try each of those parts, and raises an error if they differ.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from lakemarts.llm.tokenizing import tokenizer_path
from lakemarts.session import join_path

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
# Texts encoded at once; bounds what a batch of encodings takes.
BATCH_CHARS = 2_000_000
THREADS = 2

PROBES = [
    "",
    " ",
    "A plain sentence, with marks; numbers 12,345.67 and CAPITALS.",
    "  two  spaces   and\ttabs\nand\r\n\nbreaks  ",
    "Äpfel, café, café, fiancée, ñandú, Straße, ﬁn, ①, ｆｕｌｌ",
    "你好 привет مرحبا \U0001f600\U00013080\U00013081 \u0000",
    "<s> </s> <unk> <0x41> ▁ a▁b aaaaaaaaaaaaaaaa ................",
]


def parse_model(data: bytes) -> sentencepiece_model_pb2.ModelProto:
    """The message in a SentencePiece model file."""
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(data)
    return model


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """The pairs that make up each piece, best piece first."""
    pairs = []
    for piece, score in scores.items():
        for at in range(1, len(piece)):
            left, right = piece[:at], piece[at:]
            if left in scores and right in scores:
                pairs.append((-score, scores[left], scores[right], left, right))
    pairs.sort(key=lambda p: p[0])
    return [(left, right) for *_, left, right in pairs]


def build_tokenizer(data: bytes) -> Tokenizer:
    """The ``tokenizers`` pipeline that does what the model file says."""
    model = parse_model(data)
    trainer, normal = model.trainer_spec, model.normalizer_spec
    unknown = model.pieces[trainer.unk_id].piece
    if trainer.model_type == UNIGRAM:
        pieces = [(p.piece, p.score) for p in model.pieces]
        core = models.Unigram(pieces, trainer.unk_id, trainer.byte_fallback)
    elif trainer.model_type == BPE:
        ids = {p.piece: i for i, p in enumerate(model.pieces)}
        scores = {p.piece: p.score for p in model.pieces if p.type in (NORMAL, USER_DEFINED)}
        core = models.BPE(ids, _merges(scores), unk_token=unknown, fuse_unk=True, byte_fallback=trainer.byte_fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)

    steps = []
    if normal.precompiled_charsmap:
        steps.append(normalizers.Precompiled(normal.precompiled_charsmap))
    if normal.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if normal.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if normal.escape_whitespaces:
        steps.append(normalizers.Replace(" ", SPACE))
    tokenizer.normalizer = normalizers.Sequence(steps)
    if not any(SPACE in p.piece.lstrip(SPACE) for p in model.pieces):
        # No piece has a space after another character, so words can be encoded one by one,
        # which lets the library remember them.
        words = Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        tokenizer.pre_tokenizer = pre_tokenizers.Split(words, behavior="isolated")

    undo = [decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()]
    if normal.add_dummy_prefix:
        undo.append(decoders.Strip(" ", 1, 0))
    tokenizer.decoder = decoders.Sequence(undo)
    return tokenizer


class PieceCodec:
    """Encodes and decodes batches of texts under a SentencePiece model."""

    def __init__(self, data: bytes, threads: int = THREADS):
        # Read by the library when it first starts its threads in this process.
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        self._tokenizer = build_tokenizer(data)
        check_parity(self, data, PROBES)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self._tokenizer.decode_batch(ids, skip_special_tokens=False)


def check_parity(codec: PieceCodec, data: bytes, texts: list[str]) -> None:
    """Raise ValueError unless ``codec`` encodes and decodes ``texts`` as ``sentencepiece`` does."""
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    ids = codec.encode(texts)
    for text, mine, theirs in zip(texts, ids, library.encode(texts)):
        if mine != theirs:
            raise ValueError(f"the rebuilt tokenizer differs from its model on {text!r}: {mine} for {theirs}")
    for text, mine, theirs in zip(texts, codec.decode(ids), library.decode(ids)):
        if mine != theirs:
            raise ValueError(f"the rebuilt decoder differs from its model on {text!r}: {mine!r} for {theirs!r}")


@lru_cache(maxsize=2)
def _codec(data: bytes, threads: int) -> PieceCodec:
    return PieceCodec(data, threads)


def _batches(texts: list[str]):
    """Runs of texts with about BATCH_CHARS characters each."""
    start = size = 0
    for end, text in enumerate(texts, 1):
        size += len(text)
        if size >= BATCH_CHARS or end == len(texts):
            yield texts[start:end]
            start, size = end, 0


def encoded(text: Column, model: bytes, threads: int = THREADS) -> Column:
    """``(ids, exact)`` of a text column: its token ids, and whether they decode to the same text.

    Null counts as an empty text, which has no ids.
    """

    @F.arrow_udf("ids array<int>, exact boolean")
    def _encoded(texts: pa.Array) -> pa.Array:
        codec = _codec(model, threads)
        values, lengths, exact = [np.zeros(0, np.int32)], [0], []
        for batch in _batches([t.as_py() or "" for t in texts]):
            ids = codec.encode(batch)
            values += [np.array(i, np.int32) for i in ids]
            lengths += map(len, ids)
            exact += [a == b for a, b in zip(batch, codec.decode(ids))]
        offsets = pa.array(np.cumsum(lengths), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(values)))
        return pa.StructArray.from_arrays([lists, pa.array(exact, pa.bool_())], ["ids", "exact"])

    return _encoded.asNondeterministic()(text)


def decoded(ids: Column, model: bytes, threads: int = THREADS) -> Column:
    """The texts of a column of token ids; null for null."""

    @F.arrow_udf("string")
    def _decoded(arrays: pa.Array) -> pa.Array:
        rows = arrays.to_pylist()
        texts = iter(_codec(model, threads).decode([r for r in rows if r is not None]))
        return pa.array([None if r is None else next(texts) for r in rows], pa.string())

    return _decoded(ids)


def encode_documents(docs: DataFrame, model: bytes, threads: int = THREADS) -> DataFrame:
    """``(doc_id, n_tokens, ids, exact)`` for each row of ``docs``, which needs ``text``.

    ``exact`` tells whether the ids decode to the text. Null and empty texts have no ids.
    Repeated rows and null ids are encoded like any row, other columns have no influence, and
    an empty table gives an empty result.
    """
    rows = docs.select("doc_id", encoded(F.col("text"), model, threads).alias("e"))
    return rows.select("doc_id", F.size("e.ids").cast("long").alias("n_tokens"), "e.ids", "e.exact")


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document under the 32,000-piece model, checked by decoding them."""
    docs = spark.read.parquet(join_path(root, "documents.parquet"))
    with open(tokenizer_path("piece_bpe_32k.model", tokenizer_dir), "rb") as file:
        return encode_documents(docs, file.read())
