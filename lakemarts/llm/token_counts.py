"""Tokens per document under a unigram vocabulary, counted without making the tokens.

A unigram tokenizer cuts a text into the pieces with the best total score. An Aho-Corasick
automaton finds every piece of the vocabulary in one pass; dynamic programming carries the best
score up to each character, and the number of pieces that reach it. Ties are settled as the
``tokenizers`` library does, so the counts equal the length of its encodings:

* of equally good ways to reach a character, the one whose last piece starts first wins;
* a character in no piece of its own is unknown, which scores 10 below the worst piece, and
  counts as one token per UTF-8 byte.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from lakemarts.llm.tokenizing import WordMemory, tokenizer_path
from lakemarts.session import join_path

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
NORMAL = 1


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces and their scores, as ``tokenizers`` takes them, with the position of the unknown piece."""

    pieces: tuple[tuple[str, float], ...]
    unknown: int


def read_vocabulary(path: str) -> UnigramVocabulary:
    """The scored pieces of a SentencePiece model file.

    Models trained by merging pairs hold scores too (the later a merge, the lower), and serve as
    a unigram vocabulary as they are.
    """
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return UnigramVocabulary(tuple((p.piece, p.score) for p in model.pieces), model.trainer_spec.unk_id)


class TokenCounter:
    """Counts tokens of whole texts; remembers the counts of words."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._automaton = ahocorasick.Automaton()
        for index, (piece, score) in enumerate(vocabulary.pieces):
            if piece and index != vocabulary.unknown:
                self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        # A text may be cut before a space that follows another character, if no piece has
        # such a place inside; likewise on both sides of a line break.
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece[1:] or piece[:1] == "\n" != piece for piece, _ in vocabulary.pieces):
            self._parts = re.compile(r"(?s).+")
        else:
            self._parts = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self._memory = WordMemory(self.count_part)

    def count_part(self, text: str) -> int:
        """Tokens of ``text``, which has SPACE in place of spaces, by dynamic programming."""
        scores = [0.0] + [None] * len(text)
        tokens = [0] * (len(text) + 1)
        reached = 0

        def bridge(end: int) -> None:
            """Settle the characters up to ``end`` where an unknown one is the last piece."""
            nonlocal reached
            while reached < end:
                start, reached = reached, reached + 1
                if reached not in single:
                    score = scores[start] + self._unknown
                    if scores[reached] is None or score > scores[reached]:
                        scores[reached], tokens[reached] = score, tokens[start] + len(text[start].encode("utf-8", "surrogatepass"))

        single: set[int] = set()
        for last, (length, worth) in self._automaton.iter(text):
            end = last + 1
            bridge(last)  # every character before this one is final
            start = end - length
            if length == 1:
                single.add(end)
            # Longer pieces come first, so the earliest start keeps a tie.
            score = scores[start] + worth
            if scores[end] is None or score > scores[end]:
                scores[end], tokens[end] = score, tokens[start] + 1
        bridge(len(text))
        return tokens[-1]

    def count(self, text: str) -> int:
        """Tokens of a text, which is read with a space before it; 0 for an empty text."""
        if not text:
            return 0
        return sum(map(self._memory.__getitem__, self._parts.findall(SPACE + text.replace(" ", SPACE))))


@lru_cache(maxsize=2)
def _counter(vocabulary: UnigramVocabulary) -> TokenCounter:
    return TokenCounter(vocabulary)


def token_count(text: Column, vocabulary: UnigramVocabulary) -> Column:
    """Number of tokens of a text column (bigint); 0 for null."""

    @F.arrow_udf("long")
    def _count(texts: pa.Array) -> pa.Array:
        counter = _counter(vocabulary)
        return pa.array([counter.count(t.as_py() or "") for t in texts], pa.int64())

    return _count(text)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """``(doc_id, n_tokens)`` for each row of ``docs``, which needs ``text``.

    Null and empty texts have 0 tokens. Repeated rows and null ids are counted like any row,
    other columns have no influence, and an empty table gives an empty result.
    """
    return docs.select("doc_id", token_count(F.col("text"), vocabulary).alias("n_tokens"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    docs = spark.read.parquet(join_path(root, "documents.parquet"))
    return count_tokens(docs, read_vocabulary(tokenizer_path("piece_bpe_32k.model", tokenizer_dir)))
