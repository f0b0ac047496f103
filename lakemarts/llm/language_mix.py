"""The languages mixed in a text, and their shares.

Every language is a distribution over character trigrams. A text is taken as a mixture of them:
expectation-maximisation finds the shares that make its trigrams most likely. More languages
always explain a text a little better, so a set of languages is chosen by likelihood less a
penalty for each language in it.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.samples import bounded_by_language
from lakemarts.session import join_path

UNKNOWN = "und"
# Trigrams are hashed to 16 bits, so a language is a table of 65,536 numbers.
GRAMS = 1 << 16
NOT_LETTERS = re.compile(r"[\W\d_]+")
ROUNDS = 30
# What another language has to add to the log-likelihood, per trigram of the text. Neighbouring
# trigrams overlap, so a fixed sum would let long texts collect languages by chance.
PENALTY = 0.02
# Texts the distribution of a language is learnt from at most, about; a random share of more.
TRAINING_TEXTS = 20_000


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
    """The distinct hashed trigrams of a text and their counts; None if it has no letter."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words)):
        return None
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
    mixed = mixed * np.uint32(0xC2B2AE3D)
    return np.unique((mixed >> np.uint32(16)).astype(np.uint16), return_counts=True)


@dataclass(frozen=True)
class Languages:
    """Language names and their trigram probabilities, one row per trigram."""

    names: list[str]
    chances: np.ndarray

    def shares(self, text: str | None) -> dict[str, float]:
        """The chosen languages of a text and their shares, largest first; {} if there is none."""
        found = trigrams(text)
        if found is None or not self.names:
            return {}
        grams, counts = found
        chances, counts = self.chances[grams], counts.astype(np.float64)
        weights, _ = _mixture(chances, counts)
        order = np.argsort(-weights, kind="stable")
        price = PENALTY * counts.sum()
        best = order[:1], np.ones(1)
        score = float(counts @ np.log(chances[:, order[0]])) - price
        for size in range(2, len(order) + 1):
            some = order[:size]
            weights, likelihood = _mixture(chances[:, some], counts)
            if likelihood - size * price <= score:
                break
            best, score = (some, weights), likelihood - size * price
        pairs = sorted(zip(best[1].tolist(), best[0].tolist()), key=lambda p: (-p[0], p[1]))
        return {self.names[i]: share for share, i in pairs}


def _mixture(chances: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the languages (columns) that fit the counts best, and their log-likelihood."""
    weights = np.full(chances.shape[1], 1 / chances.shape[1])
    total = counts.sum()
    for _ in range(ROUNDS):
        weights = weights * ((counts / (chances @ weights)) @ chances) / total
    return weights / weights.sum(), float(counts @ np.log(chances @ weights))


def learn(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> Languages:
    """Trigram distributions of the languages in ``labelled`` (``text``, ``lang``).

    Languages with more than ``training_texts`` rows give a random share of about as many, others
    all of them, so that a rare language is known beside common ones. Each task sends the counts of
    its texts, and their sums come to the driver: at most GRAMS numbers a language.
    """
    labelled = bounded_by_language(labelled.select("text", "lang"), "text", training_texts)

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                found = trigrams(text.as_py())
                if found is not None:
                    table = sums.setdefault(lang.as_py(), np.zeros(GRAMS, dtype=np.int64))
                    table[found[0]] += found[1]
        for lang, table in sums.items():
            grams = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int32)), pa.array(table[grams])],
                ["lang", "gram", "n"],
            )

    counts = labelled.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    found = counts.toArrow()
    names = sorted(set(found["lang"].to_pylist()))
    sums = np.full((GRAMS, len(names)), 0.5)  # so that no trigram is impossible
    columns = np.array([names.index(lang) for lang in found["lang"].to_pylist()], dtype=np.int64)
    np.add.at(sums, (found["gram"].to_numpy(), columns), found["n"].to_numpy())
    return Languages(names, sums / sums.sum(axis=0, keepdims=True))


def identify(text: Column, languages: Languages) -> Column:
    """``(lang_pred, score, shares)`` of a text column.

    ``lang_pred`` has the largest share, ``score``, in the chosen set; ``shares`` has all of
    it. A text that is null or has no letter is ``und`` with score 0.
    """
    model = SparkSession.active().sparkContext.broadcast(languages)  # GRAMS numbers a language
    kind = pa.map_(pa.string(), pa.float64())

    @F.arrow_udf("lang_pred string, score double, shares map<string,double>")
    def _identify(texts: pa.Array) -> pa.Array:
        found = [model.value.shares(t.as_py()) for t in texts]
        first = [next(iter(f.items()), (UNKNOWN, 0.0)) for f in found]
        return pa.StructArray.from_arrays(
            [
                pa.array([name for name, _ in first], pa.string()),
                pa.array([min(share, 1.0) for _, share in first], pa.float64()),
                pa.array([list(f.items()) for f in found], kind),
            ],
            ["lang_pred", "score", "shares"],
        )

    # Declared non-deterministic so that a filter on the result doesn't identify the text again.
    return _identify.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that nothing is learnt from; false for a null id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def learn_from_documents(docs: DataFrame) -> Languages:
    """Languages learnt from the texts and labels of the documents that are not held out."""
    return learn(docs.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))))


def identify_documents(docs: DataFrame, languages: Languages) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, shares`` for each row of ``docs``.

    Only the text decides. Repeated rows and null ids are handled like any row, other columns
    have no influence, and an empty table gives an empty result.
    """
    found = docs.select("doc_id", identify(F.col("text"), languages).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "found.*")


def documents_in_one_language(docs: DataFrame, languages: Languages, min_share: float = 0.5) -> DataFrame:
    """The rows of ``docs`` of which a language makes up ``min_share``, with their columns as they are."""
    name = "_language"
    while name in docs.columns:
        name += "_"
    found = docs.withColumn(name, identify(F.col("text"), languages))
    return found.where((F.col(name)["lang_pred"] != UNKNOWN) & (F.col(name)["score"] >= min_share)).drop(name)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = spark.read.parquet(join_path(root, "documents.parquet"))
    return identify_documents(docs, learn_from_documents(docs))
