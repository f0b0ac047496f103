"""Text quality rules, built on how well a public vocabulary fits a text.

Ordinary text of a language is cut into tokens of a typical length, seldom falls back to raw
bytes, has few tokens with symbols, and uses its tokens in a typical variety. Symbol junk, encoded data and boilerplate
leave these bands. Two plain rules come first: too few words, and too many words in repeated
three-word windows.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.samples import bounded_by_language
from lakemarts.llm.tokenizing import WordMemory, pack_ids, tokenizer_path
from lakemarts.session import join_path, materialize, work_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3

# A text of MIN_WORDS words or more.
ENOUGH_WORDS = rf"\A\s*+(?:\S++\s++){{{MIN_WORDS - 1}}}\S"

SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MEASURES = ["chars_per_token", "byte_share", "token_entropy", "symbol_share"]


@dataclass(frozen=True)
class Band:
    """What a vocabulary may make of an acceptable text.

    Characters per token, the share of tokens that are single raw bytes, the entropy of the
    text's tokens in bits, and the share of tokens with a character of SYMBOLS.
    """

    min_chars_per_token: float
    max_chars_per_token: float
    max_byte_share: float
    min_token_entropy: float
    max_symbol_share: float = 1.0


class Bands(dict[str, Band]):
    """The band of each language; ``scripts`` has those for texts of other languages or of none."""

    def __init__(self, languages: dict[str, Band], scripts: dict[str, Band]):
        super().__init__(languages)
        self.scripts = scripts


# For texts of which neither the language nor the script has a band.
ANY_LANGUAGE = Band(0.8, 12.0, 0.30, 4.0, 0.20)
# An edge is drawn from the measure that this share of good texts lies beyond, so that a few
# mislabelled ones don't count, and then moved out by this part of its distance to the median.
TAIL = 0.005
MARGIN = 0.5
# No learnt limit for single bytes is lower. A rare character is up to four of them, which is less
# than this share in any text of MIN_WORDS words.
LEAST_BYTE_SHARE = 0.08
# Nor is the limit for tokens with symbols: prices, company names and the like have some.
LEAST_SYMBOL_SHARE = 0.05
# A band moves towards the more general one as if that had been seen in so many texts.
PRIOR_TEXTS = 200


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of WINDOW words found twice or more, the first one included."""
    total = len(words)
    if total <= WINDOW:
        return 0
    seen: dict[bytes, int] = {}
    codes = np.fromiter(map(seen.setdefault, words, count()), dtype=np.int64, count=total)
    windows = codes[: total - WINDOW + 1]
    for shift in range(1, WINDOW):
        if shift > 1:  # back to numbers below ``total``, so that the next step can't overflow
            windows = np.unique(windows, return_inverse=True)[1]
        windows = windows * total + codes[shift : total - WINDOW + 1 + shift]
    order = np.sort(windows)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(total, dtype=bool)
    for shift in range(WINDOW):
        covered[shift : shift + len(found)] |= found
    return int(covered.sum())


@lru_cache(maxsize=1)
def _scripts() -> tuple[list[str], np.ndarray]:
    """Names of scripts, and the place of each character's script among them; 0 if it is no letter."""
    places = {"": 0}
    table = np.zeros(sys.maxunicode + 1, dtype=np.uint16)
    for code in range(sys.maxunicode + 1):
        if chr(code).isalpha():
            table[code] = places.setdefault(unicodedata.name(chr(code), "").partition(" ")[0], len(places))
    return list(places), table


def main_script(text: str) -> str:
    """The script of most letters, as Unicode names begin with it; LATIN for a text without letters."""
    if text.isascii():
        return "LATIN"
    names, table = _scripts()
    letters = np.bincount(table[np.frombuffer(text.encode("utf-32-le"), dtype="<u4")])
    letters[0] = 0
    return names[letters.argmax()] or "LATIN"


class Vocabulary:
    """Measures texts by the tokens that a SentencePiece model makes of their words."""

    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._is_byte = np.array([self._pieces.is_byte(i) for i in range(self._pieces.vocab_size())])
        # Names of special pieces, like <unk> and <0x0A>, have such characters too.
        special = (self._pieces.is_byte, self._pieces.is_control, self._pieces.is_unknown)
        self._has_symbol = np.array(
            [
                not set(SYMBOLS.decode()).isdisjoint(self._pieces.id_to_piece(i)) and not any(is_it(i) for is_it in special)
                for i in range(len(self._is_byte))
            ]
        )
        self._memory = WordMemory(lambda word: pack_ids(self._pieces.encode(word.decode())))

    def measure(self, words: list[bytes], chars: int) -> tuple[float, float, float, float]:
        """Characters per token, share of byte tokens, token entropy, and share of tokens with symbols; 0 without words."""
        ids = np.frombuffer(b"".join(map(self._memory.__getitem__, words)), dtype="<u4")
        if not len(ids):
            return 0.0, 0.0, 0.0, 0.0
        tokens, counts = np.unique(ids, return_counts=True)
        shares = counts / len(ids)
        byte_share, symbol_share = (float(shares[kind[tokens]].sum()) for kind in (self._is_byte, self._has_symbol))
        return chars / len(ids), byte_share, float(-(shares * np.log2(shares)).sum()), symbol_share


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


def _measure(data: bytes, vocabulary: Vocabulary) -> tuple:
    words = data.split()
    text = data.decode()
    chars = len(text) - (len(data) - len(data.translate(None, SPACE)))
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        chars,
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        *vocabulary.measure(words, chars),
        main_script(text),
    )


def measures(text: Column, model: bytes) -> Column:
    """A struct of COUNTS, MEASURES and the main ``script`` for a text column; null counts as an empty text."""
    names = [*COUNTS, *MEASURES, "script"]
    kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(MEASURES) + [pa.string()]

    @F.arrow_udf(",".join([f"{n} long" for n in COUNTS] + [f"{n} double" for n in MEASURES] + ["script string"]))
    def _measures(texts: pa.Array) -> pa.Array:
        vocabulary = _vocabulary(model)
        columns = zip(*(_measure(t.as_py() or b"", vocabulary) for t in texts)) if len(texts) else [[]] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    # Declared non-deterministic so that a filter on the result doesn't measure the text again.
    return _measures.asNondeterministic()(text.cast("binary"))


def _band(chars_per_token: list[float], byte_share: list[float], token_entropy: list[float], symbol_share: list[float]) -> Band:
    """The band for measures of good texts: lower edge, median and upper edge, as far as used."""

    def beyond(edge: float, median: float) -> float:
        return edge + MARGIN * (edge - median)

    shortest, usual, longest = chars_per_token
    return Band(
        beyond(shortest, usual),
        beyond(longest, usual),
        max(beyond(byte_share[1], byte_share[0]), LEAST_BYTE_SHARE),
        beyond(*token_entropy),
        max(beyond(symbol_share[1], symbol_share[0]), LEAST_SYMBOL_SHARE),
    )


def _around(bands: list[Band]) -> Band:
    """The narrowest band that has all of ``bands`` in it."""
    shortest, longest, bytes_, entropy, symbols = zip(*map(astuple, bands))
    return Band(min(shortest), max(longest), max(bytes_), min(entropy), max(symbols))


def _towards(general: Band, band: Band, texts: int) -> Band:
    """``band``, learnt from so many texts, drawn towards a more general one."""
    share = texts / (texts + PRIOR_TEXTS)
    return Band(*(share * own + (1 - share) * other for own, other in zip(astuple(band), astuple(general))))


def learn_bands(good: DataFrame, model: bytes, tail: float = TAIL) -> Bands:
    """The band of each language in ``good`` (``text``, ``lang``), a table of acceptable texts.

    A band goes beyond all but a share of ``tail`` at each edge, by MARGIN. Only texts of MIN_WORDS
    words or more count. The band of a script is drawn around all languages that are mainly written
    in it. The fewer texts there are, the closer is the band of a language to that of its script,
    and that of a script to ANY_LANGUAGE.
    """
    return _bands_around(good.select("lang", measures(F.col("text"), model).alias("m")), tail)


def _bands_around(measured: DataFrame, tail: float = TAIL) -> Bands:
    """:func:`learn_bands` for texts that are measured already (``lang``, ``m``)."""
    measured = measured.where(F.col("lang").isNotNull() & (F.col("m.n_words") >= MIN_WORDS))
    edges = measured.groupBy("lang").agg(
        F.mode("m.script").alias("script"),
        F.count(F.lit(1)).alias("texts"),
        F.percentile_approx("m.chars_per_token", [tail, 0.5, 1 - tail]),
        F.percentile_approx("m.byte_share", [0.5, 1 - tail]),
        F.percentile_approx("m.token_entropy", [tail, 0.5]),
        F.percentile_approx("m.symbol_share", [0.5, 1 - tail]),
    )
    found = defaultdict(list)
    for lang, script, texts, *edge in edges.collect():
        found[script].append((lang, texts, _band(*edge)))
    languages, scripts = {}, {}
    for script, members in found.items():
        around = _around([band for _, _, band in members])
        scripts[script] = _towards(ANY_LANGUAGE, around, sum(texts for _, texts, _ in members))
        languages |= {lang: _towards(scripts[script], band, texts) for lang, texts, band in members}
    return Bands(languages, scripts)


def _good_ids(labels: DataFrame) -> DataFrame:
    return labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id").distinct()


def learn_bands_from_labels(
    docs: DataFrame, labels: DataFrame, model: bytes, training_texts: int | None = None
) -> Bands:
    """Bands learnt from all documents that ``labels`` (``doc_id``, ``quality``) call good.

    With ``training_texts``, languages with more good texts of MIN_WORDS words than that give only
    a random share of about as many, which is quicker.
    """
    good = _good_ids(labels)
    if training_texts is not None:
        long = docs.where(F.col("text").rlike(ENOUGH_WORDS)).select("doc_id", "lang").join(good, "doc_id")
        good = bounded_by_language(long, "doc_id", training_texts).select("doc_id").distinct()
    return learn_bands(docs.select("doc_id", "text", "lang").join(good, "doc_id", "left_semi"), model)


def judged(measured: Column, lang: Column, bands: dict[str, Band], min_words: int = MIN_WORDS) -> tuple[Column, Column]:
    """``(base_failed, kept)`` for a struct made by :func:`measures`.

    Bands are learnt from texts of MIN_WORDS words or more. The measures of shorter ones scatter more,
    by the square root of their number of words, so bands are wider for them. They can't reach the
    same entropy either, which grows with the logarithm of the number of tokens.
    """
    words = measured["n_words"]
    tokens = measured["word_chars"] / F.greatest(measured["chars_per_token"], F.lit(1e-9))
    reach = F.when(words >= MIN_WORDS, 1.0).otherwise(
        F.log2(F.greatest(tokens, F.lit(1.0))) / F.log2(F.greatest(tokens * MIN_WORDS / F.greatest(words, F.lit(1)), F.lit(2.0)))
    )
    wider = F.sqrt(F.greatest(MIN_WORDS / F.greatest(words, F.lit(1)), F.lit(1.0)))
    base_failed = (words < min_words) | (100 * measured["n_repeat_words"] > MAX_REPEATED_PERCENT * words)

    def within(band: Band) -> Column:
        shortest, longest, bytes_, entropy, symbols = astuple(band)
        return (
            measured["chars_per_token"].between(shortest / wider, longest * wider)
            & (measured["byte_share"] <= bytes_ * wider)
            & (measured["token_entropy"] >= entropy * reach / wider)
            & (measured["symbol_share"] <= symbols * wider)
        )

    fits = within(ANY_LANGUAGE)
    for name, band in bands.scripts.items() if isinstance(bands, Bands) else ():
        fits = F.when(measured["script"] == name, within(band)).otherwise(fits)
    for name, band in bands.items():
        fits = F.when(lang == name, within(band)).otherwise(fits)
    return base_failed, ~base_failed & fits


def rate_documents(docs: DataFrame, model: bytes, bands: dict[str, Band]) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and the measures for each row of ``docs``.

    Needs ``text`` and ``lang``; without a band for its language, a text is judged by that of its
    main script, and else by ANY_LANGUAGE. A null or empty text has no words and fails. Repeated rows and null ids are judged like any row, other
    columns have no influence, and an empty table gives an empty result.
    """
    return _rated(docs.select("doc_id", "lang", measures(F.col("text"), model).alias("m")), bands)


def _rated(rated: DataFrame, bands: dict[str, Band]) -> DataFrame:
    base_failed, kept = judged(F.col("m"), F.col("lang"), bands)
    return rated.select(
        "doc_id",
        *[F.col(f"m.{n}") for n in COUNTS],
        base_failed.alias("base_failed"),
        kept.alias("kept"),
        *[F.col(f"m.{n}") for n in MEASURES],
    )


def good_documents(docs: DataFrame, model: bytes, bands: dict[str, Band], min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their columns as they are.

    Texts with fewer than ``min_words`` words go, and so do null and empty ones if it is 1 or more.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """
    measured, name = _with_measures(docs, model)
    return _kept(measured, name, bands, min_words)


def _with_measures(docs: DataFrame, model: bytes) -> tuple[DataFrame, str]:
    """``docs`` with the measures of each text in a further column, and the name of that."""
    name = "_measures"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, measures(F.col("text"), model)), name


def _kept(measured: DataFrame, name: str, bands: dict[str, Band], min_words: int) -> DataFrame:
    return measured.where(judged(F.col(name), F.col("lang"), bands, min_words)[1]).drop(name)


def good_documents_by_labels(docs: DataFrame, labels: DataFrame, model: bytes, min_words: int = MIN_WORDS) -> DataFrame:
    """:func:`good_documents` by bands learnt from all documents that ``labels`` call good.

    Each text is measured once and stored with its measures. Only those are joined with the
    labels, so that no text is shuffled.
    """
    spark = docs.sparkSession
    measured, name = _with_measures(docs, model)
    path = work_dir(spark, "measured")
    measured.write.parquet(path)
    stored = spark.read.schema(measured.schema).parquet(path)
    good = stored.select("doc_id", "lang", F.col(name).alias("m")).join(_good_ids(labels), "doc_id", "left_semi")
    return _kept(stored, name, _bands_around(good), min_words)


def read_model(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """The bytes of a SentencePiece model in ``tokenizer_dir`` (default: TOKENIZER_DIR)."""
    with open(tokenizer_path(name, tokenizer_dir), "rb") as file:
        return file.read()


def rated_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Quality counts, measures and verdict of every document, by bands learnt from all good ``labels``.

    Each text is measured once, for learning and for its verdict.
    """
    docs = spark.read.parquet(join_path(root, "documents.parquet"))
    labels = spark.read.parquet(join_path(root, "labels.parquet"))
    model = read_model(tokenizer_dir)
    measured = materialize(docs.select("doc_id", "lang", measures(F.col("text"), model).alias("m")))
    return _rated(measured, _bands_around(measured.join(_good_ids(labels), "doc_id", "left_semi")))
