"""Word extraction and lexicon polarity scoring as Spark expressions.

A post's polarity is the mean of its polar words' contributions. A polar word contributes its
weight, times the weight of an intensifier directly before it, times the weight of the nearest
negator among the two words before it, clamped to [-1, 1]. Words are maximal runs of the
letters a-z in the lower-cased text, so digits, emoji, punctuation and other letters separate
words and never contribute. A text with no polar word scores 0.

The word list becomes literals of the plan, whatever its size, and each row is scored in place by
one left fold over its words: no join and no shuffle. Most words are in no list, so a word is
first looked up in the set of polar words (a hash set), and its weights only on a hit.

Scores are summed in doubles; labels are exact, because rows whose mean lies within 1e-9 of
a threshold are summed again as decimals, so summation order cannot move a post across one.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = "[a-z]+"
POLAR, INTENSIFIER, NEGATOR = "polar", "intensifier", "negator"

# Exact types for weights, contributions and their sums.
WEIGHT_TYPE = "decimal(12,6)"
CONTRIB_TYPE = "decimal(24,12)"
SUM_TYPE = "decimal(34,12)"


def words(text="post_text") -> Column:
    """Array of the a-z words of the lower-cased text; null for null text."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(WORD_PATTERN), 0)


def distinct_words(text="post_text") -> Column:
    """Sorted distinct a-z words of the lower-cased text."""
    return F.sort_array(F.array_distinct(words(text)))


@dataclass(frozen=True)
class Lexicon:
    """A word list split by kind: word -> weight."""

    polar: dict
    intensifier: dict
    negator: dict

    @property
    def size(self) -> int:
        return len(self.polar) + len(self.intensifier) + len(self.negator)

    @staticmethod
    def from_rows(rows) -> "Lexicon":
        kinds: dict[str, dict] = {POLAR: {}, INTENSIFIER: {}, NEGATOR: {}}
        for word, kind, weight in rows:
            if word is None or kind not in kinds or weight is None:
                continue
            kinds[kind][word] = Decimal(repr(float(weight)))
        return Lexicon(kinds[POLAR], kinds[INTENSIFIER], kinds[NEGATOR])


def collect_lexicon(lexicon: DataFrame) -> Lexicon:
    """The word list of a lexicon table: a fixed list, which doesn't grow with the posts."""
    return Lexicon.from_rows(lexicon.select("word", "kind", "weight").collect())


def _map_literal(entries: dict) -> Column:
    if not entries:
        return F.create_map().cast(f"map<string,{WEIGHT_TYPE}>")
    keys = F.array(*[F.lit(k) for k in entries])
    values = F.array(*[F.lit(v).cast(WEIGHT_TYPE) for v in entries.values()])
    return F.map_from_arrays(keys, values)


def _double_map(entries: dict) -> Column:
    if not entries:
        return F.create_map().cast("map<string,double>")
    keys = F.array(*[F.lit(k) for k in entries])
    values = F.array(*[F.lit(float(v)) for v in entries.values()])
    return F.map_from_arrays(keys, values)


def _fold(text_col: Column | str, lex: Lexicon, exact: bool = False, signed: bool = False) -> Column:
    """One left fold over the words of ``text_col``.

    The accumulator carries the two previous words and the running sums, so the word array is
    computed once per row (lambda bodies only see lambda variables; Spark evaluates them
    without code generation, so this matters). Returns a struct with ``total`` (sum of
    contributions) and ``n`` (count of polar words), and with ``signed`` also the sums of the
    ``positive`` and ``negative`` ones. With ``exact`` the sums are decimals, otherwise
    doubles (several times faster).
    """
    if exact:
        polar, inten, neg = (_map_literal(m) for m in (lex.polar, lex.intensifier, lex.negator))
        zero, one = F.lit(0).cast(SUM_TYPE), F.lit(1).cast(WEIGHT_TYPE)
    else:
        polar, inten, neg = (_double_map(m) for m in (lex.polar, lex.intensifier, lex.negator))
        zero, one = F.lit(0.0), F.lit(1.0)
    sums = ["total", "positive", "negative"] if signed else ["total"]
    init = F.struct(
        F.lit(None).cast("string").alias("p1"),
        F.lit(None).cast("string").alias("p2"),
        *[zero.alias(name) for name in sums],
        F.lit(0).alias("n"),
    )

    def step(acc: Column, word: Column) -> Column:
        hit = word.isin(list(lex.polar)) if lex.polar else F.lit(False)
        product = (
            F.try_element_at(polar, word)
            * F.coalesce(F.try_element_at(inten, acc["p1"]), one)
            * F.coalesce(F.try_element_at(neg, acc["p1"]), F.try_element_at(neg, acc["p2"]), one)
        )
        c = F.greatest(F.least(product, one), -one)
        if exact:
            c = c.cast(CONTRIB_TYPE)
        part = {"total": c, "positive": F.greatest(c, zero), "negative": F.least(c, zero)}

        def add(name: str) -> Column:
            total = acc[name] + part[name]
            return F.when(hit, total.cast(SUM_TYPE) if exact else total).otherwise(acc[name]).alias(name)

        return F.struct(
            word.alias("p1"),
            acc["p1"].alias("p2"),
            *[add(name) for name in sums],
            F.when(hit, acc["n"] + 1).otherwise(acc["n"]).alias("n"),
        )

    empty = F.array().cast("array<string>")
    return F.aggregate(F.coalesce(words(text_col), empty), init, step)


# Scores this close to a label threshold are re-derived with exact decimal arithmetic.
NEAR_THRESHOLD = 1e-9


def score(
    df: DataFrame,
    text_col: str,
    lex: Lexicon,
    polarity: str | None = "polarity",
    label: str | None = "sentiment",
    threshold: float = 0.1,
) -> DataFrame:
    """Add the mean polarity and/or the POSITIVE / NEGATIVE / NEUTRAL label of ``text_col``.

    The fold runs in doubles. A label is exact: rows whose mean lies within
    :data:`NEAR_THRESHOLD` of a threshold are folded again in decimals, so summation
    order can never move a post across a threshold.
    """
    folded = df.withColumn("_fold", _fold(text_col, lex))
    n = F.col("_fold.n")
    mean = F.when(n > 0, F.col("_fold.total") / n).otherwise(F.lit(0.0))
    cols = {}
    if polarity:
        cols[polarity] = mean
    if label:
        exact = _fold(text_col, lex, exact=True)
        near = (n > 0) & (
            (F.abs(mean - threshold) < NEAR_THRESHOLD) | (F.abs(mean + threshold) < NEAR_THRESHOLD)
        )
        fast = F.when(mean > threshold, "POSITIVE").when(mean < -threshold, "NEGATIVE").otherwise("NEUTRAL")
        cols[label] = F.when(near, sentiment_from_parts(exact["total"], exact["n"], threshold)).otherwise(fast)
    return folded.withColumns(cols).drop("_fold")


def polarity_features(df: DataFrame, text_col: str, lex: Lexicon) -> DataFrame:
    """``df`` plus numeric features of a text under the lexicon: mean polarity, positive and
    negative mass, and the number of polar words."""
    folded = F.col("_fold")
    n = folded["n"].cast("double")
    return df.withColumn("_fold", _fold(text_col, lex, signed=True)).withColumns(
        {
            "lex_polarity": F.when(n > 0, folded["total"] / n).otherwise(F.lit(0.0)),
            "lex_positive": folded["positive"],
            "lex_negative": folded["negative"],
            "lex_count": n,
        }
    ).drop("_fold")


def sentiment_from_parts(total: Column, count: Column, threshold: float = 0.1) -> Column:
    """Label from an exact sum: mean > t  <=>  sum > t * count (count > 0)."""
    t = F.lit(Decimal(repr(threshold))).cast(WEIGHT_TYPE)
    bound = (t * count).cast(SUM_TYPE)
    return (
        F.when((count > 0) & (total > bound), "POSITIVE")
        .when((count > 0) & (total < -bound), "NEGATIVE")
        .otherwise("NEUTRAL")
    )
