"""Social posts: lexicon polarity, sentiment labels and brand reports."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lakemarts.functions import rules, text


def utc_day(ts="posted_at") -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def score_posts(
    posts: DataFrame,
    lexicon: DataFrame,
    polarity: str | None = "polarity",
    label: str | None = "sentiment",
    text_col: str = "post_text",
) -> DataFrame:
    """``posts`` plus a ``polarity`` and/or ``label`` column from the word list.

    Each row is scored where it lies (see :func:`lakemarts.functions.text.score`).
    """
    lex = text.collect_lexicon(lexicon)
    return text.score(posts, text_col, lex, polarity, label, rules.SENTIMENT_THRESHOLD)


def with_polarity(posts: DataFrame, lexicon: DataFrame, text_col: str = "post_text") -> DataFrame:
    """``posts`` plus ``polarity`` in [-1, 1]."""
    return score_posts(posts, lexicon, "polarity", None, text_col)


def post_sentiment(posts: DataFrame, lexicon: DataFrame, text_col: str = "post_text") -> DataFrame:
    """Every post row, unchanged, plus ``sentiment``; the score itself is not kept."""
    return score_posts(posts, lexicon, None, "sentiment", text_col)


def post_polarity(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One polarity per distinct ``post_id``.

    Repeated deliveries of a post carry the same text; should they not, the earliest delivery
    that has text decides. Rows are scored where they lie and only ``(post_id, polarity)``
    is shuffled to collapse deliveries, never the text.
    """
    scored = with_polarity(posts.select("post_id", "post_text", "ingested_at"), lexicon)
    order = F.struct(F.col("post_text").isNull(), F.col("ingested_at"))
    return scored.groupBy("post_id").agg(F.min_by("polarity", order).alias("polarity"))


def brand_sentiment(labelled: DataFrame) -> DataFrame:
    """Rows per (brand, sentiment) for posts with a brand, ordered by brand then sentiment."""
    return (
        labelled.where(F.col("brand").isNotNull())
        .groupBy("brand", "sentiment")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("brand", "sentiment")
    )


def brand_sentiment_daily(labelled: DataFrame) -> DataFrame:
    """Distinct posts per (brand, UTC day of posting, sentiment)."""
    return (
        labelled.where(F.col("brand").isNotNull())
        .select("brand", utc_day("posted_at").alias("day"), "sentiment", "post_id")
        .groupBy("brand", "day", "sentiment")
        .agg(F.count_distinct("post_id").alias("posts"))
    )


def brand_reach_approx(posts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per brand (HyperLogLog++, relative error ``rsd``)."""
    return (
        posts.where(F.col("brand").isNotNull())
        .groupBy("brand")
        .agg(F.approx_count_distinct("user_name", rsd).alias("authors"))
    )


def top_posters(posts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` authors with the most distinct posts; ties broken by name.

    The ranking is a top-k over per-author counts: each partition keeps its best ``n``, so
    only ``n`` rows per partition reach the final step.
    """
    per_author = posts.groupBy("user_name").agg(F.count_distinct("post_id").alias("posts"))
    best = per_author.orderBy(F.col("posts").desc(), F.col("user_name").asc_nulls_last()).limit(n)
    return best.select(
        F.row_number()
        .over(Window.orderBy(F.col("posts").desc(), F.col("user_name").asc_nulls_last()))
        .cast("int")
        .alias("rank"),
        "user_name",
        "posts",
    )


def label_with_scorer(
    posts: DataFrame,
    scorer: Callable[[pd.Series], pd.Series],
    text_col: str = "post_text",
    threshold: float = rules.SENTIMENT_THRESHOLD,
) -> DataFrame:
    """Label posts with the analysis thresholds applied to a caller-supplied scorer.

    ``scorer`` maps a pandas Series of texts to a Series of polarities. It runs on the
    executors as an Arrow-batched pandas UDF; null text is ``NEUTRAL`` without calling it.
    """

    @F.pandas_udf(T.DoubleType())
    def _score(texts: pd.Series) -> pd.Series:
        out = pd.Series(0.0, index=texts.index, dtype="float64")
        present = texts.notna()
        if present.any():
            out[present] = pd.Series(scorer(texts[present].astype(str)), index=texts[present].index)
        return out

    t = F.col(text_col)
    label = F.when(t.isNull(), rules.NEUTRAL).otherwise(rules.sentiment_label(_score(t), threshold))
    return posts.withColumn("sentiment", label)


def lexicon_scorer(lexicon_rows) -> Callable[[pd.Series], pd.Series]:
    """A pandas scorer implementing the lexicon rule, for use with :func:`label_with_scorer`."""
    lex = text.Lexicon.from_rows(lexicon_rows)
    polar = {k: float(v) for k, v in lex.polar.items()}
    inten = {k: float(v) for k, v in lex.intensifier.items()}
    neg = {k: float(v) for k, v in lex.negator.items()}
    import re

    pattern = re.compile(text.WORD_PATTERN)

    def score_one(s: str) -> float:
        ws = pattern.findall(s.lower())
        parts = []
        for i, w in enumerate(ws):
            if w not in polar:
                continue
            m = inten.get(ws[i - 1], 1.0) if i >= 1 else 1.0
            n = 1.0
            if i >= 1 and ws[i - 1] in neg:
                n = neg[ws[i - 1]]
            elif i >= 2 and ws[i - 2] in neg:
                n = neg[ws[i - 2]]
            parts.append(max(-1.0, min(1.0, polar[w] * m * n)))
        return sum(parts) / len(parts) if parts else 0.0

    def scorer(texts: pd.Series) -> pd.Series:
        return texts.map(score_one)

    return scorer
