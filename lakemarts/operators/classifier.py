"""A post sentiment classifier learned from the human-annotated posts.

Spark ML end to end. Features are four numbers from the sentiment word list (mean polarity,
positive mass, negative mass and the count of polar words), optionally with hashed a-z word
and word-bigram frequencies. Multinomial logistic regression learns how these map to the
annotators' labels, which are noisy. Training and scoring run on the executors; the fitted
model is a small vector of coefficients.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    NGram,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemarts.functions import text
from lakemarts.session import materialize

LABELS = ["POSITIVE", "NEGATIVE", "NEUTRAL"]


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One row per ``post_id``: the earliest delivery that has text."""
    order = F.struct(F.col("post_text").isNull(), F.col("ingested_at"))
    return posts.groupBy("post_id").agg(
        F.min_by("post_text", order).alias("post_text"),
        F.min_by("annotated_sentiment", order).alias("annotated_sentiment"),
    )


LEXICON_FEATURES = ["lex_polarity", "lex_positive", "lex_negative", "lex_count"]


def _features(df: DataFrame, lex: text.Lexicon) -> DataFrame:
    """``df`` plus what the pipeline reads; ``tokens`` are only computed for pipelines that use words."""
    tokens = F.coalesce(text.words("post_text"), F.array().cast("array<string>"))
    return text.polarity_features(df.withColumn("tokens", tokens), "post_text", lex)


def build_pipeline(
    num_features: int = 1 << 14, reg: float = 0.0, use_words: bool = False, max_iter: int = 30
) -> Pipeline:
    """Features -> label index -> multinomial logistic regression.

    By default only the four word-list features are used: on the annotated posts (whose
    labels disagree with the fixed polarity thresholds about a quarter of the time) the
    learned boundaries generalise best. ``use_words`` adds hashed word and bigram counts.
    """
    stages = []
    inputs = list(LEXICON_FEATURES)
    if use_words:
        stages += [
            NGram(n=2, inputCol="tokens", outputCol="bigrams"),
            HashingTF(inputCol="tokens", outputCol="tf1", numFeatures=num_features),
            HashingTF(inputCol="bigrams", outputCol="tf2", numFeatures=num_features),
        ]
        inputs = ["tf1", "tf2"] + inputs
    stages += [
        VectorAssembler(inputCols=inputs, outputCol="features"),
        StringIndexer(inputCol="annotated_sentiment", outputCol="label", stringOrderType="alphabetAsc"),
        LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=max_iter, tol=1e-4),
    ]
    return Pipeline(stages=stages)


def split(posts: DataFrame, lex: text.Lexicon, holdout_mod: int = 5) -> tuple[DataFrame, DataFrame]:
    """Annotated posts split by ``post_id``: training where ``post_id % mod != 0``, else held out."""
    annotated = _features(distinct_posts(posts), lex).where(F.col("annotated_sentiment").isNotNull())
    held = F.pmod(F.col("post_id"), F.lit(holdout_mod)) == 0
    return annotated.where(~held), annotated.where(held)


def load_lexicon(lexicon: DataFrame) -> text.Lexicon:
    return text.collect_lexicon(lexicon)


def train(posts: DataFrame, lex: text.Lexicon, holdout_mod: int = 5, **params) -> PipelineModel:
    training, _ = split(posts, lex, holdout_mod)
    return build_pipeline(**params).fit(training)


def _predict_distinct(model: PipelineModel, distinct: DataFrame, lex: text.Lexicon) -> DataFrame:
    indexer = next(st for st in model.stages if isinstance(st, StringIndexerModel))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=indexer.labels)
    features = _features(distinct, lex).withColumn("annotated_sentiment", F.lit(None).cast("string"))
    return to_label.transform(model.transform(features))


def predict(model: PipelineModel, posts: DataFrame, lex: text.Lexicon) -> DataFrame:
    """``(post_id, predicted_sentiment)`` for every distinct post with non-empty text."""
    distinct = distinct_posts(posts).where(F.col("post_text").isNotNull() & (F.length("post_text") > 0))
    return _predict_distinct(model, distinct.select("post_id", "post_text"), lex).select("post_id", "predicted_sentiment")


def holdout_accuracy(model: PipelineModel, posts: DataFrame, lex: text.Lexicon, holdout_mod: int = 5) -> float:
    """Share of held-out annotated posts whose prediction equals the annotation."""
    _, held = split(posts, lex, holdout_mod)
    preds = _predict_distinct(
        model, held.select("post_id", "post_text", F.col("annotated_sentiment").alias("truth")), lex
    )
    row = preds.agg(F.avg((F.col("predicted_sentiment") == F.col("truth")).cast("double")).alias("acc")).first()
    return float(row.acc) if row.acc is not None else float("nan")


def train_and_predict(
    posts: DataFrame, lex: text.Lexicon, holdout_mod: int = 5, use_words: bool = False, **params
) -> DataFrame:
    """Fit on the training posts and label every distinct post with non-empty text.

    Posts are deduplicated and featurised once; the feature table, checkpointed to the
    shared checkpoint folder, feeds both the fit and the predictions. It holds numbers and
    labels only, and the words of a post where the model uses them.
    """
    columns = ["post_id", "annotated_sentiment", *LEXICON_FEATURES, *(["tokens"] if use_words else [])]
    has_text = F.coalesce(F.length("post_text") > 0, F.lit(False)).alias("has_text")
    features = materialize(_features(distinct_posts(posts), lex).select(*columns, has_text))
    training = features.where(
        F.col("annotated_sentiment").isNotNull() & (F.pmod(F.col("post_id"), F.lit(holdout_mod)) != 0)
    )
    model = build_pipeline(use_words=use_words, **params).fit(training)
    indexer = next(st for st in model.stages if isinstance(st, StringIndexerModel))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=indexer.labels)
    scoring = features.where("has_text").withColumn("annotated_sentiment", F.lit(None).cast("string"))
    return to_label.transform(model.transform(scoring)).select("post_id", "predicted_sentiment")
