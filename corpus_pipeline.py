"""From raw documents to packed training sequences, in four stages.

Each stage takes all documents that the one before it kept, is written as Parquet to the shared
folder, and is read again by the next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakemarts.llm import fertility, language_mix, packing, simhash
from lakemarts.session import join_path, work_dir


def in_one_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which one known language makes up half or more."""
    return language_mix.documents_in_one_language(docs, language_mix.learn_from_documents(docs))


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of any length that pass the quality rules, in the bands learnt from ``labels``."""
    labels = spark.read.parquet(join_path(sf_dir, "labels.parquet"))
    return fertility.good_documents_by_labels(docs, labels, fertility.read_model(), min_words=1)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: 3-word shingles, at most 2 differing bits."""
    return simhash.without_near_duplicates(docs, shingle_words=3, radius=2)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of the documents lies in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.read_definition(), capacity=2048)


STAGES = [
    ("language", in_one_language),
    ("quality", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns what the last one gives."""
    docs = spark.read.parquet(join_path(sf_dir, "documents.parquet"))
    folder = work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = join_path(folder, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
