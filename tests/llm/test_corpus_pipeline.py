"""All stages over a small test table and over odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_narrow_the_documents(spark, testdata, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    root = os.path.join(testdata, folder)
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns, name
        kept = docs.count()
        assert 0.6 * rows < kept <= rows, name
        rows = kept
    packed = corpus_pipeline.run(spark, root)
    assert packed.select("doc_id").distinct().count() == rows
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 2048").count() == 0
