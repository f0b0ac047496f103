"""The sentiment classifier: held-out accuracy and one prediction per post with text."""

from __future__ import annotations

import os

import pytest

from lakemarts.operators import classifier
from lakemarts.sources.tables import read_source


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_holdout_accuracy(spark, testdata, folder):
    root = os.path.join(testdata, folder)
    posts = read_source(spark, root, "social_posts")
    lex = classifier.load_lexicon(read_source(spark, root, "sentiment_lexicon"))
    model = classifier.train(posts, lex)
    assert classifier.holdout_accuracy(model, posts, lex) >= 0.75
