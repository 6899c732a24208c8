"""The sentiment model: one row per review, probabilities in range, hold-out accuracy."""

from __future__ import annotations

import os

import pytest

from basketry.operators import sentiment
from basketry.session import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_sentiment_model(spark, sf):
    d = os.path.join(os.path.dirname(data_dir("sf0.01")), sf)
    reviews = read_table(spark, d, "movie_reviews")
    pred = sentiment.review_sentiment_model(reviews).cache()
    n_ids = reviews.select("review_id").distinct().count()
    assert pred.count() == n_ids
    assert pred.select("review_id").distinct().count() == n_ids
    bad = pred.where("probability < 0 OR probability > 1 OR probability IS NULL").count()
    assert bad == 0
    acc = sentiment.hold_out_accuracy(pred, reviews).first()
    print(sf, acc)
    if acc.rows >= 100:
        assert acc.accuracy >= 0.80
