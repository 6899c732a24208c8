"""Spend around reviews, suggested label words and anonymised tables, on real and odd tables."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pytest

from basketry.operators import purchases, review_effects
from basketry.session import read_table
from basketry.sinks.versions import VersionedTables
from tests.conftest import data_dir
from tests.helpers import assert_same, duck


def folder(sf):
    return os.path.join(os.path.dirname(data_dir("sf0.01")), sf)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_spend_around_reviews_matches_sql(spark, sf):
    found = review_effects.run_spend_around_reviews(spark, folder(sf))
    assert_same(found, duck(folder(sf)), review_effects.SPEND_AROUND_REVIEWS_SQL)
    assert found.where("spend_before > 0 and spend_after > 0").count() > 0


def chosen_words(rows):
    """The greedy choice over (text, label) rows, counting everything anew each turn."""
    held = [({w for w in re.split(r"[\W_]+", text.lower()) if w}, label) for text, label in rows]
    right, words = sum(label == 0 for _, label in held), []
    while True:
        gains = Counter()
        for tokens, label in held:
            if not tokens & {w for w, *_ in words}:
                gains.update({w: 1 if label else -1 for w in tokens})
        best = min(gains, key=lambda w: (-gains[w], w.encode()), default=None)
        if best is None or gains[best] <= 0:
            return words
        right += gains[best]
        words.append((best, gains[best], right, len(rows)))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_suggested_words_equal_plain_counting(spark, sf):
    rows = duck(folder(sf)).execute(
        "SELECT DISTINCT ON (review_id) review_text, sentiment_label FROM movie_reviews "
        "WHERE review_text IS NOT NULL AND sentiment_label IS NOT NULL"
    ).fetchall()
    got = review_effects.run_suggest_label_words(spark, folder(sf)).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in got] == chosen_words(rows) and [r["rank"] for r in got] == list(range(1, len(got) + 1))


def test_no_labelled_review_suggests_nothing(spark):
    reviews = spark.createDataFrame([(1, None, 1), (2, "good", None)], "review_id long, review_text string, sentiment_label int")
    assert review_effects.suggest_label_words(reviews).count() == 0
