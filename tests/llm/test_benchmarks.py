"""The benchmark search against aligning every item with every text, on made-up texts."""

from __future__ import annotations

import random

import pytest

from basketry.llm import benchmarks


def fewest_edits(item: str, text: str) -> int:
    """Edits between an item and the place of a text that is most like it."""
    row = [0] * (len(text) + 1)
    for i, char in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (char != other), above[j] + 1, row[-1] + 1))
    return min(row)


def edited(rng, text, edits):
    chars = list(text)
    for _ in range(edits):
        at = rng.randrange(len(chars))
        chars[at : at + 1] = rng.choice(([], [rng.choice("xyz")], [chars[at], rng.choice("xyz")]))
    return "".join(chars)


def letters(rng, n):
    return "".join(rng.choice("abcdefghij ") for _ in range(n))


def least(found):
    """(text, item) -> the fewest edits among the places found."""
    best = {}
    for doc, item, _, _, edits in found:
        best[doc, item] = min(edits, best.get((doc, item), edits))
    return best


@pytest.mark.parametrize("pairs, common", [(benchmarks.PAIRS, benchmarks.COMMON), (50, 1)])
def test_items_of_all_lengths_equal_full_alignment(monkeypatch, pairs, common):
    """Also with few pairs at a time, and with nearly every q-gram held to be common."""
    monkeypatch.setattr(benchmarks, "PAIRS", pairs)
    monkeypatch.setattr(benchmarks, "COMMON", common)
    rng = random.Random(4)
    items = [letters(rng, n) for n in [*range(8, 42), 60, 95]] + ["a" * 30, "ab" * 12, "shared words " * 3]
    texts = [letters(rng, 60) + edited(rng, item, len(item) // 10 + rng.randint(-1, 1)) + letters(rng, 40) for item in items]
    texts += ["", "a", "a" * 200, "ba" * 50, "shared words " * 9, items[-4]]
    want = {
        (d, i): fewest_edits(item, text)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
        if fewest_edits(item, text) <= len(item) // 10
    }
    docs = [benchmarks.characters(t) for t in texts]
    groups = benchmarks.items_by_gram(list(enumerate(items)), 0.1)
    assert {g.q for g in groups} == {5, 6, 7, 8}
    assert least(m for g in groups for m in benchmarks.Finder(g).find(docs)) == want


def test_a_long_text_of_equal_characters(spark):
    docs = spark.createDataFrame([(1, "a" * 1_000_000), (2, "b" * 1000)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a" * 100)], "item_id long, text string")
    found = benchmarks.find_benchmark_passages(docs, items)
    assert found.where("doc_id = 1 and item_id = 7 and edits = 0 and end - start = 100").count() == found.count() > 40_000
