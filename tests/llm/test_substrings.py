"""Exact removal of repeated byte strings, against a count of every window."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql.classic.dataframe import DataFrame

from basketry.llm import substrings

SCHEMA = "doc_id long, text string, kept int"


def by_counting(texts: list[str | None]) -> list[tuple[int, int, int, str]]:
    data = [(t or "").encode() for t in texts]
    n = substrings.LENGTH
    windows = Counter(d[i : i + n] for d in data for i in range(len(d) - n + 1))
    out = []
    for d in data:
        gone = bytearray(len(d) + 1)
        for i in range(len(d) - n + 1):
            if windows[d[i : i + n]] > 1:
                gone[i : i + n] = b"\1" * n
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        out.append((len(d), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts(seed: int) -> list[str | None]:
    """Random words with shared passages, chained edits, periodic runs and texts around the limit."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    fresh = lambda n: " ".join(word() for _ in range(n))
    passages = [fresh(60) for _ in range(4)]
    texts: list[str | None] = [None, "", "a" * 199, "a" * 200, "a" * 201, "ab" * 300, fresh(20)]
    for _ in range(60):
        p = rng.choice(passages)
        cut = rng.randint(0, len(p) // 2)
        texts.append(fresh(rng.randint(0, 30)) + p[cut:] + fresh(rng.randint(0, 30)))
    text = fresh(200)
    for _ in range(10):
        at = rng.randrange(len(text))
        text = text[:at] + "#" + text[at + 1 :]
        texts.append(text)
    return texts


def digests(spark, texts):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA)
    rows = substrings.remove_repeats(docs).orderBy("doc_id").collect()
    return [(r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in rows]


def test_equals_a_count_of_every_window(spark):
    texts = made_up_texts(1)
    assert digests(spark, texts) == by_counting(texts)


def test_large_anchors_are_counted_by_windows(spark, monkeypatch):
    monkeypatch.setattr(substrings, "ARRAY_SIZE", 3)
    texts = made_up_texts(2)
    assert digests(spark, texts) == by_counting(texts)


def test_a_passage_in_many_surroundings_takes_few_rows_each(spark, monkeypatch):
    """Made-up documents that all hold one passage, each between words of its own."""
    rng = random.Random(3)
    own = lambda: "".join(rng.choice("abcdefgh ") for _ in range(300))
    passage, stored = own() + own(), []

    def keep(df, name):
        stored.append(written(df, name))
        return stored[-1]

    written = substrings.written
    monkeypatch.setattr(substrings, "written", keep)
    monkeypatch.setattr(substrings, "ARRAY_SIZE", 50)
    texts = [own() + passage[rng.randint(0, 99) :] + own() for _ in range(150)]
    assert digests(spark, texts) == by_counting(texts)
    anchors = stored[0].count()
    assert max(table.count() for table in stored) <= 6 * anchors


def test_the_driver_gets_no_row_per_repeated_anchor(spark, monkeypatch):
    """A made-up text of a megabyte, twice: over ten thousand anchors repeat."""
    brought = []

    def watch(name):
        method = getattr(DataFrame, name)

        def call(self, *args):
            brought.append(method(self, *args))
            return brought[-1]

        monkeypatch.setattr(DataFrame, name, call)

    watch("collect")
    watch("toPandas")
    text = random.Random(4).randbytes(500_000).hex()
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    substrings._filter(docs)
    assert 0 < max(map(len, brought)) <= 4096


def test_empty_table(spark):
    assert digests(spark, []) == []


def test_repeats_hold_all_occurrences():
    left, right = [b"xa", b"xb", b"y"], [b"hello world", b"hello worms", b"hello"]
    found = set((l, r, tuple(sorted(o))) for l, r, o in substrings.maximal_repeats(left, right, 5))
    assert found == {(1, 9, (0, 1)), (0, 5, (0, 1, 2))}
