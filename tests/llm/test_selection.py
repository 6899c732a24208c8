"""Clustering, resampling and sharding against brute-force versions, on made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from basketry.llm import clusters, resampling, sharding

VECTORS = "vec_id long, embedding array<float>, cluster string"


def made_vectors(n: int, dimensions: int, spread: float = 1.0):
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, dimensions))
    return [(i, (middles[i % 6] + spread * rng.normal(size=dimensions)).astype(np.float32).tolist(), "own") for i in range(n)]


def plain_clusters(rows, k: int, rounds: int, seed: int, dimensions: int, scale: int = 256):
    """(vec_id, cluster, distance) by comparing every vector with every centroid in every round."""
    usable = [(i, [math.floor(scale * x) for x in v]) for i, v, _ in rows
              if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    usable.sort(key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in usable[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in usable:
            members[nearest(v)[1]].append(v)
        for j, found in members.items():
            centroids[j] = [sum(x) // len(found) for x in zip(*found, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in usable), centroids


@pytest.mark.parametrize("rounds", [0, 1, 6])
def test_clusters_equal_plain_comparison(spark, rounds):
    rows = made_vectors(240, 5)
    # Made-up odd rows: missing, too short, with a null or without an end; repeated; equal vectors with other ids.
    rows += [(900, None, "own"), (901, [1.0], "own"), (902, [1.0, None, 0.0, 0.0, 0.0], "own"), (903, [math.inf] * 5, "own"),
             (904, [math.nan] * 5, "own"), (905, [0.0] * 5, "own"), rows[3], (906, rows[3][1], "own"), (907, rows[3][1], "own")]
    found, centroids = clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS), clusters=9, rounds=rounds, dimensions=5)
    want, want_centroids = plain_clusters(rows, 9, rounds, 2, 5)
    assert sorted(map(tuple, found.collect())) == want
    assert centroids.tolist() == want_centroids


def test_few_and_no_vectors(spark):
    rows = made_vectors(3, 5)
    found, centroids = clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS), dimensions=5)
    assert sorted(r["distance"] for r in found.collect()) == [0, 0, 0] and len(centroids) == 3
    found, centroids = clusters.cluster_vectors(spark.createDataFrame([], VECTORS), dimensions=5)
    assert found.count() == 0 and len(centroids) == 0
    one, _ = clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS), clusters=1, dimensions=5)
    assert {r["cluster"] for r in one.collect()} == {0}


def test_huge_components_stay_exact(spark):
    rows = [(i, [s * 1e30, float(i)], "own") for i, s in enumerate([1, 1, -1, -1])]
    found, centroids = clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS), clusters=2, dimensions=2)
    by = {r["vec_id"]: r["cluster"] for r in found.collect()}
    assert by[0] == by[1] and by[2] == by[3]
    assert set(abs(c[0]) for c in centroids.tolist()) == {clusters.LARGEST} or by[0] == by[2]


def test_bounds_leave_most_settled_vectors_unmeasured():
    rng = np.random.default_rng(1)
    middles = rng.integers(-4000, 4000, (8, 16))
    points = np.repeat(middles, 50, axis=0) + rng.integers(-20, 20, (400, 16))
    history = np.stack([middles, middles + rng.integers(-5, 5, middles.shape)])
    zero = np.zeros(400, np.int64)
    state = [np.zeros(400, np.int32), zero.copy(), np.zeros(400, np.int32), zero.copy(), np.zeros(400, np.int32)]
    clusters.Assignment(history[:1]).update(points, *state, settle=False)
    clusters.Assignment(history).update(points, *state, settle=False)
    assert (state[4] == 0).all(), "every vector keeps its first full measurement"
    assert (state[0] == np.repeat(np.arange(8), 50)).all()


# --- resampling ----------------------------------------------------------------------

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text, longest):
    words = WORD.findall((text or "").encode().lower().decode())
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(docs, target, percent, min_words, longest, buckets, seed):
    place = lambda f: crc32(f.encode()) % buckets
    features = {i: plain_features(t, longest) for i, t in docs}
    own = Counter(place(f) for _, fs in features.values() for f in fs)
    wanted = Counter(place(f) for t in target for f in plain_features(t, longest)[1])
    gain = lambda b: math.floor(1000 * math.log(
        (wanted[b] + 1) * (own.total() + buckets) / ((own[b] + 1) * (wanted.total() + buckets))))
    rows = {}
    for i, (n, fs) in features.items():
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(place(f)) for f in fs)
        rows[i] = [i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    eligible = sorted((i for i in rows if features[i][0] >= min_words), key=lambda i: (-rows[i][3], i))
    for rank, i in enumerate(eligible[: percent * len(eligible) // 100], 1):
        rows[i][4] = rank
    return sorted(map(tuple, rows.values()))


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_plain_version(spark, monkeypatch, longest):
    monkeypatch.setattr(resampling, "PORTION", 50)
    rng = random.Random(3)
    vocabulary = ["the", "Ärger", "ÉTÉ", "x86", "it's", "猫", "cat", "DOG", "tree-top", "İzmir"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(80)]
    texts += [None, "", " \n\t", "one\x00two", texts[0], texts[0], "word " * 5000]
    docs = list(enumerate(texts))
    target = ["the cat, the dog", None, "cat x86"]
    found = resampling.draw_like(
        spark.createDataFrame([(*d, "own") for d in docs], "doc_id long, text string, weight string"),
        spark.createDataFrame([(t,) for t in target], "text string"),
        percent=30, min_words=10, longest=longest, buckets=97,
    )
    assert sorted(map(tuple, found.collect())) == plain_draw(docs, target, 30, 10, longest, 97, 2024)


def test_draw_from_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    target = spark.createDataFrame([], "text string")
    assert resampling.draw_like(docs, target).count() == 0


# --- shards --------------------------------------------------------------------------


def test_shards_hold_every_source_in_proportion(spark):
    rows = [(i, f"text {i % 900}", "hot" if i % 3 else f"s{i % 7}", "own") for i in range(1203)]
    rows += [(5000 + i, None, None, "own") for i in range(20)] + [rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot string").repartition(7)
    found = sharding.interleaved_shards(docs, shards=5).collect()
    assert Counter((r["doc_id"], r["text"], r["source"]) for r in found) == Counter(r[:3] for r in rows)
    sizes = Counter(r["shard"] for r in found)
    assert set(sizes) == set(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r["slot"] for r in found if r["shard"] == shard) == list(range(n))
    for source, n in Counter(r[2] for r in rows).items():
        held = [sum(r["shard"] == s and r["source"] == source for r in found) for s in range(5)]
        assert max(held) - min(held) <= 3 and sum(held) == n
    again = sharding.interleaved_shards(docs.repartition(3), shards=5).collect()
    place = lambda rs: Counter((r["doc_id"], r["shard"], r["slot"]) for r in rs)
    assert place(found) == place(again), "the same rows get the same places"


def test_copies_share_a_shard_unless_cut(spark):
    rows = [(i, f"text {i % 100}", "a") for i in range(1000)]
    found = sharding.interleaved_shards(spark.createDataFrame(rows, "doc_id long, text string, source string"), shards=4)
    split = [r for r in found.groupBy("text").agg({"shard": "max", "*": "count"}).collect()]
    spread = found.groupBy("text").agg({"shard": "min"}).collect()
    low = {r[0]: r[1] for r in spread}
    assert len(split) == 100 and sum(r["max(shard)"] != low[r["text"]] for r in split) <= 3


def test_few_rows_and_none(spark):
    two = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "doc_id long, text string, source string")
    assert sorted(r["slot"] for r in sharding.interleaved_shards(two).collect()) == [0, 0]
    assert sharding.interleaved_shards(two.where("false")).count() == 0
