"""Draws the documents that read most like a target, by importance weights on hashed word counts.

Texts are lower-cased (A to Z) and split into words by a tokenizer's regular
expression, untrained, which also tells where in the text each word stands.
Windows from one word's start to another's end are the features, and each falls
into one of a fixed number of buckets by its checksum.  The buckets of all
documents and of all target texts are counted; a bucket's gain is the logarithm
of how much more frequent it is in the target.  A document's weight is the sum
of its features' gains.

Adding Gumbel noise to the weights and taking the highest scores draws without
replacement, in proportion to the exponentiated weights.  The noise comes from a
hash of the document's id, so a draw can be repeated.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from basketry.llm.batches import emit_rows
from basketry.operators.keys import dense_ids
from basketry.session import read_table, written

#: Characters between words of lower-cased text: all of ASCII but letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Texts are split in portions of about this many characters, each ending between words.
PORTION = 1 << 13


def portions(text: str) -> Iterator[str]:
    """A lower-cased ``text`` in order, cut between words."""
    gap, begin = re.compile(BETWEEN), 0
    while begin < len(text):
        end = gap.search(text, begin + PORTION)
        yield text[begin : end.end() if end else len(text)]
        begin = end.end() if end else len(text)


def word_splitter():
    """A function from a text to its lower-cased words, in lists of a bounded number of characters."""
    split = Split(Regex(BETWEEN), "removed")

    def words(text: str | None) -> Iterator[list[tuple[str, tuple[int, int]]]]:
        for portion in portions((text or "").encode().lower().decode()):
            yield split.pre_tokenize_str(portion)

    return words


def feature_buckets(text: str | None, words, longest: int, buckets: int) -> tuple[int, list[np.ndarray]]:
    """The number of words, and the bucket of every run of 1 to ``longest`` words, joined by one space."""
    n, found, carried = 0, [], []
    for pieces in words(text):
        parts = [w.encode() for w, _ in pieces]
        n += len(parts)
        parts = carried + parts
        line = b" ".join(parts)
        ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64) - 1
        starts = np.concatenate([[0], ends[:-1] + 1]) if len(parts) else ends
        for run in range(1, longest + 1):
            # Runs that end in the words carried over were counted with the portion before.
            first = max(len(carried) - run + 1, 0)
            spans = zip(starts[first : len(parts) - run + 1].tolist(), ends[first + run - 1 :].tolist(), strict=True)
            found.append(np.fromiter((crc32(line[a:b]) for a, b in spans), np.int64) % buckets)
        carried = parts[len(parts) - longest + 1 :] if longest > 1 else []
    return n, found


def bucketed(texts: DataFrame, id_column: str, longest: int, buckets: int) -> DataFrame:
    """id, n_words, buckets (one entry for every feature) of every text; a null text has none."""

    def start():
        words = word_splitter()

        def compute(ids, batch):
            counts, found = zip(*(feature_buckets(t, words, longest, buckets) for t in batch), strict=True) if ids else ((), ())
            return ids, counts, [np.concatenate(f) if f else np.zeros(0, np.int64) for f in found]

        return compute

    keyed = texts.select(F.col(id_column).alias("id"), F.col("text").alias("text"))
    kind = keyed.schema["id"].dataType.simpleString()
    return emit_rows(keyed, ["id", "text"], f"id {kind}, n_words long, buckets array<int>", start)


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counts = np.zeros(buckets)
    for bucket, n in features.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's frequency in the target over that in the documents, one added to each count."""
    buckets, own_all, target_all = len(own), own.sum(), target.sum()
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (own_all + buckets) / ((s + 1) * (target_all + buckets))))
            for s, t in zip(own.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def weighed(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of the features' gains (0 without features)."""
    schema = "doc_id long, n_words long, n_features long, weight long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("buckets")
            many = found.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            totals = np.concatenate([[0], np.cumsum(gains[found.flatten().to_numpy()])])
            ends = np.cumsum(many)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), pa.array(many), pa.array(totals[ends] - totals[ends - many])],
                names=["doc_id", "n_words", "n_features", "weight"],
            )

    return features.mapInArrow(run, schema)


def noise(seed: int) -> F.Column:
    """Thousandths of Gumbel noise, fixed by the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296)))


def draw_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """doc_id, n_features, weight, score and rank of every document; rank is null for those not drawn.

    Drawn are ``percent`` of the documents with ``min_words`` words or more.
    ``docs`` has doc_id (unique) and text, ``target`` has text; further columns
    are ignored, and null texts have no words.  Equal scores rank by doc_id.
    Without target texts, documents of frequent words weigh less.
    """
    features = written(bucketed(docs, "doc_id", longest, buckets), "features")
    wanted = bucketed(target.withColumn("id", F.lit(0)), "id", longest, buckets)
    gains = bucket_gains(bucket_counts(features, buckets), bucket_counts(wanted, buckets))
    scored = weighed(features, gains).withColumn("score", F.col("weight") + noise(seed))
    eligible = F.col("n_words") >= min_words
    ranked = dense_ids(scored, [eligible.desc(), F.col("score").desc(), "doc_id"], "rank")
    drawn = percent * ranked.where(eligible).count() // 100
    return ranked.select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    )


def run_draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, those that read most like the benchmark texts."""
    return draw_like(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
