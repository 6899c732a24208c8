"""Removal of lines that many documents repeat.

The lines' hashes are counted once over the whole corpus.  The repeated ones
go into a sharded minimal perfect hash: every shard maps its hashes to slots
0..n-1 without storing them, and two plain arrays hold each slot's fingerprint
and document count.  Documents look their lines up in these arrays, so no text
and no line is ever joined.

A line's identity is a 128-bit hash of its key (blanks stripped at both ends,
A-Z lower-cased); half of it finds the slot, half is the fingerprint.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.batches import add_columns, emit_rows
from basketry.session import read_table, written

BLANKS = b" \t\n\r\x0b\x0c"
#: Hashes in one shard of the index; a shard is built by one task from about 20 bytes a hash.
SHARD_KEYS = 500_000
#: An index up to this size goes to every executor at once; a larger one in turns of this size.
BROADCAST_BYTES = 128 << 20

_GAMMA = 2.0
_STEP = 0x9E3779B97F4A7C15


def line_hashes(text: str | None) -> list[int]:
    """128-bit hash of each line's key, 0 for lines without one (blank lines are never counted)."""
    keys = (line.strip(BLANKS) for line in (text or "").encode().lower().split(b"\n"))
    return [xxhash.xxh3_128_intdigest(key) if key else 0 for key in keys]


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    x = keys + np.uint64(_STEP * (level + 1) % 2**64)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(32))) % np.uint64(size)


@dataclass
class Shard:
    """Minimal perfect hash of one shard's keys, with a fingerprint and a count per slot.

    Each level is a bit array in which exactly one key claims a set bit; keys
    that collide move on to the next level.  A key's slot is the number of set
    bits before its own.
    """

    levels: list[np.ndarray]
    ranks: list[np.ndarray]
    fingerprints: np.ndarray
    counts: np.ndarray

    @staticmethod
    def build(keys: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray) -> Shard:
        """``keys`` are distinct 64-bit hashes."""
        levels, left = [], keys
        while len(left):
            size = max(64, int(_GAMMA * len(left)))
            at = _slots(left, len(levels), size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        shard = Shard.of_levels(levels, np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int64))
        slot = shard.find(keys)
        shard.fingerprints[slot] = fingerprints
        shard.counts[slot] = counts
        return shard

    @staticmethod
    def of_levels(levels: list[np.ndarray], fingerprints: np.ndarray, counts: np.ndarray) -> Shard:
        ranks, before = [], 0
        for bits in levels:
            ranks.append(np.cumsum(bits, dtype=np.int32) - 1 + before)
            before += int(bits.sum())
        return Shard(levels, ranks, fingerprints, counts)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key, -1 for a key that no level holds; an unknown key may get any slot."""
        slot = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, (bits, rank) in enumerate(zip(self.levels, self.ranks, strict=True)):
            at = _slots(keys[open_], level, len(bits))
            hit = bits[at]
            slot[open_[hit]] = rank[at[hit]]
            open_ = open_[~hit]
        return slot

    def documents(self, keys: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        """In how many documents each line occurs, 0 for lines that are not in the index."""
        slot = self.find(keys)
        known = slot >= 0
        known[known] = self.fingerprints[slot[known]] == fingerprints[known]
        return np.where(known, self.counts[np.maximum(slot, 0)], 0) if len(self.counts) else np.zeros(len(keys), np.int64)

    def pack(self) -> dict:
        return {
            "sizes": [len(bits) for bits in self.levels],
            "bits": b"".join(np.packbits(bits).tobytes() for bits in self.levels),
            "fingerprints": self.fingerprints.tobytes(),
            "counts": self.counts.tobytes(),
        }

    @staticmethod
    def unpack(row) -> Shard:
        levels, at = [], 0
        for size in row["sizes"]:
            width = (size + 7) // 8
            packed = np.frombuffer(row["bits"], np.uint8, width, at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += width
        return Shard.of_levels(
            levels, np.frombuffer(row["fingerprints"], np.uint64), np.frombuffer(row["counts"], np.int64)
        )


def _halves(hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(h.to_bytes(16, "little") for h in hashes), np.uint64).reshape(-1, 2)
    return raw[:, 0], raw[:, 1]


def count_lines(docs: DataFrame) -> DataFrame:
    """key, fingerprint, docs: each distinct line's two hash halves and the documents that hold it.

    A task adds up a batch before it sends anything, so a line that a third of
    the corpus repeats costs one row per batch.
    """

    def start():
        def compute(texts):
            found: Counter[int] = Counter()
            for text in texts:
                found.update(set(line_hashes(text)))
            found.pop(0, None)
            keys, prints = _halves(list(found))
            return keys.view(np.int64), prints.view(np.int64), np.fromiter(found.values(), np.int64, len(found))

        return compute

    partial = emit_rows(docs, ["text"], "key long, fingerprint long, docs long", start)
    return partial.groupBy("key").agg(F.min("fingerprint").alias("fingerprint"), F.sum("docs").alias("docs"))


def build_index(counts: DataFrame, shards: int) -> DataFrame:
    """One row per shard of the index over ``count_lines`` rows."""

    def build(pdf):
        import pandas as pd

        shard = Shard.build(
            pdf["key"].to_numpy().view(np.uint64), pdf["fingerprint"].to_numpy().view(np.uint64), pdf["docs"].to_numpy()
        )
        return pd.DataFrame([{"shard": pdf["shard"].iloc[0], **shard.pack()}])

    return (
        counts.withColumn("shard", F.pmod("key", F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(build, "shard long, sizes array<long>, bits binary, fingerprints binary, counts binary")
    )


def _lookup(index: dict[int, Shard], shards: int, hashes: list[int]) -> np.ndarray:
    """Document count of each line, 0 where the index at hand does not hold it."""
    keys, prints = _halves(hashes)
    home = np.mod(keys.view(np.int64), shards)
    found = np.zeros(len(hashes), np.int64)
    for shard in np.unique(home) if len(index) > 1 else index:
        if shard in index:
            here = home == shard
            found[here] = index[shard].documents(keys[here], prints[here])
    return found


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold, plus ``n_lines`` and ``n_dropped``.

    Every copy of such a line goes; the other lines stay as they are, joined by
    newlines.  Lines compare without blanks at their ends and without ASCII
    case; blank lines always stay.  A null or empty text is one empty line and
    becomes ''.  All other columns pass through; ``n_lines`` and ``n_dropped``
    replace columns of those names.  An empty table gives an empty table.
    """
    repeated = written(count_lines(docs).where(F.col("docs") >= 2), "line-counts")
    shards = max(1, -(-repeated.count() // SHARD_KEYS))
    index = written(build_index(repeated, shards), "line-index")
    stored = "length(bits) + length(fingerprints) + length(counts)"
    size = index.agg(F.sum(F.expr(stored))).first()[0] or 0
    turns = -(-size // BROADCAST_BYTES) or 1
    if turns == 1:
        return _drop_with_index(docs, index, shards, min_docs)
    return _drop_in_turns(docs, index, shards, turns, min_docs)


def _keep(text: str | None, common) -> tuple[str, int, int]:
    lines = (text or "").split("\n")
    kept = [line for line, drop in zip(lines, common, strict=True) if not drop]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


KEPT = "text string, n_lines long, n_dropped long"


def _drop_with_index(docs: DataFrame, index: DataFrame, shards: int, min_docs: int) -> DataFrame:
    """One pass over the documents with the whole index, whose size is checked, on every executor."""
    held = docs.sparkSession.sparkContext.broadcast([row.asDict() for row in index.collect()])

    def start():
        arrays = {row["shard"]: Shard.unpack(row) for row in held.value}

        def compute(texts):
            hashes = [line_hashes(text) for text in texts]
            common = _lookup(arrays, shards, [h for own in hashes for h in own]) >= min_docs
            ends = np.cumsum([len(own) for own in hashes])
            return zip(*map(_keep, texts, np.split(common, ends[:-1])), strict=True) if texts else ([], [], [])

        return compute

    return add_columns(docs, ["text"], KEPT, start)


def _drop_in_turns(docs: DataFrame, index: DataFrame, shards: int, turns: int, min_docs: int) -> DataFrame:
    """For an index too large to send at once: each turn sends some shards and probes only the lines that live there."""
    spark = docs.sparkSession

    def hash_rows():
        def compute(ids, texts):
            rows = [(i, h) for i, text in zip(ids, texts, strict=True) for h in set(line_hashes(text)) - {0}]
            keys, prints = _halves([h for _, h in rows])
            return [i for i, _ in rows], keys.view(np.int64), prints.view(np.int64)

        return compute

    rows = emit_rows(docs, ["doc_id", "text"], "doc_id long, key long, fingerprint long", hash_rows)
    turn = F.pmod(F.pmod("key", F.lit(shards)), F.lit(turns))
    probes = written(rows.withColumn("turn", turn).repartition("turn", F.pmod("doc_id", F.lit(64))), "line-probes")
    found = None
    for k in range(turns):
        held = spark.sparkContext.broadcast([r.asDict() for r in index.where(F.pmod("shard", F.lit(turns)) == k).collect()])

        def probe(held=held):
            arrays = {row["shard"]: Shard.unpack(row) for row in held.value}

            def compute(ids, keys, prints):
                own = np.array(keys, np.int64), np.array(prints, np.int64)
                hashes = [(int(b) & (2**64 - 1)) << 64 | int(a) & (2**64 - 1) for a, b in zip(*own, strict=True)]
                common = _lookup(arrays, shards, hashes) >= min_docs
                return np.array(ids, np.int64)[common], own[0][common]

            return compute

        part = emit_rows(probes.where(F.col("turn") == k), ["doc_id", "key", "fingerprint"], "doc_id long, key long", probe)
        found = part if found is None else found.unionByName(part)
    common = written(found, "common-lines").groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("key").alias("_common"))
    joined = docs.join(common, docs["doc_id"] == common["_id"], "left").drop("_id")

    def start():
        def compute(texts, common):
            lows = [[h & (2**64 - 1) for h in line_hashes(text)] for text in texts]
            sets = [{k & (2**64 - 1) for k in own or ()} for own in common]
            flags = [[h in own for h in low] for low, own in zip(lows, sets, strict=True)]
            return zip(*map(_keep, texts, flags), strict=True) if texts else ([], [], [])

        return compute

    return add_columns(joined, ["text", "_common"], KEPT, start).drop("_common")


def run_drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts, dropped lines and the digest of the remaining text of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(docs, min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
