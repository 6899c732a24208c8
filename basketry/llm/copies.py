"""Near-duplicate documents by HyperMinHash signatures, confirmed on the full shingle sets.

A document's shingles fall into 128 buckets by their hash.  Of each bucket only
the smallest hash counts, and of that only its leading zeros and ten bits after
them: two bytes a register.  Documents that agree in four neighbouring
registers meet, the share of equal registers (corrected for registers that
agree by chance) estimates their similarity, and pairs that may reach the
threshold are confirmed on their whole texts.

Documents with equal shingle sets count as one from the start.  Where many
meet, each is compared with one of them and joined to its component, so a large
group of copies costs one comparison per copy rather than one per pair.

Documents that meet and are still apart afterwards mostly share a passage that
many others hold too.  They are compared further only where they share rare
shingles: with all shingles in one order, the rarest first, two sets that reach
the threshold have one in common among the first quarter of each.  A passage that
is common comes later in that order and brings no documents together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.batches import emit_rows
from basketry.operators.components import component_labels
from basketry.session import read_table, written

WORDS, PERCENT = 5, 75
REGISTERS, BAND, MANTISSA = 128, 4, 10
#: An estimate may fall this far below the threshold before a pair is given up: over five standard deviations.
SLACK = 0.25
#: Document ids up to this number are broadcast (8 bytes each) to pick the texts that a comparison needs.
BROADCAST_IDS = 4_000_000

#: Pairs whose shingle sets a task holds at a time.
PAIRS_AT_ONCE = 256
#: Times that the documents of a bucket are each compared with one of them.
TURNS = 2

_BITS = 64 - REGISTERS.bit_length() + 1
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
#: For each register the order in which it looks for a filled one: itself, then the others at random.
_BORROW = np.array([sorted(np.random.default_rng(k).permutation(REGISTERS), key=lambda r: r != k) for k in range(REGISTERS)])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: Texts of this many bytes are hashed at a time; a longer text alone.
SLICE_BYTES = 250_000
_BASE = 0x2545F4914F6CDD1D
#: A random number for every byte, the same for both cases of a letter.
_BYTES = _mixed(np.arange(1, 257, dtype=np.uint64) * _FACTORS[0])
_BYTES[ord("A") : ord("Z") + 1] = _BYTES[ord("a") : ord("z") + 1]
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@lru_cache(maxsize=2)
def _power_table(base: int, size: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, base, np.uint64)]), dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, modulo 2**64."""
    return _power_table(base, 1 << max(n, 2 * SLICE_BYTES).bit_length())[:n]


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of some bytes starts, and its hash: a polynomial in its bytes, without ASCII case."""
    edges = np.flatnonzero(np.diff(_BLANK[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * _powers(_BASE, len(data)), dtype=np.uint64)])
    return starts, _mixed((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2**64), len(data))[starts])


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """Distinct 64-bit hashes of each text's runs of five words; a shorter text is one run, no words give none.

    Words are separated by ASCII blanks and compared without ASCII case.
    """
    for own in _slices(texts):
        starts, words = _word_hashes(np.frombuffer(b" ".join([*own, b""]), np.uint8))
        begins = np.cumsum([0, *(len(text) + 1 for text in own)])
        runs = np.full(max(0, len(words) - WORDS + 1), WORDS, np.uint64)
        for k in range(WORDS):
            runs += words[k : k + len(runs)] * _FACTORS[k]
        runs = _mixed(runs)
        first = np.searchsorted(starts, begins).tolist()
        for begin, end in pairwise(first):
            if end - begin >= WORDS:
                found = np.sort(runs[begin : end - WORDS + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                few = words[begin:end]
                yield _mixed(np.array([len(few) + (few * _FACTORS[: len(few)]).sum()], np.uint64))[: len(few)]


def _slices(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    own, size = [], 0
    for text in texts:
        own.append((text or "").encode())
        size += len(own[-1])
        if size >= SLICE_BYTES:
            yield own
            own, size = [], 0
    if own:
        yield own


def shingles(text: str | None) -> np.ndarray:
    """The set of one text."""
    return next(shingle_sets([text]))


def signatures(sets: list[np.ndarray]) -> list[bytes]:
    """Of each set 128 two-byte registers: six bits of leading zeros, ten of mantissa."""
    smallest = np.full((len(sets), REGISTERS), 2**64 - 1, np.uint64)
    for row, hashes in zip(smallest, sets, strict=True):
        # A set is sorted: in descending order, the last hash that a bucket is given is its smallest.
        falling = hashes[::-1]
        row[(falling & np.uint64(REGISTERS - 1)).view(np.int64)] = falling >> np.uint64(REGISTERS.bit_length() - 1)
    filled = smallest != 2**64 - 1
    for k in np.flatnonzero(~filled.all(axis=1) & filled.any(axis=1)):
        empty = np.flatnonzero(~filled[k])
        orders = _BORROW[empty]
        smallest[k, empty] = smallest[k, orders[np.arange(len(empty)), filled[k][orders].argmax(axis=1)]]
    mantissa, exponent = np.frexp(np.maximum(smallest, 1).astype(float))
    zeros = np.clip(_BITS - exponent, 0, 63).astype(np.uint16)
    registers = zeros << np.uint16(MANTISSA) | ((2 * mantissa - 1) * 2**MANTISSA).astype(np.uint16)
    return [row.tobytes() for row in registers]


def signature(hashes: np.ndarray) -> bytes:
    """The registers of one set."""
    return signatures([hashes])[0]


def _chance(sizes_a: np.ndarray, sizes_b: np.ndarray) -> np.ndarray:
    """Probability that the registers of two unrelated sets are equal, by their sizes."""
    bounds = 0.5 ** np.arange(65)

    def at_level(sizes):
        above = (1 - bounds) ** np.maximum(sizes[:, None] / REGISTERS, 1)  # the smallest hash lies above each bound
        return above[:, 1:] - above[:, :-1]

    return (at_level(sizes_a) * at_level(sizes_b)).sum(axis=1) / 2**MANTISSA


def estimates(a: list[bytes], b: list[bytes], sizes_a: list[int], sizes_b: list[int]) -> np.ndarray:
    """Jaccard similarity of pairs of signatures, corrected for collisions of the shortened registers."""
    left = np.frombuffer(b"".join(a), np.uint16).reshape(-1, REGISTERS)
    right = np.frombuffer(b"".join(b), np.uint16).reshape(-1, REGISTERS)
    chance = _chance(np.array(sizes_a), np.array(sizes_b))
    return ((left == right).mean(axis=1) - chance) / (1 - chance)


def _sets(docs: DataFrame) -> DataFrame:
    def start():
        def compute(ids, texts):
            sets = list(shingle_sets(texts))
            digests = [xxhash.xxh3_128_digest(s.tobytes()) for s in sets]
            return ids, [len(s) for s in sets], digests, signatures(sets)

        return compute

    return emit_rows(docs, ["doc_id", "text"], "doc_id long, n_shingles long, digest binary, registers binary", start)


def _bands(nodes: DataFrame) -> DataFrame:
    """bucket, id, component: where a document meets others, once per band of registers."""

    def start():
        bands = REGISTERS // BAND

        def compute(ids, components, registers):
            raw = np.frombuffer(b"".join(registers), np.uint64).reshape(-1, bands)
            buckets = _mixed(raw * _FACTORS[0] + np.arange(bands, dtype=np.uint64))
            return buckets.ravel().view(np.int64), np.repeat(ids, bands), np.repeat(components, bands)

        return compute

    return emit_rows(nodes, ["id", "component", "registers"], "bucket long, id long, component long", start)


def _confirmed(pairs: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Of the pairs (a, b), those of different components whose whole texts reach the threshold, as edges (u, v) of their components."""

    def side(name: str) -> DataFrame:
        return nodes.select(*(F.col(c).alias(c2) for c, c2 in (("id", name), ("component", f"component_{name}"), ("n_shingles", f"n_{name}"), ("registers", f"registers_{name}"))))

    def likely():
        def compute(a, b, component_a, component_b, *columns):
            if not a:
                return [], [], [], []
            keep = estimates(*columns) >= PERCENT / 100 - SLACK
            return [np.array(ids)[keep] for ids in (a, b, component_a, component_b)]

        return compute

    apart = pairs.join(side("a"), "a").join(side("b"), "b").where("component_a <> component_b")
    sized = apart.where(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)")
    columns = ["a", "b", "component_a", "component_b", "registers_a", "registers_b", "n_a", "n_b"]
    found = written(emit_rows(sized, columns, "a long, b long, u long, v long", likely), "likely-pairs")

    needed = written(found.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared-ids")
    if needed.count() <= BROADCAST_IDS:
        needed = F.broadcast(needed)
    texts = written(docs.select("doc_id", "text").join(needed, "doc_id", "left_semi"), "compared-texts")

    def confirm():
        def compute(a, b, u, v, texts_a, texts_b):
            edges = []
            for at in range(0, len(a), PAIRS_AT_ONCE):
                part = slice(at, at + PAIRS_AT_ONCE)
                texts = dict(zip(a[part] + b[part], texts_a[part] + texts_b[part], strict=True))
                sets = dict(zip(texts, shingle_sets(texts.values()), strict=True))
                for left, right, *edge in zip(a[part], b[part], u[part], v[part], strict=True):
                    own, other = sets[left], sets[right]
                    shared = len(np.intersect1d(own, other, assume_unique=True))
                    if 100 * shared >= PERCENT * (len(own) + len(other) - shared):
                        edges.append(edge)
            return zip(*edges, strict=True) if edges else ([], [])

        return compute

    both = found.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b"
    )
    return emit_rows(both, ["a", "b", "u", "v", "text_a", "text_b"], "u long, v long", confirm)


def _sharing_rare(apart: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) of the documents in ``apart`` (id, component) that share a rare enough shingle to reach the threshold.

    Shingles are ordered by how many of these documents hold them, then by hash.
    """

    def start():
        def compute(ids, texts):
            sets = list(shingle_sets(texts))
            sizes = [len(s) for s in sets]
            hashes = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            return np.repeat(np.array(ids, np.int64), sizes), np.repeat(np.array(sizes, np.int64), sizes), hashes

        return compute

    texts = docs.select("doc_id", "text").join(apart, docs["doc_id"] == apart["id"], "left_semi")
    every = written(emit_rows(texts, ["doc_id", "text"], "id long, n long, shingle long", start), "shingles")
    shared = every.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    own = Window.partitionBy("id")
    # Shingles of one document alone come first in the order and need no row.
    place = F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("holders", "shingle"))
    placed = every.join(shared, "shingle").select("shingle", "id", "n", place.alias("place"))
    first = placed.where(f"100 * (place - 1) <= (100 - {PERCENT}) * n").join(apart, "id")
    first = written(first, "rare-shingles")
    a, b = (first.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "place", "component"))) for side in "ab")
    # From the first shared shingle on, enough must be left of both documents.
    enough = f"(100 + {PERCENT}) * (1 + least(n_a - place_a, n_b - place_b)) >= {PERCENT} * (n_a + n_b)"
    sized = f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)"
    met = (a["shingle"] == b["shingle"]) & F.expr("id_a < id_b") & F.expr("component_a <> component_b") & F.expr(sized) & F.expr(enough)
    return a.join(b, met).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id, kept: groups of documents linked by a similarity of 0.75 or more.

    The similarity is that of the documents' sets of five-word runs.
    ``component_id`` is the smallest doc_id of a group and ``kept`` marks that
    document.  Documents without words link with nothing.  Only ``doc_id``
    (unique) and ``text`` are read; other columns may have any name.
    """
    sets = written(_sets(docs), "shingle-sets")
    classes = written(
        sets.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("registers").alias("registers")),
        "distinct-sets",
    )
    nodes = classes.withColumn("component", F.col("id"))
    members = _bands(nodes)
    for turn in range(TURNS):
        order = F.lit((turn * 0x5851F42D4C957F2D) & (2**63 - 1))
        met = _apart(members, order)
        pairs = met.where("id <> b").select(F.col("id").alias("a"), "b").distinct()
        nodes = _joined(nodes, _confirmed(pairs, nodes, docs))
        members = met.select("bucket", "id").join(nodes.select("id", "component"), "id")
    apart = written(_apart(members, F.lit(0)).select("id", "component").distinct(), "still-apart")
    nodes = _joined(nodes, _confirmed(_sharing_rare(apart, docs), nodes, docs))

    components = written(nodes.select("digest", "component"), "components")
    component = F.coalesce("component", "doc_id")
    return sets.join(components, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def _apart(members: DataFrame, order: F.Column) -> DataFrame:
    """bucket, id, component, b: members of buckets that hold several components, with one of the bucket's documents."""
    mixed = written(
        members.groupBy("bucket")
        .agg(F.min(F.col("id").bitwiseXOR(order)).alias("first"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high")
        .select("bucket", F.col("first").bitwiseXOR(order).alias("b")),
        "mixed-buckets",
    )
    return written(members.join(mixed, "bucket"), "bucket-members")


def _joined(nodes: DataFrame, found: DataFrame) -> DataFrame:
    """``nodes`` with the components joined that new edges (u, v) link."""
    links = written(found, "links")
    if links.isEmpty():
        return nodes
    labels = component_labels(links).select(F.col("node").alias("component"), F.col("component").alias("joined"))
    joined = nodes.join(labels, "component", "left").withColumn("component", F.coalesce("joined", "component"))
    return written(joined.select(*nodes.columns), "joined-components")


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
