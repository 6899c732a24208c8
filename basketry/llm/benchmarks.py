"""Finding benchmark passages in documents, small edits included.

By the q-gram lemma, a text of m characters that is changed by at most k edits
still shares m + 1 - q - k * q of its q-grams with the original, all of them on
k + 1 neighbouring diagonals (position in the document minus position in the
item).  So shared q-grams are counted in overlapping bands of diagonals, and
only bands that reach the bound are aligned.  Short items have shorter q-grams,
so that the bound stays above zero with all the edits they may have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.batches import emit_rows
from basketry.session import read_table

#: Length of the q-grams of an item that is long enough for them.
Q = 8
#: Shorter items are no evidence: they are found in texts that never saw the benchmark.
MIN_CHARS = 8
#: Edits allowed per character of an item.
EDITS = 0.1
#: Items are sent to the executors in blocks of at most about this many characters.
BLOCK_CHARS = 8_000_000
#: Characters of documents that a task compares at a time.
SLICE_CHARS = 1_000_000
#: Pairs of equal q-grams, of a document and an item, that a task counts at a time.
PAIRS = 4_000_000
#: A q-gram that items hold more often than this is counted only where an item has too few others.
COMMON = 64
_FILTER_BITS = 22


def characters(text: str) -> np.ndarray:
    """Lower-case code points, one per character of the text; control characters count as blanks."""
    low = text.lower()
    if len(low) != len(text):
        low = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    points = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    points[points < 32] = 32
    return points


def gram_hashes(points: np.ndarray, q: int = Q) -> np.ndarray:
    """One 64-bit hash per run of ``q`` characters, at most eight; none if there are fewer."""
    h, width = points, 1
    for factor in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9):
        step = min(width, q - width)
        if step:
            h = h[:-step] * np.uint64(factor) + h[step:]
            h = h ^ (h >> np.uint64(29))
            width += step
    return h


def edits_within(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int]:
    """(edits, end): the cheapest place of ``item`` in ``text`` on the diagonals low..high, by banded alignment.

    Stops as soon as every place costs more than ``budget``.
    """
    begin = max(0, low)
    same = text[begin : high + len(item)].tobytes().find(item.tobytes())
    if same >= 0 and same % item.itemsize == 0:
        return 0, begin + same // item.itemsize + len(item)
    diagonals = np.arange(low, high + 1)
    padded = np.full(len(item) + len(diagonals), np.uint64(2**32), np.uint64)
    first, last = max(0, -low), min(len(padded), len(text) - low)
    if last > first:
        padded[first:last] = text[low + first : low + last]
    far = len(item) + len(diagonals)
    cost = np.where((diagonals >= 0) & (diagonals <= len(text)), 0, far)
    steps = np.arange(len(diagonals))
    for at, char in enumerate(item):
        change = cost + (padded[at : at + len(diagonals)] != char)
        skip = np.append(cost[1:], far) + 1
        cost = np.minimum(change, skip)
        cost = np.minimum.accumulate(cost - steps) + steps
        if cost.min() > budget:
            return budget + 1, 0
    best = int(cost.argmin())
    return int(cost[best]), len(item) + low + best


@dataclass
class Items:
    """Benchmark items that share a q-gram length, with their q-grams in hash order.

    ``needed`` is the number of these q-grams that a document shares with an
    item, in one band, wherever it holds the item within its ``budget`` of edits.
    """

    q: int
    ids: np.ndarray
    texts: list[np.ndarray]
    sizes: np.ndarray
    budget: np.ndarray
    needed: np.ndarray
    grams: np.ndarray
    owner: np.ndarray
    position: np.ndarray

    @staticmethod
    def of(q: int, ids: list[int], texts: list[np.ndarray], budget: list[int]) -> Items:
        hashes = [gram_hashes(t, q) for t in texts]
        grams = np.concatenate(hashes)
        owner = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])
        position = np.concatenate([np.arange(len(h)) for h in hashes])
        sizes, edits = np.array([len(t) for t in texts], np.int64), np.array(budget, np.int64)
        needed = sizes + 1 - q - edits * q
        # Leaving out some q-grams of an item lowers its bound by as many; up to half of it may go, the commonest first.
        _, kind, held = np.unique(grams, return_inverse=True, return_counts=True)
        by_owner = np.lexsort((-held[kind], owner))
        rank = np.empty(len(grams), np.int64)
        rank[by_owner] = np.arange(len(grams)) - np.searchsorted(owner, owner[by_owner])
        left_out = (held[kind] > COMMON) & (rank < needed[owner] // 2)
        needed = needed - np.bincount(owner[left_out], minlength=len(texts))
        grams, owner, position = grams[~left_out], owner[~left_out], position[~left_out]
        order = np.argsort(grams, kind="stable")
        return Items(q, np.array(ids, np.int64), texts, sizes, edits, needed, grams[order], owner[order], position[order])


def items_by_gram(rows: list[tuple[int, str]], edits: float) -> list[Items]:
    """Items in groups of equal q-gram length: the longest, up to eight, of which one outlasts all allowed edits."""
    groups: dict[int, list] = {}
    for item_id, text in rows:
        points = characters(text)
        budget = int(len(points) * edits)
        groups.setdefault(min(Q, len(points) // (budget + 1)), []).append((item_id, points, budget))
    return [Items.of(q, *map(list, zip(*group, strict=True))) for q, group in sorted(groups.items())]


class Finder:
    def __init__(self, items: Items):
        self.items = items
        self.seen = np.zeros(1 << _FILTER_BITS, bool)
        self.seen[items.grams >> np.uint64(64 - _FILTER_BITS)] = True

    def bands(self, docs: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """(text, item, lowest diagonal) of every band that shares enough q-grams with an item.

        Pairs of equal q-grams are counted in turns, in the order of the texts.
        A band's count is complete, and leaves memory, once the turns have passed it.
        """
        items = self.items
        starts = np.cumsum([0] + [len(d) + 1 for d in docs])
        whole = np.full(max(starts[-1], Q), np.uint64(2**32), np.uint64)
        for start, doc in zip(starts, docs, strict=False):
            whole[start : start + len(doc)] = doc
        hashes = gram_hashes(whole, items.q)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        left = np.searchsorted(items.grams, hashes[at], "left")
        many = np.searchsorted(items.grams, hashes[at], "right") - left
        at, left, many = at[many > 0], left[many > 0], many[many > 0]
        width = items.budget + 1
        widest = int(max(map(len, docs)) + items.sizes.max()) + 2
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        turns = np.flatnonzero(np.diff(np.cumsum(many) // PAIRS)) + 1
        for begin, end in zip([0, *turns], [*turns, len(at)], strict=True):
            n = many[begin:end]
            entry = np.repeat(left[begin:end] - np.cumsum(n) + n, n) + np.arange(n.sum())
            place = np.repeat(at[begin:end], n)
            doc = np.searchsorted(starts, place, "right") - 1
            item = items.owner[entry]
            # Diagonals start at 0 for an item that would end where the document begins.
            band = (place - starts[doc] - items.position[entry] + items.sizes[item]) // width[item]
            key = (doc * len(items.ids) + item) * widest + band
            new, more = np.unique(np.concatenate([key, key[band > 0] - 1]), return_counts=True)
            keys, same = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(same, np.concatenate([counts, more]), len(keys)).astype(np.int64)
            pair, band = np.divmod(keys, widest)
            doc, item = np.divmod(pair, len(items.ids))
            open_ = starts[doc] + (band + 2) * width[item] > at[end] if end < len(at) else np.zeros(len(keys), bool)
            full = ~open_ & (counts >= items.needed[item])
            yield from zip(
                doc[full].tolist(), item[full].tolist(), (band * width[item] - items.sizes[item])[full].tolist(), strict=True
            )
            keys, counts = keys[open_], counts[open_]

    def find(self, docs: list[np.ndarray]) -> list[tuple[int, int, int, int, int]]:
        """(text, item id, start, end, edits) of every passage in a list of texts."""
        found = {}
        for doc_at, item_at, low in self.bands(docs):
            text, item_text, budget = docs[doc_at], self.items.texts[item_at], int(self.items.budget[item_at])
            edits, end = edits_within(item_text, text, low - budget, low + 3 * budget + 1, budget)
            if edits <= budget:
                length = len(item_text)
                if edits:
                    _, length = edits_within(item_text[::-1], text[:end][::-1], -budget, budget, budget)
                found[doc_at, item_at, end] = (doc_at, int(self.items.ids[item_at]), end - length, end, edits)
        return list(found.values())


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, edits: float = EDITS) -> DataFrame:
    """doc_id, item_id, start, end, edits: where documents hold a benchmark item with few edits.

    ``edits`` is the allowed share of an item's characters; case and kinds of
    white space do not count.  ``start`` and ``end`` are character offsets.
    Whole texts are searched for whole items; items without text or under
    ``MIN_CHARS`` characters are no evidence and are left out; equal items are
    all reported.  A document without matches, or without text, has no row.
    """
    if not 0 <= edits < 1:
        raise ValueError("edits is a share of an item's characters: at least 0 and below 1")
    items = benchmark.where(F.length("text") >= MIN_CHARS).select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-size // BLOCK_CHARS))
    schema = "doc_id long, item_id long, start long, end long, edits int"
    found = docs.sparkSession.sql("SELECT 0L doc_id, 0L item_id, 0L start, 0L `end`, 0 edits WHERE false")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if not rows:
            continue
        held = docs.sparkSession.sparkContext.broadcast(items_by_gram([tuple(r) for r in rows], edits))

        def start(held=held):
            finders = [Finder(items) for items in held.value]

            def compute(ids, texts):
                rows, own, size = [], [], 0
                for at, text in enumerate(texts):
                    if text:
                        own.append(at)
                        size += len(text)
                    if own and (size >= SLICE_CHARS or at == len(texts) - 1):
                        docs = [characters(texts[i]) for i in own]
                        rows += [(ids[own[m[0]]], *m[1:]) for finder in finders for m in finder.find(docs)]
                        own, size = [], 0
                return zip(*rows, strict=True) if rows else ([], [], [], [], [])

            return compute

        found = found.unionByName(emit_rows(docs, ["doc_id", "text"], schema, start))
    return found


def run_find_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place where a document holds a benchmark item, edited by at most a tenth of its characters."""
    return find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
