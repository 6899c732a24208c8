"""Exact removal of byte strings that occur more than once, by sparse suffix arrays.

Sorting every suffix of a corpus is out of reach, and not needed to find
repeats of 200 bytes.  Each 200-byte window is represented by the smallest
32-byte hash inside it, its anchor.  Equal windows have equal anchors at equal
places, so only suffixes that begin at anchors are compared, and only anchors
that occur more than once.  An anchor's surroundings are the bytes that its
windows cover: some to the left, some to the right.

The suffixes of one anchor form a small enhanced suffix array: sorted, with
the common prefix of neighbours.  A stack scan lists its intervals, each the
set of all occurrences that share a depth; those whose left sides agree far
enough to fill 200 bytes are repeats, each extended to the left until its
occurrences differ.  Equal surroundings are counted once beforehand.  An anchor
with very many different surroundings is too much for one task; runs of its
windows are compared by their hashes instead, spread over all tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm.batches import add_columns, emit_rows
from basketry.session import read_table, written

LENGTH = 200
GRAM = 32
#: Bytes of text whose anchors a task finds at a time.
SLICE_BYTES = 2_000_000
#: Different surroundings of one anchor that one suffix array takes.
ARRAY_SIZE = 200
#: Bits of the filter that keeps most unique anchors out; it only saves work, whatever the corpus.
FILTER_BITS = 27
#: Bits of the filter that one row brings to the driver.
BLOCK_BITS = 15
#: Neighbouring windows of an anchor that are judged together, in turn; a part that is not settled is divided further.
PARTS = (29, 5, 1)


def anchors(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """(text, at, first, last, gram) of each anchor: the windows that start from ``first`` to ``last`` are its own."""
    size = LENGTH - GRAM + 1
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),)
    grams = data.astype(np.uint64) + np.uint64(1)
    step = 1
    while step < GRAM:
        grams = grams[:-step] * np.uint64(0x9E3779B97F4A7C15 + 2 * step) + grams[step:]
        grams ^= grams >> np.uint64(32)
        step *= 2
    order = (grams * np.uint64(0xD6E8FEB86659FD93)) & np.uint64(0xFFFFFFFF00000000) | np.arange(len(grams), dtype=np.uint64)
    blocks = np.full(-(-len(order) // size) * size, 2**64 - 1, np.uint64)
    blocks[: len(order)] = order
    blocks = blocks.reshape(-1, size)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - LENGTH + 1
    least = np.minimum(behind[:windows], ahead[size - 1 : size - 1 + windows])
    starts = np.arange(windows)
    text = np.searchsorted(ends, starts, "right")
    inside = starts + LENGTH <= ends[text]
    starts, text, at = starts[inside], text[inside], (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(text, prepend=-1))
    last = starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts
    begins = np.concatenate([[0], ends[:-1]])[text[new]]
    return text[new], at[new] - begins, starts[new] - begins, last - begins, grams[at[new]]


def _slices(texts: list[str | None]) -> Iterable[tuple[int, list[bytes]]]:
    own, size, begin = [], 0, 0
    for at, text in enumerate(texts):
        own.append((text or "").encode())
        size += len(own[-1])
        if size >= SLICE_BYTES or at == len(texts) - 1:
            yield begin, own
            own, size, begin = [], 0, at + 1


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def intervals(depths: list[int]) -> Iterable[tuple[int, int, int]]:
    """(depth, first, last) of every interval of a suffix array, from the common prefixes of its neighbours."""
    stack: list[tuple[int, int]] = []
    for at, depth in enumerate([*depths, 0]):
        first = at
        while stack and stack[-1][0] > depth:
            deeper, first = stack.pop()
            yield deeper, first, at
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))


def maximal_repeats(left: list[bytes], right: list[bytes], length: int = LENGTH) -> Iterable[tuple[int, int, list[int]]]:
    """(bytes to the left, bytes to the right, all occurrences) of the repeats around one anchor.

    ``right`` holds the text from the anchor on, ``left`` the text before it,
    backwards.  Every repeat has ``length`` bytes or more and cannot be extended
    to either side without losing an occurrence.
    """
    order = sorted(range(len(right)), key=right.__getitem__)
    rank = {k: at for at, k in enumerate(order)}
    depths = [_common(right[a], right[b]) for a, b in zip(order, order[1:], strict=False)]
    for depth, first, last in intervals(depths):
        need = max(0, length - depth)
        members = sorted((k for k in order[first : last + 1] if len(left[k]) >= need), key=left.__getitem__)
        shared = [_common(left[a], left[b]) for a, b in zip(members, members[1:], strict=False)]
        if need == 0 and len(members) > 1 and min(shared) == 0:
            yield 0, depth, members
        for reach, begin, end in intervals(shared):
            alike = members[begin : end + 1]
            ends = min(alike, key=rank.__getitem__), max(alike, key=rank.__getitem__)
            if reach >= need and _common(right[ends[0]], right[ends[1]]) == depth:  # else a deeper interval has them all
                yield reach, depth, alike


def _filter(docs: DataFrame) -> np.ndarray:
    """Bits of the hashes of all anchors that occur more than once."""

    def start():
        def compute(texts):
            found = [anchors(own)[4] for _, own in _slices(texts)]
            grams, counts = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            return grams.view(np.int64), counts

        return compute

    counts = emit_rows(docs, ["text"], "gram long, n long", start).groupBy("gram").agg(F.sum("n").alias("n"))
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    placed = counts.where("n > 1").select(F.shiftright(bit, BLOCK_BITS).alias("block"), bit.bitwiseAND((1 << BLOCK_BITS) - 1).cast("int").alias("at"))

    def pack():
        def packed(places):
            bits = np.zeros(1 << BLOCK_BITS, np.uint8)
            bits[places] = 1
            return np.packbits(bits, bitorder="little").tobytes()

        return lambda blocks, places: (blocks, list(map(packed, places)))

    # The driver gets the finished bits, 16 MB at most, not a row for each.
    grouped = placed.groupBy("block").agg(F.collect_set("at").alias("places"))
    table = np.zeros((1 << (FILTER_BITS - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for block, bits in emit_rows(grouped, ["block", "places"], "block long, bits binary", pack).collect():
        table[block] = np.frombuffer(bits, np.uint8)
    return table.ravel()


OCCURRENCES = "gram long, context long, doc_id long, at long, shortest long, before binary, after binary"


def _occurrences(docs: DataFrame, packed: np.ndarray) -> DataFrame:
    """Anchors that may repeat, with the text before them (backwards) and after them that their windows cover."""
    held = docs.sparkSession.sparkContext.broadcast(packed)

    def start():
        packed = held.value

        def compute(ids, texts):
            rows = []
            for begin, own in _slices(texts):
                text, at, first, last, grams = anchors(own)
                bits = (grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                maybe = packed[bits >> 3] >> (bits & 7).astype(np.uint8) & 1 == 1
                columns = (c[maybe].tolist() for c in (text, at, first, last, grams.view(np.int64)))
                for k, p, a, b, gram in zip(*columns, strict=True):
                    before, after = own[k][a:p][::-1], own[k][p : b + LENGTH]
                    context = xxhash.xxh3_64_intdigest(before + b"%d,%d" % (p - a, p - b) + after) - 2**63
                    rows.append((gram, context, ids[begin + k], p, p - b, before, after))
            return zip(*rows, strict=True) if rows else ([],) * 7

        return compute

    return emit_rows(docs, ["doc_id", "text"], OCCURRENCES, start)


REACH = "context long, reach_left long, reach_right long"


def _by_suffix_array(contexts: DataFrame) -> DataFrame:
    """How far repeats reach around the anchor in each of its surroundings, one suffix array per anchor."""

    def start():
        def compute(arrays):
            rows = []
            for members in arrays:
                reach: dict[int, list[int]] = defaultdict(lambda: [0, 0])
                repeats = maximal_repeats([m["before"] for m in members], [m["after"] for m in members])
                for left, right, occurrences in repeats:
                    for k in occurrences:
                        reach[k] = [max(reach[k][0], left), max(reach[k][1], right)]
                rows += [(members[k]["context"], *both) for k, both in reach.items()]
            return zip(*rows, strict=True) if rows else ([], [], [])

        return compute

    grouped = contexts.groupBy("gram").agg(F.collect_list(F.struct("context", "before", "after")).alias("members"))
    return emit_rows(grouped, ["members"], REACH, start)


def _by_parts(contexts: DataFrame) -> DataFrame:
    """The same for anchors with very many surroundings, by comparing runs of neighbouring windows over all tasks.

    A run of windows repeats to both its ends where all the text that it covers
    occurs again.  None of its windows repeats where not even the text that they
    have in common does.  Runs between the two are divided, down to single windows.
    """
    backs = LENGTH - GRAM + 1
    undecided = contexts.select("context", F.lit(0).alias("low"), F.lit(backs - 1).alias("high"))
    reach, whole = [], backs
    for turn, size in enumerate(PARTS):
        lows = F.array(*(F.col("low") + begin for begin in range(0, whole, size)))
        parts = undecided.select("context", F.explode(lows).alias("low"), F.col("high").alias("end"))
        parts = parts.select("context", "low", F.least(F.col("low") + size - 1, "end").alias("high")).where("low <= high")
        own = parts.join(contexts, "context").select(
            "*", F.greatest("low", "shortest").alias("least"), F.least("high", F.length("before")).alias("most")
        )
        texts = own.where("least <= most").select(
            "context", "low", "high", "least", "most", _hash("low", "high").alias("common"), _hash("most", "least").alias("covered")
        )
        texts = written(texts, f"window-runs-{turn}")
        alike = texts.groupBy("common", "covered").agg(F.count(F.lit(1)).alias("n"), F.min("context").alias("one"))
        shared = alike.groupBy("common").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("kinds")).where("n > 1")
        repeated = alike.where("n > 1").select("covered", "one")
        judged = texts.join(shared.select("common", "kinds"), "common").join(repeated, "covered", "left")
        judged = written(judged, f"shared-runs-{turn}")
        reach.append(judged.where("one is not null").select("context", F.col("most").alias("left"), (LENGTH - F.col("least")).alias("right")))
        # One of each settled kind stays, for the others to be compared with.
        undecided = judged.where("kinds > 1 and (one is null or one = context)").select("context", "low", "high")
        whole = size
    return reduce(DataFrame.unionAll, reach).groupBy("context").agg(
        F.max("left").cast("long").alias("reach_left"), F.max("right").cast("long").alias("reach_right")
    )


def _hash(back: str, least: str) -> F.Column:
    """Hash of the text from ``back`` bytes before an anchor to the end of the window that starts ``least`` bytes before it."""
    before, after = F.substring("before", F.lit(1), F.col(back)), F.substring("after", F.lit(1), LENGTH - F.col(least))
    return F.xxhash64(F.lit(0), before, after, back, least)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, start, end: byte ranges of UTF-8 text covered by 200-byte strings that also start elsewhere.

    Ranges of one document may overlap; every occurrence is listed, the first
    one too.  Matches never cross documents.  Texts under 200 bytes have none.
    """
    found = written(_occurrences(docs, _filter(docs)), "anchors")
    contexts = written(
        found.groupBy("gram", "context").agg(
            F.count(F.lit(1)).alias("n"), F.first("shortest").alias("shortest"), F.first("before").alias("before"), F.first("after").alias("after")
        ),
        "surroundings",
    )
    sizes = written(contexts.groupBy("gram").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "anchor-sizes")
    several = contexts.join(sizes.where(F.col("size") <= ARRAY_SIZE), "gram")
    many = written(contexts.join(sizes.where(F.col("size") > ARRAY_SIZE), "gram"), "many-surroundings")
    copied = contexts.where("n > 1").select(
        "context", F.length("before").cast("long").alias("reach_left"), F.length("after").cast("long").alias("reach_right")
    )
    partly = _by_suffix_array(several).unionByName(_by_parts(many))
    reach = written(copied.unionByName(partly), "reach")
    return found.select("context", "doc_id", "at").join(reach, "context").select(
        "doc_id", (F.col("at") - F.col("reach_left")).alias("start"), (F.col("at") + F.col("reach_right")).alias("end")
    )


def merged(spans: list) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` plus ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A null text is empty.  Cuts can fall inside a character, so ``kept`` is
    binary.  Other columns pass through; columns of the added names are replaced.
    """
    spans = repeated_spans(docs.select("doc_id", "text"))
    per_doc = spans.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))
    joined = docs.join(per_doc, docs["doc_id"] == per_doc["_id"], "left").drop("_id")

    def start():
        def cut(text, spans):
            data, gone = (text or "").encode(), merged(spans)
            edges = [0, *(edge for span in gone for edge in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            return kept, len(data), len(data) - len(kept), len(gone)

        return lambda texts, spans: zip(*map(cut, texts, spans), strict=True) if texts else ([], [], [], [])

    added = "kept binary, n_bytes long, n_removed long, n_spans long"
    return add_columns(joined, ["text", "_spans"], added, start).drop("_spans")


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What exact repeats of 200 bytes or more leave of every document."""
    left = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
