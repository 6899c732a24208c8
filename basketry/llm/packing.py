"""Packing tokenised documents into training sequences of fixed capacity.

Documents are packed by length, not one by one.  There are at most
``capacity`` different lengths, so the whole corpus comes down to one small
histogram; the packing plan is made from that and says how many sequences
take which lengths.  Every piece then finds its place from its rank among the
pieces of its length, which Spark counts in parallel.

The plan matches large pieces first: of those above a third of the capacity
at most two fit in a sequence, so each takes the largest partner that fits.
Smaller pieces then go, longest first, to the tightest gap that holds them.
"""

from __future__ import annotations

import array
import bisect
import os
import re
import unicodedata
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.batches import emit_rows
from basketry.session import read_table, written

CAPACITY = 2048
#: Closes every document in the token stream.
END_ID = 0
#: New words after which a task forgets those that it has not met since as many before.
REMEMBERED = 150_000
#: Words that are tokenised in one string.
TOGETHER = 64
#: Stands between words tokenised together; it is one token, which no word without this sign has.
BETWEEN = "|"
#: Words of assigned letters and digits and of ASCII signs.
_PLAIN = re.compile(r"[\w!-{}~]*").fullmatch
#: A comma or full stop that follows another sign, with which it forms one token; the four separators are signs here.
_JOINED_SIGN = re.compile(r"[,.](?=\s)(?<=[^\w\s][,.]|[_\x1c-\x1f][,.])")


def spaced(text: str | None) -> str:
    """A text with single blanks between the parts that the tokenizer handles one by one: words, and commas and full stops.

    Case is dropped first, as the tokenizer does.  Texts for which that could
    change a token (signs in a row, decomposed letters, a capital sigma, a capital
    i with a dot, which becomes a sign of its own) are only cut at blanks.
    """
    text = text or ""
    if "\u03a3" in text or "\u0130" in text or not unicodedata.is_normalized("NFC", text) or _JOINED_SIGN.search(text):
        return text.replace("\n", " ")
    return text.lower().replace("\n", " ").replace(", ", " , ").replace(". ", " . ")


def is_normal(word: str) -> bool:
    """Whether the tokenizer's normalisation (composed letters, lower case, white space) leaves a word as it is."""
    return bool(_PLAIN(word)) and word == word.lower() and unicodedata.is_normalized("NFC", word)


class WordTokens:
    """Token ids (little-endian unsigned 32-bit) of texts, word by word.

    The tokenizer drops white space and never merges across it, so a text's ids
    are those of its words in order.  Arrow cuts the texts, finds their distinct
    words and puts the ids together; only words not seen before are tokenised.
    """

    def __init__(self, tokenizer_file: str):
        # A task has one core; the tokenizer's own threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, normalizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalizer, self.unchanged = self.tokenizer.normalizer, normalizers.Sequence([])
        self.between = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids[0]
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = pc.split_pattern(pa.array(map(spaced, texts), pa.large_string()), " ")
        distinct = words.values.dictionary_encode()
        ids = pa.array(self._ids(distinct.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(distinct.indices)
        _, ends, joined = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        return [joined[a:b].to_pybytes() if b > a else b"" for a, b in pairwise(ends)]

    def _ids(self, words: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known, self.before = {}, self.known
        known, before = self.known, self.before
        new = [word for word in words if word not in known]
        known.update((word, before[word]) for word in new if word in before)
        self._learn([word for word in new if word not in before])
        return list(map(known.__getitem__, words))

    def _learn(self, words: list[str]) -> None:
        """Tokenises words: those that need no normalisation many at a time and without it, the others alone."""
        normal = list(filter(is_normal, words))
        others = list(set(words).difference(normal))
        self.tokenizer.normalizer = self.normalizer
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True):
            self.known[word] = array.array("I", found.ids).tobytes()
        self.tokenizer.normalizer = self.unchanged
        groups = [normal[i : i + TOGETHER] for i in range(0, len(normal), TOGETHER)]
        joined = [f" {BETWEEN} ".join([*group, ""]) for group in groups]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(joined, add_special_tokens=False), strict=True):
            ids = np.array(found.ids, np.uint32)
            ends = (4 * np.flatnonzero(ids == self.between)).tolist()
            ids = ids.tobytes()
            self.known.update(zip(group, [ids[a:b] for a, b in zip([0, *(end + 4 for end in ends)], ends)], strict=True))


def tokenize_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """doc_id, piece, start, length, token_ids: each document's ids and ``END_ID``, cut only above ``capacity``.

    ``token_ids`` holds little-endian unsigned 32-bit ids.  A null or empty text
    is the single id ``END_ID``.  ``tokenizer_file`` must name a tokenizer that
    ignores white space, readable on every executor.
    """
    end = array.array("I", [END_ID]).tobytes()

    def start():
        words = WordTokens(tokenizer_file)

        def compute(doc_ids, texts):
            rows = []
            for doc_id, ids in zip(doc_ids, words.encode(texts), strict=True):
                ids += end
                for piece, cut in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[cut : cut + 4 * capacity]
                    rows.append((doc_id, piece, cut // 4, len(part) // 4, part))
            return zip(*rows, strict=True) if rows else ([], [], [], [], [])

        return compute

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return emit_rows(docs, ["doc_id", "text"], schema, start)


def plan_sequences(lengths: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[tuple[int, int]]]]:
    """Packs ``lengths`` (length -> pieces) into kinds of sequences: (how many, [(length, pieces of it), ...])."""
    left = {size: n for size, n in lengths.items() if n}
    large = sorted((size for size in left if 3 * size > capacity), reverse=True)
    bins: list[tuple[int, int, list[tuple[int, int]]]] = []  # gap, sequences, content
    for size in large:
        while left.get(size):
            n = left[size]
            partner = next((p for p in large if left.get(p) and p + size <= capacity), None)
            if partner is None:
                bins.append((capacity - size, n, [(size, 1)]))
                left[size] = 0
            elif partner == size:
                if n // 2:
                    bins.append((capacity - 2 * size, n // 2, [(size, 2)]))
                left[size] = n % 2
                if n == 1:
                    partner = next((p for p in large if p < size and left.get(p)), None)
                    taken = [(size, 1)] + ([(partner, 1)] if partner else [])
                    bins.append((capacity - size - (partner or 0), 1, taken))
                    left[size] = 0
                    if partner:
                        left[partner] -= 1
            else:
                n = min(n, left[partner])
                bins.append((capacity - size - partner, n, [(size, 1), (partner, 1)]))
                left[size] -= n
                left[partner] -= n
    bins.sort(key=lambda b: b[0])
    for size in sorted((s for s in left if 3 * s <= capacity), reverse=True):
        n = left[size]
        while n:
            at = bisect.bisect_left(bins, size, key=lambda b: b[0])
            gap, many, content = bins.pop(at) if at < len(bins) else (capacity, n, [])
            each = min(gap // size, n)
            full = min(many, n // each)
            n -= full * each
            if many > full and (at < len(bins) or content):
                bisect.insort(bins, (gap, many - full, content), key=lambda b: b[0])
            bisect.insort(bins, (gap - each * size, full, [*content, (size, each)]), key=lambda b: b[0])
    return [(many, content) for _, many, content in bins]


def _slots(plan: list[tuple[int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, first sequence, offset): the place of each rank of a length."""
    slots, used, sequence = [], Counter(), 0
    for many, content in plan:
        offset = 0
        for size, each in content:
            for _ in range(each):
                slots.append((size, used[size], used[size] + many - 1, sequence, offset))
                used[size] += many
                offset += size
        sequence += many
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: pieces of a sequence follow each other from 0 without gaps.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns pass
    through (``sequence_id`` and ``offset`` are replaced).  Pieces of equal
    length are interchangeable, so ties need no rule.  No pieces, no sequences.
    """
    spark = pieces.sparkSession
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    row = F.struct(*columns).alias("row")
    stored = written(
        pieces.select(row, F.col("length").alias("size"), F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("at")),
        "pieces",
    )
    counts = stored.groupBy("size", "block").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("size").orderBy("block")) - F.col("n")
    counts = written(counts.withColumn("before", before), "piece-counts")
    lengths = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    # As an Arrow table the plan needs no Python process on the executors.
    places = np.array(_slots(plan_sequences(lengths, capacity)), np.int64).reshape(-1, 5)
    slots = spark.createDataFrame(pa.table(dict(zip(("slot_size", "first", "last", "sequence", "offset"), places.T, strict=True))))
    within = F.row_number().over(Window.partitionBy("size", "block").orderBy("at")) - 1
    ranked = (
        stored.withColumn("within", within)
        .join(counts.select("size", "block", "before"), ["size", "block"])
        .withColumn("rank", F.col("before") + F.col("within"))
    )
    here = (F.col("size") == F.col("slot_size")) & F.col("rank").between(F.col("first"), F.col("last"))
    return ranked.join(F.broadcast(slots), here).select(
        "row.*", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), "offset"
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces with their token ids and places; see ``tokenize_documents`` and ``pack_pieces``."""
    return pack_pieces(tokenize_documents(docs, tokenizer_file or default_tokenizer(), capacity), capacity)


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its token ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = tokenize_documents(docs, default_tokenizer())
    placed = pack_pieces(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
