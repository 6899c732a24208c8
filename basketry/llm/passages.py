"""Repeated passages: every line or sentence that an earlier document already holds.

Texts are cut into lines, and lines at sentence ends, so that a passage copied
into the middle of a line still meets its original.  Each unit is reduced to a
hash of its words; of equal units the one with the smallest document id and
offset stays.  Neighbouring repeats form one passage, which is reported with
its offsets in the original text when it is long enough to be a copy rather
than a common phrase.
"""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.batches import add_columns, emit_rows
from basketry.session import read_table, written

#: A unit: up to a sentence end that white space follows, up to a full stop that needs none after it, or up to the end of the line.
UNIT = re.compile(r"[^\n]+?(?:[.!?…]+(?=\s|$)|[。！？｡．।॥۔؟။។።]+[」』”’）】》]*|(?=\n)|$)")
#: A run is long enough with so many words, or with so many characters where hardly any blank stands between them.
MIN_WORDS, MIN_CHARS = 20, 200
#: Scripts that put no blanks between words, and about how many of their characters make a word.
UNSPACED = (
    (re.compile(r"[\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U000323af]"), 2),
    (re.compile(r"[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff]"), 4),
)

UNITS = "key long, doc_id long, at long, start long, end long, words long"


def count_words(words: list[str]) -> int:
    """The number of words, those between blanks counted by their characters where a script writes words without blanks."""
    if all(map(str.isascii, words)):
        return len(words)
    return sum(max(1, sum(len(script.findall(word)) // each for script, each in UNSPACED)) for word in words)


def text_units(text: str | None) -> list[tuple[int, int, int, int]]:
    """(key, start, end, words) of each unit with a word: its hash ignores case and the width of blanks."""
    found = []
    for unit in UNIT.finditer(text or ""):
        words = unit[0].lower().split()
        if words:
            found.append((xxhash.xxh3_64_intdigest(" ".join(words)) - 2**63, unit.start(), unit.end(), count_words(words)))
    return found


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, start, end, n_words, kept_doc_id: passages to remove, as character offsets.

    A passage is a run of units that all occur earlier, by doc_id and then by
    offset, in the same document or another; ``kept_doc_id`` holds the first
    one.  Runs with both under ``min_words`` words and under ``min_chars``
    characters stay; scripts without blanks have their words estimated.  Texts without words have no
    passages; columns other than ``doc_id`` (unique) and ``text`` are ignored.
    """

    def start():
        def compute(ids, texts):
            rows = [(k, i, at, a, b, n) for i, text in zip(ids, texts, strict=True) for at, (k, a, b, n) in enumerate(text_units(text))]
            return zip(*rows, strict=True) if rows else ([], [], [], [], [], [])

        return compute

    units = written(emit_rows(docs, ["doc_id", "text"], UNITS, start), "text-units")
    # The smallest (doc_id, at) of a key in two plain minima, which Spark adds up before it shuffles.
    first_doc = units.groupBy("key").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("n"))
    repeated = written(first_doc.where("n > 1").drop("n"), "repeated-units")
    met = written(units.join(repeated, "key"), "units-met")
    own = met.where("doc_id = first_doc").groupBy("key").agg(F.min("at").alias("first_at"))
    copies = met.where("doc_id <> first_doc").drop("key")
    within = met.where("doc_id = first_doc").join(written(own, "first-units"), "key").where("at > first_at").drop("key", "first_at")
    order = Window.partitionBy("doc_id").orderBy("at")
    runs = copies.unionByName(within).withColumn("run", F.col("at") - F.row_number().over(order))
    passages = runs.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("n_words"),
        F.sum(F.col("end") - F.col("start")).alias("n_chars"),
        F.min_by("first_doc", "at").alias("kept_doc_id"),
    )
    return passages.where((F.col("n_words") >= min_words) | (F.col("n_chars") >= min_chars)).drop("run", "n_chars")


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the passages (doc_id, start, end) cut out of ``text``; all columns and their order stay."""
    spans = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    joined = docs.join(spans, docs["doc_id"] == spans["_id"], "left").drop("_id")

    def start():
        def cut(text, spans):
            for span in reversed(spans or ()):
                text = text[: span["start"]] + text[span["end"] :]
            return text

        return lambda texts, spans: [list(map(cut, texts, spans))]

    return add_columns(joined, ["text", "_spans"], "text string", start).drop("_spans")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that an earlier document already holds, with the offsets to cut."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))
