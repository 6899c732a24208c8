"""Shards with the same mixture of sources each, by proportional interleaving.

The rows of every source are shuffled by a seeded hash and ranked.  A row's
rank divided by its source's rows says how far into its source it stands, and
sorting all rows by that fraction deals the sources out evenly.  Cut into runs
of equal length, the sorted rows give shards whose numbers of rows differ by
one at most and that hold every source in proportion.

The hash is that of the text: copies stand together, so they share a shard
unless a cut runs through them.

Ranks come from two distributed sorts.  After each, rows are numbered within
their partition, and one small row for each partition (and source in it) says
where its numbers start, so a source of any size spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.keys import dense_ids
from basketry.session import read_table, written

#: monotonically_increasing_id counts rows in the low 33 bits and partitions above them.
PARTITION = 1 << 33


def fractions_within(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``fraction``: how far into its group a row stands in ``order``, over 0 and under 1; null is a group.

    Groups start at different places between 0 and their first whole step, so that those of equal size take turns.
    """
    placed = written(rows.orderBy(group, *order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    partition = F.floor(F.col("place") / PARTITION)
    runs = placed.groupBy(partition.alias("partition"), F.col(group).alias("of")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n")
    )
    whole = Window.partitionBy("of")
    earlier = whole.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        "partition", "of", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"), F.sum("n").over(whole).alias("all")
    )
    joined = placed.join(runs, (partition == runs["partition"]) & placed[group].eqNullSafe(runs["of"]))
    before = F.col("earlier") + F.col("place") - F.col("first")
    step = (F.pmod(F.xxhash64("of"), F.lit(1000)) + 0.5) / 1000
    return joined.select(*rows.columns, ((before + step) / F.col("all")).alias("fraction"))


def interleaved_shards(rows: DataFrame, shards: int = 8, source: str = "source", text: str = "text", seed: int = 13) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard from 0 without gaps.

    All columns pass through, so the result can be written by shard as it is;
    columns of ``rows`` named shard or slot are replaced.  A null source is a
    source of its own, and null texts are copies of each other.  Repeated rows
    keep a place each.  With fewer rows than shards, some shards stay empty.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(
        F.struct(*kept).alias("row"),
        F.col(source).alias("source"),
        F.xxhash64(F.lit(seed), F.col(text)).alias("shuffled"),
        F.xxhash64(F.lit(seed), *[F.col(c) for c in kept]).alias("tie"),
    )
    mixed = fractions_within(keyed, "source", ["shuffled", "tie"])
    placed = dense_ids(mixed.select("row", "fraction", "shuffled", "tie"), ["fraction", "shuffled", "tie"], "place")
    n = placed.count()
    place = F.col("place") - 1
    shard = F.floor(place * shards / F.lit(max(n, 1)))
    return placed.select("row.*", shard.cast("int").alias("shard"), (place - F.ceil(shard * n / shards)).alias("slot"))


def run_shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "source",
        F.xxhash64("text").alias("text"),
    )
    return interleaved_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
