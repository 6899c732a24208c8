"""Structured Streaming versions of the jobs.

Every job takes a streaming DataFrame (new files landing in a folder, read
with ``file_stream``), an output folder and a checkpoint folder, and
returns the started ``StreamingQuery``.  Progress (which files were read)
and operator state (running sums, seen keys) live in the checkpoint, so a
stopped job restarted with the same checkpoint neither loses nor repeats
input.  Outputs are exactly-once:

- stateless jobs append to a Parquet file sink, whose commit log makes
  each micro-batch visible exactly once;
- per-customer aggregations run in update mode: each trigger emits the new
  totals of the customers it changed, which ``foreachBatch`` adds to the output
  as that batch's own partition; readers take each customer's latest row.
  Nothing written earlier is touched, so a crash loses nothing, and a replayed
  batch replaces itself.  Now and then all latest rows are stored together, and
  older batches are no longer read;
- small aggregations (one row per day) run in complete mode and overwrite
  their output folder with the whole current result;
- file ingestion writes each micro-batch to its own ``batch_id`` partition
  with dynamic overwrite, so a replayed batch replaces its own output.

Use ``trigger={"availableNow": True}`` to catch up and stop, or a
processing-time trigger to run continuously.  The dedup job keeps every key
it has seen.  When it catches up and stops, only the keys of the partitions
being worked on are in memory; to run it continuously over many keys,
configure the RocksDB state store provider on the cluster.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from basketry.functions.typing import (
    is_valid_purchase,
    line_amount,
    parse_invoice_date,
    parse_quantity,
    parse_unit_price,
)
from basketry.operators.loading import TYPED_COLUMNS, check_rows, loaded, rejected
from basketry.operators.purchases import TYPED_LINES_SQL, customer_spend
from basketry.operators.reviews import label_reviews
from basketry.sinks import tables
from basketry.sinks.versions import VersionedTables
from basketry.sources import landing

SPEND_TYPE = "decimal(38,4)"
LATE_AFTER_SECONDS = 30 * 86400


def file_stream(
    spark: SparkSession, folder: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


#: Lets a task close its partition's state once that is stored, instead of keeping it loaded for the next batch.
UNLOAD_STATE = "spark.sql.streaming.stateStore.unloadOnCommit"


@contextmanager
def _state_unloaded_after_use(spark: SparkSession, trigger: dict | None) -> Iterator[None]:
    """A stream started here that catches up and stops holds only the state its running tasks use.

    Otherwise every executor keeps all its partitions' state in memory, for a
    while even after the stream has stopped.  Continuous streams need it again
    in the next batch and keep it; a value the session sets itself stays.
    """
    stops = bool(trigger) and bool(trigger.get("availableNow") or trigger.get("once"))
    if not stops or spark.conf.get(UNLOAD_STATE, None) is not None:
        yield
        return
    spark.conf.set(UNLOAD_STATE, "true")  # a stream copies the session's settings when it starts
    try:
        yield
    finally:
        spark.conf.unset(UNLOAD_STATE)


#: Batches after which the latest rows of all keys are stored together.
COMPACT_EVERY = 50


def _changes_path(output: str) -> str:
    return posixpath.join(output, "changes")


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def merge_by_key(batch: DataFrame, batch_id: int, output: str, compact_every: int = COMPACT_EVERY) -> None:
    """Upsert ``batch`` (one row per key with its current values, key column first) into the table at ``output``.

    The rows are stored beside those of earlier batches.  Every
    ``compact_every`` batches the latest row of each key goes into a new base
    table (see ``compact``), so reading never has to go further back.
    """
    tables.replace_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), _changes_path(output), ["batch_id"])
    if batch_id and batch_id % compact_every == 0:
        compact(batch.sparkSession, output, batch.schema, batch_id)


def compact(spark: SparkSession, output: str, schema: T.StructType, batch_id: int) -> None:
    """Store the latest row of every key up to a finished batch as the new base; batches up to it may then be deleted."""
    versions = VersionedTables(output)
    folder = versions.new_folder()
    read_merged(spark, output, schema).write.parquet(versions.path(folder, "base"))
    versions.switch(spark, (str(batch_id), folder))


def read_merged(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The current row of every key (the first column): the latest of the base table and the batches after it."""
    changes = tables.read_or_empty(spark, _changes_path(output), _with_batch(schema))
    base = VersionedTables(output).log(spark).orderBy(F.col("number").desc()).first()
    if base is not None:
        kept = tables.read_or_empty(spark, VersionedTables(output).path(base["folder"], "base"), schema)
        changes = changes.where(F.col("batch_id") > int(base["version"])).unionByName(kept.withColumn("batch_id", F.lit(-1).cast("long")))
    latest = F.max_by(F.struct(*schema.fieldNames()), "batch_id")
    return changes.groupBy(F.col(schema.fieldNames()[0]).alias("_key")).agg(latest.alias("row")).select("row.*")


def _overwrite_each_batch(output: str):
    def write(batch: DataFrame, _batch_id: int) -> None:
        tables.replace_table(batch, output)

    return write


# --- aggregations ----------------------------------------------------------------


CUSTOMER_SPEND_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount_spent", T.DecimalType(38, 4)),
        T.StructField("lines", T.LongType()),
    ]
)


def stream_customer_spend(
    lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep ``output`` equal to customer_spend over every purchase line landed so far.

    Read the result with ``read_merged(spark, output, CUSTOMER_SPEND_SCHEMA)``.
    """
    agg = customer_spend(lines)
    writer = agg.writeStream.outputMode("update").foreachBatch(
        lambda b, i: merge_by_key(b, i, output)
    )
    return _start(writer, checkpoint, trigger)


DAILY_SPEND_SQL = f"""
WITH {TYPED_LINES_SQL},
d AS (SELECT CAST(ts AS DATE) AS day, qty * price AS amount,
             epoch(landed_at) - epoch(ts) > 30 * 86400 AS late
      FROM valid WHERE ts IS NOT NULL)
SELECT day, CAST(COALESCE(SUM(amount) FILTER (WHERE NOT late), 0) AS DECIMAL(38,4)) AS amount,
       COUNT(*) FILTER (WHERE NOT late) AS lines, COUNT(*) FILTER (WHERE late) AS late_lines
FROM d GROUP BY day
"""


def daily_spend(lines: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per invoice day: valid spend and lines landing on time, and the number of late lines.

    A line is late when it lands more than ``late_after_seconds`` after its
    invoice time; late lines are counted but not added to the amount.  The
    rule uses each line's own landing time, so it is exact whatever order
    the lines arrive in.
    """
    t = lines.select(
        "customer_id",
        "landed_at",
        parse_quantity("quantity").alias("quantity"),
        parse_unit_price("unit_price").alias("unit_price"),
        parse_invoice_date("invoice_date").alias("invoice_date"),
    )
    v = t.where(is_valid_purchase("customer_id", "quantity", "unit_price") & F.col("invoice_date").isNotNull())
    late = F.col("landed_at") > F.col("invoice_date") + F.make_dt_interval(secs=F.lit(late_after_seconds))
    v = v.withColumn("late", late)
    return v.groupBy(F.to_date("invoice_date").alias("day")).agg(
        F.coalesce(
            F.sum(F.when(~F.col("late"), line_amount("quantity", "unit_price"))).cast(SPEND_TYPE),
            F.lit(0).cast(SPEND_TYPE),
        ).alias("amount"),
        F.count(F.when(~F.col("late"), F.lit(1))).alias("lines"),
        F.count(F.when(F.col("late"), F.lit(1))).alias("late_lines"),
    )


def stream_daily_spend(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``output`` equal to ``daily_spend`` over every purchase line landed so far."""
    writer = daily_spend(lines).writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(output))
    return _start(writer, checkpoint, trigger)


def behaviour_state(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """One running aggregate per customer over both streams (a union, so one state store).

    Purchase lines contribute spend and a valid-line count; review flags
    contribute the score, the non-null flag count and a flag-row count.  A
    customer is in the metric once both counts are positive.
    """
    t = lines.select(
        F.col("customer_id").alias("cid"),
        parse_quantity("quantity").alias("quantity"),
        parse_unit_price("unit_price").alias("unit_price"),
    )
    valid = t.where(is_valid_purchase("cid", "quantity", "unit_price"))
    spend_rows = valid.select(
        "cid",
        line_amount("quantity", "unit_price").cast("decimal(29,4)").alias("amount"),
        F.lit(1).alias("valid_line"),
        F.lit(None).cast("int").alias("flag"),
        F.lit(0).alias("flag_row"),
    )
    flag_rows = flags.where(F.col("cid").isNotNull()).select(
        "cid",
        F.lit(None).cast("decimal(29,4)").alias("amount"),
        F.lit(0).alias("valid_line"),
        F.col("positive_review").cast("int").alias("flag"),
        F.lit(1).alias("flag_row"),
    )
    return spend_rows.unionByName(flag_rows).groupBy("cid").agg(
        F.sum("amount").cast(SPEND_TYPE).alias("amount_spent"),
        F.sum("valid_line").alias("valid_lines"),
        F.sum("flag").cast("bigint").alias("review_score"),
        F.count("flag").alias("review_count"),
        F.sum("flag_row").alias("flag_rows"),
    )


def metric_from_state(state: DataFrame, run_date) -> DataFrame:
    joined = state.where((F.col("valid_lines") > 0) & (F.col("flag_rows") > 0))
    return joined.select(
        "cid", "amount_spent", "review_score", "review_count", F.lit(run_date).cast("date").alias("insert_date")
    )


def stream_user_behavior_metric(
    lines: DataFrame,
    flags: DataFrame,
    run_date,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``output`` equal to the behaviour metric over both streams read so far.

    A customer enters the metric once both sides have been seen and never
    leaves it (the counts only grow), so merging each trigger's changed
    customers is enough.  Read the result with
    ``read_merged(spark, output, METRIC_SCHEMA)``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(metric_from_state(batch, run_date), batch_id, output)

    writer = behaviour_state(lines, flags).writeStream.outputMode("update").foreachBatch(write)
    return _start(writer, checkpoint, trigger)


# --- stateless and keyed streams ---------------------------------------------------------


def stream_dedup_purchase_lines(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    trigger: dict | None = None,
    watermark_delay: str | None = None,
) -> StreamingQuery:
    """Pass each (file_key, line_no) on once; later rows with a seen key are dropped.

    The seen keys are the operator's checkpointed state, so repeats seen
    before a restart are still dropped after it.  By default every key is
    kept forever (exact for any arrival order).  With ``watermark_delay``
    (e.g. ``"1 day"``) the key includes ``landed_at``, which all lines of a
    file share, and keys of files older than the watermark leave the state;
    lines arriving later than the delay behind the newest landing are then
    dropped by the watermark, so choose it larger than the landing jitter.

    A task holds its partition's keys in memory, so set
    ``spark.sql.shuffle.partitions`` before the first run to suit the number
    of lines expected; the checkpoint keeps that number.
    """
    if watermark_delay:
        # Watermarks need a zoned timestamp; the zone-less landing time is only read for it.
        timed = lines.withColumn("_landed", F.col("landed_at").cast("timestamp"))
        deduped = (
            timed.withWatermark("_landed", watermark_delay)
            .dropDuplicates(["file_key", "line_no", "_landed"])
            .drop("_landed")
        )
    else:
        deduped = lines.dropDuplicates(["file_key", "line_no"])
    writer = deduped.writeStream.format("parquet").option("path", output).outputMode("append")
    with _state_unloaded_after_use(lines.sparkSession, trigger):
        return _start(writer, checkpoint, trigger)


def stream_label_reviews(
    reviews: DataFrame, words: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Label reviews as they arrive and append the flags to the reviews folder (file sink)."""
    flags = label_reviews(reviews, words)
    writer = flags.writeStream.format("parquet").option("path", output).outputMode("append")
    return _start(writer, checkpoint, trigger)


# --- file ingestion -------------------------------------------------------------------------


def ingest_paths(root: str) -> dict[str, str]:
    return {
        "rows": posixpath.join(root, "purchases"),
        "rejects": posixpath.join(root, "quarantine"),
        "ledger": posixpath.join(root, "ingested_keys"),
    }


LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_key", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def ingest_batch(batch: DataFrame, batch_id: int, root: str, glob: str = landing.DEFAULT_GLOB) -> None:
    """Ingest the first landed version of each new matching key of one micro-batch.

    Keys already in the ledger from earlier batches are skipped.  Rows,
    rejects and ledger entries are written to this batch's own partition
    with dynamic overwrite, so replaying the batch rewrites the same output.
    """
    spark = batch.sparkSession
    paths = ingest_paths(root)
    matched = landing.matching(batch, glob)
    first = matched.groupBy("file_key").agg(F.min("landed_at").alias("landed_at"))
    earlier = tables.read_or_empty(spark, paths["ledger"], LEDGER_SCHEMA).where(F.col("batch_id") < batch_id)
    new_keys = first.join(earlier.select("file_key"), "file_key", "left_anti")
    new_files = matched.join(new_keys, ["file_key", "landed_at"], "left_semi")
    parsed = landing.parse_records(new_files).where(F.col("header_ok"))
    checked = check_rows(parsed).withColumn("batch_id", F.lit(batch_id)).persist()
    try:
        tables.replace_partitions(
            loaded(checked).select("file_key", "row_no", *TYPED_COLUMNS, "batch_id"), paths["rows"], ["batch_id"]
        )
        tables.replace_partitions(
            rejected(checked).withColumn("batch_id", F.lit(batch_id)), paths["rejects"], ["batch_id"]
        )
    finally:
        checked.unpersist()
    tables.replace_partitions(new_keys.withColumn("batch_id", F.lit(batch_id)), paths["ledger"], ["batch_id"])


def stream_ingest_purchase_files(
    files: DataFrame, root: str, checkpoint: str, glob: str = landing.DEFAULT_GLOB, trigger: dict | None = None
) -> StreamingQuery:
    """Ingest landed CSV objects as they arrive, each matching key once, at its first version."""
    writer = files.writeStream.foreachBatch(lambda b, i: ingest_batch(b, i, root, glob))
    return _start(writer, checkpoint, trigger)


def ingested_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows ingested so far: file_key plus the typed purchase columns."""
    schema = T.StructType(
        [
            T.StructField("file_key", T.StringType()),
            T.StructField("row_no", T.IntegerType()),
            T.StructField("invoice_no", T.StringType()),
            T.StructField("stock_code", T.StringType()),
            T.StructField("description", T.StringType()),
            T.StructField("quantity", T.IntegerType()),
            T.StructField("invoice_date", T.TimestampNTZType()),
            T.StructField("unit_price", T.DecimalType(18, 4)),
            T.StructField("customer_id", T.StringType()),
            T.StructField("country", T.StringType()),
            T.StructField("batch_id", T.LongType()),
        ]
    )
    rows = tables.read_or_empty(spark, ingest_paths(root)["rows"], schema)
    return rows.select("file_key", *TYPED_COLUMNS)
