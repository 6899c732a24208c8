"""Dense surrogate keys 1..n in a given order, without a single-partition window.

A global ``row_number()`` would move every row into one task.  Instead the
rows are range-partitioned and sorted by the order columns (one shuffle),
each row gets its index inside its partition, the per-partition row counts
(one small row per partition) give each partition's starting offset, and
the id is offset + local index + 1.  The sorted, locally numbered rows are
written to the shared checkpoint folder first, so the count pass and the
numbering pass see exactly the same partitions even if an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint_root, read_table

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's index in its partition in the low 33 bits


def dense_ids(df: DataFrame, order: list[Column | str], id_col: str = "id") -> DataFrame:
    """``df`` plus ``id_col`` numbering its rows 1..n in ``order``, no gaps or repeats."""
    checkpoint_root(df.sparkSession)
    cols = df.columns
    sorted_df = df.orderBy(*order)
    mid = F.monotonically_increasing_id()
    numbered = sorted_df.select(
        *cols,
        F.shiftrightunsigned(mid, _LOCAL_BITS).alias("_part"),
        mid.bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    ).checkpoint(eager=True)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the running total is over that tiny table only.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    joined = numbered.join(F.broadcast(offsets), "_part")
    return joined.select(
        (F.col("_offset") + F.col("_local") + 1).cast("bigint").alias(id_col), *cols
    )


def running_total(df: DataFrame, order: str, value: str, total: str) -> DataFrame:
    """``df`` plus ``total``: the sum of ``value`` over all rows with a smaller ``order`` (unique).

    Rows are range-partitioned and added up within their partition; only one
    row per partition is ordered in a single task.
    """
    checkpoint_root(df.sparkSession)
    parted = df.orderBy(order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("_part").agg(F.sum(value).alias("_sum")).select(
        F.col("_part").alias("_of"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    within = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_local", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = local.join(starts, F.col("_part") == F.col("_of"))
    return joined.select(*df.columns, (F.col("_start") + F.col("_local")).alias(total))


NUMBER_PURCHASE_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY landed_at, file_key, line_no, invoice_no NULLS FIRST,
       stock_code NULLS FIRST, description NULLS FIRST, quantity NULLS FIRST, invoice_date NULLS FIRST,
       unit_price NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS BIGINT) AS purchase_id,
       landed_at, file_key, line_no, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       customer_id, country
FROM purchase_lines
"""

_LINE_ORDER = [
    "landed_at",
    "file_key",
    "line_no",
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]


def number_purchase_rows(lines: DataFrame) -> DataFrame:
    """purchase_id 1..n in load order (landed_at, file_key, line_no; the rest only breaks ties)."""
    order = [F.col(c).asc_nulls_first() for c in _LINE_ORDER]
    return dense_ids(lines.select(*_LINE_ORDER), order, "purchase_id")


def run_number_purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_purchase_rows(read_table(spark, tables_dir, "purchase_lines"))
