"""Returned lines matched to the sales they most likely reverse.

Sales and returns of a customer and product are put in one order of time, and
every return takes the last sale before it.  That is one shuffle and one sort,
which spills to disk when a customer and product have very many lines; returns
and sales are never paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.typing import has_customer
from basketry.operators.purchases import TYPED_LINES_SQL, typed_lines
from basketry.session import read_table

MATCH_RETURNS_TO_SALES_SQL = f"""
WITH {TYPED_LINES_SQL},
l AS (SELECT * FROM typed WHERE customer_id IS NOT NULL AND length(customer_id) > 0 AND stock_code IS NOT NULL
      AND ts IS NOT NULL AND price > 0),
s AS (SELECT customer_id, stock_code, ts, MIN(invoice_no) AS invoice_no FROM l WHERE qty > 0 GROUP BY ALL)
SELECT r.file_key, r.line_no, r.invoice_no, r.customer_id, r.stock_code, r.ts AS returned_at,
       s.invoice_no AS sale_invoice_no, s.ts AS sold_at
FROM (SELECT * FROM l WHERE qty < 0) r
ASOF LEFT JOIN s ON r.customer_id = s.customer_id AND r.stock_code = s.stock_code AND r.ts >= s.ts
"""


def match_returns_to_sales(lines: DataFrame) -> DataFrame:
    """Every return line with the latest sale of that product to that customer, not after the return.

    A sale at the time of the return counts.  Of sales at the same time the one
    with the smallest invoice number is taken, one without a number last.  A sale
    can serve several returns; a return without a sale before it has null in
    sale_invoice_no and sold_at.  Repeated return lines stay.
    """
    columns = ["file_key", "line_no", "invoice_no", "customer_id", "stock_code", "quantity", "unit_price", "invoice_date"]
    t = typed_lines(lines.select(*columns), with_date=True).where(
        has_customer("customer_id")
        & F.col("stock_code").isNotNull()
        & F.col("invoice_date").isNotNull()
        & (F.col("quantity") != 0)
        & (F.col("unit_price") > 0)
    )
    is_return = F.col("quantity") < 0
    sale = F.when(~is_return, F.struct(F.col("invoice_no"), F.col("invoice_date").alias("sold_at")))
    in_time = Window.partitionBy("customer_id", "stock_code").orderBy(
        "invoice_date", is_return, F.col("invoice_no").desc_nulls_first()
    )
    latest = F.last(sale, ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        t.withColumn("sale", latest)
        .where(is_return)
        .select(
            "file_key",
            "line_no",
            "invoice_no",
            "customer_id",
            "stock_code",
            F.col("invoice_date").alias("returned_at"),
            F.col("sale.invoice_no").alias("sale_invoice_no"),
            F.col("sale.sold_at").alias("sold_at"),
        )
    )


def run_match_returns_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return match_returns_to_sales(read_table(spark, tables_dir, "purchase_lines"))
