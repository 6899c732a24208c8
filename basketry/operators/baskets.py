"""Products bought together: pairs of products that many invoices share.

A pair can only be frequent when both its products are, so rare products are
dropped before any pair is formed.  With a minimum share of one in a hundred
baskets, at most a hundred times the average basket's products are left,
whatever the catalogue or a single basket holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.purchases import TYPED_LINES_SQL, typed_lines
from basketry.session import read_table, written

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {TYPED_LINES_SQL},
b AS (SELECT DISTINCT invoice_no, stock_code FROM typed
      WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND qty > 0 AND price > 0),
n AS (SELECT COUNT(DISTINCT invoice_no) AS n FROM b),
p AS (SELECT stock_code, COUNT(*) AS baskets FROM b GROUP BY stock_code),
pairs AS (SELECT x.stock_code, y.stock_code AS other_code, COUNT(*) AS baskets
          FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.stock_code <> y.stock_code
          GROUP BY ALL HAVING 100 * COUNT(*) >= (SELECT n FROM n))
SELECT pairs.stock_code, other_code, pairs.baskets, pairs.baskets / a.baskets AS confidence,
       (pairs.baskets / a.baskets) / (o.baskets / (SELECT n FROM n)) AS lift
FROM pairs JOIN p a ON a.stock_code = pairs.stock_code JOIN p o ON o.stock_code = other_code
"""


def sold_products(lines: DataFrame) -> DataFrame:
    """The distinct products of every invoice with a positive quantity and price; guests count."""
    t = typed_lines(lines.select("invoice_no", "stock_code", "quantity", "unit_price"))
    sold = (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    return t.where(F.col("invoice_no").isNotNull() & F.col("stock_code").isNotNull() & sold).select("invoice_no", "stock_code").distinct()


def products_bought_together(lines: DataFrame, percent: int = 1) -> DataFrame:
    """Ordered pairs of products in at least ``percent`` of all baskets: baskets, confidence and lift."""
    baskets = written(sold_products(lines), "baskets")
    n = baskets.select("invoice_no").distinct().count()
    counts = baskets.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))
    frequent = written(counts.where(100 * F.col("n") >= percent * n), "frequent-products")
    kept = baskets.join(frequent, "stock_code", "left_semi")
    left, right = kept.withColumnRenamed("stock_code", "a"), kept.withColumnRenamed("stock_code", "b")
    pairs = left.join(right, "invoice_no").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets"))
    pairs = pairs.where(100 * F.col("baskets") >= percent * n)
    for side in ("a", "b"):
        pairs = pairs.join(frequent.select(F.col("stock_code").alias(side), F.col("n").alias(f"n_{side}")), side)
    lift = F.col("baskets") * n / (F.col("n_a") * F.col("n_b"))
    orders = F.explode(
        F.array(
            F.struct(F.col("a").alias("stock_code"), F.col("b").alias("other_code"), F.col("n_a").alias("own")),
            F.struct(F.col("b").alias("stock_code"), F.col("a").alias("other_code"), F.col("n_b").alias("own")),
        )
    )
    return pairs.select("baskets", lift.alias("lift"), orders.alias("pair")).select(
        "pair.stock_code", "pair.other_code", "baskets", (F.col("baskets") / F.col("pair.own")).alias("confidence"), "lift"
    )


def run_products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return products_bought_together(read_table(spark, tables_dir, "purchase_lines"))
