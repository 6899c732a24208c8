"""Product recommendations: what customers with a similar taste buy and a customer has not bought yet.

Customers are divided into taste segments by the products they bought
(k-means over hashed, length-normalised purchase vectors, fitted by Spark ML on
all customers).  Every segment ranks all products by their buyers in the
segment; the share of buyers among all customers counts like a fixed number of
further customers, so a small segment does not follow chance.

A customer who bought n products finds ten new ones among the first n + 10 of
the segment's list.  So each customer reads just that much of it: the work grows
with the purchases, and no customer is compared with all products.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.purchases import valid_lines
from basketry.session import read_table, written

#: Places of a list that are read together.
PORTION = 10


def bought_products(lines: DataFrame) -> DataFrame:
    """Each customer's distinct products over valid lines with a stock code."""
    return valid_lines(lines, "stock_code").where(F.col("stock_code").isNotNull()).select("customer_id", "stock_code").distinct()


def taste_segments(bought: DataFrame, segments: int, features: int = 1 << 11, seed: int = 7) -> DataFrame:
    """customer_id, n (products bought) and the segment of customers who buy alike.

    A customer's products are at most the catalogue, however many lines there are.
    """
    customers = bought.groupBy("customer_id").agg(F.collect_list("stock_code").alias("products"), F.count(F.lit(1)).alias("n"))
    steps = [
        HashingTF(inputCol="products", outputCol="counts", numFeatures=features, binary=True),
        Normalizer(inputCol="counts", outputCol="features"),
        KMeans(k=segments, seed=seed, maxIter=10, predictionCol="segment"),
    ]
    return Pipeline(stages=steps).fit(customers).transform(customers).select("customer_id", "n", "segment")


def segment_lists(bought: DataFrame, customers: DataFrame, segments: int, prior: float) -> DataFrame:
    """segment, stock_code, place: all products from 1 on, those with the most buyers in the segment first."""
    everyone = customers.count()
    overall = bought.groupBy("stock_code").agg(F.count(F.lit(1)).alias("buyers"))
    own = bought.join(customers, "customer_id").groupBy("segment", "stock_code").agg(F.count(F.lit(1)).alias("own"))
    every = overall.select("stock_code", "buyers", F.explode(F.sequence(F.lit(0), F.lit(segments - 1))).alias("segment"))
    score = F.coalesce("own", F.lit(0)) + prior * F.col("buyers") / everyone
    best_first = Window.partitionBy("segment").orderBy(score.desc(), "stock_code")
    return every.join(own, ["segment", "stock_code"], "left").select(
        "segment", "stock_code", F.row_number().over(best_first).alias("place")
    )


def recommend_products(bought: DataFrame, n: int = 10, segments: int = 20, prior: float = 100.0) -> DataFrame:
    """customer_id, rank (1 to ``n``), stock_code: the best products the customer has not bought.

    ``bought`` holds distinct (customer_id, stock_code).  A customer gets fewer
    than ``n`` products only when fewer are left to buy.  ``prior`` is how many
    customers the overall shares count for in a segment's list.
    """
    bought = written(bought, "bought")
    if bought.isEmpty():
        return bought.select("customer_id", F.lit(1).alias("rank"), "stock_code")
    customers = written(taste_segments(bought, segments), "tastes")
    lists = segment_lists(bought, customers, segments, prior)
    portion = F.floor((F.col("place") - 1) / PORTION)
    needed = customers.select(
        "customer_id", "segment", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") + n - 1) / PORTION))).alias("portion")
    )
    offered = needed.join(lists.withColumn("portion", portion), ["segment", "portion"])
    new = offered.join(bought, ["customer_id", "stock_code"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return new.select("customer_id", rank.alias("rank"), "stock_code").where(F.col("rank") <= n)


def is_held_out(invoice_no: str = "invoice_no") -> F.Column:
    """Invoices kept back to judge recommendations by: those whose number ends in 0."""
    return F.col(invoice_no).endswith("0")


def run_recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new products for every customer, learned without the held-out invoices."""
    lines = read_table(spark, tables_dir, "purchase_lines").where(F.col("invoice_no").isNotNull() & ~is_held_out())
    return recommend_products(bought_products(lines))
