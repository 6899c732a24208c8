"""Customers over time and by likeness: retention by cohort, and segments of the behaviour metric."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.metric import user_behavior_metric
from basketry.operators.purchases import TYPED_LINES_SQL, valid_lines
from basketry.session import read_table, written

CUSTOMER_RETENTION_SQL = f"""
WITH {TYPED_LINES_SQL},
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', ts) AS DATE) AS month FROM valid WHERE ts IS NOT NULL),
c AS (SELECT customer_id, MIN(month) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       COUNT(*) AS customers, ANY_VALUE(cohort_size) AS cohort_size, COUNT(*) / ANY_VALUE(cohort_size) AS retention
FROM m JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, month
"""


def customer_retention(lines: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: customers who bought again, and their share of the cohort.

    Lines are reduced to one row per customer and month before anything is
    ordered, so a customer's window holds no more rows than there are months.
    """
    v = valid_lines(lines, with_date=True)
    months = v.select("customer_id", F.trunc("invoice_date", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    counts = months.withColumn("cohort", cohort).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("customers"))
    # All customers of a cohort buy in its first month.
    size = F.max(F.when(F.col("month") == F.col("cohort"), F.col("customers"))).over(Window.partitionBy("cohort"))
    since = 12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")
    return counts.withColumn("cohort_size", size).select(
        "cohort",
        "month",
        since.cast("int").alias("months_since"),
        "customers",
        "cohort_size",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def run_customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(read_table(spark, tables_dir, "purchase_lines"))


# --- segments ------------------------------------------------------------------------


def behaviour_points(metric: DataFrame) -> DataFrame:
    """cid, point: log spend, log review count and positive share of customers with reviews, each standardised.

    A number that is the same for all customers becomes 0.
    """
    numbers = {
        "spend": F.log(F.col("amount_spent").cast("double")),
        "reviews": F.log(F.col("review_count").cast("double")),
        "share": F.col("review_score") / F.col("review_count"),
    }
    raw = metric.where(F.col("review_count") > 0).select("cid", *[c.alias(name) for name, c in numbers.items()])
    raw = written(raw, "behaviour")
    stats = raw.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in numbers for f in (F.avg, F.stddev_pop, F.min, F.max)]).first()

    def standard(c: str) -> F.Column:
        if stats[f"min_{c}"] == stats[f"max_{c}"]:
            return F.lit(0.0)
        return (F.col(c) - stats[f"avg_{c}"]) / stats[f"stddev_pop_{c}"]

    return raw.select("cid", F.array(*[standard(c) for c in numbers]).alias("point"))


def best_clustering(points: DataFrame, k: int, starts: int) -> KMeansModel:
    """The k-means fit with the smallest sum of squared distances out of several random starts."""
    fits = [
        KMeans(k=k, seed=seed, maxIter=200, tol=1e-4, featuresCol="features", weightCol="n", predictionCol="segment").fit(points)
        for seed in range(starts)
    ]
    return min(fits, key=lambda model: model.summary.trainingCost)


def customer_segments(metric: DataFrame, k: int = 5, starts: int = 8) -> DataFrame:
    """cid, segment (0 to k - 1): customers of similar spend, review count and share of positive reviews.

    Equal customers share a segment, and with k or fewer different ones each
    kind is a segment.  Fits see each different point once, with its number of
    customers as weight.  ``starts`` guards against a poor local optimum.
    """
    customers = written(behaviour_points(metric), "behaviour-points")
    distinct = written(customers.groupBy("point").agg(F.count(F.lit(1)).alias("n")), "distinct-points")
    if len(distinct.take(k + 1)) <= k:
        numbered = distinct.select("point", (F.row_number().over(Window.orderBy("point")) - 1).alias("segment"))
        return customers.join(numbered, "point").select("cid", "segment")
    model = best_clustering(distinct.withColumn("features", array_to_vector("point")), k, starts)
    return model.transform(customers.withColumn("features", array_to_vector("point"))).select("cid", "segment")


def run_customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, flags = read_table(spark, tables_dir, "purchase_lines"), read_table(spark, tables_dir, "review_flags")
    return customer_segments(user_behavior_metric(lines, flags))
