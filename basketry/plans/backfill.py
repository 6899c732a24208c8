"""The behaviour metric of every past day, rebuilt from when lines landed and reviews were written.

A customer's metric only changes on days on which one of their lines lands or
one of their reviews is written.  Those changes are summed per customer and day,
added up over time, and each unbroken run of days with the same values becomes
one row with its first and last day.  So the whole history costs one pass over
the inputs, not one run for each day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.purchases import SPEND_TYPE, TYPED_LINES_SQL, valid_lines
from basketry.operators.reviews import LABEL_REVIEWS_SQL, label_reviews
from basketry.session import read_table, scratch_path
from basketry.sinks import tables

VALUES = ["amount_spent", "review_score", "review_count"]

METRIC_PERIODS_SQL = f"""
WITH {TYPED_LINES_SQL},
labelled AS ({LABEL_REVIEWS_SQL}),
written AS (SELECT DISTINCT review_id, CAST(reviewed_at AS DATE) AS day FROM movie_reviews),
f AS (SELECT cid, day, positive_review FROM labelled JOIN written USING (review_id) WHERE cid IS NOT NULL),
e AS (SELECT customer_id AS cid, CAST(landed_at AS DATE) AS day, qty * price AS amount, NULL AS flag, 1 AS lines, 0 AS reviews
      FROM valid
      UNION ALL SELECT cid, day, NULL, positive_review, 0, 1 FROM f),
days AS (SELECT DISTINCT cid, day FROM e),
m AS (SELECT d.cid, d.day, CAST(SUM(e.amount) AS DECIMAL(38,4)) AS amount_spent,
             CAST(SUM(e.flag) AS BIGINT) AS review_score, COUNT(e.flag) AS review_count
      FROM days d JOIN e ON e.cid = d.cid AND e.day <= d.day GROUP BY d.cid, d.day
      HAVING SUM(e.lines) > 0 AND SUM(e.reviews) > 0),
c AS (SELECT *, row_number() OVER w = 1 OR amount_spent IS DISTINCT FROM lag(amount_spent) OVER w
             OR review_score IS DISTINCT FROM lag(review_score) OVER w
             OR review_count IS DISTINCT FROM lag(review_count) OVER w AS starts
      FROM m WINDOW w AS (PARTITION BY cid ORDER BY day))
SELECT cid, amount_spent, review_score, review_count, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY cid ORDER BY day) - INTERVAL 1 DAY AS DATE) AS valid_to
FROM c WHERE starts
"""


def metric_changes(lines: DataFrame, reviews: DataFrame, words: DataFrame) -> DataFrame:
    """Per customer and day: the spend that landed, the flags written, and how many lines and reviews there were."""
    landed = valid_lines(lines, "landed_at").select(
        F.col("customer_id").alias("cid"),
        F.to_date("landed_at").alias("day"),
        "amount",
        F.lit(None).cast("int").alias("flag"),
        F.lit(1).alias("line"),
    )
    # The labels need the time of each review, so it is labelled as part of the id.
    dated = reviews.withColumn("review_id", F.struct("review_id", "reviewed_at"))
    flagged = label_reviews(dated, words).where(F.col("cid").isNotNull()).select(
        "cid",
        F.to_date("review_id.reviewed_at").alias("day"),
        F.lit(None).cast("decimal(29,4)").alias("amount"),
        F.col("positive_review").alias("flag"),
        F.lit(0).alias("line"),
    )
    return landed.unionByName(flagged).groupBy("cid", "day").agg(
        F.sum("amount").cast(SPEND_TYPE).alias("amount"),
        F.sum("flag").alias("score"),
        F.count("flag").alias("flags"),
        F.sum("line").alias("lines"),
        F.sum(1 - F.col("line")).alias("reviews"),
    )


def metric_periods(lines: DataFrame, reviews: DataFrame, words: DataFrame) -> DataFrame:
    """The metric of every day, folded: values with the first and last day on which they held.

    ``valid_to`` is null for a customer's latest values.  Periods of a customer
    follow each other without gaps, beginning on the first day with both a valid
    line and a review.
    """
    in_time = Window.partitionBy("cid").orderBy("day")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    values = metric_changes(lines, reviews, words).select(
        "cid",
        "day",
        F.sum("amount").over(so_far).cast(SPEND_TYPE).alias("amount_spent"),
        F.sum("score").over(so_far).alias("review_score"),
        F.sum("flags").over(so_far).alias("review_count"),
        F.sum("lines").over(so_far).alias("lines"),
        F.sum("reviews").over(so_far).alias("reviews"),
    )
    both = values.where((F.col("lines") > 0) & (F.col("reviews") > 0)).withColumn("now", F.struct(*VALUES))
    changed = both.withColumn("before", F.lag("now").over(in_time)).where(~F.col("now").eqNullSafe(F.col("before")))
    last_day = F.date_sub(F.lead("day").over(in_time), 1)
    return changed.select("cid", *VALUES, F.col("day").alias("valid_from"), last_day.alias("valid_to"))


def metric_of_day(periods: DataFrame, day) -> DataFrame:
    """cid and values of the metric as a run on ``day`` would have reported them."""
    at = F.lit(day).cast("date")
    holds = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") >= at))
    return periods.where(holds).select("cid", *VALUES, at.alias("insert_date"))


def backfill_metric_history(spark: SparkSession, lines: DataFrame, reviews: DataFrame, words: DataFrame, path: str) -> DataFrame:
    """Rebuilds the history as the table at ``path``, replacing it, and returns the table."""
    tables.replace_table(metric_periods(lines, reviews, words), path)
    return spark.read.parquet(path)


def run_backfill_metric_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every past day's behaviour metric per customer, as periods with a first and last day."""
    lines, reviews, words = (read_table(spark, tables_dir, t) for t in ("purchase_lines", "movie_reviews", "label_words"))
    return backfill_metric_history(spark, lines, reviews, words, scratch_path(spark, "metric-periods"))
