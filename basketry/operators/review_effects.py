"""Reviews set against purchases and hand-made labels: spend around a review, and words that tell good reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.text import tokens
from basketry.functions.typing import has_customer
from basketry.operators.purchases import SPEND_TYPE, TYPED_LINES_SQL, valid_lines
from basketry.operators.reviews import LABEL_REVIEWS_SQL, label_reviews
from basketry.operators.sentiment import distinct_reviews
from basketry.session import read_table, written

SPEND_AROUND_REVIEWS_SQL = f"""
WITH {TYPED_LINES_SQL},
labels AS (SELECT DISTINCT review_id, positive_review FROM ({LABEL_REVIEWS_SQL})),
r AS (SELECT DISTINCT review_id, cid, reviewed_at FROM movie_reviews WHERE cid <> ''),
l AS (SELECT customer_id, ts, SUM(qty * price) AS amount FROM valid WHERE ts IS NOT NULL GROUP BY ALL)
SELECT review_id, cid, ANY_VALUE(positive_review) AS positive_review,
       CAST(COALESCE(SUM(CASE WHEN ts < reviewed_at THEN amount END), 0) AS DECIMAL(38,4)) AS spend_before,
       CAST(COALESCE(SUM(CASE WHEN ts >= reviewed_at THEN amount END), 0) AS DECIMAL(38,4)) AS spend_after
FROM r JOIN labels USING (review_id)
LEFT JOIN l ON cid = customer_id AND ts >= reviewed_at - INTERVAL 720 HOUR AND ts < reviewed_at + INTERVAL 720 HOUR
GROUP BY review_id, cid
"""


def spend_around_reviews(lines: DataFrame, reviews: DataFrame, words: DataFrame, days: int = 30) -> DataFrame:
    """review_id, cid, positive_review, spend_before, spend_after: the writer's spend ``days`` before and after a review.

    Reviews and purchases are not paired.  A review asks for its writer's total
    spend at three times: when it was written, and the days before and after;
    their differences are the two sums.  Totals are summed up within days first
    and then over the days, so that no task sorts all lines of a large customer.
    """
    rated = distinct_reviews(reviews.where(has_customer("cid")))
    flags = label_reviews(rated, words).select("review_id", "positive_review")
    spend = valid_lines(lines, with_date=True).groupBy("customer_id", F.col("invoice_date").alias("at")).agg(F.sum("amount").alias("amount"))

    def total_at(shift: int, before: int, after: int):
        """A time to ask for the total, and its share in the two sums."""
        return F.struct(
            (F.col("reviewed_at") + F.expr(f"INTERVAL '{24 * shift}' HOUR")).alias("at"),
            F.lit(before).alias("before"),
            F.lit(after).alias("after"),
        )

    asked = rated.select(
        "review_id", F.col("cid").alias("customer_id"), F.inline(F.array(total_at(-days, -1, 0), total_at(0, 1, -1), total_at(days, 0, 1)))
    )
    moments = spend.unionByName(asked, allowMissingColumns=True).withColumn("day", F.to_date("at"))
    # At equal times a question comes before the spend: totals hold what was spent earlier.
    in_day = Window.partitionBy("customer_id", "day").orderBy("at", F.col("amount").isNotNull())
    answers = moments.withColumn("today", F.sum("amount").over(in_day.rowsBetween(Window.unboundedPreceding, 0))).where("before is not null")
    earlier_days = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        moments.groupBy("customer_id", "day")
        .agg(F.sum("amount").alias("amount"))
        .select("customer_id", "day", F.sum("amount").over(earlier_days).alias("earlier"))
    )
    none = F.lit(0).cast(SPEND_TYPE)
    total = F.coalesce(F.col("today").cast(SPEND_TYPE), none) + F.coalesce(F.col("earlier").cast(SPEND_TYPE), none)

    def signed_sum(sign: str):
        """Totals added or subtracted, never multiplied, so that no decimal place is lost."""
        return F.sum(F.when(F.col(sign) == 1, total).when(F.col(sign) == -1, -total).otherwise(none)).cast(SPEND_TYPE)

    sums = answers.join(totals, ["customer_id", "day"]).groupBy("review_id", F.col("customer_id").alias("cid"))
    sums = sums.agg(signed_sum("before").alias("spend_before"), signed_sum("after").alias("spend_after"))
    return sums.join(flags, "review_id").select("review_id", "cid", "positive_review", "spend_before", "spend_after")


def run_spend_around_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_around_reviews(*(read_table(spark, tables_dir, t) for t in ("purchase_lines", "movie_reviews", "label_words")))


# --- choosing the labelling rule's words ----------------------------------------------------

WORDS_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("word", T.StringType()),
        T.StructField("gain", T.LongType()),
        T.StructField("right_reviews", T.LongType()),
        T.StructField("reviews", T.LongType()),
    ]
)


def suggest_label_words(reviews: DataFrame) -> DataFrame:
    """rank, word, gain, right_reviews, reviews: the words by which the rule agrees best with hand-made labels.

    The rule labels a review 1 when it holds a listed word.  Every turn lists the
    word that sets most reviews right, less those it sets wrong; of equal words
    the first in binary order.  It ends when no word is a gain.  A turn counts
    only reviews without a listed word yet, since the others stay as they are.
    """
    labelled = distinct_reviews(reviews.where("review_text is not null and sentiment_label is not null"))
    held = written(labelled.select(F.array_distinct(tokens("review_text")).alias("words"), "sentiment_label"), "review-words")
    count, right = held.agg(F.count(F.lit(1)), F.count(F.when(F.col("sentiment_label") == 0, 1))).first()
    gain = F.sum(F.when(F.col("sentiment_label") == 1, 1).when(F.col("sentiment_label") == 0, -1).otherwise(0))
    chosen: list[tuple] = []
    while True:
        listed = F.array(*[F.lit(word) for _, word, *_ in chosen]).cast("array<string>")
        open_ = held.where(~F.arrays_overlap("words", listed)).select("sentiment_label", F.explode("words").alias("word"))
        best = open_.groupBy("word").agg(gain.alias("gain")).where("gain > 0").orderBy(F.desc("gain"), "word").first()
        if best is None:
            return reviews.sparkSession.createDataFrame(chosen, WORDS_SCHEMA)
        right += best["gain"]
        chosen.append((len(chosen) + 1, best["word"], best["gain"], right, count))


def run_suggest_label_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suggest_label_words(read_table(spark, tables_dir, "movie_reviews"))
