"""Review sentiment: a text classifier trained on the hand-labelled reviews.

Features are the presence (0/1) of the labelling rule's tokens, hashed
into a fixed-width vector; the classifier is an L2-regularised logistic
regression.  Everything runs in Spark ML: hashing needs no vocabulary pass,
and fitting is distributed over the labelled rows.  (Bigrams, IDF weights
and term counts were tried and generalised worse on held-out reviews.)
Reviews whose id is a multiple of 5 are held out of training so that the
model can be judged on reviews it never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import tokens
from basketry.session import read_table, spread

NUM_FEATURES = 1 << 16
HOLD_OUT_MODULUS = 5


def distinct_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review_id (rows sharing an id are copies)."""
    return spread(reviews).dropDuplicates(["review_id"])


def _with_tokens(df: DataFrame) -> DataFrame:
    return df.withColumn("words", F.coalesce(tokens("review_text"), F.array().cast("array<string>")))


def is_held_out(review_id) -> F.Column:
    return (F.col(review_id) % HOLD_OUT_MODULUS) == 0


def training_rows(reviews: DataFrame) -> DataFrame:
    """Labelled reviews outside the hold-out, with ``words`` and ``label``."""
    labelled = distinct_reviews(reviews.where(F.col("sentiment_label").isNotNull() & ~is_held_out("review_id")))
    return _with_tokens(labelled).withColumn("label", F.col("sentiment_label").cast("double"))


def fit_sentiment(reviews: DataFrame, reg_param: float = 0.3, max_iter: int = 100) -> PipelineModel:
    """Fit the hashed token-presence + logistic regression pipeline on the training rows."""
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[tf, lr]).fit(training_rows(reviews))


def predict_sentiment(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """review_id, cid, probability (positive), predicted (1 when probability >= 0.5) per distinct review."""
    scored = model.transform(_with_tokens(distinct_reviews(reviews)))
    p = vector_to_array("probability")[1]
    return scored.select(
        "review_id", "cid", p.alias("probability"), F.when(p >= 0.5, 1).otherwise(0).cast("int").alias("predicted")
    )


def review_sentiment_model(reviews: DataFrame) -> DataFrame:
    """Train on the labelled reviews (hold-out excluded) and score every distinct review.

    Without any labelled review there is nothing to learn, and both scores are null.
    """
    if training_rows(reviews).isEmpty():
        unknown = F.lit(None).cast("double").alias("probability"), F.lit(None).cast("int").alias("predicted")
        return distinct_reviews(reviews).select("review_id", "cid", *unknown)
    return predict_sentiment(fit_sentiment(reviews), reviews)


def hold_out_accuracy(predictions: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row: hold-out size and the share of hold-out reviews predicted as labelled."""
    labels = distinct_reviews(reviews).where(F.col("sentiment_label").isNotNull() & is_held_out("review_id"))
    j = predictions.join(labels.select("review_id", "sentiment_label"), "review_id")
    return j.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("predicted") == F.col("sentiment_label")).cast("double")).alias("accuracy"),
    )


def run_review_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return review_sentiment_model(read_table(spark, tables_dir, "movie_reviews"))
