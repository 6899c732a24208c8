"""Looking ahead from purchase lines: units sold per product, and customers who buy again.

Both forecasts are learned from earlier dates of the same table: what was known
then is set against what followed, up to the as-of day and never beyond it.
"""

from __future__ import annotations

import datetime as dt
from statistics import NormalDist

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.purchases import typed_lines, valid_lines
from basketry.session import read_table, written

#: Days of a sales period, and how many periods make up an expected value: about a year.
PERIOD_DAYS = 28
PERIODS = 13
#: Earlier forecasts that are compared with what was sold.
TRIALS = 6
#: Days in which a customer buys again or does not, and how many such spans are learned from.
REPEAT_DAYS = 90
SPANS = 4


def sold_units(lines: DataFrame) -> DataFrame:
    """stock_code, day, units: what was sold a day, guests included."""
    typed = typed_lines(lines.select("stock_code", "quantity", "unit_price", "invoice_date"), with_date=True)
    sold = typed.where("stock_code is not null and invoice_date is not null and quantity > 0 and unit_price > 0")
    return sold.groupBy("stock_code", F.to_date("invoice_date").alias("day")).agg(F.sum("quantity").alias("units"))


def _size_class(mean: Column) -> Column:
    return F.floor(F.log2(mean + 1))


def forecast_product_demand(
    lines: DataFrame, as_of: dt.date | None = None, service: float = 0.9, periods: int = PERIODS
) -> DataFrame:
    """stock_code, expected_units, stock_units for the 28 days after ``as_of``, per product sold up to then.

    A product's mean over the last ``periods`` periods is its expected value.  Its
    stock adds what earlier forecasts for products of similar sales needed to
    suffice with the chance ``service``; without earlier periods, as much as
    normally spread sales would need.  ``as_of`` is by default 28 days before the last sale.
    """
    daily = written(sold_units(lines), "sold-units")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    as_of = as_of or (last or dt.date.max) - dt.timedelta(days=PERIOD_DAYS)
    known = max(1, -(-((as_of - (first or as_of)).days + 1) // PERIOD_DAYS))
    period = F.floor(F.datediff(F.lit(as_of), "day") / PERIOD_DAYS)
    sums = [F.coalesce(F.sum(F.when(period == k, F.col("units"))), F.lit(0)) for k in range(periods + TRIALS)]
    products = daily.where(F.col("day") <= F.lit(as_of)).groupBy("stock_code").agg(F.array(*sums).alias("sold"))

    def mean_before(k: int) -> Column:
        """Mean of the periods that were over when period k - 1 began."""
        n = min(periods, known - k)
        return F.aggregate(F.slice("sold", k + 1, n), F.lit(0).cast("long"), lambda a, b: a + b) / F.lit(float(n))

    trials = [F.struct(mean_before(k).alias("mean"), F.col("sold")[k - 1].alias("sold")) for k in range(1, min(TRIALS, known - 1) + 1)]
    normal = F.lit(NormalDist().inv_cdf(service))
    forecast = products.select("stock_code", mean_before(0).alias("expected_units"))
    margin = normal
    if trials:
        missed = (F.col("sold") - F.col("mean")) / F.sqrt(F.col("mean") + 1)
        needed = (
            products.select(F.inline(F.array(*trials)))
            .groupBy(_size_class(F.col("mean")).alias("size_class"))
            .agg(F.percentile_approx(missed, service, 10_000).alias("margin"))
        )
        forecast = forecast.withColumn("size_class", _size_class(F.col("expected_units"))).join(needed, "size_class", "left")
        margin = F.coalesce("margin", normal)
    stock = F.col("expected_units") + margin * F.sqrt(F.col("expected_units") + 1)
    return forecast.select("stock_code", "expected_units", F.greatest(F.ceil(stock), F.lit(0)).cast("long").alias("stock_units"))


def run_forecast_product_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_product_demand(read_table(spark, tables_dir, "purchase_lines"))


# --- customers who buy again -----------------------------------------------------------


def customer_visits(lines: DataFrame) -> DataFrame:
    """customer_id, day, amount: one row per invoice and day of a customer's valid lines."""
    dated = valid_lines(lines, "invoice_no", with_date=True).withColumn("day", F.to_date("invoice_date"))
    return dated.groupBy("customer_id", "invoice_no", "day").agg(F.sum("amount").cast("double").alias("amount"))


def habits(visits: DataFrame, days: list[dt.date]) -> DataFrame:
    """What is known of every customer at the end of each given day, and whether they bought in the 90 days after it."""
    at = visits.withColumn("at", F.explode(F.array(*[F.lit(d) for d in days])))
    ago = F.datediff("at", "day")
    past = ago >= 0
    known = (
        at.where(ago >= -REPEAT_DAYS)
        .groupBy("customer_id", "at")
        .agg(
            F.count(F.when(past, 1)).alias("visits"),
            F.count(F.when(past & (ago < REPEAT_DAYS), 1)).alias("recent"),
            F.min(F.when(past, ago)).alias("since_last"),
            F.max(F.when(past, ago)).alias("since_first"),
            F.sum(F.when(past, F.col("amount"))).alias("spend"),
            F.max((~past).cast("double")).alias("label"),
        )
        .where("visits > 0")
    )
    return known.select(
        "customer_id",
        "at",
        "label",
        F.log1p("visits").alias("log_visits"),
        F.log1p("recent").alias("log_recent"),
        F.log1p("since_last").alias("log_since_last"),
        F.log1p("since_first").alias("log_since_first"),
        F.log1p("spend").alias("log_spend"),
        (F.col("visits") / (F.col("since_first") + REPEAT_DAYS)).alias("rate"),
    )


def predict_repeat_customers(lines: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """customer_id, probability of a purchase in the 90 days after ``as_of``, per customer known by then.

    A logistic regression learns from the last four spans of 90 days that were over by then.
    Where they hold no customer, or customers who all did the same, the
    probability is that of the customers seen, with one buyer and one other added.
    ``as_of`` is by default 90 days before the last purchase.
    """
    visits = written(customer_visits(lines), "visits")
    if as_of is None:
        as_of = (visits.agg(F.max("day")).first()[0] or dt.date.max) - dt.timedelta(days=REPEAT_DAYS)
    visits = visits.where(F.col("day") <= F.lit(as_of))
    past = written(habits(visits, [as_of - dt.timedelta(days=REPEAT_DAYS * k) for k in range(1, SPANS + 1)]), "habits")
    now = habits(visits, [as_of])
    seen, buyers = past.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if buyers in (0, seen):
        return now.select("customer_id", F.lit((buyers + 1) / (seen + 2)).alias("probability"))
    features = [c for c in past.columns if c not in ("customer_id", "at", "label")]
    model = Pipeline(
        stages=[VectorAssembler(inputCols=features, outputCol="features"), LogisticRegression(regParam=0.001)]
    ).fit(past)
    scored = model.transform(now.drop("label")).withColumnRenamed("probability", "both")
    return scored.select("customer_id", vector_to_array("both")[1].alias("probability"))


def run_predict_repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_repeat_customers(read_table(spark, tables_dir, "purchase_lines"))
