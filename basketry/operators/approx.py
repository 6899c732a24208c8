"""Approximate and sampled reports over valid purchase lines.

Sketches keep per-group state bounded whatever the data size:

- distinct customers per country use an HLL sketch (``hll_sketch_agg``,
  lgK = 12: about 1.6% standard error, 4 KB per group; below a few hundred
  values the sketch holds the exact list and counts exactly);
- amount quantiles use ``percentile_approx`` (Greenwald-Khanna summaries,
  rank error 1/accuracy);
- heavy stock codes are counted with partial aggregation and kept when at
  least the requested share; the count per code is exact, so the reported
  counts carry no sketch error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.purchases import TYPED_LINES_SQL, valid_lines
from basketry.session import read_table

HLL_LG_K = 12
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct customers and exact valid lines per exact country text."""
    v = valid_lines(lines, "country")
    return v.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_k)).cast("double").alias("customers_est"),
        F.count(F.lit(1)).alias("lines"),
    )


def run_approx_distinct_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_customers_by_country(read_table(spark, tables_dir, "purchase_lines"))


QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
#: The sketch is asked for every thousandth, among them those that fall on the ranks of a small group.
GRID = 1000


def approx_line_amount_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate p50, p90, p99 of line amount (double) per country, and the exact line count.

    One mergeable sketch per country gives the whole grid of quantiles.  A
    group of n lines has only n ranks; the value is taken at the grid point
    just above the rank nearest to the quantile.
    """
    v = valid_lines(lines, "country").select("country", F.col("amount").cast("double").alias("amount"))
    grid = F.percentile_approx("amount", [k / GRID for k in range(GRID + 1)], accuracy)
    sketched = v.groupBy("country").agg(grid.alias("grid"), F.count(F.lit(1)).alias("lines"))

    def at(q: float):
        rank = F.greatest(F.lit(1), F.round(F.lit(q) * F.col("lines")))
        return F.element_at("grid", (F.floor(GRID * rank / F.col("lines")) + 1).cast("int"))

    return sketched.select("country", *[at(q).alias(name) for name, q in QUANTILES.items()], "lines")


def run_approx_line_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_line_amount_quantiles(read_table(spark, tables_dir, "purchase_lines"))


APPROX_TOP_PRODUCTS_SQL = f"""
WITH {TYPED_LINES_SQL},
c AS (SELECT stock_code, COUNT(*) AS n FROM valid GROUP BY stock_code),
t AS (SELECT COUNT(*) AS total FROM valid)
SELECT stock_code, n AS lines_est FROM c, t WHERE n >= 0.01 * total
"""


def approx_top_products(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Stock codes with at least ``min_share`` of valid lines, with their line counts.

    The total is a scalar subquery (one aggregate row), so the filter needs
    no join and no global window.
    """
    v = valid_lines(lines, "stock_code")
    counts = v.groupBy("stock_code").agg(F.count(F.lit(1)).alias("lines_est"))
    total = v.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("lines_est") >= F.lit(min_share) * total)


def run_approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_products(read_table(spark, tables_dir, "purchase_lines"))


def sample_purchase_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    Reproducible for the same seed and the same input files (the sampler is
    seeded per partition, and file splits are deterministic).
    """
    return lines.sample(withReplacement=False, fraction=fraction, seed=seed)


def run_sample_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "purchase_lines")
    return sample_purchase_lines(lines).select(
        "file_key",
        "line_no",
        "landed_at",
        "invoice_no",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "unit_price",
        "customer_id",
        "country",
    )
