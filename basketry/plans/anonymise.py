"""Removing the ids of customers who have been inactive for long, from every stored table at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.text import normal_customer_id
from basketry.functions.typing import parse_invoice_date
from basketry.operators.metric import user_behavior_metric
from basketry.operators.purchases import valid_purchases
from basketry.session import read_table, scratch_path, spread, written
from basketry.sinks.versions import VersionedTables

INACTIVE_DAYS = 365

ANONYMISED_LINES_SQL = r"""
WITH l AS (SELECT *, regexp_replace(trim(customer_id), '^0+', '') AS person, COALESCE(
      CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
           THEN TRY_STRPTIME(trim(invoice_date), '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN TRY_STRPTIME(trim(invoice_date), '%Y-%m-%d %H:%M:%S') END) AS ts FROM purchase_lines),
a AS (SELECT person, ts FROM l UNION ALL SELECT regexp_replace(trim(cid), '^0+', ''), reviewed_at FROM movie_reviews),
active AS (SELECT DISTINCT person FROM a
           WHERE ts >= (SELECT CAST(MAX(landed_at) AS DATE) - 365 FROM purchase_lines))
SELECT file_key, line_no, landed_at, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
       CASE WHEN person <> '' AND person NOT IN (SELECT person FROM active WHERE person IS NOT NULL) THEN ''
            ELSE customer_id END AS customer_id, country
FROM l
"""


def active_customers(lines: DataFrame, reviews: DataFrame, as_of: dt.date, days: int = INACTIVE_DAYS) -> DataFrame:
    """person: normal ids with a purchase, return or review on or after the day ``days`` before ``as_of``."""
    bought = spread(lines.select("customer_id", "invoice_date")).select(
        normal_customer_id("customer_id").alias("person"), parse_invoice_date("invoice_date").alias("at")
    )
    wrote = reviews.select(normal_customer_id("cid").alias("person"), F.col("reviewed_at").alias("at"))
    recent = F.to_date("at") >= F.lit(as_of - dt.timedelta(days=days))
    return bought.unionByName(wrote).where(recent & (F.col("person") != "")).select("person").distinct()


def _with_activity(rows: DataFrame, column: str, active: DataFrame) -> tuple[DataFrame, F.Column]:
    """``rows`` next to the active person of each, and whether a row is of somebody inactive.

    Rows of nobody get keys of their own that match no person, so that they are
    spread over all tasks of the join.
    """
    person = normal_customer_id(column)
    nobody = F.coalesce(person == "", F.lit(True))
    key = F.when(nobody, F.concat(F.lit(" "), F.xxhash64(*rows.columns).cast("string"))).otherwise(person)
    joined = rows.alias("r").join(active.alias("a"), key == F.col("a.person"), "left")
    return joined, ~nobody & F.col("a.person").isNull()


def blank_inactive(rows: DataFrame, column: str, active: DataFrame) -> DataFrame:
    """``rows`` with '' in ``column`` where its customer is not active; null and blank ids stay as they are."""
    joined, inactive = _with_activity(rows, column, active)
    return joined.select(*[F.when(inactive, "").otherwise(F.col(f"r.{c}")).alias(c) if c == column else F.col(f"r.{c}") for c in rows.columns])


def drop_inactive(rows: DataFrame, column: str, active: DataFrame) -> DataFrame:
    """``rows`` without those of customers who are not active."""
    joined, inactive = _with_activity(rows, column, active)
    return joined.where(~inactive).select("r.*")


def anonymise_inactive_customers(
    lines: DataFrame,
    reviews: DataFrame,
    flags: DataFrame,
    history: DataFrame,
    target: VersionedTables,
    as_of: dt.date | None = None,
    days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Stores all tables without the ids of inactive customers as one new version; returns its purchase lines.

    Ids are blanked in ``purchase_lines``, ``movie_reviews`` and ``review_flags``;
    ``valid_purchases`` is built anew; ``metric_history`` loses the customers' rows
    on every date.  Sales figures stay, as no line is removed.  All spellings of an
    id are one customer.  Readers see the new version once all its tables are
    complete.  ``as_of`` is by default the day the latest lines landed.  Earlier
    versions still hold the ids until their folders are deleted.
    """
    spark = lines.sparkSession
    as_of = as_of or lines.agg(F.to_date(F.max("landed_at"))).first()[0] or dt.date.today()
    active = written(active_customers(lines, reviews, as_of, days), "active-customers")
    folder = target.new_folder()

    def store(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(target.path(folder, name))
        return spark.read.schema(table.schema).parquet(target.path(folder, name))

    kept = store("purchase_lines", blank_inactive(lines, "customer_id", active))
    store("movie_reviews", blank_inactive(reviews, "cid", active))
    store("review_flags", blank_inactive(flags, "cid", active))
    store("valid_purchases", valid_purchases(kept))
    store("metric_history", drop_inactive(history, "cid", active))
    target.switch(spark, (f"anonymised {as_of}", folder))
    return kept


def run_anonymise_inactive_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anonymises the folder's tables and today's metric into a new set of stored tables."""
    lines, reviews, flags = (read_table(spark, tables_dir, t) for t in ("purchase_lines", "movie_reviews", "review_flags"))
    target = VersionedTables(scratch_path(spark, "anonymised"))
    return anonymise_inactive_customers(lines, reviews, flags, user_behavior_metric(lines, flags), target)
