"""Reports over purchase lines: valid purchases, spend and its breakdowns.

All reports start from the raw text lines (``file_key, line_no, landed_at``
plus the eight CSV fields as text), type them with ``functions.typing`` and
aggregate with built-in grouped aggregates.  Every grouped aggregate runs as
partial (map-side) aggregation followed by one hash exchange on the group
key, so a hot key such as a wholesale account costs one row per map task,
not a skewed reducer.

Each report has a transformation over DataFrames and a runner
``<name>(spark, tables_dir)`` that reads the tables of a folder.  The
``*_SQL`` constants state the same results in plain SQL over tables named
like the inputs; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.typing import (
    has_customer,
    is_valid_purchase,
    line_amount,
    parse_invoice_date,
    parse_quantity,
    parse_unit_price,
)
from basketry.schemas import FIELDS
from basketry.session import read_table, spread

SPEND_TYPE = "decimal(38,4)"

# Plain-SQL statement of the typing rules, shared by the SQL forms below.
TYPED_LINES_SQL = r"""
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+')
         THEN TRY_CAST(trim(quantity) AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(trim(unit_price), '-?[0-9]+([.][0-9]+)?')
         THEN TRY_CAST(trim(unit_price) AS DECIMAL(18,4)) END AS price,
    COALESCE(
      CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
           THEN TRY_STRPTIME(trim(invoice_date), '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN TRY_STRPTIME(trim(invoice_date), '%Y-%m-%d %H:%M:%S') END) AS ts
  FROM purchase_lines),
valid AS (
  SELECT * FROM typed
  WHERE customer_id IS NOT NULL AND length(customer_id) > 0 AND qty > 0 AND price > 0)
"""


def typed_lines(lines: DataFrame, with_date: bool = False) -> DataFrame:
    """Lines with quantity (int) and unit_price (decimal(18,4)) typed, optionally invoice_date."""
    if with_date:
        lines = spread(lines)
    out = lines.withColumn("quantity", parse_quantity("quantity")).withColumn(
        "unit_price", parse_unit_price("unit_price")
    )
    if with_date:
        out = out.withColumn("invoice_date", parse_invoice_date("invoice_date"))
    return out


def valid_lines(lines: DataFrame, *columns: str, with_date: bool = False) -> DataFrame:
    """Typed lines that count as spend, projected to ``columns`` plus ``amount``.

    The projection comes first so that the Parquet scan reads only the
    columns the report needs.
    """
    needed = sorted({"customer_id", "quantity", "unit_price", *columns} | ({"invoice_date"} if with_date else set()))
    typed = typed_lines(lines.select(*needed), with_date=with_date)
    valid = typed.where(is_valid_purchase("customer_id", "quantity", "unit_price"))
    if with_date:
        valid = valid.where(F.col("invoice_date").isNotNull())
    return valid.withColumn("amount", line_amount("quantity", "unit_price"))


# --- valid purchases -------------------------------------------------------

VALID_PURCHASES_SQL = f"""
WITH {TYPED_LINES_SQL}
SELECT qty AS quantity, price AS unit_price, customer_id FROM valid
"""


def valid_purchases(lines: DataFrame) -> DataFrame:
    """quantity, unit_price, customer_id of every valid line; repeats kept."""
    typed = typed_lines(lines.select("quantity", "unit_price", "customer_id"))
    typed = typed.withColumn("customer_id", F.coalesce("customer_id", F.lit("")))
    return typed.where(is_valid_purchase("customer_id", "quantity", "unit_price")).select(
        "quantity", "unit_price", "customer_id"
    )


def run_valid_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_purchases(read_table(spark, tables_dir, "purchase_lines"))


# --- spend per customer ----------------------------------------------------

CUSTOMER_SPEND_SQL = f"""
WITH {TYPED_LINES_SQL}
SELECT customer_id, CAST(SUM(qty * price) AS DECIMAL(38,4)) AS amount_spent, COUNT(*) AS lines
FROM valid GROUP BY customer_id
"""


def customer_spend(lines: DataFrame) -> DataFrame:
    """Spend per exact customer_id over valid lines: returns excluded, not netted; no rounding."""
    return (
        valid_lines(lines)
        .groupBy("customer_id")
        .agg(F.sum("amount").cast(SPEND_TYPE).alias("amount_spent"), F.count(F.lit(1)).alias("lines"))
    )


def run_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_spend(read_table(spark, tables_dir, "purchase_lines"))


SPEND_BY_COUNTRY_SQL = f"""
WITH {TYPED_LINES_SQL}
SELECT country, CAST(SUM(qty * price) AS DECIMAL(38,4)) AS amount, COUNT(*) AS lines,
       COUNT(DISTINCT customer_id) AS customers
FROM valid GROUP BY country
"""


def spend_by_country(lines: DataFrame) -> DataFrame:
    """Spend, valid lines and distinct customers per exact country text (null is a group)."""
    return (
        valid_lines(lines, "country")
        .groupBy("country")
        .agg(
            F.sum("amount").cast(SPEND_TYPE).alias("amount"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("customer_id").alias("customers"),
        )
    )


def run_spend_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_by_country(read_table(spark, tables_dir, "purchase_lines"))


MONTHLY_CUSTOMER_SPEND_SQL = f"""
WITH {TYPED_LINES_SQL}
SELECT customer_id, CAST(date_trunc('month', ts) AS DATE) AS month,
       CAST(SUM(qty * price) AS DECIMAL(38,4)) AS amount, COUNT(*) AS lines,
       COUNT(DISTINCT invoice_no) AS invoices
FROM valid WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def monthly_customer_spend(lines: DataFrame) -> DataFrame:
    """Spend, lines and distinct invoices per customer and invoice month."""
    v = valid_lines(lines, "invoice_no", with_date=True)
    return (
        v.groupBy("customer_id", F.trunc(F.to_date("invoice_date"), "month").alias("month"))
        .agg(
            F.sum("amount").cast(SPEND_TYPE).alias("amount"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("invoice_no").alias("invoices"),
        )
    )


def run_monthly_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_customer_spend(read_table(spark, tables_dir, "purchase_lines"))


DAILY_SALES_TOTALS_SQL = f"""
WITH {TYPED_LINES_SQL},
d AS (SELECT CAST(ts AS DATE) AS day, invoice_no, qty, qty * price AS amount
      FROM typed WHERE qty IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL)
SELECT day, COUNT(*) AS lines, COUNT(DISTINCT invoice_no) AS invoices,
       CAST(COALESCE(SUM(amount) FILTER (WHERE qty > 0), 0) AS DECIMAL(38,4)) AS sales,
       CAST(COALESCE(SUM(amount) FILTER (WHERE qty < 0), 0) AS DECIMAL(38,4)) AS returns,
       CAST(COALESCE(SUM(amount) FILTER (WHERE qty > 0), 0) + COALESCE(SUM(amount) FILTER (WHERE qty < 0), 0)
            AS DECIMAL(38,4)) AS net
FROM d GROUP BY day
"""


def daily_sales_totals(lines: DataFrame) -> DataFrame:
    """Per invoice day over all typed lines (guests included): lines, invoices, sales, returns, net."""
    t = typed_lines(lines.select("invoice_no", "quantity", "unit_price", "invoice_date"), with_date=True)
    t = t.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("invoice_date").isNotNull())
    amount = line_amount("quantity", "unit_price")
    zero = F.lit(0).cast(SPEND_TYPE)
    out = t.groupBy(F.to_date("invoice_date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("invoice_no").alias("invoices"),
        F.coalesce(F.sum(F.when(F.col("quantity") > 0, amount)).cast(SPEND_TYPE), zero).alias("sales"),
        F.coalesce(F.sum(F.when(F.col("quantity") < 0, amount)).cast(SPEND_TYPE), zero).alias("returns"),
    )
    return out.withColumn("net", (F.col("sales") + F.col("returns")).cast(SPEND_TYPE))


def run_daily_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_sales_totals(read_table(spark, tables_dir, "purchase_lines"))


INVOICE_TOTALS_SQL = f"""
WITH {TYPED_LINES_SQL}
SELECT invoice_no, COUNT(*) AS lines,
       CAST(COALESCE(SUM(qty * price), 0) AS DECIMAL(38,4)) AS amount,
       MIN(ts) AS first_at,
       COUNT(DISTINCT customer_id) FILTER (WHERE customer_id IS NOT NULL AND length(customer_id) > 0) AS customers,
       starts_with(invoice_no, 'C') AS is_cancel
FROM typed WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""


def invoice_totals(lines: DataFrame) -> DataFrame:
    """Per invoice: lines, amount, earliest time, distinct customer spellings, cancellation flag."""
    t = typed_lines(
        lines.select("invoice_no", "quantity", "unit_price", "invoice_date", "customer_id"), with_date=True
    ).where(F.col("invoice_no").isNotNull())
    return t.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(line_amount("quantity", "unit_price")).cast(SPEND_TYPE), F.lit(0).cast(SPEND_TYPE)).alias(
            "amount"
        ),
        F.min("invoice_date").alias("first_at"),
        F.countDistinct(F.when(has_customer("customer_id"), F.col("customer_id"))).alias("customers"),
        F.first(F.col("invoice_no").startswith("C")).alias("is_cancel"),
    )


def run_invoice_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_totals(read_table(spark, tables_dir, "purchase_lines"))


RETURNS_BY_CUSTOMER_SQL = f"""
WITH {TYPED_LINES_SQL}
SELECT customer_id, COUNT(*) AS return_lines, CAST(SUM(-qty) AS BIGINT) AS returned_units,
       CAST(SUM(-qty * price) AS DECIMAL(38,4)) AS returned_amount
FROM typed
WHERE customer_id IS NOT NULL AND length(customer_id) > 0 AND qty < 0 AND price > 0
GROUP BY customer_id
"""


def returns_by_customer(lines: DataFrame) -> DataFrame:
    """Per customer: return lines (negative quantity, positive price), units and value returned."""
    t = typed_lines(lines.select("customer_id", "quantity", "unit_price"))
    r = t.where(has_customer("customer_id") & (F.col("quantity") < 0) & (F.col("unit_price") > 0))
    return r.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum(-F.col("quantity").cast("bigint")).alias("returned_units"),
        F.sum(-line_amount("quantity", "unit_price")).cast(SPEND_TYPE).alias("returned_amount"),
    )


def run_returns_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns_by_customer(read_table(spark, tables_dir, "purchase_lines"))


# --- top-k reports ---------------------------------------------------------

TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {TYPED_LINES_SQL},
s AS (SELECT customer_id, CAST(SUM(qty * price) AS DECIMAL(38,4)) AS amount_spent FROM valid GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY amount_spent DESC, customer_id) AS INTEGER) AS rank,
       customer_id, amount_spent
FROM s ORDER BY amount_spent DESC, customer_id LIMIT 10
"""


def _ranked_top(df: DataFrame, k: int, *order) -> DataFrame:
    # orderBy + limit plans as TakeOrderedAndProject: a per-partition top-k and a
    # k-row merge, so only k rows per partition ever leave the executors.
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_customers_by_spend(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest spend; ties by customer_id ascending."""
    spend = customer_spend(lines).select("customer_id", "amount_spent")
    top = _ranked_top(spend, k, F.col("amount_spent").desc(), F.col("customer_id").asc())
    return top.select("rank", "customer_id", "amount_spent")


def run_top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers_by_spend(read_table(spark, tables_dir, "purchase_lines"))


TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
WITH {TYPED_LINES_SQL},
s AS (SELECT stock_code, CAST(SUM(qty) AS BIGINT) AS units, COUNT(*) AS lines
      FROM valid WHERE stock_code IS NOT NULL GROUP BY stock_code)
SELECT CAST(row_number() OVER (ORDER BY units DESC, stock_code) AS INTEGER) AS rank, stock_code, units, lines
FROM s ORDER BY units DESC, stock_code LIMIT 10
"""


def top_products_by_quantity(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k stock codes with the most units sold over valid lines; ties by stock_code."""
    v = valid_lines(lines, "stock_code").where(F.col("stock_code").isNotNull())
    units = v.groupBy("stock_code").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units"), F.count(F.lit(1)).alias("lines")
    )
    top = _ranked_top(units, k, F.col("units").desc(), F.col("stock_code").asc())
    return top.select("rank", "stock_code", "units", "lines")


def run_top_products_by_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_by_quantity(read_table(spark, tables_dir, "purchase_lines"))


# --- customer profiles -----------------------------------------------------

CUSTOMER_RFM_SQL = f"""
WITH {TYPED_LINES_SQL},
d AS (SELECT * FROM valid WHERE ts IS NOT NULL),
anchor AS (SELECT CAST(MAX(ts) AS DATE) + 1 AS a FROM d)
SELECT customer_id, MAX(ts) AS last_at,
       CAST((SELECT a FROM anchor) - CAST(MAX(ts) AS DATE) AS INTEGER) AS recency_days,
       COUNT(DISTINCT invoice_no) AS frequency,
       CAST(SUM(qty * price) AS DECIMAL(38,4)) AS monetary
FROM d GROUP BY customer_id
"""


def customer_rfm(lines: DataFrame, as_of=None) -> DataFrame:
    """Recency (days before ``as_of``), frequency (invoices) and monetary value per customer.

    ``as_of`` defaults to the day after the latest dated valid line, computed
    as a scalar subquery (one aggregate row, evaluated once).
    """
    v = valid_lines(lines, "invoice_no", with_date=True)
    per_customer = v.groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_at"),
        F.countDistinct("invoice_no").alias("frequency"),
        F.sum("amount").cast(SPEND_TYPE).alias("monetary"),
    )
    if as_of is None:
        anchor = F.date_add(v.agg(F.max(F.to_date("invoice_date"))).scalar(), 1)
    else:
        anchor = F.lit(as_of).cast("date")
    recency = F.datediff(anchor, F.to_date("last_at")).cast("int")
    return per_customer.select("customer_id", "last_at", recency.alias("recency_days"), "frequency", "monetary")


def run_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_rfm(read_table(spark, tables_dir, "purchase_lines"))


CUSTOMERS_MULTI_COUNTRY_SQL = f"""
WITH {TYPED_LINES_SQL},
p AS (SELECT customer_id, country, COUNT(*) AS n FROM valid GROUP BY customer_id, country)
SELECT customer_id, list_sort(list(country), 'ASC', 'NULLS FIRST') AS countries, SUM(n) AS lines
FROM p GROUP BY customer_id HAVING COUNT(*) >= 2
"""


def customers_multi_country(lines: DataFrame) -> DataFrame:
    """Customers whose valid lines name two or more exact country texts (null counts as one)."""
    pairs = valid_lines(lines, "country").groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("n"))
    # collect_list drops nulls, so each country is wrapped in a one-element array first.
    per = pairs.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.flatten(F.collect_list(F.array("country"))).alias("countries"),
        F.sum("n").alias("lines"),
    )
    return per.where(F.col("k") >= 2).select(
        "customer_id", F.sort_array("countries", asc=True).alias("countries"), "lines"
    )


def run_customers_multi_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_multi_country(read_table(spark, tables_dir, "purchase_lines"))


STOCK_CODE_DESCRIPTIONS_SQL = """
WITH d AS (
  SELECT stock_code, description, COUNT(*) AS n FROM purchase_lines
  WHERE stock_code IS NOT NULL AND description IS NOT NULL AND description NOT IN ('', 'NA', 'NULL')
  GROUP BY stock_code, description)
SELECT stock_code, arg_min(description, (-n, description)) AS description,
       COUNT(*) AS spellings, SUM(n) AS lines
FROM d GROUP BY stock_code
"""


def stock_code_descriptions(lines: DataFrame) -> DataFrame:
    """Per stock code: most frequent description (ties: smallest text), spellings, lines."""
    d = lines.select("stock_code", "description").where(
        F.col("stock_code").isNotNull()
        & F.col("description").isNotNull()
        & ~F.col("description").isin("", "NA", "NULL")
    )
    counts = d.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("stock_code").agg(
        F.min_by("description", F.struct((-F.col("n")).alias("m"), F.col("description"))).alias("description"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("lines"),
    )


def run_stock_code_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock_code_descriptions(read_table(spark, tables_dir, "purchase_lines"))


# --- data-quality reports ---------------------------------------------------

REPEATED_PURCHASE_LINES_SQL = """
SELECT file_key, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       COUNT(*) AS copies, COUNT(DISTINCT line_no) AS line_nos
FROM purchase_lines
GROUP BY ALL HAVING COUNT(*) >= 2
"""


def repeated_purchase_lines(lines: DataFrame) -> DataFrame:
    """Groups of identical lines (file and eight fields, nulls equal) occurring twice or more."""
    keys = ["file_key", *FIELDS]
    g = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("line_no").alias("line_nos"))
    return g.where(F.col("copies") >= 2)


def run_repeated_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_purchase_lines(read_table(spark, tables_dir, "purchase_lines"))


LATE_PURCHASE_LINES_SQL = f"""
WITH {TYPED_LINES_SQL},
l AS (SELECT file_key, ts, epoch(landed_at) - epoch(ts) AS lag_s FROM typed)
SELECT file_key, COUNT(*) AS lines, COUNT(ts) AS dated,
       COUNT(*) FILTER (WHERE lag_s > 7 * 86400) AS late,
       CAST(floor(MAX(lag_s) / 86400) AS INTEGER) AS max_lag_days
FROM l GROUP BY file_key
"""


def late_purchase_lines(lines: DataFrame) -> DataFrame:
    """Per landed file: lines, dated lines, lines landing over 7 days after invoice, worst lag in days."""
    t = spread(lines.select("file_key", "landed_at", "invoice_date"))
    t = t.select("file_key", "landed_at", parse_invoice_date("invoice_date").alias("invoice_date"))
    t = t.withColumn("lag", F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("landed_at")))
    return t.groupBy("file_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("invoice_date").alias("dated"),
        F.count(F.when(F.expr("landed_at > invoice_date + INTERVAL 7 DAYS"), F.lit(1))).alias("late"),
        F.floor(F.max("lag") / 86_400_000_000).cast("int").alias("max_lag_days"),
    )


def run_late_purchase_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_purchase_lines(read_table(spark, tables_dir, "purchase_lines"))
