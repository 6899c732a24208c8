"""Customer identity: id spellings that normalise alike, and customers linked by invoices.

``customers_linked_by_invoice`` finds connected components of customer-id
spellings that share an invoice.  It never pairs the ids of an invoice with
each other: every invoice links its ids to the invoice's smallest id (a
star), so edges grow with the rows, not with the square of an invoice's ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.text import normal_customer_id
from basketry.functions.typing import has_customer
from basketry.operators.components import connected_components
from basketry.operators.purchases import TYPED_LINES_SQL, valid_lines
from basketry.session import read_table

CUSTOMER_ID_VARIANTS_SQL = """
WITH t AS (
  SELECT customer_id AS variant, 'purchase_lines' AS source FROM purchase_lines WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT cid, 'review_flags' FROM review_flags WHERE cid IS NOT NULL),
c AS (SELECT regexp_replace(trim(variant), '^0+', '') AS norm_id, variant, source, COUNT(*) AS rows
      FROM t GROUP BY variant, source),
k AS (SELECT norm_id FROM c WHERE norm_id <> '' GROUP BY norm_id HAVING COUNT(DISTINCT variant) >= 2)
SELECT c.norm_id, variant, source, rows FROM c JOIN k USING (norm_id)
"""


def customer_id_variants(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Normal forms reached by two or more distinct id texts, with each variant's rows per source."""
    texts = lines.select(F.col("customer_id").alias("variant"), F.lit("purchase_lines").alias("source")).unionByName(
        flags.select(F.col("cid").alias("variant"), F.lit("review_flags").alias("source"))
    )
    counts = (
        texts.where(F.col("variant").isNotNull())
        .groupBy("variant", "source")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("norm_id", normal_customer_id("variant"))
        .where(F.col("norm_id") != "")
    )
    # After the count there is one row per distinct (text, source): a normal form's
    # window holds only its few spellings, never the rows behind them.
    w = Window.partitionBy("norm_id")
    spellings = F.size(F.collect_set("variant").over(w))
    return counts.withColumn("k", spellings).where(F.col("k") >= 2).select("norm_id", "variant", "source", "rows")


def run_customer_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_id_variants(read_table(spark, tables_dir, "purchase_lines"), read_table(spark, tables_dir, "review_flags"))


def customers_linked_by_invoice(lines: DataFrame) -> DataFrame:
    """customer_id, component (smallest id of its component), size (ids in the component)."""
    pairs = (
        lines.select("invoice_no", "customer_id")
        .where(has_customer("customer_id"))
        .distinct()
    )
    nodes = pairs.select(F.col("customer_id").alias("node")).distinct()
    linked = pairs.where(F.col("invoice_no").isNotNull())
    hub = linked.groupBy("invoice_no").agg(F.min("customer_id").alias("hub"))
    edges = linked.join(hub, "invoice_no").select(F.col("customer_id").alias("u"), F.col("hub").alias("v"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("node").alias("customer_id"), "component", "size")


def run_customers_linked_by_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_linked_by_invoice(read_table(spark, tables_dir, "purchase_lines"))


# --- reports over merged spellings ------------------------------------------------

MERGED_CUSTOMER_SPEND_SQL = f"""
WITH {TYPED_LINES_SQL},
n AS (SELECT regexp_replace(trim(customer_id), '^0+', '') AS norm_id, customer_id, qty * price AS amount FROM valid)
SELECT norm_id, CAST(SUM(amount) AS DECIMAL(38,4)) AS amount_spent, COUNT(*) AS lines,
       COUNT(DISTINCT customer_id) AS spellings
FROM n WHERE norm_id <> '' GROUP BY norm_id
"""


def merged_customer_spend(lines: DataFrame) -> DataFrame:
    """Spend per customer once id spellings are merged (blanks trimmed, leading zeros removed).

    The exact-text reports count '012345', '12345' and '12345 ' as three
    customers; this one counts them as one and says how many spellings it
    merged.  Ids whose normal form is empty ('0', '  ') are left out.
    """
    v = valid_lines(lines).withColumn("norm_id", normal_customer_id("customer_id")).where(F.col("norm_id") != "")
    return v.groupBy("norm_id").agg(
        F.sum("amount").cast("decimal(38,4)").alias("amount_spent"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("spellings"),
    )


def run_merged_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merged_customer_spend(read_table(spark, tables_dir, "purchase_lines"))


COUNTRY_SPELLINGS_SQL = r"""
WITH c AS (SELECT country, COUNT(*) AS n FROM purchase_lines WHERE country IS NOT NULL GROUP BY country),
k AS (SELECT upper(regexp_replace(trim(country), '\s+', ' ', 'g')) AS country_key, country, n FROM c)
SELECT country_key, list_sort(list(country)) AS spellings, SUM(n) AS lines
FROM k WHERE country_key <> '' GROUP BY country_key HAVING COUNT(*) >= 2
"""


def country_key(c) -> F.Column:
    """Country text upper-cased, trimmed, inner runs of blanks made one space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.regexp_replace(F.trim(col), r"\s+", " "))


def country_spellings(lines: DataFrame) -> DataFrame:
    """Country texts that differ only in case or blanks: the common key, its spellings and lines.

    Counting per exact text first keeps the per-key lists down to the
    handful of spellings, whatever the number of lines.
    """
    counts = lines.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    keyed = counts.withColumn("country_key", country_key("country")).where(F.col("country_key") != "")
    per_key = keyed.groupBy("country_key").agg(
        F.sort_array(F.collect_list("country")).alias("spellings"), F.sum("n").alias("lines")
    )
    return per_key.where(F.size("spellings") >= 2)


def run_country_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_spellings(read_table(spark, tables_dir, "purchase_lines"))


COUNTRY_ALIASES_SQL = """
WITH l AS (SELECT lower(trim(alias)) AS alias, trim(country) AS name FROM country_names
           WHERE trim(alias) <> '' AND trim(country) <> ''),
n AS (SELECT alias AS key, name FROM l UNION SELECT lower(name), name FROM l),
k AS (SELECT key, MIN(name) AS name FROM n GROUP BY key HAVING COUNT(*) = 1)
SELECT p.country AS spelling, ANY_VALUE(k.name) AS country, COUNT(*) AS lines
FROM purchase_lines p LEFT JOIN k ON k.key = lower(trim(p.country))
WHERE p.country IS NOT NULL GROUP BY p.country
"""


def country_names_by_key(names: DataFrame) -> DataFrame:
    """key, name: the country that an alias or a country's own name stands for, in any case and without outer spaces.

    Rows without an alias or a country are ignored.  A text listed for two or
    more countries stands for none.
    """
    listed = names.select(F.trim("alias").alias("alias"), F.trim("country").alias("name")).where(
        (F.col("alias") != "") & (F.col("name") != "")
    )
    keyed = listed.select(F.explode(F.array(F.lower("alias"), F.lower("name"))).alias("key"), "name").distinct()
    return keyed.groupBy("key").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("n")).where("n = 1").drop("n")


def country_aliases(lines: DataFrame, names: DataFrame) -> DataFrame:
    """Per country text of the lines: the country it stands for (null when unknown or ambiguous) and its lines.

    Lines are counted by text first, so only one row for each spelling is looked up.
    """
    spellings = lines.where(F.col("country").isNotNull()).groupBy(F.col("country").alias("spelling"))
    counts = spellings.agg(F.count(F.lit(1)).alias("lines")).withColumn("key", F.lower(F.trim("spelling")))
    return counts.join(country_names_by_key(names), "key", "left").select("spelling", F.col("name").alias("country"), "lines")


def run_country_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return country_aliases(read_table(spark, tables_dir, "purchase_lines"), read_table(spark, tables_dir, "country_names"))


INVOICE_CUSTOMER_CONFLICTS_SQL = """
WITH p AS (
  SELECT invoice_no, regexp_replace(trim(customer_id), '^0+', '') AS norm_id, COUNT(*) AS n
  FROM purchase_lines
  WHERE invoice_no IS NOT NULL AND customer_id IS NOT NULL AND length(customer_id) > 0
  GROUP BY ALL)
SELECT invoice_no, list_sort(list(norm_id)) AS customer_ids, SUM(n) AS lines
FROM p WHERE norm_id <> '' GROUP BY invoice_no HAVING COUNT(*) >= 2
"""


def invoice_customer_conflicts(lines: DataFrame) -> DataFrame:
    """Invoices whose lines name two or more different customers once id spellings are merged.

    ``customer_ids`` are the normal forms (blanks trimmed, leading zeros
    removed), sorted; ``lines`` counts the invoice's lines that carry one of
    them.  Spellings of one id ('012345', '12345 ') do not conflict.
    """
    pairs = (
        lines.where(F.col("invoice_no").isNotNull() & has_customer("customer_id"))
        .select("invoice_no", normal_customer_id("customer_id").alias("norm_id"))
        .where(F.col("norm_id") != "")
        .groupBy("invoice_no", "norm_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_invoice = pairs.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("k"), F.sort_array(F.collect_list("norm_id")).alias("customer_ids"), F.sum("n").alias("lines")
    )
    return per_invoice.where(F.col("k") >= 2).select("invoice_no", "customer_ids", "lines")


def run_invoice_customer_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invoice_customer_conflicts(read_table(spark, tables_dir, "purchase_lines"))
