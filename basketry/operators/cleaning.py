"""Cleaning of raw purchase text: missing tokens, fills, quote replacement, coercion, rejects.

These are narrow (per-row) transformations, fused by whole-stage codegen
into the scan's stage; only the reports at the end of the module aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.typing import (
    invoice_date_format,
    missing_to_null,
    parse_invoice_date,
    parse_quantity,
    parse_unit_price,
)
from basketry.schemas import FIELDS, MISSING_TOKENS, WIDTHS
from basketry.session import read_table, spread

_TOKENS_SQL = ", ".join("'" + t + "'" for t in MISSING_TOKENS)


def _map_fields(lines: DataFrame, fn) -> DataFrame:
    return lines.select("file_key", "line_no", *[fn(F.col(f)).alias(f) for f in FIELDS])


# --- missing values and fills -------------------------------------------------

MISSING_VALUE_TOKENS_SQL = "SELECT file_key, line_no, " + ", ".join(
    f"CASE WHEN {f} IN ({_TOKENS_SQL}) THEN NULL ELSE {f} END AS {f}" for f in FIELDS
) + " FROM purchase_lines"


def missing_value_tokens(lines: DataFrame) -> DataFrame:
    """Each of the eight text fields: a missing-value token becomes null (exact match)."""
    return _map_fields(lines, missing_to_null)


def run_missing_value_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_value_tokens(read_table(spark, tables_dir, "purchase_lines"))


FILL_BLANK_IDS_SQL = "SELECT file_key, line_no, " + ", ".join(
    f"COALESCE({f}, '') AS {f}" if f in ("description", "customer_id") else f for f in FIELDS
) + " FROM purchase_lines"


def fill_blank_ids(lines: DataFrame, columns=("customer_id", "description")) -> DataFrame:
    """Null customer_id and description become '' so both spellings of missing are one."""
    return lines.select(
        "file_key", "line_no", *[F.coalesce(F.col(f), F.lit("")).alias(f) if f in columns else F.col(f) for f in FIELDS]
    )


def run_fill_blank_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_blank_ids(read_table(spark, tables_dir, "purchase_lines"))


# --- quote replacement ----------------------------------------------------------

# Cell text that the whole-cell replacement looks for, and what it becomes.
QUOTE_CELL_PATTERN = '["]'
QUOTE_CELL_REPLACEMENT = "'"

REPLACE_QUOTE_CELLS_SQL = "SELECT file_key, line_no, " + ", ".join(
    f"""CASE WHEN {f} = '["]' THEN '''' ELSE {f} END AS {f}""" for f in FIELDS
) + " FROM purchase_lines"


def replace_quote_cells(lines: DataFrame, pattern: str = QUOTE_CELL_PATTERN, value: str = QUOTE_CELL_REPLACEMENT) -> DataFrame:
    """Whole-cell replacement: a cell equal to ``pattern`` becomes ``value``; others stay."""
    return _map_fields(lines, lambda c: F.when(c == F.lit(pattern), F.lit(value)).otherwise(c))


def run_replace_quote_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replace_quote_cells(read_table(spark, tables_dir, "purchase_lines"))


REPLACE_QUOTE_CHARS_SQL = "SELECT file_key, line_no, " + ", ".join(
    f"""replace({f}, '"', '''') AS {f}""" for f in FIELDS
) + " FROM purchase_lines"


def replace_quote_chars(lines: DataFrame) -> DataFrame:
    """Character replacement: every double quote in the text fields becomes a single quote."""
    return _map_fields(lines, lambda c: F.translate(c, '"', "'"))


def run_replace_quote_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replace_quote_chars(read_table(spark, tables_dir, "purchase_lines"))


# --- coercion to the stored types -----------------------------------------------

_TYPED_SQL = r"""
  CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity) AS INTEGER) END AS q,
  CASE WHEN regexp_full_match(trim(unit_price), '-?[0-9]+([.][0-9]+)?')
       THEN TRY_CAST(trim(unit_price) AS DECIMAL(18,4)) END AS p,
  COALESCE(
    CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN TRY_STRPTIME(trim(invoice_date), '%m/%d/%Y %H:%M') END,
    CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN TRY_STRPTIME(trim(invoice_date), '%Y-%m-%d %H:%M:%S') END) AS d
"""

COERCE_PURCHASE_TYPES_SQL = f"""
WITH t AS (SELECT *, {_TYPED_SQL} FROM purchase_lines)
SELECT file_key, line_no, invoice_no, stock_code, description, q AS quantity, d AS invoice_date,
       p AS unit_price, customer_id, country,
       list_filter([
         CASE WHEN quantity IS NOT NULL AND quantity <> '' AND q IS NULL THEN 'quantity' END,
         CASE WHEN unit_price IS NOT NULL AND unit_price <> '' AND p IS NULL THEN 'unit_price' END,
         CASE WHEN invoice_date IS NOT NULL AND invoice_date <> '' AND d IS NULL THEN 'invoice_date' END],
         lambda x: x IS NOT NULL) AS bad_fields
FROM t
"""


def _failed(raw: Column, typed: Column) -> Column:
    return raw.isNotNull() & (raw != "") & typed.isNull()


def coerce_purchase_types(lines: DataFrame) -> DataFrame:
    """Typed quantity, invoice_date and unit_price plus ``bad_fields``: which casts failed."""
    q, p, d = F.col("quantity"), F.col("unit_price"), F.col("invoice_date")
    tq, tp, td = parse_quantity(q), parse_unit_price(p), parse_invoice_date(d)
    lines = spread(lines)
    flags = F.array(
        F.when(_failed(q, tq), F.lit("quantity")),
        F.when(_failed(p, tp), F.lit("unit_price")),
        F.when(_failed(d, td), F.lit("invoice_date")),
    )
    return lines.select(
        "file_key",
        "line_no",
        "invoice_no",
        "stock_code",
        "description",
        tq.alias("quantity"),
        td.alias("invoice_date"),
        tp.alias("unit_price"),
        "customer_id",
        "country",
        F.filter(flags, lambda x: x.isNotNull()).alias("bad_fields"),
    )


def run_coerce_purchase_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coerce_purchase_types(read_table(spark, tables_dir, "purchase_lines"))


# --- rejects ----------------------------------------------------------------------


def reject_reasons(fields: dict[str, Column]) -> tuple[Column, Column]:
    """(reason, value) of the first failing check over token-nulled text fields, else nulls.

    Checks in order: quantity, unit_price, invoice_date types, then the text
    widths invoice_no, stock_code, description, customer_id, country.
    """
    checks: list[tuple[Column, str, Column]] = [
        (fields["quantity"].isNotNull() & parse_quantity(fields["quantity"]).isNull(), "quantity", fields["quantity"]),
        (
            fields["unit_price"].isNotNull() & parse_unit_price(fields["unit_price"]).isNull(),
            "unit_price",
            fields["unit_price"],
        ),
        (
            fields["invoice_date"].isNotNull() & parse_invoice_date(fields["invoice_date"]).isNull(),
            "invoice_date",
            fields["invoice_date"],
        ),
    ]
    for name, width in WIDTHS.items():
        checks.append((F.length(fields[name]) > width, f"width:{name}", fields[name]))
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    value = F.when(checks[0][0], checks[0][2])
    for cond, label, val in checks[1:]:
        reason = reason.when(cond, F.lit(label))
        value = value.when(cond, val)
    return reason, value


REJECT_BAD_PURCHASE_ROWS_SQL = (
    "WITH n AS (SELECT file_key, line_no, "
    + ", ".join(f"CASE WHEN {f} IN ({_TOKENS_SQL}) THEN NULL ELSE {f} END AS {f}" for f in FIELDS)
    + " FROM purchase_lines),\n"
    + f"t AS (SELECT *, {_TYPED_SQL} FROM n),\n"
    + "r AS (SELECT file_key, line_no, CASE\n"
    + "  WHEN quantity IS NOT NULL AND q IS NULL THEN 'quantity'\n"
    + "  WHEN unit_price IS NOT NULL AND p IS NULL THEN 'unit_price'\n"
    + "  WHEN invoice_date IS NOT NULL AND d IS NULL THEN 'invoice_date'\n"
    + "".join(f"  WHEN length({c}) > {w} THEN 'width:{c}'\n" for c, w in WIDTHS.items())
    + "  END AS reason, CASE\n"
    + "  WHEN quantity IS NOT NULL AND q IS NULL THEN quantity\n"
    + "  WHEN unit_price IS NOT NULL AND p IS NULL THEN unit_price\n"
    + "  WHEN invoice_date IS NOT NULL AND d IS NULL THEN invoice_date\n"
    + "".join(f"  WHEN length({c}) > {w} THEN {c}\n" for c, w in WIDTHS.items())
    + "  END AS value FROM t)\n"
    + "SELECT file_key, line_no, reason, value FROM r WHERE reason IS NOT NULL"
)


def reject_bad_purchase_rows(lines: DataFrame) -> DataFrame:
    """file_key, line_no, reason, value for every line that cannot be stored; repeats kept."""
    nulled = {f: missing_to_null(F.col(f)) for f in FIELDS}
    reason, value = reject_reasons(nulled)
    out = spread(lines).select("file_key", "line_no", reason.alias("reason"), value.alias("value"))
    return out.where(F.col("reason").isNotNull())


def run_reject_bad_purchase_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects written to a fresh quarantine folder and read back."""
    from basketry.session import scratch_path

    target = scratch_path(spark, "quarantine")
    reject_bad_purchase_rows(read_table(spark, tables_dir, "purchase_lines")).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# --- width and date profiles ------------------------------------------------------

CHECK_STRING_WIDTHS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {w} AS width, COUNT(*) FILTER (WHERE length({c}) > {w}) AS over, "
    f"CAST(MAX(length({c})) AS INTEGER) AS max_length FROM purchase_lines"
    for c, w in WIDTHS.items()
)


def check_string_widths(lines: DataFrame) -> DataFrame:
    """One row per width-limited column: rows over its width and the longest length seen.

    All columns are measured in one scan with one global aggregate (a single
    partial row per task), then unpivoted.
    """
    aggs = []
    for c, w in WIDTHS.items():
        aggs.append(F.count(F.when(F.length(c) > w, F.lit(1))).alias(f"{c}__over"))
        aggs.append(F.max(F.length(c)).alias(f"{c}__max"))
    one = lines.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(w).alias("width"),
                F.col(f"{c}__over").alias("over"),
                F.col(f"{c}__max").cast("int").alias("max_length"),
            )
            for c, w in WIDTHS.items()
        ]
    )
    return one.select(F.inline(rows))


def run_check_string_widths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return check_string_widths(read_table(spark, tables_dir, "purchase_lines"))


PARSE_INVOICE_DATES_SQL = r"""
WITH c AS (SELECT invoice_date, COUNT(*) AS rows FROM purchase_lines WHERE invoice_date IS NOT NULL GROUP BY 1),
t AS (SELECT invoice_date, rows,
  CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
       THEN TRY_STRPTIME(trim(invoice_date), '%m/%d/%Y %H:%M') END AS mdy,
  CASE WHEN regexp_full_match(trim(invoice_date), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN TRY_STRPTIME(trim(invoice_date), '%Y-%m-%d %H:%M:%S') END AS iso FROM c)
SELECT invoice_date, CASE WHEN mdy IS NOT NULL THEN 'mdy' WHEN iso IS NOT NULL THEN 'iso' END AS fmt,
       COALESCE(mdy, iso) AS ts, rows
FROM t
"""


def parse_invoice_dates(lines: DataFrame) -> DataFrame:
    """Per distinct invoice_date text: the format that reads it, the time read, and its row count.

    Counting first means each distinct text is parsed once, after the shuffle.
    """
    counts = lines.where(F.col("invoice_date").isNotNull()).groupBy("invoice_date").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "invoice_date",
        invoice_date_format("invoice_date").alias("fmt"),
        parse_invoice_date("invoice_date").alias("ts"),
        "rows",
    )


def run_parse_invoice_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_invoice_dates(read_table(spark, tables_dir, "purchase_lines"))
