"""Cleaning operators and dense keys against their plain-SQL statements."""

from __future__ import annotations

import os

import pytest

from basketry.operators import cleaning, keys
from tests.conftest import data_dir
from tests.helpers import assert_same, duck, rows_of

CASES = [
    (cleaning.run_missing_value_tokens, cleaning.MISSING_VALUE_TOKENS_SQL),
    (cleaning.run_fill_blank_ids, cleaning.FILL_BLANK_IDS_SQL),
    (cleaning.run_replace_quote_cells, cleaning.REPLACE_QUOTE_CELLS_SQL),
    (cleaning.run_replace_quote_chars, cleaning.REPLACE_QUOTE_CHARS_SQL),
    (cleaning.run_coerce_purchase_types, cleaning.COERCE_PURCHASE_TYPES_SQL),
    (cleaning.run_reject_bad_purchase_rows, cleaning.REJECT_BAD_PURCHASE_ROWS_SQL),
    (cleaning.run_check_string_widths, cleaning.CHECK_STRING_WIDTHS_SQL),
    (cleaning.run_parse_invoice_dates, cleaning.PARSE_INVOICE_DATES_SQL),
    (keys.run_number_purchase_rows, keys.NUMBER_PURCHASE_ROWS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_cleaning_matches_sql(spark, run, sql, sf):
    folder = os.path.join(os.path.dirname(data_dir("sf0.01")), sf)
    assert_same(run(spark, folder), duck(folder), sql)


def test_missing_tokens_idempotent(spark, sf001):
    from basketry.session import read_table

    once = cleaning.missing_value_tokens(read_table(spark, sf001, "purchase_lines"))
    twice = cleaning.missing_value_tokens(once)
    assert rows_of(once) == rows_of(twice)


def test_quote_cells_only_whole_cells(spark):
    # Made-up lines for the test.
    df = spark.createDataFrame(
        [("f", 2, '["]', '7" FRAME', None, "1", "", "1.0", "1", "UK")],
        "file_key string, line_no int, invoice_no string, stock_code string, description string, quantity string, "
        "invoice_date string, unit_price string, customer_id string, country string",
    )
    r = cleaning.replace_quote_cells(df).first()
    assert r.invoice_no == "'" and r.stock_code == '7" FRAME' and r.description is None
    c = cleaning.replace_quote_chars(df).first()
    assert c.stock_code == "7' FRAME" and c.invoice_no == "[']"


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).selectExpr("id % 37 AS k", "id").repartition(13)
    out = keys.dense_ids(df, ["k", "id"], "rid").collect()
    ids = sorted(r.rid for r in out)
    assert ids == list(range(1, 5001))
    by_order = sorted(out, key=lambda r: (r.k, r.id))
    assert [r.rid for r in by_order] == list(range(1, 5001))
