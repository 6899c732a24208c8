"""Returns, baskets, retention, aliases and the rebuilt metric history against plain SQL, on real and odd tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from basketry.operators import baskets, customers, identity, returns
from basketry.plans import backfill
from basketry.session import read_table
from tests.conftest import data_dir
from tests.helpers import assert_same, duck, rows_of

REPORTS = {
    "returns": (returns.run_match_returns_to_sales, returns.MATCH_RETURNS_TO_SALES_SQL),
    "baskets": (baskets.run_products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    "retention": (customers.run_customer_retention, customers.CUSTOMER_RETENTION_SQL),
    "aliases": (identity.run_country_aliases, identity.COUNTRY_ALIASES_SQL),
    "history": (backfill.run_backfill_metric_history, backfill.METRIC_PERIODS_SQL),
}
LINES = (
    "file_key string, line_no int, landed_at timestamp_ntz, invoice_no string, stock_code string, "
    "quantity string, invoice_date string, unit_price string, customer_id string, country string"
)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, name, sf):
    folder = os.path.join(os.path.dirname(data_dir("sf0.01")), sf)
    run, sql = REPORTS[name]
    assert_same(run(spark, folder), duck(folder), sql)


def made_lines(spark, rows):
    """Made-up purchase lines: (invoice, product, quantity, invoice time, customer), landing a day later."""
    return spark.createDataFrame(
        [("f", n, dt.datetime(2022, 1, 1) + dt.timedelta(days=n), i, p, q, t, "2", c, " uk ") for n, (i, p, q, t, c) in enumerate(rows)],
        LINES,
    )


def test_return_takes_latest_sale_and_smallest_invoice(spark):
    lines = made_lines(spark, [
        ("9", "A", "1", "1/1/2022 8:00", "7"),
        (None, "A", "1", "1/2/2022 8:00", "7"), ("5", "A", "1", "1/2/2022 8:00", "7"), ("10", "A", "3", "1/2/2022 8:00", "7"),
        ("6", "A", "1", "1/2/2022 8:01", "7"), ("4", "A", "1", "1/2/2022 7:00", "07"),
        ("C1", "A", "-1", "1/2/2022 8:00", "7"), ("C1", "A", "-1", "1/2/2022 8:00", "7"),
        ("C2", "A", "-1", "12/31/2021 8:00", "7"), ("C3", "B", "-1", "1/3/2022 8:00", "7"), ("C4", "A", "-1", "junk", "7"),
    ])
    got = sorted((r["invoice_no"], r["sale_invoice_no"], r["sold_at"]) for r in returns.match_returns_to_sales(lines).collect())
    tied = dt.datetime(2022, 1, 2, 8)
    assert got == [("C1", "10", tied), ("C1", "10", tied), ("C2", None, None), ("C3", None, None)]


def test_large_basket_pairs_only_its_frequent_products(spark):
    rows = [("big", f"rare {i}", "1", "1/1/2022 8:00", None) for i in range(3000)]
    rows += [(f"i{n}", p, "1", "1/1/2022 8:00", None) for n in range(200) for p in ("A", "B")] + [("big", "A", "1", "", None)]
    out = baskets.products_bought_together(made_lines(spark, rows))
    assert rows_of(out.select("stock_code", "other_code", "baskets")) == {("A", "B", 200): 1, ("B", "A", 200): 1}
    joined = out._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in joined, "rare products are dropped before pairs are formed"


def test_reports_of_no_lines(spark):
    none = made_lines(spark, [("1", "A", "1", "1/1/2022 8:00", "7")]).where("false")
    assert returns.match_returns_to_sales(none).count() == 0
    assert baskets.products_bought_together(none).count() == 0
    assert customers.customer_retention(none).count() == 0
