"""Forecasts against what really followed, and on tables too small to learn from."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.operators import forecasts
from basketry.operators.purchases import TYPED_LINES_SQL
from basketry.session import read_table
from tests.conftest import data_dir
from tests.helpers import duck
from tests.test_customer_reports import made_lines


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_demand_beats_the_last_three_periods(spark, sf):
    con = duck(data_dir(sf))
    sold = con.execute(f"""
        WITH {TYPED_LINES_SQL}, s AS (SELECT stock_code, CAST(ts AS DATE) AS day, qty FROM typed
          WHERE stock_code IS NOT NULL AND ts IS NOT NULL AND qty > 0 AND price > 0),
        p AS (SELECT stock_code, CAST(floor(((SELECT MAX(day) FROM s) - 28 - day) / 28) AS INTEGER) AS k, qty FROM s)
        SELECT stock_code, SUM(CASE WHEN k = -1 THEN qty ELSE 0 END), SUM(CASE WHEN k = 0 THEN qty ELSE 0 END),
               SUM(CASE WHEN k = 1 THEN qty ELSE 0 END), SUM(CASE WHEN k = 2 THEN qty ELSE 0 END)
        FROM p GROUP BY stock_code HAVING MAX(k) >= 0""").fetchall()
    got = {r[0]: (r[1], r[2]) for r in forecasts.run_forecast_product_demand(spark, data_dir(sf)).collect()}
    assert set(got) == {r[0] for r in sold}

    def cost(stock, units):
        return 9 * max(units - stock, 0) + max(stock - units, 0)

    assert sum((got[s][0] - y) ** 2 for s, y, *_ in sold) <= sum((sum(last) / 3 - y) ** 2 for _, y, *last in sold)
    assert sum(cost(got[s][1], y) for s, y, *_ in sold) <= sum(cost(max(last), y) for _, y, *last in sold)


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_repeat_customers_are_ranked_and_weighed(spark, sf):
    con = duck(data_dir(sf))
    rows = con.execute(f"""
        WITH {TYPED_LINES_SQL}, v AS (SELECT customer_id, invoice_no, CAST(ts AS DATE) AS day FROM valid WHERE ts IS NOT NULL),
        a AS (SELECT MAX(day) - 90 AS a FROM v)
        SELECT customer_id, COUNT(DISTINCT CASE WHEN day <= a THEN invoice_no END), MAX(day) > ANY_VALUE(a) FROM v, a
        GROUP BY customer_id HAVING MIN(day) <= ANY_VALUE(a)""").fetchall()
    got = {r[0]: r[1] for r in forecasts.run_predict_repeat_customers(spark, data_dir(sf)).collect()}
    assert set(got) == {r[0] for r in rows} and all(0 <= p <= 1 for p in got.values())
    share = sum(bought for *_, bought in rows) / len(rows)
    error = sum((got[c] - bought) ** 2 for c, _, bought in rows) / len(rows)

    def rank(scores):
        """Chance that a buyer has a higher score than another customer; ties count half."""
        con.execute("CREATE OR REPLACE TEMP TABLE scores (score DOUBLE, bought BOOLEAN)")
        con.executemany("INSERT INTO scores VALUES (?, ?)", scores)
        return con.execute("""
            WITH r AS (SELECT bought, rank() OVER (ORDER BY score) + (COUNT(*) OVER (PARTITION BY score) - 1) / 2 AS r FROM scores)
            SELECT (SUM(r) - COUNT(*) * (COUNT(*) + 1) / 2) / (COUNT(*) * (SELECT COUNT(*) FROM scores WHERE NOT bought))
            FROM r WHERE bought""").fetchone()[0]

    ours, by_visits = rank([(got[c], b) for c, _, b in rows]), rank([(n, b) for _, n, b in rows])
    assert error <= share * (1 - share)
    assert ours >= by_visits - 0.02


def test_later_lines_change_nothing(spark):
    rows = [(str(n), "AB"[n % 2], str(n % 5 + 1), f"{n % 9 + 1}/{n % 28 + 1}/2022 8:00", str(n % 7)) for n in range(120)]
    later = [(f"x{n}", "A", "900", "12/1/2022 8:00", str(n % 3)) for n in range(20)]
    day = dt.date(2022, 9, 28)
    for forecast in (forecasts.forecast_product_demand, forecasts.predict_repeat_customers):
        short, long = (sorted(map(tuple, forecast(made_lines(spark, r), day).collect())) for r in (rows, rows + later))
        assert [r[0] for r in short] == [r[0] for r in long]
        assert [r[1] for r in short] == pytest.approx([r[1] for r in long])


def test_too_little_to_learn_from(spark):
    one = made_lines(spark, [("1", "A", "3", "1/1/2022 8:00", "7")])
    assert [tuple(r) for r in forecasts.forecast_product_demand(one, dt.date(2022, 1, 1)).collect()] == [("A", 3.0, 6)]
    assert [tuple(r) for r in forecasts.predict_repeat_customers(one, dt.date(2022, 1, 1)).collect()] == [("7", 0.5)]
    for run in (forecasts.forecast_product_demand, forecasts.predict_repeat_customers):
        assert run(one).count() == 0 and run(one.limit(0)).count() == 0
