"""Recommendations and customer segments against the quality they promise."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from basketry.operators import customers, recommendations
from basketry.operators.purchases import valid_lines
from basketry.session import read_table

# --- recommendations -----------------------------------------------------------------


@pytest.fixture(scope="module")
def purchases(spark, sf001):
    """Each customer's known products, and the products of their held-out invoices."""
    lines = valid_lines(read_table(spark, sf001, "purchase_lines"), "stock_code", "invoice_no")
    known, held = defaultdict(set), set()
    for r in lines.where("stock_code is not null and invoice_no is not null").collect():
        if r["invoice_no"].endswith("0"):
            held.add((r["customer_id"], r["stock_code"]))
        else:
            known[r["customer_id"]].add(r["stock_code"])
    return known, held


def test_recommendations_are_new_complete_and_good(spark, sf001, purchases):
    known, held = purchases
    got = defaultdict(dict)
    for r in recommendations.run_recommend_products(spark, sf001).collect():
        got[r["customer_id"]][r["rank"]] = r["stock_code"]
    products = set().union(*known.values())
    buyers = Counter(p for bought in known.values() for p in bought)
    popular = sorted(products, key=lambda p: (-buyers[p], p))
    assert set(got) == set(known)
    hits = popular_hits = 0
    for customer, bought in known.items():
        left = len(products) - len(bought)
        assert sorted(got[customer]) == list(range(1, min(10, left) + 1))
        offered = set(got[customer].values())
        assert len(offered) == len(got[customer]) and offered <= products - bought
        hits += sum((customer, p) in held for p in offered)
        popular_hits += sum((customer, p) in held for p in [p for p in popular if p not in bought][:10])
    assert hits >= 0.75 * popular_hits > 0
    assert len({tuple(sorted(g.items())) for g in got.values()}) > len(known) / 4


def test_recommendations_follow_taste(spark):
    # Two made-up groups of customers who buy from different shelves; everyone misses some products of their shelf.
    rows = [(f"{shelf}{c}", f"{shelf}{p}") for shelf in "xy" for c in range(40) for p in range(20) if (c * 7 + p) % 4]
    rows += [("everything", f"{shelf}{p}") for shelf in "xy" for p in range(20)] + [("all but one", f"x{p}") for p in range(1, 20)]
    bought = spark.createDataFrame(rows, "customer_id string, stock_code string")
    out = recommendations.recommend_products(bought, n=3, segments=2, prior=1.0).collect()
    own = [r for r in out if r["customer_id"][1:].isdigit()]
    assert len(own) == 240 and all(r["stock_code"][0] == r["customer_id"][0] for r in own)
    assert not [r for r in out if r["customer_id"] == "everything"]
    assert [r["stock_code"] for r in out if r["customer_id"] == "all but one" and r["rank"] == 1] == ["x0"]
    assert recommendations.recommend_products(bought.where("false")).count() == 0


# --- segments ------------------------------------------------------------------------


def made_metric(spark, rows):
    schema = "cid string, amount_spent decimal(38,4), review_score long, review_count long"
    return spark.createDataFrame([(str(i), Decimal(a), s, n) for i, (a, s, n) in enumerate(rows)], schema)


def test_few_kinds_of_customers_get_a_segment_each(spark):
    out = customers.customer_segments(made_metric(spark, [("10", 1, 2), ("10", 1, 2), ("10", 2, 2), ("99", 0, 0)])).orderBy("cid")
    first, second, third = [r["segment"] for r in out.collect()]
    assert first == second != third
    alike = customers.customer_segments(made_metric(spark, [("0.3", 1, 3)] * 7))
    assert {r["segment"] for r in alike.collect()} == {0}
    assert customers.customer_segments(made_metric(spark, [])).count() == 0


def test_equal_customers_share_a_segment(spark):
    rows = [(str(1 + i % 9), i % 3, 3) for i in range(90)]
    out = customers.customer_segments(made_metric(spark, rows)).collect()
    kinds = defaultdict(set)
    for r in out:
        kinds[rows[int(r["cid"])]].add(r["segment"])
    assert all(len(s) == 1 for s in kinds.values()) and len(set().union(*kinds.values())) == 5
