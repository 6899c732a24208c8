"""Approximate reports, sampling, id variants and connected components."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import pytest

from basketry.operators import approx, identity
from basketry.operators.purchases import TYPED_LINES_SQL
from tests.conftest import data_dir
from tests.helpers import assert_same, duck


def _dir(sf):
    return os.path.join(os.path.dirname(data_dir("sf0.01")), sf)


EXACT_BY_COUNTRY = f"""
WITH {TYPED_LINES_SQL}
SELECT country, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS lines FROM valid GROUP BY country
"""


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_distinct_customers_within_bounds(spark, sf):
    d = _dir(sf)
    exact = {r[0]: (r[1], r[2]) for r in duck(d).execute(EXACT_BY_COUNTRY).fetchall()}
    got = {r.country: (r.customers_est, r.lines) for r in approx.run_approx_distinct_customers_by_country(spark, d).collect()}
    assert set(got) == set(exact)
    for k, (n, lines) in exact.items():
        est, got_lines = got[k]
        assert got_lines == lines
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.1 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quantiles_rank_error(spark, sf):
    d = _dir(sf)
    amounts = defaultdict(list)
    sql = f"WITH {TYPED_LINES_SQL} SELECT country, CAST(qty * price AS DOUBLE) FROM valid"
    for c, a in duck(d).execute(sql).fetchall():
        amounts[c].append(a)
    for r in approx.run_approx_line_amount_quantiles(spark, d).collect():
        vals = sorted(amounts[r.country])
        n = len(vals)
        assert r.lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            # In a small group no rank may lie within 0.01 of q; the nearest rank is then the best.
            best = min(abs(rk / n - q) for rk in range(1, n + 1))
            assert ranks and min(abs(rk / n - q) for rk in ranks) <= max(0.01, best) + 1e-9


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_top_products(spark, sf):
    d = _dir(sf)
    assert_same(approx.run_approx_top_products(spark, d), duck(d), approx.APPROX_TOP_PRODUCTS_SQL)


def test_sample_is_reproducible_and_sized(spark, sf001):
    a = approx.run_sample_purchase_lines(spark, sf001)
    b = approx.run_sample_purchase_lines(spark, sf001)
    ra, rb = sorted(map(tuple, a.collect()), key=str), sorted(map(tuple, b.collect()), key=str)
    assert ra == rb
    n = duckdb.sql(f"SELECT COUNT(*) FROM '{sf001}/purchase_lines.parquet'").fetchall()[0][0]
    sd = (n * 0.01 * 0.99) ** 0.5
    assert abs(len(ra) - 0.01 * n) <= 4 * sd


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_customer_id_variants(spark, sf):
    d = _dir(sf)
    assert_same(identity.run_customer_id_variants(spark, d), duck(d), identity.CUSTOMER_ID_VARIANTS_SQL)


def _components_by_union_find(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for inv, cid in pairs:
        parent.setdefault(cid, cid)
    by_invoice = defaultdict(list)
    for inv, cid in pairs:
        if inv is not None:
            by_invoice[inv].append(cid)
    for ids in by_invoice.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    out = {}
    for members in groups.values():
        m = min(members, key=lambda s: s.encode())
        for x in members:
            out[x] = (m, len(members))
    return out


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_customers_linked_by_invoice(spark, sf):
    d = _dir(sf)
    pairs = duckdb.sql(
        f"SELECT DISTINCT invoice_no, customer_id FROM '{d}/purchase_lines.parquet' "
        "WHERE customer_id IS NOT NULL AND customer_id <> ''"
    ).fetchall()
    want = _components_by_union_find(pairs)
    got = {r.customer_id: (r.component, r.size) for r in identity.run_customers_linked_by_invoice(spark, d).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    # A path 0-1-2-...-199 needs many label hops; the star rounds converge in few rounds.
    n = 200
    nodes = spark.range(n).selectExpr("lpad(cast(id as string), 4, '0') AS node")
    edges = spark.range(n - 1).selectExpr(
        "lpad(cast(id as string), 4, '0') AS u", "lpad(cast(id + 1 as string), 4, '0') AS v"
    )
    comp = identity.connected_components(nodes, edges).collect()
    assert {r.component for r in comp} == {"0000"} and len(comp) == n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "run,sql",
    [
        (identity.run_merged_customer_spend, identity.MERGED_CUSTOMER_SPEND_SQL),
        (identity.run_country_spellings, identity.COUNTRY_SPELLINGS_SQL),
        (identity.run_invoice_customer_conflicts, identity.INVOICE_CUSTOMER_CONFLICTS_SQL),
    ],
    ids=["merged_customer_spend", "country_spellings", "invoice_customer_conflicts"],
)
def test_merged_spelling_reports(spark, sf, run, sql):
    d = _dir(sf)
    assert_same(run(spark, d), duck(d), sql)


def test_invoice_customer_conflicts_on_built_rows(spark):
    # Made-up lines: spellings of one id, two different customers, and missing ids.
    rows = [
        ("A", "012345"), ("A", "12345 "), ("A", "12345"),
        ("B", "100"), ("B", "200"), ("B", "0200"), ("B", None), ("B", ""),
        ("C", None), ("C", "0"), ("C", "7"),
        (None, "1"), (None, "2"),
    ]
    lines = spark.createDataFrame(rows, "invoice_no string, customer_id string")
    got = {(r.invoice_no, tuple(r.customer_ids), r.lines) for r in identity.invoice_customer_conflicts(lines).collect()}
    assert got == {("B", ("100", "200"), 3)}
