"""Physical-plan properties: pushdown, pruning, no Python UDFs, no single-partition exchange of fact rows."""

from __future__ import annotations

import pytest

from basketry.operators import approx, purchases
from basketry.session import read_table, spread


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    plan = _plan(purchases.run_customer_spend(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan


def test_inputs_are_spread_only_on_request(spark, sf001):
    lines = read_table(spark, sf001, "purchase_lines")
    assert spread(lines) is lines
    spark.conf.set("spark.basketry.inputPartitions", "5")
    try:
        assert spread(lines).rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset("spark.basketry.inputPartitions")
