"""The command line: job discovery and one run written to Parquet."""

from __future__ import annotations

from basketry import cli
from basketry.operators import purchases
from basketry.session import scratch_path
from tests.helpers import rows_of


def test_run_writes_the_result(spark, sf001):
    out = scratch_path(spark, "cli")
    assert cli.main(["run", "customer_spend", sf001, "--output", out]) == 0
    assert rows_of(spark.read.parquet(out)) == rows_of(purchases.run_customer_spend(spark, sf001))
