"""The keyed merge behind the per-customer streams: upserts, replays, crashes and compaction."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from basketry.session import scratch_path
from basketry.streaming import jobs

SCHEMA = "customer_id string, amount_spent decimal(38,4), lines bigint"
WANT = [("a", 1, 1), ("b", 5, 2), ("c", 3, 1), ("d", 7, 1)]


def _rows(spark, out):
    return sorted((k, int(v), n) for k, v, n in jobs.read_merged(spark, out, jobs.CUSTOMER_SPEND_SCHEMA).collect())


@pytest.mark.parametrize("compact_every", [1, 2, 50])
def test_merge_upserts_and_replays_are_idempotent(spark, compact_every):
    out = scratch_path(spark, "merge")
    assert _rows(spark, out) == []
    first = spark.createDataFrame([("a", D(1), 1), ("b", D(2), 1), ("c", D(3), 1)], SCHEMA)
    jobs.merge_by_key(first, 0, out, compact_every)
    second = spark.createDataFrame([("b", D(5), 2), ("d", D(7), 1)], SCHEMA)
    for _ in range(2):
        jobs.merge_by_key(second, 1, out, compact_every)
        assert _rows(spark, out) == WANT
    jobs.merge_by_key(spark.createDataFrame([], SCHEMA), 2, out, compact_every)
    assert _rows(spark, out) == WANT
    jobs.merge_by_key(spark.createDataFrame([("a", D(9), 4)], SCHEMA), 3, out, compact_every)
    assert _rows(spark, out) == [("a", 9, 4), *WANT[1:]]


def test_crash_while_compacting_loses_nothing(spark, monkeypatch):
    out = scratch_path(spark, "merge")
    jobs.merge_by_key(spark.createDataFrame([("a", D(1), 1), ("b", D(2), 1), ("c", D(3), 1)], SCHEMA), 0, out)
    second = spark.createDataFrame([("b", D(5), 2), ("d", D(7), 1)], SCHEMA)

    def crash(*_args):
        raise RuntimeError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(jobs.VersionedTables, "switch", crash)
        with pytest.raises(RuntimeError):
            jobs.merge_by_key(second, 1, out, compact_every=1)
    assert _rows(spark, out) == WANT
    jobs.merge_by_key(second, 1, out, compact_every=1)
    assert _rows(spark, out) == WANT
