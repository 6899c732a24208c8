"""The stream that passes each file line on once: repeats across restarts, and what it leaves in memory."""

from __future__ import annotations

import posixpath

from basketry.session import scratch_path
from basketry.streaming import jobs

SCHEMA = "file_key string, line_no int, quantity string"


def _loaded_states(spark) -> int:
    """How many partitions' streaming state this process holds in memory."""
    store = spark._jvm.java.lang.Class.forName("org.apache.spark.sql.execution.streaming.state.StateStore$")
    loaded = store.getDeclaredField("loadedProviders")
    loaded.setAccessible(True)
    return loaded.get(store.getField("MODULE$").get(None)).size()


def test_catching_up_drops_repeats_and_leaves_no_keys_in_memory(spark):
    root = scratch_path(spark, "dedup")
    source, output, checkpoint = (posixpath.join(root, name) for name in ("source", "output", "checkpoint"))
    before = _loaded_states(spark)
    for rows in ([("a", 1, "5"), ("a", 1, "5"), ("b", None, "1")], [("a", 1, "5"), ("a", 2, "7"), ("b", None, "1")]):
        landed = spark.createDataFrame(rows, SCHEMA)
        landed.write.mode("append").parquet(source)
        lines = jobs.file_stream(spark, source, landed.schema)
        jobs.stream_dedup_purchase_lines(lines, output, checkpoint, {"availableNow": True}).awaitTermination()
    assert sorted(map(tuple, spark.read.parquet(output).collect())) == [("a", 1, "5"), ("a", 2, "7"), ("b", None, "1")]
    assert _loaded_states(spark) <= before
    assert spark.conf.get(jobs.UNLOAD_STATE, None) is None
