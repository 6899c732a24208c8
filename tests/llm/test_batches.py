"""What row-wise work and small helper tables cost an executor in memory."""

from __future__ import annotations

import pyarrow as pa
import pytest

from basketry.llm import batches, benchmarks, packing


class Table:
    """Stands for a DataFrame and hands out the function that its tasks would run."""

    columns = []

    class schema:
        fields = []

    def select(self, *names):
        return self

    def mapInArrow(self, run, schema):
        return run


@pytest.mark.parametrize("work", [batches.emit_rows, batches.add_columns])
def test_unused_memory_goes_back_after_a_task(spark, monkeypatch, work):
    done = []

    class Pool:
        def release_unused(self):
            done.append("released")

    def start():
        def compute(numbers):
            done.append(len(numbers))
            return [[n + 1 for n in numbers]]

        return compute

    run = work(Table(), ["n"], "n long", start)
    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    found = run(pa.RecordBatch.from_pydict({"n": numbers}) for numbers in ([1, 2], [3]))
    assert [batch.column("n").to_pylist() for batch in found] == [[2, 3], [4]]
    assert done == [2, 1, "released"]


def test_small_tables_need_no_python_process(spark):
    docs = spark.range(20).selectExpr("id AS doc_id", "repeat('some words ', int(id)) AS text")
    items = spark.sql("SELECT 1L AS item_id, repeat('some words ', 9) AS text")
    for found in (packing.pack_documents(docs), benchmarks.find_benchmark_passages(docs, items)):
        assert found.count()
        assert "ExistingRDD" not in found._jdf.queryExecution().toString()
