"""Row-wise work on Arrow batches: compute new columns from a table's text, keep every other column as it is."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: A task's function: the values of the named input columns of one batch -> the new columns' values.
Compute = Callable[..., Sequence]


#: Bytes of a batch, on average, that become Python objects at a time; a longer text does so alone.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of some batches in order, in batches of a bounded size."""
    for batch in batches:
        rows = max(1, batch.num_rows * SLICE_BYTES // max(batch.nbytes, 1))
        for begin in range(0, batch.num_rows, rows):
            yield batch.slice(begin, rows)


def stepwise(batches: Iterator[pa.RecordBatch], start: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """A task's work, slice by slice; afterwards Arrow's unused memory goes back to the machine.

    Spark keeps a task's Python process for later tasks.  What Arrow holds in
    reserve there is missing elsewhere on the machine, for as long as the session lasts.
    """

    def work() -> Iterator[pa.RecordBatch]:
        step = start()
        yield from map(step, slices(batches))

    yield from work()
    pa.default_memory_pool().release_unused()


def add_columns(df: DataFrame, inputs: Sequence[str], added: str, start: Callable[[], Compute]) -> DataFrame:
    """``df`` with the columns ``added`` (a DDL string), computed from the columns ``inputs``.

    ``start`` runs once per task and returns the function that turns each
    batch's input lists into one list per added column, so a task can load a
    model or keep a cache.  A column of ``df`` that has an added column's name
    is replaced, in its place; all others pass through untouched, in Arrow.
    """
    new = _parse_datatype_string(added)
    names = {f.name: f for f in new.fields}
    fields = [names.get(f.name, f) for f in df.schema.fields]
    schema = StructType(fields + [f for f in new.fields if f.name not in df.columns])
    arrow = to_arrow_schema(schema)
    order = [f.name for f in new.fields]

    def begin() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        compute = start()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = compute(*(batch.column(name).to_pylist() for name in inputs))
            made = {name: pa.array(v, arrow.field(name).type) for name, v in zip(order, values, strict=True)}
            return pa.RecordBatch.from_arrays(
                [made[f.name] if f.name in made else batch.column(f.name) for f in arrow], schema=arrow
            )

        return step

    return df.mapInArrow(lambda batches: stepwise(batches, begin), schema)


def emit_rows(df: DataFrame, inputs: Sequence[str], schema: str, start: Callable[[], Compute]) -> DataFrame:
    """Rows of ``schema`` made from each batch of ``df``: ``start`` as above, returning one list per column."""
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def begin() -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        compute = start()

        def step(batch: pa.RecordBatch) -> pa.RecordBatch:
            values = compute(*(batch.column(name).to_pylist() for name in inputs))
            return pa.RecordBatch.from_arrays(
                [pa.array(v, f.type) for v, f in zip(values, arrow, strict=True)], schema=arrow
            )

        return step

    return df.select(*inputs).mapInArrow(lambda batches: stepwise(batches, begin), schema)
