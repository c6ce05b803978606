"""Row-wise work on Arrow batches that keeps every row and column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def add_columns(df: DataFrame, schema: str, compute: Callable[..., Iterable[pa.Array]],
                *inputs: str, done: Callable[[], None] | None = None) -> DataFrame:
    """``df`` with the columns of ``schema`` behind its own.

    ``compute`` gets the Arrow arrays of ``inputs`` for one batch of rows and
    returns an array for each new column. A column of ``df`` that has the name
    of a new one is replaced. ``done`` runs at the end of each task. Workers outlive
    their tasks, so this is where a task gives back the memory it no longer needs.
    """
    added = StructType.fromDDL(schema)
    taken = {name.lower() for name in added.names}
    kept = [f for f in df.schema.fields if f.name.lower() not in taken]
    positions = [df.schema.names.index(name) for name in inputs]
    keep = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in taken]
    names = [f.name for f in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                new = compute(*(batch.column(i) for i in positions))
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in keep), *new], names=names)
        finally:
            if done:
                done()
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, StructType(kept + added.fields))
