"""Contiguous shards of nearly equal byte size.

The rows are range-partitioned by the given order. Each partition adds up its
own sizes in one pass, and one total per partition turns these sums into
global ones, so no task ever sees more than its range. Every row then belongs
to the shard in which the middle of its bytes falls: a shard differs from the
equal share by less than one row at either end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoplens.sources.storage import materialize

_PLACE = ("__range", "__bytes", "__row")


def _running_sums(size_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, size, row = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = batch.column(size_at).to_numpy(zero_copy_only=False)
            ends = size + np.cumsum(sizes, dtype=np.int64)
            n = batch.num_rows
            places = [np.full(n, part), ends - sizes, np.arange(row, row + n)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(x, pa.int64()) for x in places)],
                names=[*batch.schema.names, *_PLACE])
            row += n
            size = int(ends[-1]) if n else size
    return run


def byte_shards(rows: DataFrame, shards: int, size: str, *order: str) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (place in the
    shard, from 0 without gaps).

    ``size`` names a column of whole numbers, 0 or more; a null counts 0. Rows
    follow each other by ``order``, nulls first; rows that tie in all of it
    keep an arbitrary but fixed order. Should the sizes all be 0, shard 0 takes
    every row. An empty table stays empty. Input columns named ``shard`` or
    ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot").withColumn(size, F.coalesce(F.col(size), F.lit(0)).cast("long"))
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    schema = StructType([*rows.schema.fields, *(StructField(x, LongType()) for x in _PLACE)])
    # Stored, so that later reads see the same ranges even after a lost executor.
    placed = materialize(ranged.mapInArrow(_running_sums(rows.columns.index(size)), schema), "ranges")
    totals = placed.groupBy("__range").agg(F.sum(size).alias("b"), F.count("*").alias("n"))
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "__range", F.coalesce(F.sum("b").over(before), F.lit(0)).alias("__b0"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__n0"))
    total = placed.agg(F.coalesce(F.sum(size), F.lit(0)).alias("b")).first()["b"]
    middle = (F.col("__b0") + F.col("__bytes")) + F.col(size) / 2
    shard = F.least(F.lit(shards - 1), F.floor(middle * shards / max(total, 1))).cast("int")
    cut = (placed.join(F.broadcast(offsets), "__range").withColumn("shard", shard)
           .withColumn("__at", F.col("__n0") + F.col("__row")))
    first = cut.groupBy("shard").agg(F.min("__at").alias("__first"))
    return (cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("__at") - F.col("__first"))
            .select(*rows.columns, "shard", "slot"))
