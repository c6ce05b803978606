"""Positions in a linked list whose elements are spread over many tasks.

Each round tosses a coin for every element, derived from its id, so that a
repeated task tosses the same. An element that shows heads takes over its
successor if that one shows tails, which removes a quarter of the list on
average. The short list that remains is walked in one task, and the elements
taken over get their positions back in reverse order. All rounds together
move about four times the list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.storage import materialize

# The list is walked in one task once it has at most this many elements.
WALK_ROWS = 10_000


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Positions of a short list, from the element that follows no other."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    ids = rows["id"].to_numpy()
    order = np.argsort(ids)
    has_next = rows["next"].is_valid().to_numpy()
    after = np.full(len(ids), -1)
    after[has_next] = order[np.searchsorted(ids, rows["next"].drop_null().to_numpy(), sorter=order)]
    first = np.setdiff1d(np.arange(len(ids)), after[has_next])
    steps, sizes, places = after.tolist(), rows["size"].to_pylist(), [0] * len(ids)
    at, place = int(first[0]), 0
    while at >= 0:
        places[at] = place
        place += sizes[at]
        at = steps[at]
    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(places, pa.int64())],
                                     names=["id", "position"])


def list_positions(links: DataFrame, walk_rows: int = WALK_ROWS) -> DataFrame:
    """(id, position) of one linked list, counted from 0.

    ``links`` has the columns id and next, both long; next is null for the
    last element, and every other element is the next of exactly one. An
    empty list gives no rows.
    """
    alive = materialize(links.select("id", "next", F.lit(1).cast("long").alias("size")), "list")
    taken = []
    while alive.count() > walk_rows:
        tails = F.xxhash64("id", F.lit(len(taken))).bitwiseAND(1) == 1
        a, b = alive.where(~tails).alias("a"), alive.where(tails).alias("b")
        both = F.col("a.id").isNotNull() & F.col("b.id").isNotNull()
        contracted = materialize(a.join(b, F.col("a.next") == F.col("b.id"), "full").select(
            F.coalesce("a.id", "b.id").alias("id"),
            F.when(F.col("b.id").isNull(), F.col("a.next")).otherwise(F.col("b.next")).alias("next"),
            (F.coalesce("a.size", F.lit(0)) + F.coalesce("b.size", F.lit(0))).alias("size"),
            F.when(both, F.col("b.id")).alias("taken"), F.when(both, F.col("a.size")).alias("ahead")),
            "list")
        taken.append(contracted.where(F.col("taken").isNotNull()).select("taken", "id", "ahead"))
        alive = contracted.select("id", "next", "size")
    known = materialize(alive.coalesce(1).mapInArrow(_walk, "id long, position long"), "positions")
    for back in reversed(taken):
        placed = back.join(known, "id").select(F.col("taken").alias("id"),
                                               (F.col("position") + F.col("ahead")).alias("position"))
        known = known.union(materialize(placed, "positions"))
    return known
