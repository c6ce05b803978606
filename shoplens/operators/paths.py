"""Frequent paths: categories that many sequences visit in the same order.

Paths are found by length. All paths one step longer are counted in one pass over
the sequences: a task follows the known paths through its own sequences, many at a
time in NumPy, and sends one number for each longer path. So only counts are
shuffled, and every task has its share of the sequences whatever paths they hold.

A path can only be frequent if it is so without its last and without its first
step. How many paths are frequent depends on the least share of sequences, not on
the number of sequences; the driver and the tasks hold the paths, never the sequences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sequence counts once for a path, so ten bits hold a path's count over this many
# sequences, and the counts for five next categories fit exactly into one double.
SEQUENCES_AT_ONCE = 1000
COUNT_BITS = 10
COUNTS_IN_ONE = 5
STEPS_AT_ONCE = 1_000_000


class _Places:
    """The places of some sequences: one before each sequence and one for each entry.

    ``entry`` and ``code`` list, place by place, where each category comes next
    and which one it is; the list of place ``p`` has ``steps[p]`` items from ``first[p]``.
    ``ahead[g, p]`` has a one in the count of each category of group ``g`` that comes behind ``p``.
    """

    def __init__(self, codes: np.ndarray, lengths: np.ndarray, groups: int):
        sequence = np.repeat(np.arange(len(lengths)), lengths)
        self.starts = np.cumsum(lengths) - lengths + np.arange(len(lengths))
        place = np.arange(len(codes)) + sequence + 1
        # An entry comes next for all places from the last entry of its category up to itself.
        order = np.lexsort((codes, sequence))
        repeated = (np.diff(codes[order]) == 0) & (np.diff(sequence[order]) == 0)
        since = self.starts[sequence]
        since[order[1:][repeated]] = place[order[:-1][repeated]]
        reach = place - since
        seen_from = np.arange(reach.sum()) + np.repeat(since - np.cumsum(reach) + reach, reach)
        order = np.argsort(seen_from, kind="stable")
        self.entry = np.repeat(place, reach)[order]
        self.code = np.repeat(codes, reach)[order]
        size = len(codes) + len(lengths)
        self.steps = np.bincount(seen_from, minlength=size)
        self.first = np.cumsum(self.steps) - self.steps
        group, member = np.divmod(self.code, COUNTS_IN_ONE)
        self.ahead = np.bincount(group * size + seen_from[order], 2.0 ** (COUNT_BITS * member), groups * size).reshape(groups, size)


def _follow(places: _Places, tables: list[np.ndarray], sums: np.ndarray, paths: np.ndarray, at: np.ndarray) -> None:
    """Go on from the ends ``at`` of ``paths`` by every step in ``tables``; behind the
    last one, add the categories ahead to the ``sums`` of each path."""
    if not tables:
        for total, ahead in zip(sums, places.ahead):
            total += np.bincount(paths, ahead[at], len(total))
        return
    steps = places.steps[at]
    count = int(steps.sum())
    if count > STEPS_AT_ONCE and len(at) > 1:
        half = len(at) // 2
        _follow(places, tables, sums, paths[:half], at[:half])
        _follow(places, tables, sums, paths[half:], at[half:])
        return
    step = np.arange(count) + np.repeat(places.first[at] - np.cumsum(steps) + steps, steps)
    longer = tables[0][np.repeat(paths, steps), places.code[step]]
    known = np.flatnonzero(longer >= 0)
    if len(known):
        _follow(places, tables[1:], sums, longer[known], places.entry[step[known]])


def _count_longer(sequences: DataFrame, categories: np.ndarray, tables: list[np.ndarray], paths: int,
                  least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of ``paths`` paths at least ``least`` sequences follow on to which
    category, and how many do."""
    context = sequences.sparkSession.sparkContext
    shared = context.broadcast((categories, tables))
    groups = len(categories) // COUNTS_IN_ONE + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        categories, tables = shared.value
        counts = np.zeros((groups, COUNTS_IN_ONE, paths), dtype=np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, SEQUENCES_AT_ONCE):
                part = batch.column(0).slice(start, SEQUENCES_AT_ONCE)
                visited = part.flatten().to_numpy()
                codes = np.minimum(np.searchsorted(categories, visited), len(categories) - 1)
                codes[categories[codes] != visited] = len(categories)  # no path goes on with these
                places = _Places(codes, np.diff(part.offsets.to_numpy()), groups)
                sums = np.zeros((groups, paths))
                _follow(places, tables, sums, np.zeros(len(part), dtype=np.int64), places.starts)
                packed = sums.astype(np.int64)
                for k in range(COUNTS_IN_ONE):
                    counts[:, k] += packed & (1 << COUNT_BITS) - 1
                    packed >>= COUNT_BITS
        counts = counts.reshape(-1, paths)[:len(categories)].T.ravel()
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], names=["longer", "n"])

    # Each task sends a number for every longer path, so there are only a few tasks for each core.
    counted = sequences.coalesce(2 * context.defaultParallelism).mapInArrow(count, "longer long, n long")
    frequent = counted.groupBy("longer").agg(F.sum("n").alias("n")).where(F.col("n") >= least).toArrow()
    shared.unpersist()
    return *np.divmod(frequent["longer"].to_numpy(), len(categories)), frequent["n"].to_numpy()


def _leading_on(tables: list[np.ndarray], goes_on: np.ndarray) -> list[np.ndarray]:
    """``tables`` with only the steps towards those longest paths that may go on."""
    kept: list[np.ndarray] = []
    for table in reversed(tables):
        kept.insert(0, np.where(np.append(goes_on, False)[table], table, -1))  # the last one stands for -1
        goes_on = (kept[0] >= 0).any(axis=1)
    return kept


def frequent_paths(sequences: DataFrame, min_support: float) -> DataFrame:
    """``(path, freq)`` for every path that at least the share ``min_support`` of
    the arrays ``sequence`` follows, with or without other entries between."""
    least = math.ceil(min_support * sequences.count())
    visits = sequences.select(F.explode(F.array_distinct("sequence")).alias("category"))
    single = visits.groupBy("category").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least).orderBy(
        "category").toArrow()
    categories, freq = single["category"].to_numpy(), single["n"].to_numpy()

    # tables[k][path, category] is the number of the path one step longer, or -1.
    tables = [np.append(np.arange(len(categories), dtype=np.int32), np.int32(-1))[None, :]]
    paths = np.arange(len(categories))[:, None]
    without_first = np.zeros(len(categories), dtype=np.int32)
    lists, freqs = [], []
    while len(paths):
        ends = np.arange(0, paths.size + 1, paths.shape[1], dtype=np.int32)
        lists.append(pa.ListArray.from_arrays(ends, pa.array(categories[paths.ravel()], pa.int32())))
        freqs.append(pa.array(freq, pa.int64()))
        shorter = tables[-1][without_first]
        goes_on = (shorter >= 0).any(axis=1)
        if not goes_on.any():
            break
        parent, code, freq = _count_longer(sequences, categories, _leading_on(tables, goes_on), len(paths), least)
        tables.append(np.full(shorter.shape, -1, dtype=np.int32))
        tables[-1][parent, code] = np.arange(len(parent))
        without_first = shorter[parent, code]
        paths = np.column_stack([paths[parent], code])
    schema = "path array<int>, freq long"
    if not lists:
        return sequences.sparkSession.createDataFrame([], schema)
    table = pa.table({"path": pa.chunked_array(lists, pa.list_(pa.int32())), "freq": pa.chunked_array(freqs, pa.int64())})
    return sequences.sparkSession.createDataFrame(table, schema)
