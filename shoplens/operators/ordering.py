"""Positions, running totals and train/test splits without a global sort task.

A window ordered over the whole table (``Window.orderBy`` with no
partition) sends every row to one task. Here the order column is first cut
into ranges at approximate quantiles (one small sampling job), each range is
numbered by a window partitioned by range, and the ranges' totals -- one row
per range, a bound fixed by the number of ranges -- are turned into offsets
and broadcast back. The result is exact and does not depend on how the
input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.labels import keyed_fraction

_BUCKET = "__range"


def _default_ranges(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def with_range(df: DataFrame, order_col: str, out_col: str, num_ranges: int | None = None,
               relative_error: float = 0.001) -> DataFrame:
    """Add a range number per row, monotone in ``order_col``; NULL is range 0.

    Bounds are approximate quantiles, so ranges hold similar row counts;
    equal values always share a range. A row's range is found by binary
    search over the bounds (``Bucketizer``), so thousands of ranges cost a
    few comparisons per row.
    """
    n = num_ranges or _default_ranges(df)
    bounds = sorted(set(df.approxQuantile(order_col, [i / n for i in range(1, n)],
                                          relative_error))) if n > 1 else []
    if not bounds:
        return df.withColumn(out_col, F.lit(0))
    value = F.coalesce(F.col(order_col).cast("double"), F.lit(float("-inf")))
    bucketizer = Bucketizer(splits=[float("-inf"), *map(float, bounds), float("inf")],
                            inputCol="__rv", outputCol="__rb")
    ranged = bucketizer.transform(df.withColumn("__rv", value))
    number = F.when(F.col(order_col).isNull(), F.lit(0)).otherwise(F.col("__rb").cast("int") + 1)
    return ranged.withColumn(out_col, number).drop("__rv", "__rb")


def prefix_sum(df: DataFrame, order_col: str, value: str | Column, out_col: str,
               inclusive: bool = False, total_col: str | None = None,
               num_ranges: int | None = None) -> DataFrame:
    """Add the running total of ``value`` over rows ordered by ``order_col``.

    ``order_col`` must be unique (NULL first, at most once). With
    ``inclusive`` the row's own value is part of its total. ``total_col``
    adds the grand total to every row.
    """
    value = F.col(value) if isinstance(value, str) else value
    ranged = with_range(df, order_col, _BUCKET, num_ranges).withColumn("__v", value)
    order = F.col(order_col).asc_nulls_first()
    upto = Window.partitionBy(_BUCKET).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    within = ranged.withColumn("__in", F.coalesce(F.sum("__v").over(upto), F.lit(0)))
    totals = ranged.groupBy(_BUCKET).agg(F.sum("__v").alias("__t"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _BUCKET,
        F.coalesce(F.sum("__t").over(before), F.lit(0)).alias("__off"),
        F.sum("__t").over(Window.partitionBy(F.lit(0))).alias("__all"))
    out = within.join(F.broadcast(offsets), _BUCKET, "inner")
    out = out.withColumn(out_col, F.col("__off") + F.col("__in"))
    if total_col:
        out = out.withColumn(total_col, F.col("__all"))
    return out.drop(_BUCKET, "__v", "__in", "__off", "__all")


def row_index(df: DataFrame, key: str, out_col: str = "idx", total_col: str | None = None,
              num_ranges: int | None = None) -> DataFrame:
    """A contiguous 0-based position in ``key`` order, NULL first.

    ``key`` must be unique, which makes the numbering deterministic, so a
    re-run after a lost executor gives the same positions.
    """
    out = prefix_sum(df, key, F.lit(1).cast("bigint"), out_col, inclusive=False,
                     total_col=total_col, num_ranges=num_ranges)
    return out.withColumn(out_col, F.col(out_col).cast("bigint"))


def ordered_split(df: DataFrame, key: str, percent: int = 60, side_col: str = "side") -> DataFrame:
    """The first ``floor(n * percent / 100)`` rows in key order train, the rest test."""
    indexed = row_index(df, key, "__idx", total_col="__n")
    cut = F.floor(F.col("__n") * F.lit(percent) / F.lit(100))
    side = F.when(F.col("__idx") < cut, F.lit("train")).otherwise(F.lit("test"))
    return indexed.withColumn(side_col, side).drop("__idx", "__n")


def keyed_split(df: DataFrame, key: str, weights: Sequence[float] = (0.7, 0.3),
                seed: int = 112, names: Sequence[str] = ("train", "test"),
                side_col: str = "side") -> DataFrame:
    """A random split decided by the key and the seed alone (see
    ``keyed_fraction``); weights are normalised to sum to 1."""
    total = float(sum(weights))
    u = keyed_fraction(key, seed)
    expr = None
    upper = 0.0
    for weight, name in zip(weights[:-1], names[:-1]):
        upper += weight / total
        expr = (F.when(u < upper, F.lit(name)) if expr is None
                else expr.when(u < upper, F.lit(name)))
    last = F.lit(names[len(weights) - 1])
    return df.withColumn(side_col, last if expr is None else expr.otherwise(last))
