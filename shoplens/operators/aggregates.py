"""Grouped counts: per-key pivots, baskets and shapes.

All are single ``groupBy(...).agg(...)`` plans, so Spark aggregates
partially on the map side before the shuffle: a hot key (an indexer account
with a tenth of all clicks, the NULL customer of anonymous sales) is
reduced to one row per task before anything moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_counts(value: str | Column, values: Sequence, prefix: str) -> list[Column]:
    """One ``count(CASE WHEN value = v THEN 1 END)`` per listed value.

    Unlike ``pivot(...).count()`` an absent value gives 0, not NULL.
    """
    value = F.col(value) if isinstance(value, str) else value
    return [F.count(F.when(value == v, F.lit(1))).alias(f"{prefix}{v}") for v in values]


def count_pivot(df: DataFrame, key: str, value: str, values: Sequence, prefix: str,
                key_alias: str | None = None, min_rows_above: int | None = None,
                count_col: str | None = None) -> DataFrame:
    """Rows per ``key`` with one count column per listed ``value``.

    With ``min_rows_above`` only keys with more than that many non-null
    ``count_col`` values (all rows, any value) are kept -- a HAVING clause
    computed in the same aggregation.
    """
    aggs = pivot_counts(value, values, prefix)
    if min_rows_above is not None:
        aggs.append(F.count(F.col(count_col or value)).alias("__rows"))
    out = df.groupBy(F.col(key).alias(key_alias or key)).agg(*aggs)
    if min_rows_above is not None:
        out = out.where(F.col("__rows") > min_rows_above).drop("__rows")
    return out


def collect_baskets(df: DataFrame, txn: str, item: str, items_alias: str = "items") -> DataFrame:
    """The ascending set of distinct non-NULL items of each transaction.

    ``collect_set`` merges partial sets map-side, and a set never holds more
    than the distinct items, so even a huge transaction stays bounded.
    """
    return df.groupBy(txn).agg(F.sort_array(F.collect_set(item)).alias(items_alias))


def matrix_shape(df: DataFrame, name: str) -> DataFrame:
    """One row: ``name``, the row count and the column count of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.col("rows"),
        F.lit(len(df.columns)).cast("int").alias("cols"))
