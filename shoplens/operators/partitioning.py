"""Partition counts for CPU-heavy row work.

A small table often arrives as a single file and so as a single partition,
which leaves all but one core idle while every text is tokenised and
hashed. ``spread`` hash-partitions such an input by key across the
session's default parallelism; an input that already has enough partitions
-- any large table -- is returned unchanged, so the extra shuffle is paid
only where it is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


# Spreading stops here: an input with this many partitions already keeps a
# large cluster's text work parallel enough, and a few-partition input is at
# most a few gigabytes, so its extra shuffle is cheap.
SPREAD_PARTITIONS = 64


def spread(df: DataFrame, *keys: str, min_partitions: int | None = None) -> DataFrame:
    """``df`` with at least ``min_partitions`` partitions (default: the
    session's default parallelism, at most ``SPREAD_PARTITIONS``)."""
    target = min_partitions or min(df.sparkSession.sparkContext.defaultParallelism,
                                   SPREAD_PARTITIONS)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *keys)


# Training rows per partition for iterative estimators. Every iteration
# sums one gradient (or model-sized statistic) per partition, so a small
# training set split across many partitions pays that cost many times over.
TRAIN_ROWS_PER_PARTITION = 100_000


def fit_on_cached(estimator, train: DataFrame,
                  rows_per_partition: int = TRAIN_ROWS_PER_PARTITION):
    """Persist ``train``, size its partitions to its row count, fit, release.

    The count materialises the cache; the fit then iterates over the cached
    rows, merged (without a shuffle) into about one partition per
    ``rows_per_partition`` rows.
    """
    cached = train.persist()
    try:
        rows = cached.count()
        target = max(1, -(-rows // rows_per_partition))
        data = cached.coalesce(target) if target < cached.rdd.getNumPartitions() else cached
        return estimator.fit(data)
    finally:
        cached.unpersist()
