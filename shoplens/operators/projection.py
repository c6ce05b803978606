"""Column selection helpers: renaming, and separating labels from features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the columns named in ``mapping`` (in its order), renamed to its values."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def split_label_features(df: DataFrame, key: str, label: str,
                         features: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(features table, label table), both keyed, so the two can be written
    apart and joined back by key rather than aligned by row position."""
    return df.select(key, *features), df.select(key, label)
