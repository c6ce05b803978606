"""Label and sample expressions shared by the feature jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class of each star rating under the three sentiment schemes; ratings
# outside 1..5 (and NULL) have no class.
RATING_SCHEMES = {
    "binary": {1: 0, 2: 0, 3: 0, 4: 1, 5: 1},
    "ternary": {1: 0, 2: 0, 3: 1, 4: 2, 5: 2},
    "named": {1: "NEG", 2: "NEG", 3: "NEU", 4: "POS", 5: "POS"},
}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rating_label(rating: str | Column, scheme: str = "binary") -> Column:
    """The class of a star rating; NULL for NULL or out-of-range ratings."""
    mapping = RATING_SCHEMES[scheme]
    rating = _col(rating)
    expr = None
    for stars, label in mapping.items():
        expr = (F.when(rating == stars, F.lit(label)) if expr is None
                else expr.when(rating == stars, F.lit(label)))
    return expr


def threshold_label(value: str | Column, threshold: float | Column,
                    as_double: bool = False) -> Column:
    """1 when ``value`` is strictly above ``threshold``, else 0 (NULL gives 0)."""
    one, zero = (F.lit(1.0), F.lit(0.0)) if as_double else (F.lit(1), F.lit(0))
    threshold = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(_col(value) > threshold, one).otherwise(zero)


def modulo_sample(key: str | Column, mod: int = 5, keep: Iterable[int] = (1, 2, 3)) -> Column:
    """True for keys whose non-negative remainder modulo ``mod`` is in ``keep``.

    A repeatable sample that needs no random draw and no shuffle.
    """
    return F.pmod(_col(key), F.lit(mod)).isin(list(keep))


def keyed_fraction(key: str | Column, seed: int) -> Column:
    """A pseudo-random number in [0, 1) decided by the key and the seed alone.

    The first 32 bits of ``md5('<seed>:<key>')``; a NULL key is hashed as the
    text ``null``. The value does not depend on other rows, on row order or
    on partitioning, so adding rows never moves existing ones between sides
    of a split.
    """
    text = F.coalesce(_col(key).cast("string"), F.lit("null"))
    digest = F.md5(F.concat(F.lit(f"{seed}:"), text))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return bits.cast("double") / F.lit(4294967296.0)
