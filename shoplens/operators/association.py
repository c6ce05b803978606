"""How strongly two properties of the same rows go together.

Rows are sorted into four cells: with or without the first property, with or
without the second. The log-likelihood ratio compares the cells with what
independent properties would give; unlike a plain ratio it does not favour
pairs that occur a handful of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _wide(count: Column) -> Column:
    # Products of two counts may exceed 64 bits.
    return count.cast("decimal(18,0)")


def attracts(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Whether more rows hold both properties than if they were independent."""
    return _wide(both) * _wide(total) > _wide(first) * _wide(second)


def log_likelihood(both: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the sum over the cells of O * ln(O / E); an empty cell adds 0.

    ``first`` and ``second`` count the rows with each property, ``both`` those
    with both, ``total`` all rows.
    """
    def cell(seen: Column, row: Column, column: Column) -> Column:
        expected = row.cast("double") * column / total
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (cell(both, first, second) + cell(first - both, first, total - second)
                + cell(second - both, total - first, second)
                + cell(total - first - second + both, total - first, total - second))


def top_ranked(rows: DataFrame, group: str, score: str, tie: str, top: int) -> DataFrame:
    """The ``top`` rows of each ``group`` with their ``rank`` from 1: by ``score``
    descending, equal scores by ``tie`` ascending. Spark keeps only the best rows
    of each partition before it moves them, so a large group costs little."""
    order = Window.partitionBy(group).orderBy(F.desc(score), F.asc(tie))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
