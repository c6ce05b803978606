"""Joins of fact rows to the item catalog.

The catalog is a dimension of fixed size (it does not grow with sales), so
the join broadcasts it -- but only after checking its row count against a
bound. Above the bound the hint is left out and Spark plans a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A catalog projection of a few narrow columns; 2 million rows stay well
# under a hundred megabytes per executor.
BROADCAST_ROW_LIMIT = 2_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The count is one cheap job over the (already filtered and projected)
    small side.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def join_sales_items(sales: DataFrame, items: DataFrame,
                     item_columns: tuple[str, ...] = ("i_class_id", "i_category_name"),
                     max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Inner join of sales lines to catalog rows on ``ss_item_id = i_item_id``.

    Lines of unknown items drop out; repeated sales lines stay repeated since
    catalog ids are unique. Only the listed catalog columns are carried.
    """
    catalog = items.select("i_item_id", *item_columns)
    catalog = sized_broadcast(catalog, max_broadcast_rows)
    joined = sales.join(catalog, sales["ss_item_id"] == catalog["i_item_id"], "inner")
    return joined.drop("i_item_id")
