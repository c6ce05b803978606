"""What sells together: baskets of items or categories, itemsets and rules.

Item baskets are the distinct items of each till receipt. Category baskets
replace each item by its catalog category; lines of unknown items or items
without a category add nothing, and receipts left empty are not baskets.
Since there are few categories, category baskets have many frequent sets
where item baskets, at the same support, have few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.aggregates import collect_baskets
from shoplens.operators.joins import join_sales_items
from shoplens.operators.mining import fit_itemsets, frequent_itemsets, rules_from_itemsets
from shoplens.plans.features import remember_stored, stored_or_build
from shoplens.sources.storage import materialize
from shoplens.sources.tables import PRODUCT_ITEMS, STORE_SALES, RetailTables

MIN_SUPPORT = 0.004
MIN_CONFIDENCE = 0.01


def build_item_baskets(sales: DataFrame) -> DataFrame:
    lines = sales.select("ss_transaction_id", "ss_item_id")
    return collect_baskets(lines, "ss_transaction_id", "ss_item_id")


def build_category_baskets(sales: DataFrame, items: DataFrame) -> DataFrame:
    lines = sales.select("ss_transaction_id", "ss_item_id")
    known = items.where(F.col("i_category_id").isNotNull())
    with_category = join_sales_items(lines, known, item_columns=("i_category_id",))
    baskets = collect_baskets(with_category, "ss_transaction_id", "i_category_id")
    return baskets.where(F.size("items") > 0)


def transaction_baskets(spark: SparkSession, root: str) -> DataFrame:
    return build_item_baskets(RetailTables(spark, root).store_sales)


def _category_baskets(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return build_category_baskets(t.store_sales, t.product_items)


def stored_itemsets(baskets: DataFrame, name: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Mine the baskets once and store the frequent itemsets.

    The fitted model keeps its itemsets as a lazy result that every read
    would mine again; the stored table is read by the itemset and the rule
    jobs alike.
    """
    return materialize(frequent_itemsets(fit_itemsets(baskets, min_support=min_support)), name)


def _itemsets(spark: SparkSession, root: str, name: str, sources: tuple[str, ...], baskets,
              min_support: float) -> DataFrame:
    """Itemsets of an earlier job while the sales are unchanged, else mined anew."""
    named = f"{name}_{min_support}"

    def mine(spark: SparkSession, root: str) -> DataFrame:
        return remember_stored(spark, root, named, sources,
                               lambda: stored_itemsets(baskets(spark, root), name, min_support))

    return stored_or_build(spark, root, named, sources, mine)


def market_baskets(spark: SparkSession, root: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return _itemsets(spark, root, "item_itemsets", (STORE_SALES,), transaction_baskets, min_support)


def association_rules(spark: SparkSession, root: str, min_support: float = MIN_SUPPORT,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    return rules_from_itemsets(market_baskets(spark, root, min_support), min_confidence)


def category_baskets(spark: SparkSession, root: str, min_support: float = MIN_SUPPORT) -> DataFrame:
    return _itemsets(spark, root, "category_itemsets", (STORE_SALES, PRODUCT_ITEMS), _category_baskets, min_support)


def category_association_rules(spark: SparkSession, root: str, min_support: float = MIN_SUPPORT,
                               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    return rules_from_itemsets(category_baskets(spark, root, min_support), min_confidence)


# ---------------------------------------------------- reference SQL (DuckDB)
# Frequent itemsets level by level (Apriori): a k-set is a frequent
# (k-1)-set extended by a larger item of a basket that contains it.

ITEM_BASKETS_SQL = """
SELECT ss_transaction_id AS t, list_sort(list_distinct(list(ss_item_id))) AS items
FROM store_sales GROUP BY ss_transaction_id
"""

CATEGORY_BASKETS_SETS_SQL = """
SELECT s.ss_transaction_id AS t, list_sort(list_distinct(list(i.i_category_id))) AS items
FROM store_sales s JOIN product_items i ON s.ss_item_id = i.i_item_id
WHERE i.i_category_id IS NOT NULL GROUP BY s.ss_transaction_id
"""

TRANSACTION_BASKETS_SQL = f"SELECT t AS ss_transaction_id, items FROM ({ITEM_BASKETS_SQL}) b"


def _itemsets_sql(baskets_sql: str, min_support: float = MIN_SUPPORT, levels: int = 12) -> str:
    parts = [f"b AS ({baskets_sql})",
             "bi AS (SELECT t, items, unnest(items) AS i FROM b)",
             f"cut AS (SELECT ceil({min_support} * count(*)) AS m FROM b)",
             "l1 AS (SELECT [i] AS s, count(*) AS f FROM bi GROUP BY i "
             "HAVING count(*) >= (SELECT m FROM cut))"]
    for k in range(2, levels + 1):
        parts.append(
            f"l{k} AS (SELECT list_append(l.s, bi.i) AS s, count(*) AS f FROM l{k - 1} l "
            "JOIN bi ON bi.i > l.s[-1] AND list_has_all(bi.items, l.s) GROUP BY 1 "
            "HAVING count(*) >= (SELECT m FROM cut))")
    union = " UNION ALL ".join(f"SELECT s AS items, f AS freq FROM l{k}" for k in range(1, levels + 1))
    return "WITH " + ",\n".join(parts) + "\n" + union


def _rules_sql(itemsets_sql: str, min_confidence: float = MIN_CONFIDENCE) -> str:
    return f"""
WITH fi AS (SELECT * FROM ({itemsets_sql}) q),
x AS (SELECT items, freq, unnest(items) AS c FROM fi WHERE len(items) >= 2)
SELECT list_filter(x.items, lambda e: e <> x.c) AS antecedent, [x.c] AS consequent,
       CAST(x.freq AS DOUBLE) / a.freq AS confidence
FROM x JOIN fi a ON a.items = list_filter(x.items, lambda e: e <> x.c)
WHERE CAST(x.freq AS DOUBLE) / a.freq >= {min_confidence}
"""


MARKET_BASKETS_SQL = _itemsets_sql(ITEM_BASKETS_SQL)
CATEGORY_BASKETS_SQL = _itemsets_sql(CATEGORY_BASKETS_SETS_SQL)
ASSOCIATION_RULES_SQL = _rules_sql(MARKET_BASKETS_SQL)
CATEGORY_ASSOCIATION_RULES_SQL = _rules_sql(CATEGORY_BASKETS_SQL)
