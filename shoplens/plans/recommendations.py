"""What buyers of an item also buy, and what to offer each customer.

* ``also_bought_items``: for each item, the items its buyers buy far more
  often than chance would have it.
* ``customer_recommendations``: these links followed from everything that a
  customer owns to what the customer does not own yet.

Both start from the distinct (customer, item) purchases, so neither repeated
till lines nor quantities matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.association import attracts, log_likelihood, top_ranked
from shoplens.operators.joins import join_sales_items, sized_broadcast
from shoplens.plans.features import SALES_ITEM_JOIN_SQL, remember_stored, stored_or_build
from shoplens.sources.storage import materialize, store_table
from shoplens.sources.tables import PRODUCT_ITEMS, STORE_SALES, RetailTables

TOP = 10
LINKS_TABLE = "also_bought_items"

# Items of one customer that meet all others of that customer in one task.
ITEMS_AT_ONCE = 500

# Purchases whose links one task follows; each leads to up to ``TOP`` candidates.
PURCHASES_AT_ONCE = 50_000


def build_purchases(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct ``(ss_customer_id, ss_item_id)`` of known customers and items."""
    lines = sales.where(F.col("ss_customer_id").isNotNull()).select("ss_customer_id", "ss_item_id")
    return join_sales_items(lines, items, ()).distinct()


def count_common_buyers(purchases: DataFrame, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``(first, second, customers)`` for items with a common buyer, first < second.

    A customer's items are paired with each other by a join on the customer. The
    items of a customer who has very many are dealt into parts; each part meets
    all of that customer's items in a task of its own.
    """
    sizes = purchases.groupBy("ss_customer_id").agg(F.count(F.lit(1)).alias("n"))
    wide = sizes.where(F.col("n") > items_at_once).select(
        "ss_customer_id", F.ceil(F.col("n") / items_at_once).cast("int").alias("parts"))
    dealt = purchases.join(wide, "ss_customer_id", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    one = dealt.select("ss_customer_id", F.pmod(F.xxhash64("ss_item_id"), "parts").cast("int").alias("part"),
                       F.col("ss_item_id").alias("first"))
    other = dealt.select("ss_customer_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                         F.col("ss_item_id").alias("second"))
    pairs = one.join(other, ["ss_customer_id", "part"]).where(F.col("first") < F.col("second"))
    return pairs.groupBy("first", "second").agg(F.count(F.lit(1)).alias("customers"))


def build_also_bought(purchases: DataFrame, top: int = TOP, items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The ``top`` linked items of each item, by strength of the link."""
    total = purchases.select("ss_customer_id").distinct().count()
    buyers = sized_broadcast(purchases.groupBy("ss_item_id").agg(F.count(F.lit(1)).alias("n")))
    pairs = (count_common_buyers(purchases, items_at_once)
             .join(buyers.select(F.col("ss_item_id").alias("first"), F.col("n").alias("n_first")), "first")
             .join(buyers.select(F.col("ss_item_id").alias("second"), F.col("n").alias("n_second")), "second"))
    cells = F.col("customers"), F.col("n_first"), F.col("n_second"), F.lit(total)
    linked = pairs.where(attracts(*cells)).withColumn("strength", F.round(log_likelihood(*cells), 3))
    both_ways = F.array(F.struct(F.col("first").alias("item_id"), F.col("second").alias("other_item_id")),
                        F.struct(F.col("second").alias("item_id"), F.col("first").alias("other_item_id")))
    links = linked.select("customers", "strength", F.inline(both_ways))
    return top_ranked(links, "item_id", "strength", "other_item_id", top).select(
        "item_id", "rank", "other_item_id", "customers", "strength")


def build_recommendations(purchases: DataFrame, links: DataFrame, top: int = TOP,
                          purchases_at_once: int = PURCHASES_AT_ONCE) -> DataFrame:
    """The ``top`` items each customer does not own, by the summed strength of
    the links that lead to them from owned items.

    Purchases are dealt by customer before the links multiply them, so only they
    move, and a task holds the candidates of few customers. Each linked item also
    leads to itself with a mark: a marked candidate is owned. Strengths are summed
    as decimals, so the order of rows cannot change a sum.
    """
    steps = links.select(F.col("item_id").alias("ss_item_id"), F.col("other_item_id").alias("item_id"),
                         F.col("strength").cast("decimal(18,3)").alias("strength"), F.lit(False).alias("owned"))
    marks = steps.select(F.col("item_id").alias("ss_item_id"), "item_id",
                         F.lit(None).cast("decimal(18,3)").alias("strength"), F.lit(True).alias("owned")).distinct()
    parts = 1 + purchases.count() // purchases_at_once
    scored = (purchases.repartition(parts, "ss_customer_id").join(sized_broadcast(steps.union(marks)), "ss_item_id")
              .groupBy("ss_customer_id", "item_id")
              .agg(F.sum("strength").alias("score"), F.max("owned").alias("owned")).where(~F.col("owned")))
    return top_ranked(scored, "ss_customer_id", "score", "item_id", top).select(
        "ss_customer_id", "rank", "item_id", F.col("score").cast("double").alias("score"))


# -------------------------------------------------------------------- jobs

def _purchases(spark: SparkSession, root: str | None) -> DataFrame:
    t = RetailTables(spark, root)
    return materialize(build_purchases(t.store_sales, t.product_items), "purchases")


def also_bought_items(spark: SparkSession, root: str | None, top: int = TOP) -> DataFrame:
    """Build and store the item links."""
    if top != TOP:
        return build_also_bought(_purchases(spark, root), top)
    return remember_stored(spark, root, LINKS_TABLE, (STORE_SALES, PRODUCT_ITEMS),
                           lambda: store_table(build_also_bought(_purchases(spark, root)), LINKS_TABLE))


def customer_recommendations(spark: SparkSession, root: str | None, top: int = TOP) -> DataFrame:
    """Offers for every known customer, from the stored item links."""
    links = stored_or_build(spark, root, LINKS_TABLE, (STORE_SALES, PRODUCT_ITEMS), also_bought_items)
    return build_recommendations(_purchases(spark, root), links, top)


# ---------------------------------------------------- reference SQL (DuckDB)

def log_likelihood_sql(both: str, first: str, second: str, total: str) -> str:
    def cell(seen: str, row: str, column: str) -> str:
        return (f"CASE WHEN {seen} > 0 THEN ({seen}) * ln(({seen}) / "
                f"(({row})::DOUBLE * ({column}) / {total})) ELSE 0 END")

    return (f"round(2 * ({cell(both, first, second)} + {cell(f'{first} - {both}', first, f'{total} - {second}')} + "
            f"{cell(f'{second} - {both}', f'{total} - {first}', second)} + "
            f"{cell(f'{total} - {first} - {second} + {both}', f'{total} - {first}', f'{total} - {second}')}), 3)")


_ALSO_BOUGHT_CTE = f"""
bought AS (SELECT DISTINCT ss_customer_id AS c, ss_item_id AS i FROM ({SALES_ITEM_JOIN_SQL}) l
           WHERE ss_customer_id IS NOT NULL),
total AS (SELECT count(DISTINCT c) AS n FROM bought),
buyers AS (SELECT i, count(*) AS n FROM bought GROUP BY i),
pairs AS (SELECT a.i AS item_id, b.i AS other_item_id, count(*) AS customers
          FROM bought a JOIN bought b ON a.c = b.c AND a.i <> b.i GROUP BY a.i, b.i),
links AS (SELECT item_id, other_item_id, customers,
                 {log_likelihood_sql("p.customers", "f.n", "s.n", "t.n")} AS strength
          FROM pairs p JOIN buyers f ON f.i = item_id JOIN buyers s ON s.i = other_item_id, total t
          WHERE p.customers * t.n > f.n * s.n),
also_bought AS (SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id
                       ORDER BY strength DESC, other_item_id) AS INTEGER) AS rank,
                       other_item_id, customers, strength
                FROM links QUALIFY rank <= {TOP})
"""

ALSO_BOUGHT_ITEMS_SQL = f"WITH {_ALSO_BOUGHT_CTE} SELECT * FROM also_bought"

CUSTOMER_RECOMMENDATIONS_SQL = f"""WITH {_ALSO_BOUGHT_CTE},
reached AS (SELECT b.c, l.other_item_id AS i, sum(CAST(l.strength AS DECIMAL(18, 3))) AS score
            FROM bought b JOIN also_bought l ON l.item_id = b.i GROUP BY b.c, l.other_item_id),
offers AS (SELECT * FROM reached r ANTI JOIN bought b ON b.c = r.c AND b.i = r.i)
SELECT c AS ss_customer_id, CAST(row_number() OVER (PARTITION BY c ORDER BY score DESC, i) AS INTEGER) AS rank,
       i AS item_id, CAST(score AS DOUBLE) AS score
FROM offers QUALIFY rank <= {TOP}"""
