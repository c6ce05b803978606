"""How customers move between the web shop and the stores, over time.

* ``viewed_before_buying``: the share of store purchases whose buyer had
  looked at the item online shortly before.
* ``repurchase_curve``: how long buyers take to come back for a category.
* ``click_paths``: the orders in which many web sessions visit categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.operators.joins import sized_broadcast
from shoplens.operators.paths import frequent_paths
from shoplens.plans.baskets import MIN_SUPPORT
from shoplens.sources.storage import materialize
from shoplens.sources.tables import RetailTables

VIEW_DAYS = 30
DAY_MICROS = 24 * 60 * 60 * 1_000_000


# ---------------------------------------------------------------- builders

def build_viewed_lines(sales: DataFrame, items: DataFrame, clicks: DataFrame, days: int = VIEW_DAYS) -> DataFrame:
    """Per category, the sales lines of known customers and how many of them
    follow a view of the item by the buyer within ``days``.

    Only the latest view before a sale decides, so views and sales of one
    customer and item are put in order of time and each sale looks back once;
    no view is paired with a sale. Time is cut into spans of ``days``, and a
    view also enters the next span, so one task holds at most two spans of
    views however long a customer's history is.
    """
    span = days * DAY_MICROS

    def events(rows: DataFrame, customer: str, item: str, at: str, sale: bool) -> DataFrame:
        micros = F.unix_micros(at)
        return rows.where(F.col(customer).isNotNull() & F.col(item).isNotNull()).select(
            F.col(customer).alias("customer"), F.col(item).alias("item"), micros.alias("at"),
            (micros - F.pmod(micros, F.lit(span))).alias("span"), F.lit(sale).alias("sale"))

    views = events(clicks, "wl_customer_id", "wl_item_id", "wl_ts", False)
    views = views.withColumn("span", F.explode(F.array("span", F.col("span") + span)))
    so_far = Window.partitionBy("customer", "item", "span").orderBy("at")  # equal times included
    latest = F.max(F.when(~F.col("sale"), F.col("at"))).over(so_far)
    lines = (events(sales, "ss_customer_id", "ss_item_id", "ss_ts", True).union(views)
             .withColumn("seen", latest).where("sale"))
    by_item = lines.groupBy(F.col("item").alias("i_item_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("seen") >= F.col("at") - span).alias("viewed"))
    by_category = by_item.join(items.select("i_item_id", "i_category_id"), "i_item_id").groupBy("i_category_id")
    return by_category.agg(F.sum("lines").alias("lines"), F.sum("viewed").alias("viewed")).withColumn(
        "share", F.col("viewed") / F.col("lines"))


def build_repurchase_curve(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Per category and day, the share of waits for the next visit that last longer.

    A wait starts with each visit (the lines of one transaction in a category)
    and ends with the customer's next visit there. Without one it ends unfinished
    at the last sale of all; such waits count as at risk up to then (Kaplan-Meier).
    """
    end = sales.agg(F.max("ss_ts")).scalar()
    bought = sales.where(F.col("ss_customer_id").isNotNull() & (F.col("ss_quantity") > 0)).join(
        sized_broadcast(items.select(F.col("i_item_id").alias("ss_item_id"), "i_category_id")), "ss_item_id")
    visits = bought.groupBy("ss_customer_id", "i_category_id", "ss_transaction_id").agg(F.min("ss_ts").alias("at"))
    following = F.lead("at").over(Window.partitionBy("ss_customer_id", "i_category_id").orderBy("at"))
    waits = visits.withColumn("back", following)
    length = F.unix_micros(F.coalesce("back", end)) - F.unix_micros("at")
    ends = waits.groupBy("i_category_id", F.floor(length / DAY_MICROS).cast("int").alias("day")).agg(
        F.count(F.lit(1)).alias("waits"), F.count("back").alias("repurchases"))
    # At most one row for each category and day of the tables' time span.
    days = Window.partitionBy("i_category_id").orderBy("day")
    at_risk = F.sum("waits").over(days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stayed_away = F.product(1 - F.col("repurchases") / F.col("at_risk")).over(days)
    return ends.withColumn("at_risk", at_risk).select(
        "i_category_id", "day", "at_risk", "repurchases", stayed_away.alias("survival"))


def build_category_sequences(clicks: DataFrame) -> DataFrame:
    """``(wl_session_id, sequence)``: the categories that a session visits, in order
    of time; repeated deliveries of a click count once."""
    known = clicks.where(F.col("i_category_id").isNotNull())
    visits = F.array_sort(F.collect_set(F.struct("wl_ts", "wl_click_id", "i_category_id")))
    return known.groupBy("wl_session_id").agg(F.transform(visits, lambda v: v["i_category_id"]).alias("sequence"))


def build_click_paths(clicks: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """``(path, freq)`` for every sequence of categories that at least the share
    ``min_support`` of sessions follows, with or without other clicks between."""
    tasks = 2 * clicks.sparkSession.sparkContext.defaultParallelism
    sequences = build_category_sequences(clicks).select("sequence").repartition(tasks)
    return frequent_paths(materialize(sequences, "sequences"), min_support)


# -------------------------------------------------------------------- jobs

def viewed_before_buying(spark: SparkSession, root: str | None, days: int = VIEW_DAYS) -> DataFrame:
    t = RetailTables(spark, root)
    return build_viewed_lines(t.store_sales, t.product_items, t.web_clickstreams, days)


def repurchase_curve(spark: SparkSession, root: str | None) -> DataFrame:
    t = RetailTables(spark, root)
    return build_repurchase_curve(t.store_sales, t.product_items)


def click_paths(spark: SparkSession, root: str | None, min_support: float = MIN_SUPPORT) -> DataFrame:
    return build_click_paths(RetailTables(spark, root).web_clickstreams, min_support)


# ---------------------------------------------------- reference SQL (DuckDB)

VIEWED_BEFORE_BUYING_SQL = f"""
WITH l AS (SELECT i.i_category_id, EXISTS (
               SELECT 1 FROM web_clickstreams w
               WHERE w.wl_customer_id = s.ss_customer_id AND w.wl_item_id = s.ss_item_id
                 AND w.wl_ts <= s.ss_ts AND w.wl_ts >= s.ss_ts - INTERVAL {VIEW_DAYS * 24} HOUR) AS seen
           FROM store_sales s JOIN product_items i ON i.i_item_id = s.ss_item_id
           WHERE s.ss_customer_id IS NOT NULL)
SELECT i_category_id, count(*) AS lines, count(*) FILTER (WHERE seen) AS viewed,
       count(*) FILTER (WHERE seen) / count(*) AS share
FROM l GROUP BY i_category_id
"""

REPURCHASE_CURVE_SQL = f"""
WITH v AS (SELECT ss_customer_id, i_category_id, ss_transaction_id, min(ss_ts) AS visited
           FROM store_sales JOIN product_items ON i_item_id = ss_item_id
           WHERE ss_customer_id IS NOT NULL AND ss_quantity > 0 GROUP BY ALL),
w AS (SELECT i_category_id, visited, lead(visited) OVER (PARTITION BY ss_customer_id, i_category_id ORDER BY visited) AS back
      FROM v),
d AS (SELECT i_category_id, CAST((epoch_us(coalesce(back, (SELECT max(ss_ts) FROM store_sales))) - epoch_us(visited))
                                 // {DAY_MICROS} AS INTEGER) AS day,
             count(*) AS waits, count(back) AS repurchases FROM w GROUP BY ALL),
r AS (SELECT *, CAST(sum(waits) OVER (PARTITION BY i_category_id ORDER BY day DESC) AS BIGINT) AS at_risk FROM d)
SELECT i_category_id, day, at_risk, repurchases,
       product(1 - repurchases / at_risk) OVER (PARTITION BY i_category_id ORDER BY day) AS survival
FROM r
"""
