"""What customers and stores will do next.

* ``purchase_forecast``: each active customer's probability of a store
  purchase in the next 30 days, learned from what customers did 30 days ago.
* ``demand_forecast``: each item's sales in the coming week, by exponential
  smoothing of its past weeks.

Both look at the tables as of a point in time: features never see events
after it, and the label only those after it.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.aggregates import pivot_counts
from shoplens.operators.newton import NewtonLogistic
from shoplens.plans.features import CLICK_CATEGORIES
from shoplens.sources.storage import materialize
from shoplens.sources.tables import RetailTables

DAY_MICROS = 24 * 60 * 60 * 1_000_000
HORIZON_DAYS = 30
HISTORY_DAYS = 90
SMOOTHING_WEIGHTS = tuple(k / 10 for k in range(1, 10))


def _latest(sales: DataFrame) -> int | None:
    """The time of the last sale, in microseconds."""
    return sales.agg(F.unix_micros(F.max("ss_ts"))).first()[0]


def build_activity(clicks: DataFrame, sales: DataFrame, times: list[int]) -> DataFrame:
    """``(customer_id, at, features)`` for each of ``times`` (microseconds).

    A customer appears at a time with a click or sale in the 90 days up to it.
    The features are ln(1 + n) of the clicks in each category, repeated
    deliveries counted once, and of the distinct transactions. One pass over the
    recent events serves all times.
    """
    history = HISTORY_DAYS * DAY_MICROS
    open_times = F.array(*[F.lit(t) for t in times])

    def recent(rows: DataFrame, key: str, customer: str, ts: str, *columns: str) -> DataFrame:
        """The recent events of known customers, with all rows of one ``key`` in one task.

        Rows are dealt by key first. Otherwise each task would look for copies among all it
        reads, and hold nearly every event of a large file while finding hardly any.
        """
        kept = rows.where(F.col(customer).isNotNull() & (F.col(ts) > F.timestamp_micros(F.lit(min(times) - history)))
                          & (F.col(ts) <= F.timestamp_micros(F.lit(max(times)))))
        return kept.select(key, F.col(customer).alias("customer_id"), F.unix_micros(ts).alias("micros"),
                           *columns).repartition(key)

    def at_times(rows: DataFrame, *columns: str) -> DataFrame:
        at = F.filter(open_times, lambda t: (F.col("micros") > t - history) & (F.col("micros") <= t))
        return rows.select("customer_id", F.explode(at).alias("at"), *columns)

    clicked = recent(clicks, "wl_click_id", "wl_customer_id", "wl_ts", "i_category_id").dropDuplicates(["wl_click_id"])
    viewed = at_times(clicked, "i_category_id")
    bought = at_times(recent(sales, "ss_transaction_id", "ss_customer_id", "ss_ts"), "ss_transaction_id").distinct()
    events = viewed.select("customer_id", "at", "i_category_id", F.lit(0).alias("bought")).union(
        bought.select("customer_id", "at", F.lit(None).cast("int"), F.lit(1)))
    counts = events.groupBy("customer_id", "at").agg(
        *pivot_counts("i_category_id", CLICK_CATEGORIES, "n_"), F.sum("bought").alias("n_bought"))
    names = [*(f"n_{k}" for k in CLICK_CATEGORIES), "n_bought"]
    return counts.select("customer_id", "at", F.array(*[F.log(1.0 + F.col(n)) for n in names]).alias("features"))


def build_purchase_forecast(clicks: DataFrame, sales: DataFrame) -> DataFrame:
    """``(customer_id, probability)`` as of the last sale.

    The model is a logistic regression with penalty 1/2 ||w||^2 and a free
    intercept, fitted on the customers active 30 days earlier; its label tells
    who bought since. Where all labels are equal, that label is the probability;
    without customers to learn from it is one half.
    """
    latest = _latest(sales)
    if latest is None:
        return sales.sparkSession.createDataFrame([], "customer_id long, probability double")
    past = latest - HORIZON_DAYS * DAY_MICROS
    active = materialize(build_activity(clicks, sales, [past, latest]), "activity")
    buyers = sales.where(F.col("ss_ts") > F.timestamp_micros(F.lit(past))).select(
        F.col("ss_customer_id").alias("customer_id"), F.lit(1.0).alias("label")).distinct()
    train = (active.where(F.col("at") == past).join(buyers, "customer_id", "left")
             .select(F.coalesce("label", F.lit(0.0)).alias("label"), array_to_vector("features").alias("features")))
    train = materialize(train, "purchase-training")
    now = active.where(F.col("at") == latest).select("customer_id", array_to_vector("features").alias("features"))
    labels = [row.label for row in train.select("label").distinct().collect()]
    if len(labels) < 2:
        return now.select("customer_id", F.lit(labels[0] if labels else 0.5).alias("probability"))
    scored = NewtonLogistic(1.0, intercept=True).fit(train).transform(now)
    return scored.select("customer_id", (1.0 / (1.0 + F.exp(-F.col("score")))).alias("probability"))


def build_demand_forecast(sales: DataFrame) -> DataFrame:
    """``(ss_item_id, last_week, alpha, forecast)`` from whole weeks of sales.

    Weeks are counted back from the last sale; an incomplete first week is left
    out, as are returns and repeated till lines. Each item keeps the smoothing
    weight that would have forecast its own past weeks best. An item's weeks are
    one short array, so smoothing needs no further shuffle.
    """
    week = 7 * DAY_MICROS
    span = sales.agg(F.unix_micros(F.min("ss_ts")).alias("first"), F.unix_micros(F.max("ss_ts")).alias("last")).first()
    weeks = (span["last"] - span["first"]) // week if span["last"] is not None else 0
    ago = F.floor((F.lit(span["last"]) - F.unix_micros("ss_ts")) / week).cast("int")
    sold = sales.distinct().where(F.col("ss_quantity") > 0).select(
        "ss_item_id", (weeks - ago).alias("week"), "ss_quantity").where(F.col("week") > 0)
    by_week = sold.groupBy("ss_item_id", "week").agg(F.sum("ss_quantity").alias("units"))
    units = by_week.groupBy("ss_item_id").agg(F.map_from_entries(F.collect_list(F.struct("week", "units"))).alias("units"))
    past = F.transform(F.sequence(F.lit(1), F.lit(max(weeks, 1))), lambda t: F.coalesce(F.element_at("units", t), F.lit(0)))

    def smoothed(weight: float) -> F.Column:
        """The sum of squared errors and the last level for one weight."""
        start = F.struct(F.lit(0.0).alias("error"), F.element_at("past", 1).cast("double").alias("level"))
        return F.aggregate(F.slice("past", 2, max(weeks - 1, 0)), start, lambda s, y: F.struct(
            (s["error"] + (y - s["level"]) * (y - s["level"])).alias("error"),
            (weight * y + (1 - weight) * s["level"]).alias("level")))

    tried = F.array(*[F.struct(F.round(smoothed(a)["error"], 6).alias("error"), F.lit(a).alias("alpha"),
                               smoothed(a)["level"].alias("forecast")) for a in SMOOTHING_WEIGHTS])
    return units.select("ss_item_id", past.alias("past")).select(
        "ss_item_id", F.element_at("past", -1).alias("last_week"), F.array_min(tried).alias("best")).select(
        "ss_item_id", "last_week", "best.alpha", "best.forecast")


# -------------------------------------------------------------------- jobs

def purchase_forecast(spark: SparkSession, root: str | None) -> DataFrame:
    t = RetailTables(spark, root)
    return build_purchase_forecast(t.web_clickstreams, t.store_sales)


def demand_forecast(spark: SparkSession, root: str | None) -> DataFrame:
    return build_demand_forecast(RetailTables(spark, root).store_sales)


# ---------------------------------------------------- reference SQL (DuckDB)

DEMAND_FORECAST_SQL = f"""
WITH RECURSIVE e AS (SELECT max(epoch_us(ss_ts)) AS last, min(epoch_us(ss_ts)) AS first FROM store_sales),
n AS (SELECT last, (last - first) // {7 * DAY_MICROS} AS weeks FROM e),
s AS (SELECT ss_item_id, weeks - (last - epoch_us(ss_ts)) // {7 * DAY_MICROS} AS week, sum(ss_quantity) AS units
      FROM (SELECT DISTINCT * FROM store_sales) d, n WHERE ss_quantity > 0 GROUP BY ALL),
i AS (SELECT DISTINCT ss_item_id FROM s WHERE week > 0),
y AS (SELECT i.ss_item_id, t.week, coalesce(s.units, 0) AS units
      FROM i CROSS JOIN (SELECT unnest(range(1, weeks + 1)) AS week FROM n) t
      LEFT JOIN s ON s.ss_item_id = i.ss_item_id AND s.week = t.week),
r AS (SELECT y.ss_item_id, a.k, y.week, CAST(units AS DOUBLE) AS level, 0.0::DOUBLE AS error
      FROM y, range(1, 10) a(k) WHERE y.week = 1
      UNION ALL
      SELECT r.ss_item_id, k, y.week, k / 10 * units + (1 - k / 10) * level,
             error + (units - level) * (units - level)
      FROM r JOIN y ON y.ss_item_id = r.ss_item_id AND y.week = r.week + 1)
SELECT r.ss_item_id, CAST(units AS BIGINT) AS last_week, k / 10 AS alpha, level AS forecast
FROM r JOIN y ON y.ss_item_id = r.ss_item_id AND y.week = r.week JOIN n ON r.week = n.weeks
QUALIFY row_number() OVER (PARTITION BY r.ss_item_id ORDER BY round(error, 6), k) = 1
"""
