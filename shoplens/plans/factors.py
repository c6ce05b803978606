"""Short vectors for items, learned from who buys what.

Implicit-feedback matrix factorisation (Hu, Koren and Volinsky, ICDM 2008):
every customer and every item gets a vector of ten numbers whose product says
how likely the purchase is. Pairs never bought count too, with less weight,
but Spark's alternating least squares never lists them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.labels import keyed_fraction
from shoplens.operators.joins import BROADCAST_ROW_LIMIT, join_sales_items
from shoplens.operators.ordering import row_index
from shoplens.sources.storage import materialize
from shoplens.sources.tables import RetailTables

RANK = 10
ROUNDS = 25
SEED = 112
HELD_OUT = 0.1


def build_purchase_counts(sales: DataFrame, items: DataFrame) -> DataFrame:
    """``(ss_customer_id, ss_item_id, n)``: transactions in which a customer bought
    an item; repeated till lines count once."""
    lines = sales.where(F.col("ss_customer_id").isNotNull()).select("ss_customer_id", "ss_item_id", "ss_transaction_id")
    return join_sales_items(lines, items, ()).distinct().groupBy("ss_customer_id", "ss_item_id").agg(
        F.count(F.lit(1)).alias("n"))


def number_pairs(counts: DataFrame) -> DataFrame:
    """``counts`` with dense numbers ``user`` and ``item``, since the solver takes
    32-bit ids only."""
    for key, number in (("ss_customer_id", "user"), ("ss_item_id", "item")):
        numbers = materialize(row_index(counts.select(key).distinct(), key, number), f"{number}-numbers")
        counts = counts.join(numbers, key)
    return materialize(counts.withColumn("user", F.col("user").cast("int")).withColumn("item", F.col("item").cast("int")),
                       "numbered-purchases")


def fit_factors(pairs: DataFrame, rank: int = RANK, rounds: int = ROUNDS, seed: int = SEED) -> ALSModel:
    """Minimises, over all customers and items, (1 + 2n)(bought - x.y)^2 plus each
    squared vector length times the number of purchases behind it."""
    return ALS(rank=rank, maxIter=rounds, regParam=1.0, alpha=2.0, implicitPrefs=True, seed=seed,
               userCol="user", itemCol="item", ratingCol="n").fit(pairs)


def build_item_factors(counts: DataFrame) -> DataFrame:
    """``(item_id, factors)`` for every item bought by a known customer."""
    if counts.isEmpty():
        return counts.select(F.col("ss_item_id").alias("item_id"), F.array().cast("array<double>").alias("factors"))
    pairs = number_pairs(counts)
    ids = pairs.select(F.col("item").alias("id"), F.col("ss_item_id").alias("item_id")).distinct()
    return fit_factors(pairs).itemFactors.join(ids, "id").select(
        "item_id", F.col("features").cast("array<double>").alias("factors"))


def rank_held_out(counts: DataFrame, share: float = HELD_OUT) -> DataFrame:
    """One row: how far up the held-out purchases of known customers stand among all
    items that the customer did not buy otherwise, as a mean share (0 is the top,
    0.5 is chance), ordered by the factors and by popularity.

    Items are a catalog of fixed size, checked before their vectors go to every
    task; customers are scored in batches.
    """
    held = keyed_fraction(F.concat_ws(":", "ss_customer_id", "ss_item_id"), SEED) < share
    pairs = number_pairs(counts).withColumn("held", held)
    train = materialize(pairs.where(~F.col("held")), "factor-training")
    model = fit_factors(train)
    catalog = model.itemFactors.join(train.groupBy(F.col("item").alias("id")).agg(F.count(F.lit(1)).alias("buyers")), "id")
    if catalog.count() > BROADCAST_ROW_LIMIT:
        raise ValueError("too many items to rank all of them for each customer")
    items = catalog.orderBy("id").toPandas()
    ids, buyers = items["id"].to_numpy(), items["buyers"].to_numpy()
    vectors = np.stack(items["features"].to_numpy())

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for customers in batches:
            found = []
            for x, owned, wanted in zip(customers["features"], customers["owned"], customers["wanted"]):
                others = np.ones(len(ids), bool)
                others[np.searchsorted(ids, owned)] = False
                for order in (vectors @ np.asarray(x), buyers):
                    above = [np.mean(order[others] > order[k]) + np.mean(order[others] == order[k]) / 2
                             for k in np.searchsorted(ids, wanted)]
                    found.append(above)
            yield pd.DataFrame({"factors": np.concatenate(found[::2]) if found else [],
                                "popularity": np.concatenate(found[1::2]) if found else []})

    known = pairs.join(catalog.select(F.col("id").alias("item")), "item", "left_semi")
    baskets = known.groupBy(F.col("user").alias("id")).agg(
        F.collect_list(F.when(~F.col("held"), F.col("item"))).alias("owned"),
        F.collect_list(F.when(F.col("held"), F.col("item"))).alias("wanted")).where(F.size("wanted") > 0)
    ranked = baskets.join(model.userFactors, "id").select("features", "owned", "wanted").mapInPandas(
        places, "factors double, popularity double")
    return ranked.agg(F.count(F.lit(1)).alias("held_out"), F.avg("factors").alias("by_factors"),
                      F.avg("popularity").alias("by_popularity"))


# -------------------------------------------------------------------- jobs

def _counts(spark: SparkSession, root: str | None) -> DataFrame:
    t = RetailTables(spark, root)
    return materialize(build_purchase_counts(t.store_sales, t.product_items), "purchase-counts")


def item_factors(spark: SparkSession, root: str | None) -> DataFrame:
    return build_item_factors(_counts(spark, root))


def item_factor_ranking(spark: SparkSession, root: str | None) -> DataFrame:
    """Whether the factors rank held-out purchases better than popularity does."""
    return rank_held_out(_counts(spark, root))
