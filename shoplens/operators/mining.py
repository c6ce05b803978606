"""Frequent itemsets and association rules with Spark's parallel FP-growth.

``pyspark.ml.fpm.FPGrowth`` distributes the work by item: every basket is
split into conditional transactions keyed by item group, and each group's
FP-tree is mined in its own task. The minimum count is
``ceil(min_support * baskets)``, counted over every basket row passed in.

Rules come either from the fitted model or, when the itemsets have been
stored, from one join of the itemset table with itself
(``rules_from_itemsets``), so the baskets are mined only once.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_itemsets(baskets: DataFrame, items_col: str = "items", min_support: float = 0.004,
                 min_confidence: float = 0.01, num_partitions: int | None = None) -> FPGrowthModel:
    """Fit FP-growth on a column of distinct-item arrays (one row per basket)."""
    fp = FPGrowth(itemsCol=items_col, minSupport=min_support, minConfidence=min_confidence)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    return fp.fit(baskets.select(items_col))


def frequent_itemsets(model: FPGrowthModel) -> DataFrame:
    """``(items ascending, freq)`` for every frequent itemset."""
    sets = model.freqItemsets
    return sets.select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(model: FPGrowthModel) -> DataFrame:
    """``(antecedent ascending, consequent, confidence)`` at the model's
    minimum confidence."""
    rules = model.associationRules
    return rules.select(F.sort_array("antecedent").alias("antecedent"), "consequent",
                        F.col("confidence").cast("double"))


def rules_from_itemsets(itemsets: DataFrame, min_confidence: float = 0.01,
                        items_col: str = "items", freq_col: str = "freq") -> DataFrame:
    """Association rules from a table of frequent itemsets (items ascending).

    Every itemset X of two or more items yields, for each item c in X, the
    rule X minus c -> c; its antecedent is itself frequent, so one equi-join
    on the antecedent array finds freq(X minus c). Reading a stored itemset
    table avoids mining the baskets again for the rules.
    """
    larger = itemsets.where(F.size(items_col) >= 2).select(
        F.col(items_col).alias("__items"), F.col(freq_col).alias("__union"),
        F.explode(items_col).alias("__c"))
    candidates = larger.select(F.array_remove("__items", F.col("__c")).alias("antecedent"),
                               F.array("__c").alias("consequent"), "__union")
    antecedents = itemsets.select(F.col(items_col).alias("antecedent"),
                                  F.col(freq_col).alias("__ante"))
    rules = candidates.join(antecedents, "antecedent", "inner").select(
        "antecedent", "consequent",
        (F.col("__union").cast("double") / F.col("__ante")).alias("confidence"))
    return rules.where(F.col("confidence") >= F.lit(min_confidence))
