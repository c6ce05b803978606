"""Naive Bayes over every distinct term, with the model kept in a table.

A vocabulary grows with the texts, so neither the driver nor any task holds
it: the weights are rows keyed by term, and texts are scored by a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.storage import materialize


@dataclass
class TermBayes:
    """``terms`` has (term, weights): what one occurrence adds to each class."""

    terms: DataFrame
    priors: list[float]


def fit_term_bayes(docs: DataFrame, num_classes: int) -> TermBayes:
    """Fit on stored ``docs`` with a ``label`` from 0 and an array ``tokens``.

    Counts are scaled by inverse document frequency and one is added to each.
    Both counts combine before the shuffle, so common terms cost no more.
    """
    classes = range(num_classes)
    of_class = [F.col("label") == k for k in classes]
    sizes = docs.agg(F.count("*").alias("n"), *(F.count(F.when(own, 1)).alias(f"n{k}")
                                                for k, own in enumerate(of_class))).first()
    uses = docs.select("label", F.explode("tokens").alias("term"), F.lit(0).alias("texts"))
    texts = docs.select(F.lit(None).alias("label"), F.explode(F.array_distinct("tokens")).alias("term"),
                        F.lit(1).alias("texts"))
    idf = F.log(F.lit(sizes["n"] + 1.0) / (F.sum("texts") + 1.0))
    counts = materialize(uses.union(texts).groupBy("term").agg(
        idf.alias("idf"), *((F.count(F.when(own, 1)) * idf).alias(f"w{k}") for k, own in enumerate(of_class))),
        "term-counts")
    totals = counts.agg(F.count("*").alias("terms"), *(F.sum(f"w{k}").alias(f"w{k}") for k in classes)).first()
    weights = F.array(*(F.col("idf") * F.log((F.col(f"w{k}") + 1.0) / F.lit((totals[f"w{k}"] or 0.0) + totals["terms"]))
                        for k in classes))
    priors = [math.log((sizes[f"n{k}"] + 1) / (sizes["n"] + num_classes)) for k in classes]
    return TermBayes(materialize(counts.select("term", weights.alias("weights")), "term-weights"), priors)


def score_terms(docs: DataFrame, model: TermBayes) -> DataFrame:
    """``docs`` without ``tokens`` and with the log ``scores`` of all classes and
    the best one as ``prediction`` (the first of equals). Unknown terms count
    for nothing; a text without known terms is scored by the priors."""
    kept = [c for c in docs.columns if c != "tokens"]
    rows = docs.withColumn("__row", F.monotonically_increasing_id())
    terms = rows.select("__row", *kept, F.explode_outer("tokens").alias("term"))
    scores = F.array(*(F.coalesce(F.sum(F.col("weights")[k]), F.lit(0.0)) + prior
                       for k, prior in enumerate(model.priors)))
    scored = terms.join(model.terms, "term", "left").groupBy("__row", *kept).agg(scores.alias("scores"))
    best = F.array_position("scores", F.array_max("scores")) - 1
    return scored.select(*kept, "scores", best.cast("double").alias("prediction"))
