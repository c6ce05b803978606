"""Fitted models and scored rows as ordinary long-form tables.

Scoring outputs (predictions, probabilities, margins, assignments) are
distributed DataFrames computed by ``transform``. Parameter tables (centres,
mixture components, naive Bayes tables, coefficients, tree nodes) are the
size of the model -- fixed by k, the feature count and the tree depth, not
by the data -- and are built from the fitted parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.storage import save_model


def class_probabilities(scored: DataFrame, key: str, class_col: str = "class",
                        prob_col: str = "probability") -> DataFrame:
    """``(key, class, probability)`` from a ``probability`` vector column."""
    exploded = scored.select(key, F.posexplode(vector_to_array("probability")))
    return exploded.select(key, F.col("pos").cast("int").alias(class_col),
                           F.col("col").alias(prob_col))


def margin(scored: DataFrame, raw_col: str = "rawPrediction") -> F.Column:
    """The class-1 raw score of a binary linear model (``w.x + b``)."""
    return vector_to_array(F.col(raw_col))[1]


def cluster_centers(spark: SparkSession, centers: Sequence, feature_names: Sequence[str]) -> DataFrame:
    rows = [(i, name, float(c[j])) for i, c in enumerate(centers)
            for j, name in enumerate(feature_names)]
    return spark.createDataFrame(rows, "cluster int, feature string, value double")


def mixture_components(spark: SparkSession, model) -> DataFrame:
    """``(component, weight, i, j, mean_i, cov_ij)`` with i, j from 1."""
    weights = list(model.weights)
    rows = []
    for comp, g in enumerate(model.gaussiansDF.collect()):
        mean = g["mean"].toArray()
        cov = g["cov"].toArray()
        d = len(mean)
        for i in range(d):
            for j in range(d):
                rows.append((comp, float(weights[comp]), i + 1, j + 1, float(mean[i]),
                             float(cov[i, j])))
    return spark.createDataFrame(
        rows, "component int, weight double, i int, j int, mean_i double, cov_ij double")


def naive_bayes_tables(spark: SparkSession, model, feature_names: Sequence[str]) -> DataFrame:
    """``(class, prior, feature, conditional)`` from a multinomial model."""
    prior = np.exp(model.pi.toArray())
    cond = np.exp(model.theta.toArray())
    rows = [(c, float(prior[c]), name, float(cond[c, j]))
            for c in range(len(prior)) for j, name in enumerate(feature_names)]
    return spark.createDataFrame(rows, "class int, prior double, feature string, conditional double")


def linear_coefficients(spark: SparkSession, weights: Sequence[float], feature_names: Sequence[str]) -> DataFrame:
    """``(class, feature, weight)`` of a two-class model: the weights of class 1
    (class 0 is the all-zero reference)."""
    rows = [(1, name, float(w)) for name, w in zip(feature_names, weights)]
    return spark.createDataFrame(rows, "class int, feature string, weight double")


def tree_nodes(spark: SparkSession, model, feature_names: Sequence[str]) -> DataFrame:
    """One row per node of a fitted decision tree, numbered in pre-order.

    The saved model stores one row per node in pre-order with child links;
    the node table is read back from there. A row goes left when its value
    is at most the threshold.
    """
    path = save_model(model, spark, "decision_tree")
    nodes = spark.read.parquet(f"{path}/data").select(
        "id", "prediction", "leftChild", "rightChild",
        F.col("split.featureIndex").alias("feature_index"),
        F.col("split.leftCategoriesOrThreshold").alias("thresholds")).toPandas()
    nodes = nodes.sort_values("id").reset_index(drop=True)
    depth = {0: 0}
    for row in nodes.itertuples():
        if row.leftChild >= 0:
            depth[row.leftChild] = depth[row.id] + 1
            depth[row.rightChild] = depth[row.id] + 1
    records = []
    for row in nodes.itertuples():
        inner = row.leftChild >= 0
        records.append((
            int(row.id), depth[row.id],
            feature_names[int(row.feature_index)] if inner else None,
            float(row.thresholds[0]) if inner else None,
            int(row.leftChild) if inner else None,
            int(row.rightChild) if inner else None,
            float(row.prediction)))
    return spark.createDataFrame(
        records, "node int, depth int, feature string, threshold double, left int, right int, "
                 "prediction double")
