"""Which customers buy alike: clustering customer class profiles.

Input is the stored class-profile table (one row per loyalty customer,
lines in classes 1..16). The customer id is never a feature. Model fitting
is ``pyspark.ml`` k-means (parallel k-means++ start) and Gaussian mixtures;
several k-means starts run as concurrent Spark jobs over one persisted copy
of the features, and all starts are then scored in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import GaussianMixtureModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import model_tables as mt
from shoplens.operators import models as md
from shoplens.operators.features import assemble_features, feature_array
from shoplens.plans.features import CUSTOMER_CLASS_PROFILE_SQL, PROFILE_FEATURES, profile_table
from shoplens.sources.storage import save_model

KEY = "cid"
MIXTURE_SEED = 538009335
KMEANS_SEED = 112


def profile_features(spark: SparkSession, root: str,
                     features: Sequence[str] = PROFILE_FEATURES) -> DataFrame:
    """``(cid, features vector)`` from the stored profile table."""
    profile = profile_table(spark, root)
    return assemble_features(profile, features).select(KEY, "features")


def profile_vectors(spark: SparkSession, root: str) -> DataFrame:
    profile = profile_table(spark, root)
    return profile.select(KEY, feature_array(PROFILE_FEATURES).alias("features"))


def segment_kmeans(spark: SparkSession, root: str, k: int = 8, seed: int = KMEANS_SEED,
                   features: Sequence[str] = PROFILE_FEATURES[:10]) -> DataFrame:
    """k-means on classes 1..10; the cluster centres, moved until they stay."""
    data = profile_features(spark, root, features).persist()
    try:
        start = md.kmeans(k, seed, max_iter=300, tol=1e-4).fit(data).clusterCenters() if data.take(1) else []
        centers = md.settle_centers(data, start, k)
    finally:
        data.unpersist()
    return mt.cluster_centers(spark, centers, features)


def restarts(spark: SparkSession, root: str, k: int, runs: int = 10, seed: int = KMEANS_SEED,
             max_iter: int = 300) -> tuple[DataFrame, DataFrame, md.KMeansRun]:
    """Fit ``runs`` starts; return (features, costs with ``kept``, kept run)."""
    data = profile_features(spark, root)
    fitted = md.kmeans_restarts(data, k, runs, seed, max_iter=max_iter)
    costs = md.kmeans_costs(fitted, data)
    keep = md.best_run(costs)
    costs = costs.withColumn("kept", F.col("run") == F.lit(keep))
    return data, costs, fitted[keep]


def _assignments(data: DataFrame, run: md.KMeansRun) -> DataFrame:
    scored = run.model.transform(data)
    return scored.select(KEY, F.col("prediction").cast("int").alias("cluster"))


def segment_kmeans_restarts(spark: SparkSession, root: str, k: int = 8, runs: int = 10) -> DataFrame:
    data, _, kept = restarts(spark, root, k, runs)
    return _assignments(data, kept)


def segment_kmeans_five(spark: SparkSession, root: str) -> DataFrame:
    data, _, kept = restarts(spark, root, k=5, runs=10, max_iter=300)
    return _assignments(data, kept)


def kmeans_restart_costs(spark: SparkSession, root: str, k: int = 8, runs: int = 10) -> DataFrame:
    _, costs, _ = restarts(spark, root, k, runs)
    return costs.select("run", "cost", "kept")


def segment_cluster_summary(spark: SparkSession, root: str, k: int = 8, runs: int = 10) -> DataFrame:
    """Size and mean profile of each cluster of the kept start."""
    data, _, kept = restarts(spark, root, k, runs)
    scored = kept.model.transform(data).select(
        F.col("prediction").cast("int").alias("cluster"),
        vector_to_array("features").alias("x"))
    aggs = [F.count(F.lit(1)).alias("customers")]
    aggs += [F.avg(F.col("x")[j]).alias(f) for j, f in enumerate(PROFILE_FEATURES)]
    per_cluster = scored.groupBy("cluster").agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("mean_value"))
                                  for f in PROFILE_FEATURES]))
    long = per_cluster.select("cluster", "customers", stacked.alias("s"))
    return long.select("cluster", "s.feature", "customers", "s.mean_value")


def _mixture(spark: SparkSession, root: str, k: int, seed: int):
    data = profile_features(spark, root).persist()
    try:
        model = md.gaussian_mixture(k, seed).fit(data)
    finally:
        data.unpersist()
    return data, model


def segment_mixture(spark: SparkSession, root: str, k: int = 8, seed: int = MIXTURE_SEED) -> DataFrame:
    """Fit, save the model, and return weights, means and covariances."""
    _, model = _mixture(spark, root, k, seed)
    path = save_model(model, spark, "segment_mixture")
    return mt.mixture_components(spark, GaussianMixtureModel.load(path))


def segment_mixture_assignments(spark: SparkSession, root: str, k: int = 8,
                                seed: int = MIXTURE_SEED) -> DataFrame:
    data, model = _mixture(spark, root, k, seed)
    scored = model.transform(data)
    prob = F.array_max(vector_to_array("probability"))
    return scored.select(KEY, F.col("prediction").cast("int").alias("component"),
                         prob.alias("probability"))


# ---------------------------------------------------- reference SQL (DuckDB)

PROFILE_VECTORS_SQL = f"""
SELECT cid, [{", ".join(f"CAST({c} AS DOUBLE)" for c in PROFILE_FEATURES)}] AS features
FROM ({CUSTOMER_CLASS_PROFILE_SQL}) p
"""
