"""Estimators with the settings the shop's jobs use, and k-means restarts.

All are ``pyspark.ml`` estimators: training runs as Spark jobs over the
partitioned training rows and only the fitted parameters reach the driver.
Seeds are always set, since an unset seed differs between processes.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LinearSVCModel, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes,
                                       NaiveBayesModel)
from pyspark.ml.clustering import LDA, GaussianMixture, KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from shoplens.operators.partitioning import fit_on_cached, spread

DEFAULT_SEED = 112
PLACEHOLDER_WEIGHT = 1e-12


def naive_bayes(smoothing: float = 1.0) -> NaiveBayes:
    return NaiveBayes(modelType="multinomial", smoothing=smoothing, weightCol="weight")


def fit_naive_bayes(train: DataFrame, num_classes: int, num_features: int,
                    smoothing: float = 1.0, label_col: str = "label",
                    features_col: str = "features") -> NaiveBayesModel:
    """Multinomial naive Bayes sized to ``num_classes``, present or not.

    Spark sizes the model to the labels it sees. One row per class with no
    features and a negligible weight (Spark skips weight 0) is added, so a
    class absent from the training rows still gets ``n_c ~ 0`` and
    ``w_cj = 0`` and its smoothed prior and conditionals. Real rows carry
    weight 1; the placeholders move the priors by about 1e-12 / n.
    """
    spark = train.sparkSession
    rows = train.select(F.col(label_col).cast("double").alias("label"),
                        F.col(features_col).alias("features"), F.lit(1.0).alias("weight"))
    empty = spark.createDataFrame(
        [(float(c), SparseVector(num_features, {}), PLACEHOLDER_WEIGHT)
         for c in range(num_classes)],
        StructType([StructField("label", DoubleType()), StructField("features", VectorUDT()),
                    StructField("weight", DoubleType())]))
    return naive_bayes(smoothing).fit(rows.unionByName(empty))


def logistic(intercept: bool = False, family: str = "binomial", max_iter: int = 100,
             tol: float = 1e-6) -> LogisticRegression:
    """Unpenalised logistic regression (two-class or multinomial)."""
    return LogisticRegression(family=family, fitIntercept=intercept, regParam=0.0,
                              elasticNetParam=0.0, maxIter=max_iter, tol=tol)


def linear_svm(reg: float = 0.01, intercept: bool = False, max_iter: int = 100) -> LinearSVC:
    """Hinge-loss linear SVM on the raw (unscaled) features."""
    return LinearSVC(regParam=reg, fitIntercept=intercept, standardization=False,
                     maxIter=max_iter)


def fit_hinge_svm(train: DataFrame, num_features: int, reg: float = 0.01) -> LinearSVCModel:
    """The hinge-loss SVM without intercept, constant feature columns included.

    Spark gives a column without variance the weight 0, though without an
    intercept such a column matters. Two rows of zeros, one of each class, give
    it some: their loss is the same for all weights, so only the penalty has to
    be scaled to the two rows more.
    """
    spark = train.sparkSession
    rows = train.select(F.col("label").cast("double").alias("label"), "features")
    zeros = spark.createDataFrame([(float(c), SparseVector(num_features, {})) for c in (0, 1)],
                                  StructType([StructField("label", DoubleType()), StructField("features", VectorUDT())]))
    n = rows.count()
    return fit_on_cached(linear_svm(reg * n / (n + 2)), rows.unionByName(zeros))


def decision_tree(max_depth: int = 7, max_bins: int = 32, seed: int = DEFAULT_SEED) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(impurity="gini", maxDepth=max_depth, maxBins=max_bins,
                                  seed=seed)


def perceptron(layers: list[int], block_size: int = 128, seed: int = 1234,
               max_iter: int = 100) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(layers=layers, blockSize=block_size, seed=seed,
                                          maxIter=max_iter)


def gaussian_mixture(k: int = 8, seed: int = 538009335, max_iter: int = 100,
                     tol: float = 0.01) -> GaussianMixture:
    return GaussianMixture(k=k, seed=seed, maxIter=max_iter, tol=tol)


def lda(k: int = 3, seed: int = DEFAULT_SEED, max_iter: int = 20) -> LDA:
    """Topic model fitted by expectation-maximisation, priors 50/k + 1 and 1.1."""
    return LDA(k=k, seed=seed, maxIter=max_iter, optimizer="em",
               docConcentration=[50.0 / k + 1.0], topicConcentration=1.1)


@dataclass
class Clusters:
    """Fitted cluster centres, used like a ``KMeansModel``."""
    centers: np.ndarray
    features_col: str = "features"

    def clusterCenters(self) -> list[np.ndarray]:
        return list(self.centers)

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` with ``prediction``, the number of each row's nearest centre."""
        centers = self.centers

        @F.arrow_udf("int")
        def nearest(x: pa.Array) -> pa.Array:
            return pa.array(_nearest(_matrix(x, centers.shape[1]), [centers])[0].astype(np.int32))

        return df.withColumn("prediction", nearest(vector_to_array(self.features_col)))


@dataclass
class KMeansRun:
    run: int
    seed: int
    model: Clusters


def kmeans(k: int = 8, seed: int = DEFAULT_SEED, max_iter: int = 20, tol: float = 1e-4,
           features_col: str = "features") -> KMeans:
    return KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=features_col)


def settle_centers(df: DataFrame, centers: list[np.ndarray], k: int, features_col: str = "features") -> list[np.ndarray]:
    """Move cluster centres to the mean of their nearest rows until they stay.

    Every round is one aggregation of ``df``, and only ``k`` rows reach the
    driver. A cluster without rows, or one missing from ``centers``, starts again
    at the row farthest from its centre. With fewer than ``k`` distinct rows the
    last clusters repeat the first centre; without rows there are no centres.
    """
    centers = [np.asarray(c) for c in centers[:k]]
    x = vector_to_array(F.col(features_col))
    while True:
        distances = F.array(*[F.aggregate(F.zip_with(x, F.array(*map(F.lit, map(float, c))), lambda a, b: (a - b) * (a - b)),
                                          F.lit(0.0), lambda acc, v: acc + v) for c in centers] or [F.lit(0.0)])
        nearest = df.select(features_col, distances.alias("d")).select(
            features_col, F.array_min("d").alias("far"), (F.array_position("d", F.array_min("d")) - 1).alias("cluster"))
        found = nearest.groupBy("cluster").agg(
            Summarizer.mean(F.col(features_col)).alias("mean"), F.max("far").alias("far"),
            F.max_by(features_col, "far").alias("farthest")).orderBy(F.desc("far"), "cluster").collect()
        if not found:
            return []
        moved = {r["cluster"]: r["mean"].toArray() for r in found}
        spare = [r["farthest"].toArray() for r in found if r["far"] > 0]
        for empty in [j for j in range(k) if j not in moved]:
            moved[empty] = spare.pop(0) if spare else moved[min(moved)]
        settled = len(centers) == k and all(np.allclose(moved[j], centers[j], rtol=1e-9, atol=1e-12) for j in range(k))
        centers = [moved[j] for j in range(k)]
        if settled:
            return centers


def _matrix(x: pa.Array, width: int) -> np.ndarray:
    return x.flatten().to_numpy().reshape(-1, width)


def _nearest(x: np.ndarray, runs: list[np.ndarray]) -> np.ndarray:
    """The nearest centre of each run for every row of ``x``, as (run, row); ties to the first."""
    best = np.full((len(runs), len(x)), np.inf)
    found = np.zeros(best.shape, np.int8 if max(map(len, runs)) < 128 else np.int32)
    for j in range(max(map(len, runs))):
        held = [r for r, centers in enumerate(runs) if j < len(centers)]
        centers = np.stack([runs[r][j] for r in held])
        away = (centers**2).sum(1)[:, None] - 2 * (centers @ x.T)
        closer = away < best[held]
        best[held] = np.where(closer, away, best[held])
        found[held] = np.where(closer, j, found[held])
    return found


def _moved(blocks: DataFrame, runs: list[np.ndarray]) -> list[np.ndarray]:
    """The centres of each run, moved to the mean of their nearest rows. One without rows stays.

    Every partition sends one row of a few kilobytes with its sums and counts.
    """
    most, width = max(map(len, runs)), runs[0].shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(runs), most, width + 1))
        for batch in batches:
            for block in batch.column(0):
                x = np.frombuffer(block.as_buffer()).reshape(-1, width)
                nearest = _nearest(x, runs)
                for j in range(most):
                    own = (nearest == j).astype(float)
                    sums[:, j, :width] += own @ x
                    sums[:, j, width] += own.sum(1)
        yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], names=["sums"])

    parts = blocks.mapInArrow(add_up, "sums binary").collect()
    sums = sum(np.frombuffer(r["sums"]).reshape(len(runs), most, width + 1) for r in parts)
    return [np.where(s[:, width:] > 0, s[:, :width] / np.maximum(s[:, width:], 1), centers)
            for s, centers in ((s[:len(c)], c) for s, c in zip(sums, runs))]


def kmeans_restarts(df: DataFrame, k: int, runs: int = 10, seed: int = DEFAULT_SEED,
                    max_iter: int = 20, tol: float = 1e-4, features_col: str = "features",
                    parallelism: int | None = None) -> list[KMeansRun]:
    """Fit ``runs`` k-means models from different seeds.

    Spark's ``KMeans`` chooses the starts, as concurrent jobs (by default all at
    once, at most 16). The rows are then kept in blocks, and every round is one
    pass over them that moves the centres of all runs still going. A run ends
    when none of its centres moves by more than ``tol``, or after ``max_iter`` rounds.
    """
    parallelism = parallelism or min(runs, 16)
    data = df.select(features_col).persist()

    def start(run: int) -> np.ndarray:
        return np.array(kmeans(k, seed + run, 0, tol, features_col).fit(data).clusterCenters())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.column(0).flatten().to_numpy().tobytes()], pa.binary())], names=["x"])

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            centers = list(pool.map(start, range(runs)))
        blocks = spread(data.select(vector_to_array(features_col).alias("x")).mapInArrow(pack, "x binary")).persist()
        try:
            going = list(range(runs))
            for _ in range(max_iter):
                if not going:
                    break
                moved = dict(zip(going, _moved(blocks, [centers[run] for run in going])))
                going = [run for run in going if (((moved[run] - centers[run])**2).sum(1) > tol**2).any()]
                for run, found in moved.items():
                    centers[run] = found
        finally:
            blocks.unpersist()
    finally:
        data.unpersist()
    return [KMeansRun(run, seed + run, Clusters(found, features_col)) for run, found in enumerate(centers)]


def kmeans_costs(runs: list[KMeansRun], df: DataFrame, features_col: str = "features") -> DataFrame:
    """One row per run: within-cluster sum of squared distances to the nearest
    final centre. All runs are scored in a single pass over ``df``."""
    centers = [r.model.centers for r in runs]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = np.zeros(len(centers))
        for batch in batches:
            x = _matrix(batch.column(0), centers[0].shape[1])
            costs += [((x - c[near])**2).sum() for c, near in zip(centers, _nearest(x, centers))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(costs))), pa.array(costs)], names=["at", "cost"])

    scored = df.select(vector_to_array(features_col).alias("x")).mapInArrow(score, "at long, cost double")
    found = {r["at"]: r["cost"] for r in scored.groupBy("at").agg(F.sum("cost").alias("cost")).collect()}
    return df.sparkSession.createDataFrame([(r.run, float(found[at])) for at, r in enumerate(runs)],
                                           "run int, cost double")


def best_run(costs: DataFrame) -> int:
    """The run with the least cost, ties to the lowest run number."""
    return costs.orderBy("cost", "run").first()["run"]
