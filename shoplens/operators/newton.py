"""Linear classifiers with smooth losses, fitted by Newton steps on Spark.

Minimises ``sum loss(y s) + reg/2 ||w||^2`` with ``s = w.x + b`` and ``y`` in
{-1, +1}; the intercept ``b`` is optional and free of penalty. The loss is
logistic or half the squared hinge. Newton's method with a backtracking line
search converges in a few steps, and features are never scaled, so a column
that holds the same value in every row gets its proper weight too. Each step
makes two passes over the persisted training rows:

1. per Arrow batch, NumPy sums the loss, its gradient and its Hessian;
2. per batch, the loss at ten step lengths along the Newton direction.

The per-batch partial sums are added up by ``Summarizer`` on the executors,
so only one vector of ``1 + d + d^2`` numbers reaches the driver per pass.
The plan is the same in every step (the weights travel in the Python
closure, not as SQL literals), so nothing is re-compiled between steps. The
Hessian is d x d: the feature count must stay small (the click features have
19), and text-width vectors are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FEATURES = 200
STEPS = np.array([0.5 ** i for i in range(10)])

# A loss gives its value and its first two derivatives at margins z = y s.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def squared_hinge_loss(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    slack = np.maximum(0.0, 1.0 - z)
    return 0.5 * slack * slack, -slack, (slack > 0).astype(float)


def logistic_loss(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    wrong = np.exp(-np.logaddexp(0.0, z))
    return np.logaddexp(0.0, -z), -wrong, wrong * (1.0 - wrong)


def _matrices(batches: Iterator[pd.DataFrame], intercept: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for pdf in batches:
        if len(pdf):
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            yield pdf["y"].to_numpy(dtype=float), np.column_stack([x, np.ones(len(x))]) if intercept else x


def _sum_vector(partials: DataFrame) -> np.ndarray:
    total = partials.select(Summarizer.sum(array_to_vector(F.col("s"))).alias("t")).first()["t"]
    return total.toArray()


class NewtonModel(Model):
    """Fitted ``weights`` and ``intercept``; adds the score and ``prediction = score > 0``."""

    def __init__(self, weights: np.ndarray, intercept: float = 0.0, features_col: str = "features",
                 score_col: str = "score", prediction_col: str = "prediction",
                 iterations: int = 0, objective: float = float("nan")):
        super().__init__()
        self.weights = np.asarray(weights, dtype=float)
        self.intercept = float(intercept)
        self.features_col = features_col
        self.score_col = score_col
        self.prediction_col = prediction_col
        self.iterations = iterations
        self.objective = objective

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arr = vector_to_array(F.col(self.features_col))
        weights = F.array(*[F.lit(float(v)) for v in self.weights])
        score = F.aggregate(F.zip_with(arr, weights, lambda a, b: a * b), F.lit(self.intercept),
                            lambda acc, v: acc + v)
        out = dataset.withColumn(self.score_col, score)
        return out.withColumn(self.prediction_col, (F.col(self.score_col) > 0).cast("double"))


class NewtonClassifier(Estimator):
    """Estimator for ``NewtonModel`` (label 0/1, vector features)."""

    loss: Loss

    def __init__(self, reg: float = 1.0, intercept: bool = False, max_iter: int = 50, tol: float = 1e-9,
                 features_col: str = "features", label_col: str = "label"):
        super().__init__()
        self.reg = reg
        self.intercept = intercept
        self.max_iter = max_iter
        self.tol = tol
        self.features_col = features_col
        self.label_col = label_col

    def _fit(self, dataset: DataFrame) -> NewtonModel:
        rows = dataset.select(
            (F.col(self.label_col).cast("double") * 2.0 - 1.0).alias("y"),
            vector_to_array(F.col(self.features_col)).alias("x")).persist()
        try:
            first = rows.select(F.size("x").alias("d")).first()
            d = int(first["d"]) if first else 0
            if d > MAX_FEATURES:
                raise ValueError(f"{d} features: the Newton solver needs a small dense feature space")
            w, it, obj = self._newton(rows, d + self.intercept)
        finally:
            rows.unpersist()
        return NewtonModel(w[:d], w[d] if self.intercept else 0.0, self.features_col, iterations=it, objective=obj)

    def _stats(self, rows: DataFrame, w: np.ndarray) -> np.ndarray:
        """Loss, gradient and Hessian at ``w``, summed over all rows."""
        loss, intercept, d = type(self).loss, self.intercept, len(w)

        def stats(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            acc = np.zeros(1 + d + d * d)
            for y, x in _matrices(batches, intercept):
                value, slope, bend = loss(y * (x @ w))
                acc[0] += value.sum()
                acc[1:1 + d] += (slope * y) @ x
                acc[1 + d:] += (x.T @ (x * bend[:, None])).ravel()
            yield pd.DataFrame({"s": [acc.tolist()]})

        return _sum_vector(rows.mapInPandas(stats, "s array<double>"))

    def _line_losses(self, rows: DataFrame, w: np.ndarray, step: np.ndarray) -> np.ndarray:
        loss, intercept = type(self).loss, self.intercept

        def losses(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            acc = np.zeros(len(STEPS))
            for y, x in _matrices(batches, intercept):
                base, delta = y * (x @ w), y * (x @ step)
                acc += loss(base[:, None] + delta[:, None] * STEPS[None, :])[0].sum(axis=0)
            yield pd.DataFrame({"s": [acc.tolist()]})

        return _sum_vector(rows.mapInPandas(losses, "s array<double>"))

    def _newton(self, rows: DataFrame, d: int) -> tuple[np.ndarray, int, float]:
        reg = np.full(d, float(self.reg))
        if self.intercept:
            reg[-1] = 0.0
        w = np.zeros(d)
        obj = float("nan")
        it = 0
        for it in range(1, self.max_iter + 1):
            s = self._stats(rows, w)
            obj = s[0] + 0.5 * float(reg @ (w * w))
            grad = reg * w + s[1:1 + d]
            if np.max(np.abs(grad), initial=0.0) <= self.tol * max(1.0, abs(obj)):
                break
            # Least squares also solves for columns that are zero or repeat each other.
            step = -np.linalg.lstsq(np.diag(reg) + s[1 + d:].reshape(d, d), grad, rcond=None)[0]
            slope = float(grad @ step)
            chosen = STEPS[-1]
            for t, loss in zip(STEPS, self._line_losses(rows, w, step)):
                w_t = w + t * step
                if loss + 0.5 * float(reg @ (w_t * w_t)) <= obj + 1e-4 * t * slope:
                    chosen = t
                    break
            move = chosen * step
            w = w + move
            if np.max(np.abs(move)) <= self.tol * max(1.0, float(np.max(np.abs(w)))):
                break
        return w, it, obj


class SquaredHingeSVM(NewtonClassifier):
    """Linear SVM with half the squared hinge loss, penalty 1 by default."""

    loss = staticmethod(squared_hinge_loss)


class NewtonLogistic(NewtonClassifier):
    """Two-class logistic regression, without penalty by default."""

    loss = staticmethod(logistic_loss)

    def __init__(self, reg: float = 0.0, **settings):
        super().__init__(reg, **settings)
