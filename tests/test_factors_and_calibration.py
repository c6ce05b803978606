"""Item factors and calibrated scores on planted tastes and scores."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplens.plans.calibration import calibrate, log_losses
from shoplens.plans.factors import build_item_factors, build_purchase_counts, rank_held_out

SALES = "ss_transaction_id long, ss_customer_id long, ss_item_id long"


@pytest.fixture(scope="module")
def counts(spark):
    """Two groups of customers, each with its own half of the items."""
    pick = random.Random(9)
    far = 5_000_000_000  # ids beyond 32 bits
    rows = [(t, far + c, far + pick.randrange(20) + 20 * (c % 2)) for c in range(80) for t in range(8 * c, 8 * c + 8)]
    rows += rows[:50] + [(1, None, far), (2, far, 7)]
    items = spark.createDataFrame([(far + i,) for i in range(41)], "i_item_id long")
    return build_purchase_counts(spark.createDataFrame(rows, SALES), items).persist()


def test_factors_are_at_the_least_loss(counts):
    pairs = counts.toPandas()
    users, u = np.unique(pairs["ss_customer_id"], return_inverse=True)
    items, i = np.unique(pairs["ss_item_id"], return_inverse=True)
    n = np.zeros((len(users), len(items)))
    n[u, i] = pairs["n"]
    bought, weight = (n > 0).astype(float), 1 + 2 * n

    def best(other: np.ndarray, weight: np.ndarray, bought: np.ndarray) -> np.ndarray:
        return np.stack([np.linalg.solve((other.T * w) @ other + b.sum() * np.eye(10), (other.T * w) @ b)
                         for w, b in zip(weight, bought)])

    def loss(x: np.ndarray, y: np.ndarray) -> float:
        return float((weight * (bought - x @ y.T) ** 2).sum() + (bought.sum(1) * (x * x).sum(1)).sum()
                     + (bought.sum(0) * (y * y).sum(1)).sum())

    found = {r.item_id: r.factors for r in build_item_factors(counts).collect()}
    assert sorted(found) == items.tolist()
    y = np.array([found[item] for item in items])
    x = best(y, weight, bought)
    y_next = best(x, weight.T, bought.T)
    gap = loss(0 * x, 0 * y) - loss(x, y)
    assert gap > 0
    assert loss(0 * x, 0 * y) - loss(best(y_next, weight, bought), y_next) < 1.01 * gap


def test_factors_rank_held_out_purchases_above_popular_items(counts):
    row = rank_held_out(counts, 0.2).first()
    assert row.held_out > 50 and row.by_factors < 0.35 < 0.4 < row.by_popularity


def test_no_purchases_give_no_factors(counts):
    assert build_item_factors(counts.limit(0)).count() == 0


def test_calibration_is_monotone_and_lowers_the_loss(spark):
    pick = random.Random(3)
    rows = []
    for k in range(3000):
        score = round(pick.uniform(-12, 12), 1)
        rows.append((k, int(pick.random() < 1 / (1 + np.exp(-score / 6))), "calibrate" if k % 2 else "test", score))
    rows += [(9000, 0, "test", -99.0), (9001, 1, "test", 99.0)]
    scores = spark.createDataFrame(rows, "wl_customer_id long, interest int, part string, score double")
    found = calibrate(scores)
    curve = [r.probability for r in found.orderBy("score").collect()]
    assert curve == sorted(curve) and 0 < curve[0] and curve[-1] < 1
    losses = log_losses(found).first()
    assert losses.n_test == 1502 and losses.log_loss_calibrated < losses.log_loss_raw
    alone = calibrate(scores.where("part = 'test'")).where("wl_customer_id = 0").first()
    assert alone.probability == pytest.approx(1 / (1 + np.exp(-alone.score)))
