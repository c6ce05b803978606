"""Forecasts against plain versions on small hand-built tables with repeated
deliveries, nameless customers and events exactly on the edges of a window."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from shoplens.plans.forecasts import build_demand_forecast, build_purchase_forecast

SALES = "ss_transaction_id long, ss_customer_id long, ss_item_id long, ss_quantity int, ss_ts timestamp"
CLICKS = "wl_click_id long, wl_customer_id long, i_category_id int, wl_ts timestamp"
END = datetime(2026, 6, 1, 12)
DAY = timedelta(days=1)


def features_at(clicks: list[tuple], sales: list[tuple], t: datetime) -> dict:
    counts = {}
    for _, c, category, ts in set(clicks):
        if c is not None and t - 90 * DAY < ts <= t:
            row = counts.setdefault(c, np.zeros(21))
            if category in range(20):
                row[category] += 1
    for _, c in {(txn, c) for txn, c, _, _, ts in sales if c is not None and t - 90 * DAY < ts <= t}:
        counts.setdefault(c, np.zeros(21))[20] += 1
    return {c: np.log1p(row) for c, row in counts.items()}


def newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and intercept of the logistic regression with penalty 1/2 |w|^2."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.ones(x.shape[1] - 1), 0.0)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(np.diag(penalty) + x.T @ (x * (p * (1 - p))[:, None]), x.T @ (p - y) + penalty * w)
    return w


@pytest.fixture(scope="module")
def events() -> tuple[list, list]:
    pick = random.Random(4)
    eager = {c: c % 3 == 0 for c in range(60)}
    clicks, sales = [], []
    for c, often in eager.items():
        for _ in range(pick.randint(1, 12)):
            clicks.append((len(clicks), c, pick.randrange(3) if often else pick.randrange(2, 22),
                           END - pick.random() * 130 * DAY))
        for _ in range(pick.randint(0, 5) if often else pick.randint(0, 1)):
            sales.append((len(sales) // 2, c, pick.randrange(5), 1, END - pick.random() * 130 * DAY))
    clicks += [(900, None, 1, END), (901, 70, None, END - 30 * DAY), (902, 71, 1, END - 90 * DAY),
               (903, 72, 1, END - 120 * DAY), (904, 73, 4, END + DAY)]
    sales += [(900, 80, 1, 1, END), (901, 81, 1, 1, END - 30 * DAY), (902, None, 1, 1, END - DAY)]
    return clicks + clicks[:40], sales + sales[:10]


def test_purchase_forecast_equals_plain_newton(spark, events):
    clicks, sales = events
    past, now = features_at(clicks, sales, END - 30 * DAY), features_at(clicks, sales, END)
    buyers = {c for _, c, _, _, ts in sales if ts > END - 30 * DAY}
    w = newton(np.array(list(past.values())), np.array([float(c in buyers) for c in past]))
    want = {c: 1 / (1 + math.exp(-(x @ w[:-1] + w[-1]))) for c, x in now.items()}
    got = build_purchase_forecast(spark.createDataFrame(clicks, CLICKS), spark.createDataFrame(sales, SALES)).collect()
    assert {r.customer_id: r.probability for r in got} == pytest.approx(want, abs=1e-7) and len(got) == len(want)


def test_purchase_forecast_of_equal_labels(spark):
    clicks = [(1, 1, 3, END - 40 * DAY), (2, 2, 3, END)]
    later = [(1, 9, 1, 1, END)]
    got = build_purchase_forecast(spark.createDataFrame(clicks, CLICKS), spark.createDataFrame(later, SALES))
    assert {tuple(r) for r in got.collect()} == {(1, 0.0), (2, 0.0), (9, 0.0)}
    assert build_purchase_forecast(spark.createDataFrame(clicks, CLICKS),
                                   spark.createDataFrame([], SALES)).count() == 0


def test_demand_forecast_of_a_hand_worked_table(spark):
    week = 7 * DAY
    # Three whole weeks: item 1 sells 4, 0, 2; item 2 sells only at the very start of the first week,
    # which does not belong to it; a return and a repeated line do not count.
    sales = [(1, 1, 1, 2, END - 3 * week + DAY), (2, None, 1, 2, END - 2 * week), (3, 1, 1, 2, END),
             (3, 1, 1, 2, END), (4, 1, 1, -1, END), (5, 1, 2, 3, END - 3 * week)]
    got = [tuple(r) for r in build_demand_forecast(spark.createDataFrame(sales, SALES)).collect()]
    # Errors are 16 + (2 - 4 (1 - a))^2: least, 0, where 4 (1 - a) is 2.
    assert got == [(1, 2, 0.5, pytest.approx(2.0))]
    assert build_demand_forecast(spark.createDataFrame([], SALES)).count() == 0
