"""Links between items, recommendations, complaints and journeys on small
hand-built tables with ties, nulls, repeated rows and one customer who buys
almost everything."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import combinations, product

import pytest
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F

from shoplens.operators.paths import frequent_paths
from shoplens.plans.complaints import build_complaint_terms
from shoplens.plans.journeys import build_click_paths, build_repurchase_curve, build_viewed_lines
from shoplens.plans.recommendations import (build_also_bought, build_purchases, build_recommendations,
                                            count_common_buyers)

SALES = "ss_transaction_id long, ss_customer_id long, ss_item_id long, ss_quantity int, ss_ts timestamp"
ITEMS = "i_item_id long, i_category_id int"
CLICKS = ("wl_click_id long, wl_session_id string, wl_customer_id long, wl_item_id long, i_category_id int, "
          "wl_ts timestamp")
REVIEWS = "pr_review_id long, pr_item_id long, pr_rating int, pr_content string"
START = datetime(2026, 1, 1)


def strength(both: int, first: int, second: int, total: int) -> float:
    cells = [(both, first, second), (first - both, first, total - second), (second - both, total - first, second),
             (total - first - second + both, total - first, total - second)]
    return round(2 * sum(o * math.log(o * total / (r * c)) for o, r, c in cells if o), 3)


@pytest.fixture(scope="module")
def shop(spark):
    pick = random.Random(7)
    baskets = {c: set(pick.choices(range(30), [1 / (i + 1) for i in range(30)], k=pick.randint(1, 6)))
               for c in range(40)}
    baskets[99] = set(range(28))
    rows = [(c * 10, c, i, 1, START) for c, items in baskets.items() for i in items]
    rows += rows[:20] + [(1, None, 3, 1, START), (2, 5, 1000, 1, START), (2, None, 1000, -1, START)]
    pick.shuffle(rows)
    items = [(i, i % 4 if i % 7 else None) for i in range(30)]
    return baskets, spark.createDataFrame(rows, SALES), spark.createDataFrame(items, ITEMS)


def expected_links(baskets: dict, top: int) -> set[tuple]:
    buyers = {i: {c for c, items in baskets.items() if i in items} for i in range(30)}
    links = set()
    for i in buyers:
        scored = []
        for j in buyers:
            both = len(buyers[i] & buyers[j])
            if i != j and both * len(baskets) > len(buyers[i]) * len(buyers[j]):
                scored.append((-strength(both, len(buyers[i]), len(buyers[j]), len(baskets)), j, both))
        links |= {(i, rank, j, both, -s) for rank, (s, j, both) in enumerate(sorted(scored)[:top], 1)}
    return links


def test_links_and_recommendations(shop):
    baskets, sales, items = shop
    purchases = build_purchases(sales, items)
    links = build_also_bought(purchases, top=3, items_at_once=5)
    found = {tuple(r) for r in links.collect()}
    assert found == expected_links(baskets, 3)

    offers = set()
    for c, owned in baskets.items():
        scores = {}
        for i, _, j, _, s in found:
            if i in owned and j not in owned:
                scores[j] = scores.get(j, 0) + s
        best = sorted((-round(s, 3), j) for j, s in scores.items())[:4]
        offers |= {(c, rank, j, -s) for rank, (s, j) in enumerate(best, 1)}
    assert {tuple(r) for r in build_recommendations(purchases, links, top=4).collect()} == offers


def test_recommendations_of_items_without_links_and_of_owned_ones(spark):
    links = spark.createDataFrame([(1, 2, 1.5), (1, 3, 1.5), (2, 3, 0.25), (4, 1, 2.0)],
                                  "item_id long, other_item_id long, strength double")
    # Customer 7 owns item 3, which leads nowhere; customer 8 only item 9, which has no links; 9 owns all.
    bought = [(6, 1), (7, 1), (7, 3), (8, 9), (9, 1), (9, 2), (9, 3), (10, 1), (10, 2), (10, 4)]
    purchases = spark.createDataFrame(bought, "ss_customer_id long, ss_item_id long")
    want = {(6, 1, 2, 1.5), (6, 2, 3, 1.5), (7, 1, 2, 1.5), (10, 1, 3, 1.75)}
    for at_once in (1, 100):
        got = build_recommendations(purchases, links, purchases_at_once=at_once).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert build_recommendations(purchases, links.limit(0)).count() == 0
    assert build_recommendations(purchases.limit(0), links).count() == 0


@pytest.mark.parametrize("items_at_once", [1, 4, 500])
def test_common_buyers_do_not_depend_on_how_items_are_dealt(shop, items_at_once):
    baskets, sales, items = shop
    want = {}
    for owned in baskets.values():
        for pair in combinations(sorted(owned), 2):
            want[pair] = want.get(pair, 0) + 1
    got = count_common_buyers(build_purchases(sales, items), items_at_once).collect()
    assert {(r["first"], r["second"]): r["customers"] for r in got} == want and len(got) == len(want)


def test_views_count_up_to_thirty_days_before_a_sale(spark):
    day = timedelta(days=1)
    micro = timedelta(microseconds=1)
    at = START + 65 * day
    sales = [(1, 1, 1, 1, at), (1, 1, 1, 1, at), (2, 2, 1, -1, at), (3, 3, 1, 1, at), (4, 4, 1, 1, at),
             (5, 5, 1, 1, at), (6, None, 1, 1, at), (7, 7, 3, 1, at), (8, 8, 99, 1, at), (9, 9, 2, 1, at)]
    views = {1: at, 2: at - 30 * day, 3: at - 30 * day - micro, 4: at + micro, 7: at - 3 * day, 8: at, None: at}
    clicks = [(k, "s", c, {7: 3, 8: 99}.get(c, 1), 0, t) for k, (c, t) in enumerate(views.items())]
    clicks += clicks + [(50, "s", 5, None, 0, at), (51, "s", 5, 2, 0, at)]
    items = spark.createDataFrame([(1, 0), (2, 1), (3, None), (4, 5)], ITEMS)
    got = build_viewed_lines(spark.createDataFrame(sales, SALES), items, spark.createDataFrame(clicks, CLICKS))
    assert {tuple(r) for r in got.collect()} == {(0, 6, 3, 0.5), (1, 1, 0, 0.0), (None, 1, 1, 1.0)}


def test_repurchase_curve_of_a_hand_worked_table(spark):
    hour = timedelta(hours=1)
    # Customer 1 comes back after 47 hours and then stays away for 10 days less 47 hours; customer 2
    # never returns; a return of goods, an unknown item and a nameless customer start no wait.
    sales = [(1, 1, 1, 1, START), (1, 1, 1, 2, START + hour), (2, 1, 1, 1, START + 47 * hour),
             (3, 2, 1, 1, START + 24 * hour), (4, 2, 1, -1, START + 48 * hour), (5, None, 1, 1, START + 240 * hour),
             (6, 2, 77, 1, START + 50 * hour), (7, 3, 2, 1, START + 239 * hour)]
    items = spark.createDataFrame([(1, 0), (2, None)], ITEMS)
    curve = build_repurchase_curve(spark.createDataFrame(sales + sales[:1], SALES), items).collect()
    assert {tuple(r[:4]) + (round(r.survival, 9),) for r in curve} == {
        (0, 1, 3, 1, round(2 / 3, 9)), (0, 8, 2, 0, round(2 / 3, 9)), (0, 9, 1, 0, round(2 / 3, 9)),
        (None, 0, 1, 0, 1.0)}


def test_click_paths_equal_trying_all_paths(spark):
    pick = random.Random(2)
    sessions = {f"s{k}": [pick.randrange(3) for _ in range(pick.randint(1, 6))] for k in range(20)}
    clicks, n = [], 0
    for name, path in sessions.items():
        for k, category in enumerate(path):
            n += 1
            clicks.append((n, name, None, None, category, START + timedelta(seconds=k // 2)))  # ties go by click id
    clicks += clicks[:15] + [(900, "s0", None, 1, None, START), (901, "without category", None, 1, None, START)]
    pick.shuffle(clicks)

    def follows(path: tuple, session: list) -> bool:
        rest = iter(session)
        return all(category in rest for category in path)

    want = {}
    for length in range(1, 7):
        for path in product(range(3), repeat=length):
            freq = sum(follows(path, session) for session in sessions.values())
            if freq >= math.ceil(0.2 * len(sessions)):
                want[path] = freq
    got = build_click_paths(spark.createDataFrame(clicks, CLICKS), 0.2).collect()
    assert {tuple(r.path): r.freq for r in got} == want and len(got) == len(want)
    assert build_click_paths(spark.createDataFrame([], CLICKS)).count() == 0


def test_frequent_paths_of_many_sequences(spark):
    pick = random.Random(5)
    rows = [([pick.choice([3, 3, 5, 8, 13, 21, 34, 55]) for _ in range(pick.randint(1, 14))] + [k] * (k > 2400),)
            for k in range(2500)]
    sequences = spark.createDataFrame(rows, "sequence array<int>").repartition(2)
    single = sequences.select(F.transform("sequence", lambda c: F.array(c)).alias("sequence"))
    want = PrefixSpan(minSupport=0.04, maxPatternLength=20).findFrequentSequentialPatterns(single).select(
        F.flatten("sequence"), "freq").collect()
    got = frequent_paths(sequences, 0.04).collect()
    assert len(got) > 400 and sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_complaint_terms_by_category(spark):
    texts = [(1, "Broken  broken strap"), (2, "broken"), (5, "fine strap"), (4, "fine"), (5, None), (3, "broken"),
             (None, "broken"), (1, " "), (5, "broken clasp"), (0, "broken")]
    reviews = [(k, item, rating, text) for item in (1, 2) for k, (rating, text) in enumerate(texts)]
    reviews += [(100, 3, 1, "elsewhere"), (101, 9, 1, "unknown")]
    items = spark.createDataFrame([(1, 0), (2, 0), (3, None)], ITEMS)
    got = build_complaint_terms(spark.createDataFrame(reviews, REVIEWS), items).collect()
    assert [tuple(r) for r in got] == [(0, 1, "broken", 4, 2, strength(4, 6, 6, 14)),
                                       (0, 2, "strap", 2, 2, strength(2, 6, 4, 14))]
