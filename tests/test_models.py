"""Iterative models checked on planted data built by the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from shoplens.operators import model_tables as mt
from shoplens.operators import models as md
from shoplens.operators.features import assemble_features, class_count_metadata
from shoplens.operators.newton import NewtonLogistic, SquaredHingeSVM
from shoplens.operators.topics import fit_topics

D = 19


def _frame(spark, x: np.ndarray, y: np.ndarray | None = None, num_classes: int = 2):
    cols = [f"f{j}" for j in range(x.shape[1])]
    rows = [(i, float(y[i]) if y is not None else 0.0, *map(float, x[i])) for i in range(len(x))]
    df = spark.createDataFrame(rows, ["key", "label", *cols])
    df = assemble_features(df, cols).select("key", "label", "features")
    meta = class_count_metadata("label", num_classes)
    return df.withColumn("label", F.col("label").alias("label", metadata=meta))


def _separable(n=400, seed=7):
    rng = np.random.default_rng(seed)
    x = rng.poisson(3.0, size=(n, D)).astype(float)
    y = (x[:, 0] > x[:, 1]).astype(float)
    keep = np.abs(x[:, 0] - x[:, 1]) >= 1
    return x[keep], y[keep]


def _noisy(n=600, seed=11):
    rng = np.random.default_rng(seed)
    x = rng.poisson(3.0, size=(n, D)).astype(float)
    y = (x[:, 0] - x[:, 1] + rng.normal(0, 1.5, n) > 0).astype(float)
    flip = rng.random(n) < 0.1
    y[flip] = 1 - y[flip]
    return x, y


def _numpy_squared_hinge(x, y01, reg=1.0):
    y = 2 * y01 - 1
    w = np.zeros(x.shape[1])
    for _ in range(100):
        s = 1 - y * (x @ w)
        v = s > 0
        g = reg * w - (s[v] * y[v]) @ x[v]
        h = reg * np.eye(len(w)) + x[v].T @ x[v]
        w = w - np.linalg.solve(h, g)
    return w


def test_squared_hinge_matches_numpy_newton(spark):
    x, y = _noisy()
    model = SquaredHingeSVM(reg=1.0).fit(_frame(spark, x, y))
    assert np.allclose(model.weights, _numpy_squared_hinge(x, y), atol=1e-7)


def test_squared_hinge_score_is_linear(spark):
    x, y = _noisy(n=200)
    df = _frame(spark, x, y)
    model = SquaredHingeSVM(reg=1.0).fit(df)
    scores = np.array([r["score"] for r in model.transform(df).orderBy("key").collect()])
    assert np.allclose(scores, x @ model.weights, atol=1e-9)


def _with_constant(x: np.ndarray) -> np.ndarray:
    x = x.copy()
    x[:, 5], x[:, 6], x[:, 7] = 2.0, 0.0, x[:, 8]  # constant, empty and repeated columns
    return x


@pytest.mark.parametrize("intercept, reg", [(False, 0.0), (True, 1.0)])
def test_logistic_gradient_vanishes(spark, intercept, reg):
    x, y = _noisy()
    x = _with_constant(x)
    model = NewtonLogistic(reg, intercept=intercept).fit(_frame(spark, x, y))
    off = y - 1 / (1 + np.exp(-(x @ model.weights + model.intercept)))
    assert np.max(np.abs(x.T @ off - reg * model.weights)) / len(y) < 1e-8
    assert abs(off.mean()) < 1e-8 if intercept else model.intercept == 0


def test_logistic_on_separable_rows_ends(spark):
    x, y = _separable(n=100)
    df = _frame(spark, x, y)
    rows = NewtonLogistic().fit(df).transform(df).collect()
    assert all(r["prediction"] == r["label"] for r in rows)


def test_hinge_svm_weighs_constant_columns(spark):
    x, y = _noisy(n=400)
    x = _with_constant(x[:, :9])
    y = (x[:, 0] + x[:, 1] > 5).astype(float)  # needs the constant column as a threshold

    def objective(w: np.ndarray) -> float:
        return np.maximum(0, 1 - (2 * y - 1) * (x @ w)).mean() + 0.005 * w @ w

    w = md.fit_hinge_svm(_frame(spark, x, y), 9).coefficients.toArray()
    best = w.copy()
    for step in range(1, 20_001):  # subgradient descent from the fitted weights finds nothing better
        missed = (2 * y - 1) * (x @ best) < 1
        best = best - (0.01 * best - ((2 * y - 1) * missed) @ x / len(y)) / (0.01 * (step + 10_000))
        if objective(best) < objective(w) * 0.99:
            pytest.fail("the fitted weights are not the best")
    assert w[5] < -0.1 and objective(w) < 0.5


def test_linear_svm_separates_and_scores_by_margin(spark):
    x, y = _separable()
    df = _frame(spark, x, y)
    model = md.linear_svm(0.001, intercept=False).fit(df)
    scored = model.transform(df).select("label", "prediction", mt.margin(model.transform(df)).alias("s"))
    rows = scored.collect()
    acc = np.mean([r["label"] == r["prediction"] for r in rows])
    assert acc > 0.95
    w = model.coefficients.toArray()
    assert np.allclose(sorted(r["s"] for r in rows), sorted(x @ w), atol=1e-9)


def test_naive_bayes_keeps_absent_class(spark):
    x, _ = _noisy(n=50)
    model = md.fit_naive_bayes(_frame(spark, x, np.zeros(50)), 2, D)
    tables = mt.naive_bayes_tables(spark, model, [f"f{j}" for j in range(D)]).collect()
    priors = {r["class"]: r["prior"] for r in tables}
    assert priors == pytest.approx({0: 51 / 52, 1: 1 / 52})
    assert sum(r["conditional"] for r in tables if r["class"] == 1) == pytest.approx(1.0)


def test_tree_nodes_reproduce_predictions(spark):
    x, y = _noisy()
    df = _frame(spark, x, y)
    model = md.decision_tree().fit(df)
    names = [f"f{j}" for j in range(D)]
    nodes = {r["node"]: r for r in mt.tree_nodes(spark, model, names).collect()}
    assert max(r["depth"] for r in nodes.values()) <= 7
    assert len(nodes) == model.numNodes and len(nodes) % 2 == 1

    def walk(row):
        n = nodes[0]
        while n["left"] is not None:
            n = nodes[n["left"]] if row[names.index(n["feature"])] <= n["threshold"] else nodes[n["right"]]
        return n["prediction"]

    preds = {r["key"]: r["prediction"] for r in model.transform(df).collect()}
    assert all(walk(x[k]) == preds[k] for k in range(len(x)))


def test_perceptron_learns_a_planted_rule(spark):
    x, y = _separable(n=600)
    df = _frame(spark, x, y)
    model = md.perceptron([D, 5, 4, 2], seed=1234, max_iter=200).fit(df)
    acc = np.mean([r["label"] == r["prediction"] for r in model.transform(df).collect()])
    assert acc > 0.85


def _blobs(k=8, per=40, seed=3):
    rng = np.random.default_rng(seed)
    centres = rng.uniform(0, 100, size=(k, 16))
    x = np.vstack([c + rng.normal(0, 0.5, size=(per, 16)) for c in centres])
    truth = np.repeat(np.arange(k), per)
    return x, truth


def test_kmeans_restarts_recover_blobs_and_keep_least_cost(spark):
    x, truth = _blobs()
    df = _frame(spark, x)
    runs = md.kmeans_restarts(df, 8, runs=4, seed=5, max_iter=50)
    costs = {r["run"]: r["cost"] for r in md.kmeans_costs(runs, df).collect()}
    best = md.best_run(md.kmeans_costs(runs, df))
    assert costs[best] == min(costs.values())
    model = runs[best].model
    centres = np.array(model.clusterCenters())
    pred = np.array([r["prediction"] for r in model.transform(df).orderBy("key").collect()])
    nearest = np.argmin(((x[:, None, :] - centres[None]) ** 2).sum(-1), axis=1)
    assert np.array_equal(pred, nearest)
    assert costs[best] == pytest.approx(((x - centres[pred]) ** 2).sum(), rel=1e-9)
    for c in range(8):
        assert len(set(truth[pred == c])) == 1


def test_kmeans_restarts_share_their_passes_and_equal_single_fits(spark):
    df = _frame(spark, np.random.default_rng(4).poisson(3.0, size=(600, 16)).astype(float)).persist()
    single = [md.kmeans(5, 7 + run, max_iter=300).fit(df.select("features")) for run in range(4)]
    rounds = [m.summary.numIter for m in single]

    def fit(group: str, max_iter: int) -> tuple[list[md.KMeansRun], int]:
        spark.sparkContext.setJobGroup(group, "")
        runs = md.kmeans_restarts(df, 5, runs=4, seed=7, max_iter=max_iter, parallelism=1)
        return runs, len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    try:
        starts, (runs, jobs) = fit("starts", 0)[1], fit("fits", 300)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    for run, model in zip(runs, single):
        assert np.allclose(run.model.clusterCenters(), model.clusterCenters(), atol=1e-6)
    # A round is one job for all runs.
    assert jobs - starts <= max(rounds) + 2 < sum(rounds)


def test_gaussian_mixture_components(spark):
    x, _ = _blobs(k=3, per=60)
    model = md.gaussian_mixture(k=3, seed=538009335).fit(_frame(spark, x))
    rows = mt.mixture_components(spark, model).collect()
    weights = {r["component"]: r["weight"] for r in rows}
    assert sum(weights.values()) == pytest.approx(1.0)
    cov = {(r["component"], r["i"], r["j"]): r["cov_ij"] for r in rows}
    assert all(cov[(c, i, j)] == pytest.approx(cov[(c, j, i)]) for (c, i, j) in cov)


def test_topics_separate_disjoint_vocabularies(spark):
    from pyspark.ml.feature import CountVectorizer
    rng = np.random.default_rng(5)
    vocab = [[f"a{i}" for i in range(10)], [f"b{i}" for i in range(10)], [f"c{i}" for i in range(10)]]
    docs = [(d, list(rng.choice(vocab[d % 3], 30))) for d in range(90)]
    df = spark.createDataFrame(docs, "d long, tokens array<string>")
    cv = CountVectorizer(inputCol="tokens", outputCol="features").fit(df)
    model = md.lda(3, seed=1, max_iter=30).fit(cv.transform(df))
    topics = model.describeTopics(maxTermsPerTopic=30).collect()
    for t in topics:
        assert sum(t["termWeights"]) == pytest.approx(1.0, abs=1e-6)
    heads = {cv.vocabulary[t["termIndices"][0]][0] for t in topics}
    assert heads == {"a", "b", "c"}


def test_topics_over_blocks_equal_those_of_the_graph(spark):
    rng = np.random.default_rng(3)
    docs = [(d, Vectors.sparse(50, {int(i): float(rng.integers(1, 4)) for i in rng.choice(40, d % 9, False)}))
            for d in range(120)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")  # several blocks a partition
    try:
        df = spark.createDataFrame(docs, ["d", "features"]).repartition(3, "d").persist()
        found = {(r["topic"], r["i"]): r["weight"] for r in fit_topics(df, 50, 3, seed=7).weights().collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    graph = md.lda(3, seed=7).fit(df).describeTopics(50).collect()
    expected = {(t["topic"], i): w for t in graph for i, w in zip(t["termIndices"], t["termWeights"])}
    assert found == pytest.approx(expected, rel=1e-9)


def test_class_probabilities_sum_to_one(spark):
    x, y = _noisy(n=100)
    df = _frame(spark, x, y)
    model = md.fit_naive_bayes(df, 2, D)
    probs = mt.class_probabilities(model.transform(df), "key")
    sums = probs.groupBy("key").agg(F.sum("probability").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in sums)


def test_review_topic_mixtures_sum_to_one(spark, small_root):
    from shoplens.plans.sentiment import review_topic_mixtures
    rows = review_topic_mixtures(spark, small_root).groupBy("pr_review_id").agg(
        F.sum("weight").alias("s"), F.count("*").alias("n")).collect()
    assert rows and all(r["n"] == 3 and r["s"] == pytest.approx(1.0) for r in rows)


def test_vocab_scoring_probability_agrees_with_prediction(spark, small_root):
    from shoplens.plans.sentiment import sentiment_scoring_vocab
    rows = sentiment_scoring_vocab(spark, small_root).collect()
    assert rows and len(rows) == len({r["pr_review_id"] for r in rows})
    assert all((r["probability_positive"] > 0.5) == (r["prediction"] == 1.0) for r in rows)


def test_centers_settle_without_empty_clusters(spark):
    """From a bad start: one centre far away from all rows, one missing."""
    x = np.repeat(np.arange(12.0)[:, None] ** 2, 2, axis=1)
    df = _frame(spark, x).repartition(3)
    centers = np.array(md.settle_centers(df, [np.array([0.0, 0.0]), np.array([9e9, 9e9])], 3))
    nearest = np.argmin(((x[:, None] - centers[None]) ** 2).sum(-1), axis=1)
    assert set(nearest) == {0, 1, 2}
    assert all(np.allclose(x[nearest == j].mean(axis=0), centers[j]) for j in range(3))
    same = md.settle_centers(_frame(spark, np.ones((4, 2))), [np.ones(2)], 3)
    assert np.array_equal(same, np.ones((3, 2)))
    assert md.settle_centers(df.limit(0), [], 3) == []
