"""Jobs whose results depend on an iterative solver, checked for the
properties their results must have, on the smallest table set."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import models as md
from shoplens.plans import baskets, interest, segments, sentiment


def test_interest_tree_and_nodes(spark, small_root):
    row = interest.interest_tree(spark, small_root).first()
    assert 0 <= row["test_error"] <= 1 and row["depth"] <= 7
    assert row["nodes"] % 2 == 1 and row["nodes"] <= 255
    nodes = interest.tree_nodes(spark, small_root).collect()
    assert [r["node"] for r in sorted(nodes, key=lambda r: r["node"])] == list(range(len(nodes)))
    leaves = [r for r in nodes if r["left"] is None]
    assert all(r["feature"] is None and r["threshold"] is None for r in leaves)
    assert len(leaves) == (len(nodes) + 1) // 2


def test_kmeans_restart_costs_keep_exactly_the_least(spark, small_root):
    rows = segments.kmeans_restart_costs(spark, small_root).collect()
    assert sorted(r["run"] for r in rows) == list(range(10))
    kept = [r for r in rows if r["kept"]]
    assert len(kept) == 1
    best = min(r["cost"] for r in rows)
    assert kept[0]["cost"] == best
    assert kept[0]["run"] == min(r["run"] for r in rows if r["cost"] == best)


def test_segment_assignments_and_summary(spark, small_root):
    from shoplens.plans.features import profile_table
    n = profile_table(spark, small_root).count()
    five = segments.segment_kmeans_five(spark, small_root).collect()
    assert len(five) == n and {r["cluster"] for r in five} <= set(range(5))
    summary = segments.segment_cluster_summary(spark, small_root)
    sizes = {r["cluster"]: r["customers"] for r in summary.select("cluster", "customers").distinct().collect()}
    assert sum(sizes.values()) == n
    assert summary.count() == 16 * len(sizes)


def test_mixture_components_and_assignments(spark, small_root):
    rows = segments.segment_mixture(spark, small_root).collect()
    assert len(rows) == 8 * 256
    weights = {r["component"]: r["weight"] for r in rows}
    assert all(w > 0 for w in weights.values()) and sum(weights.values()) == pytest.approx(1.0)
    for c in range(8):
        cov = np.zeros((16, 16))
        for r in rows:
            if r["component"] == c:
                cov[r["i"] - 1, r["j"] - 1] = r["cov_ij"]
        assert np.allclose(cov, cov.T)
        assert np.linalg.eigvalsh(cov).min() > -1e-6
    assigned = segments.segment_mixture_assignments(spark, small_root).collect()
    assert all(1 / 8 - 1e-9 <= r["probability"] <= 1 + 1e-12 for r in assigned)


def test_linear_models_on_clicks(spark, small_root):
    row = interest.interest_logistic(spark, small_root).first()
    assert 0 <= row["accuracy"] <= 1
    svm = interest.interest_svm(spark, small_root).first()
    assert 0 <= svm["auc_score"] <= 1 and 0 <= svm["auc_label"] <= 1
    scores = interest.decision_scores(spark, small_root).collect()
    assert all(r["prediction"] == int(r["score"] > 0) for r in scores)
    report = {r["class"]: r for r in interest.interest_svm_report(spark, small_root).collect()}
    assert set(report) == {"0", "1", "weighted avg"}
    assert report["weighted avg"]["support"] == report["0"]["support"] + report["1"]["support"]


def test_squared_hinge_rows_and_weights(spark, small_root):
    rows = interest.interest_svm_squared(spark, small_root).collect()
    acc = {r["accuracy"] for r in rows}
    assert len(acc) == 1
    assert acc.pop() == pytest.approx(np.mean([r["prediction"] == r["interest"] for r in rows]))
    assert all(r["prediction"] == int(r["score"] > 0) for r in rows)
    weights = interest.svm_squared_weights(spark, small_root).collect()
    assert [r["feature"] for r in weights] == [f"clicks_in_{j}" for j in range(1, 20)]


def test_variant_comparison_shares_one_split(spark, small_root):
    rows = interest.svm_variant_comparison(spark, small_root).collect()
    assert [r["variant"] for r in rows] == ["hinge", "hinge_intercept", "squared_hinge"]
    assert len({r["n_test"] for r in rows}) == 1


def test_text_models(spark, small_root):
    cells = sentiment.sentiment_bayes_ternary(spark, small_root).collect()
    assert len(cells) == 9
    lr = sentiment.sentiment_logistic_binary(spark, small_root).first()
    assert 0 <= lr["accuracy"] <= 1
    scored = sentiment.sentiment_scoring(spark, small_root).collect()
    assert all((r["probability_positive"] > 0.5) == (r["prediction"] == 1.0) for r in scored)


def test_topics_vocab_ranks(spark, small_root):
    rows = sentiment.review_topics_vocab(spark, small_root).collect()
    for t in range(3):
        ranked = sorted((r for r in rows if r["topic"] == t), key=lambda r: r["rank"])
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        assert all(a["weight"] >= b["weight"] for a, b in zip(ranked, ranked[1:]))


def test_hashed_terms_sum_to_token_counts(spark, small_root):
    hashed = sentiment.review_hashed_terms(spark, small_root).groupBy("pr_review_id").agg(
        F.sum("n").alias("n"))
    tokens = sentiment.review_term_counts(spark, small_root).groupBy("pr_review_id").agg(
        F.sum("n").alias("n"))
    assert sorted(hashed.collect()) == sorted(tokens.collect())


def test_category_rules_confidence_in_range(spark, small_root):
    rules = baskets.category_association_rules(spark, small_root).collect()
    assert all(0.01 <= r["confidence"] <= 1 for r in rules)
    assert all(r["consequent"][0] not in r["antecedent"] for r in rules)


def test_rules_reuse_mined_itemsets(spark, small_root, monkeypatch):
    baskets.market_baskets(spark, small_root)
    monkeypatch.setattr(baskets, "fit_itemsets", None)  # mining again would fail
    assert baskets.association_rules(spark, small_root).count() >= 0


def test_second_sentiment_job_tokenises_nothing(spark, small_root, monkeypatch):
    sentiment.sentiment_bayes_binary(spark, small_root)
    monkeypatch.setattr(sentiment, "text_featurizer", None)  # featurising again would fail
    row = sentiment.sentiment_logistic_ternary(spark, small_root).first()
    _, train, test, _ = sentiment.text_training_data(spark, small_root, "ternary")
    assert (row["n_train"], row["n_test"]) == (train.count(), test.count())
    assert row["accuracy"] * row["n_test"] == pytest.approx(round(row["accuracy"] * row["n_test"]))


def test_sentiment_svm_areas(spark, small_root):
    row = sentiment.sentiment_svm(spark, small_root).first()
    assert 0.5 < row["auc_score"] <= 1 and row["auc_label"] <= 1


def test_segment_centres_are_means_of_their_nearest_profiles(spark, small_root):
    rows = segments.profile_vectors(spark, small_root).collect()
    points = {r["cid"]: np.array(r["features"]) for r in rows}
    found = segments.segment_kmeans(spark, small_root).collect()
    place = {f: j for j, f in enumerate(segments.PROFILE_FEATURES)}
    centres = np.zeros((1 + max(r["cluster"] for r in found), 10))
    for r in found:
        centres[r["cluster"], place[r["feature"]]] = r["value"]
    seen = np.array([p[:10] for p in points.values()])
    nearest = ((seen[:, None] - centres[None]) ** 2).sum(-1).argmin(1)
    for k in set(nearest.tolist()):
        assert np.allclose(seen[nearest == k].mean(0), centres[k], rtol=1e-3, atol=1e-9)

    kept = {r["cid"]: r["cluster"] for r in segments.segment_kmeans_restarts(spark, small_root).collect()}
    seen, cluster = np.array([points[c] for c in kept]), np.array(list(kept.values()))
    names = np.unique(cluster)
    means = np.array([seen[cluster == k].mean(0) for k in names])
    away = ((seen[:, None] - means[None]) ** 2).sum(-1)
    own = away[np.arange(len(seen)), np.searchsorted(names, cluster)]
    assert np.allclose(own, away.min(1), rtol=1e-3)


def _train_rows(spark, root, split) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, labels and the training side of every customer."""
    from shoplens.plans.features import AFFINITY_FEATURES, affinity_table
    rows = affinity_table(spark, root).toPandas()
    sides = {r["wl_customer_id"]: r["side"] for r in split(spark, root).collect()}
    train = np.array([sides[None if np.isnan(c) else int(c)] == "train" for c in rows["wl_customer_id"].astype(float)])
    return rows[list(AFFINITY_FEATURES)].to_numpy(float), rows["interest"].to_numpy(float), train


def _mean_gradient(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> float:
    return float(np.abs(x.T @ (y - 1 / (1 + np.exp(-np.clip(x @ w, -700, 700))))).max() / len(y))


def test_coefficients_stand_at_the_optimum(spark, data_root):
    root = f"{data_root}/sf0.01"
    x, y, first = _train_rows(spark, root, interest.ordered_split)
    for job, rows in ((interest.interest_logistic_ordered, first), (interest.linear_coefficients, first | True)):
        weights = {r["feature"]: r["weight"] for r in job(spark, root).collect()}
        w = np.array([weights[f"clicks_in_{j}"] for j in range(1, 20)])
        assert _mean_gradient(x[rows], y[rows], w) < 1e-6


def test_interest_logistic_equals_numpy(spark, data_root):
    root = f"{data_root}/sf0.01"
    x, y, train = _train_rows(spark, root, interest.keyed_split)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[train] @ w))
        w += np.linalg.solve(x[train].T @ (x[train] * (p * (1 - p))[:, None]), x[train].T @ (y[train] - p))
    row = interest.interest_logistic(spark, root).first()
    assert (row["n_train"], row["n_test"]) == (train.sum(), (~train).sum())
    assert row["accuracy"] == pytest.approx(np.mean((x[~train] @ w > 0) == y[~train]))


def test_perceptrons_learn_interest(spark, data_root):
    """Both networks beat guessing the commoner class by a clear margin."""
    root = f"{data_root}/sf0.01"
    x, y, _ = _train_rows(spark, root, interest.keyed_split)
    commoner = max(y.mean(), 1 - y.mean())
    row = interest.interest_perceptron(spark, root).first()
    assert row["accuracy"] > commoner + 0.02 and row["accuracy"] + row["error"] == pytest.approx(1.0)
    report = {r["class"]: r for r in interest.interest_perceptron_report(spark, root).collect()}
    assert report["weighted avg"]["recall"] > commoner + 0.02  # this is the accuracy


def test_topics_of_planted_vocabularies(spark, tmp_path):
    """Reviews made up of one of three vocabularies each."""
    import random

    from pyspark.ml.feature import HashingTF
    pick = random.Random(1)
    themes = [[f"{theme}{i}" for i in range(8)] for theme in ("sole", "battery", "novel")]
    rows = [(5 * k + 1, " ".join(pick.choices(themes[k % 3], k=300)), 5) for k in range(60)]
    spark.createDataFrame([*rows, (451, " ", 1), (456, None, 1)], "pr_review_id long, pr_content string, pr_rating int"
                          ).write.parquet(f"{tmp_path}/product_reviews.parquet")
    bucket = HashingTF(numFeatures=1 << 18).indexOf
    themed = {bucket(term): k for k, theme in enumerate(themes) for term in theme}
    weights = sentiment.review_topics(spark, str(tmp_path)).toPandas()
    assert len(weights) == 3 * len(themed) and set(weights["bucket"]) == set(themed)
    assert np.allclose(weights.groupby("topic")["weight"].sum(), 1.0)
    # Topics lean towards themes; in a model that learned nothing each theme holds a third.
    shares = weights.groupby(["topic", weights["bucket"].map(themed)])["weight"].sum().unstack()
    assert shares.to_numpy().max() > 0.45
    named = sentiment.review_topics_vocab(spark, str(tmp_path), top=24).toPandas()
    assert np.allclose(named.groupby("topic")["weight"].sum(), 1.0)
    assert all(set(t["term"]) == {term for theme in themes for term in theme} for _, t in named.groupby("topic"))


def test_review_topics_equal_those_of_the_graph(spark, small_root):
    corpus = sentiment._topic_corpus(spark, small_root)
    graph = md.lda(3, sentiment.TOPIC_SEED).fit(corpus).describeTopics(sentiment.HASH_WIDTH).collect()
    expected = {(t["topic"], i): w for t in graph for i, w in zip(t["termIndices"], t["termWeights"])}
    found = {(r["topic"], r["bucket"]): r["weight"] for r in sentiment.review_topics(spark, small_root).collect()}
    assert found == pytest.approx(expected, rel=1e-9)


def test_review_mixtures_equal_those_of_the_graph_model(spark, small_root):
    corpus = sentiment._topic_corpus(spark, small_root)
    scored = md.lda(3, sentiment.TOPIC_SEED).fit(corpus).transform(corpus).collect()
    expected = {(r["pr_review_id"], t): w for r in scored for t, w in enumerate(r["topicDistribution"])}
    found = {(r["pr_review_id"], r["topic"]): r["weight"] for r in sentiment.review_topic_mixtures(spark, small_root).collect()}
    assert found == pytest.approx(expected, abs=1e-4)
