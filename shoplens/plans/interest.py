"""Who is interested in a category: classifiers over per-customer clicks.

The label is ``interest`` of the labelled click table (clicks in category 0
above the mean); the features are the clicks in categories 1..19. The
labelled table is stored as Parquet and reused by every job while the click
files are unchanged, so training passes scan a compact per-customer table
instead of re-aggregating raw clicks.

Splits are either a keyed random split (a row's side depends only on its
customer id and the seed) or the ordered split (the first 60% of customers
in key order train), both exact and independent of partitioning.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import NaiveBayesModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import evaluation as ev
from shoplens.operators import model_tables as mt
from shoplens.operators import models as md
from shoplens.operators.features import feature_array, labeled_examples as examples_of
from shoplens.operators.ordering import keyed_split as keyed_split_of
from shoplens.operators.ordering import ordered_split as ordered_split_of
from shoplens.operators.ordering import row_index as row_index_of
from shoplens.operators.partitioning import fit_on_cached
from shoplens.operators.newton import NewtonLogistic, SquaredHingeSVM
from shoplens.plans.features import AFFINITY_FEATURES, CATEGORY_AFFINITY_SQL, affinity_table
from shoplens.sources.storage import materialize, save_model

log = logging.getLogger("shoplens.interest")

KEY = "wl_customer_id"
SPLIT_SEED = 112
CLASSES = (0, 1)


def affinity_examples(spark: SparkSession, root: str) -> DataFrame:
    """``(wl_customer_id, label, features)`` from the stored labelled table."""
    affinity = affinity_table(spark, root)
    return examples_of(affinity, KEY, "interest", AFFINITY_FEATURES)


def _keyed(examples: DataFrame, weights=(0.7, 0.3), seed: int = SPLIT_SEED):
    sided = keyed_split_of(examples, KEY, weights, seed)
    train = sided.where(F.col("side") == "train").drop("side")
    test = sided.where(F.col("side") == "test").drop("side")
    return train, test


def _ordered(examples: DataFrame, percent: int = 60):
    # Stored, because both sides are read more than once.
    sided = materialize(ordered_split_of(examples, KEY, percent), "ordered-split")
    train = sided.where(F.col("side") == "train").drop("side")
    test = sided.where(F.col("side") == "test").drop("side")
    return train, test


def _fit(estimator, train: DataFrame):
    return fit_on_cached(estimator, train)


def _bayes(train: DataFrame):
    """Naive Bayes over the click features, both classes always present."""
    return md.fit_naive_bayes(train, len(CLASSES), len(AFFINITY_FEATURES))


def _hinge(train: DataFrame):
    """The hinge-loss SVM with penalty 0.01 and no intercept."""
    return md.fit_hinge_svm(train, len(AFFINITY_FEATURES), 0.01)


def _report_accuracy(name: str, scored: DataFrame) -> float:
    row = ev.accuracy(scored).first()
    log.info("%s: test accuracy %.6f over %d rows", name, row["accuracy"] or 0.0, row["n"])
    return row["accuracy"]


# ------------------------------------------------------------ inputs and splits

def labeled_examples(spark: SparkSession, root: str) -> DataFrame:
    affinity = affinity_table(spark, root)
    return affinity.select(KEY, F.col("interest").cast("double").alias("label"),
                           feature_array(AFFINITY_FEATURES).alias("features"))


def keyed_split(spark: SparkSession, root: str) -> DataFrame:
    return keyed_split_of(affinity_table(spark, root).select(KEY), KEY, (0.7, 0.3), SPLIT_SEED)


def row_index(spark: SparkSession, root: str) -> DataFrame:
    return row_index_of(affinity_table(spark, root).select(KEY), KEY)


def ordered_split(spark: SparkSession, root: str, percent: int = 60) -> DataFrame:
    return ordered_split_of(affinity_table(spark, root).select(KEY), KEY, percent)


# ------------------------------------------------------------ the fixed rule

def _rule(spark: SparkSession, root: str) -> DataFrame:
    """Interest predicted by more clicks in category 1 than in category 2."""
    affinity = affinity_table(spark, root)
    return affinity.select(
        F.col("interest").alias("label"),
        (F.col("clicks_in_1") > F.col("clicks_in_2")).cast("int").alias("prediction"),
        (F.col("clicks_in_1") - F.col("clicks_in_2")).alias("score"))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return ev.confusion_matrix(_rule(spark, root), CLASSES)


def accuracy_error(spark: SparkSession, root: str) -> DataFrame:
    return ev.accuracy(_rule(spark, root))


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return ev.classification_report(_rule(spark, root), CLASSES)


def roc_area(spark: SparkSession, root: str) -> DataFrame:
    rule = _rule(spark, root)
    by_score = ev.area_under_roc(rule, "score", out_col="auc_score")
    by_label = ev.area_under_roc(rule, "prediction", out_col="auc_label")
    return by_score.select("auc_score", by_label.scalar().alias("auc_label"))


# ------------------------------------------------------------ keyed 70/30 jobs

def interest_bayes(spark: SparkSession, root: str) -> DataFrame:
    train, test = _keyed(affinity_examples(spark, root))
    scored = _bayes(train).transform(test)
    _report_accuracy("interest_bayes", scored)
    return ev.confusion_matrix(scored.select("label", "prediction"), CLASSES)


def interest_logistic(spark: SparkSession, root: str) -> DataFrame:
    train, test = _keyed(affinity_examples(spark, root))
    scored = NewtonLogistic().fit(train).transform(test)
    n_train = train.agg(F.count(F.lit(1))).scalar()
    return ev.accuracy(scored).select(n_train.alias("n_train"), F.col("n").alias("n_test"),
                                      "accuracy")


def _auc_pair(scored: DataFrame) -> DataFrame:
    with_margin = scored.select("label", "prediction", mt.margin(scored).alias("score"))
    n_test = with_margin.agg(F.count(F.lit(1))).scalar()
    by_label = ev.area_under_roc(with_margin, "prediction", out_col="auc_label").scalar()
    by_score = ev.area_under_roc(with_margin, "score", out_col="auc_score")
    return by_score.select(n_test.alias("n_test"), "auc_score", by_label.alias("auc_label"))


def interest_svm(spark: SparkSession, root: str) -> DataFrame:
    train, test = _keyed(affinity_examples(spark, root))
    scored = _hinge(train).transform(test)
    return _auc_pair(scored)


def interest_tree(spark: SparkSession, root: str) -> DataFrame:
    train, test = _keyed(affinity_examples(spark, root))
    model = _fit(md.decision_tree(), train)
    log.info("interest_tree: learned tree\n%s", model.toDebugString)
    scored = model.transform(test)
    result = ev.accuracy(scored).select(F.col("n").alias("n_test"),
                                        F.col("error_rate").alias("test_error"))
    return result.select("n_test", "test_error", F.lit(model.depth).cast("int").alias("depth"),
                         F.lit(model.numNodes).cast("int").alias("nodes"))


def interest_perceptron(spark: SparkSession, root: str) -> DataFrame:
    train, test = _keyed(affinity_examples(spark, root), (0.6, 0.4))
    model = _fit(md.perceptron([len(AFFINITY_FEATURES), 5, 4, 2], 128, 1234, 100), train)
    result = ev.accuracy(model.transform(test))
    return result.select(F.col("n").alias("n_test"), "accuracy", F.col("error_rate").alias("error"))


def _report_job(spark: SparkSession, root: str, make_estimator: Callable[[int], object],
                name: str) -> DataFrame:
    train, test = _keyed(affinity_examples(spark, root))
    n_train = train.count()
    scored = _fit(make_estimator(n_train), train).transform(test).select("label", "prediction")
    cells = ev.confusion_matrix(scored, CLASSES).collect()
    log.info("%s: confusion matrix %s", name,
             [(r["label"], r["prediction"], r["n"]) for r in cells])
    return ev.classification_report(scored, CLASSES)


def interest_svm_report(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVM with intercept and the C = 1 penalty (1 / n_train)."""
    return _report_job(spark, root, lambda n: md.linear_svm(1.0 / max(n, 1), intercept=True),
                       "interest_svm_report")


def interest_perceptron_report(spark: SparkSession, root: str) -> DataFrame:
    return _report_job(
        spark, root,
        lambda n: md.perceptron([len(AFFINITY_FEATURES), 5, 2, 2], 128, seed=1, max_iter=200),
        "interest_perceptron_report")


def svm_variant_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The three linear SVM variants on one 70/30 split, by test accuracy.

    The training rows are persisted once and the three fits run as
    concurrent Spark jobs.
    """
    train, test = _keyed(affinity_examples(spark, root))
    train = train.persist()
    try:
        n_train = train.count()
        variants = [("hinge", _hinge),
                    ("hinge_intercept", md.linear_svm(1.0 / max(n_train, 1), intercept=True).fit),
                    ("squared_hinge", SquaredHingeSVM(reg=1.0).fit)]
        with ThreadPoolExecutor(max_workers=len(variants)) as pool:
            models = list(pool.map(lambda v: v[1](train), variants))
    finally:
        train.unpersist()
    parts = [ev.accuracy(model.transform(test)).select(
        F.lit(name).alias("variant"), F.col("n").alias("n_test"), "accuracy")
        for (name, _), model in zip(variants, models)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------ ordered 60/40 jobs

def bayes_ordered_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Naive Bayes on the first 60% in key order: posterior probabilities of
    the test rows, the model tables and the test accuracy."""
    train, test = _ordered(affinity_examples(spark, root))
    model = _bayes(train)
    scored = model.transform(test)
    return {"probabilities": mt.class_probabilities(scored, KEY),
            "tables": mt.naive_bayes_tables(spark, model, AFFINITY_FEATURES),
            "accuracy": ev.accuracy(scored)}


def interest_bayes_ordered(spark: SparkSession, root: str) -> DataFrame:
    out = bayes_ordered_tables(spark, root)
    row = out["accuracy"].first()
    log.info("interest_bayes_ordered: test accuracy %s over %d rows", row["accuracy"], row["n"])
    return out["probabilities"]


def interest_logistic_ordered(spark: SparkSession, root: str) -> DataFrame:
    train, _ = _ordered(affinity_examples(spark, root))
    weights = NewtonLogistic().fit(train).weights
    return mt.linear_coefficients(spark, weights, AFFINITY_FEATURES).drop("class")


def svm_squared_ordered(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Squared-hinge SVM on the first 60%: weights, test scores, confusion."""
    train, test = _ordered(affinity_examples(spark, root))
    model = SquaredHingeSVM(reg=1.0).fit(train)
    scored = model.transform(test)
    acc = ev.accuracy(scored).select(F.col("accuracy"))
    rows = scored.select(KEY, F.col("label").cast("int").alias("interest"), "score",
                         F.col("prediction").cast("int").alias("prediction"))
    weights = spark.createDataFrame([(f, float(w)) for f, w in zip(AFFINITY_FEATURES, model.weights)],
                                    "feature string, weight double")
    return {"scores": rows.withColumn("accuracy", acc.scalar()), "weights": weights,
            "confusion": ev.confusion_matrix(scored.select("label", "prediction"), CLASSES)}


def interest_svm_squared(spark: SparkSession, root: str) -> DataFrame:
    out = svm_squared_ordered(spark, root)
    log.info("interest_svm_squared: confusion %s",
             [(r["label"], r["prediction"], r["n"]) for r in out["confusion"].collect()])
    return out["scores"]


# ------------------------------------------------------------ models on all rows

def _nb_all(spark: SparkSession, root: str):
    examples = affinity_examples(spark, root)
    return examples, _bayes(examples)


def interest_model(spark: SparkSession, root: str) -> NaiveBayesModel:
    """Naive Bayes of interest over all customers."""
    return _nb_all(spark, root)[1]


def naive_bayes_tables(spark: SparkSession, root: str) -> DataFrame:
    _, model = _nb_all(spark, root)
    return mt.naive_bayes_tables(spark, model, AFFINITY_FEATURES)


def class_probabilities(spark: SparkSession, root: str) -> DataFrame:
    examples, model = _nb_all(spark, root)
    return mt.class_probabilities(model.transform(examples), KEY)


def model_save_reload(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save, reload in a fresh step, and score every customer."""
    examples, model = _nb_all(spark, root)
    path = save_model(model, spark, "interest_bayes")
    reloaded = NaiveBayesModel.load(path)
    return reloaded.transform(examples).select(KEY, "prediction")


def linear_coefficients(spark: SparkSession, root: str) -> DataFrame:
    examples = affinity_examples(spark, root)
    return mt.linear_coefficients(spark, NewtonLogistic().fit(examples).weights, AFFINITY_FEATURES)


def svm_squared_weights(spark: SparkSession, root: str) -> DataFrame:
    model = SquaredHingeSVM(reg=1.0).fit(affinity_examples(spark, root))
    return spark.createDataFrame([(f, float(w)) for f, w in zip(AFFINITY_FEATURES, model.weights)],
                                 "feature string, weight double")


def decision_scores(spark: SparkSession, root: str) -> DataFrame:
    examples = affinity_examples(spark, root)
    scored = _hinge(examples).transform(examples)
    score = mt.margin(scored)
    return scored.select(KEY, score.alias("score"), (score > 0).cast("int").alias("prediction"))


def tree_nodes(spark: SparkSession, root: str) -> DataFrame:
    model = _fit(md.decision_tree(), affinity_examples(spark, root))
    return mt.tree_nodes(spark, model, AFFINITY_FEATURES)


# ---------------------------------------------------- reference SQL (DuckDB)

_X = [f"clicks_in_{j}" for j in range(1, 20)]

# A row's position in key order, NULL first, and the row count.
_ORDERED_CTE = f"""
a AS ({CATEGORY_AFFINITY_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY wl_customer_id ASC NULLS FIRST) - 1 AS idx,
             count(*) OVER () AS n FROM a)
"""

# The keyed split: first 32 bits of md5('<seed>:<key>') as a fraction of 2^32.
_KEYED_CTE = f"""
a AS ({CATEGORY_AFFINITY_SQL}),
k AS (SELECT *, CAST(('0x' || substr(md5('112:' || coalesce(CAST(wl_customer_id AS VARCHAR),
                 'null')), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM a)
"""

ROW_INDEX_SQL = f"WITH {_ORDERED_CTE} SELECT wl_customer_id, idx FROM o"

ORDERED_SPLIT_SQL = f"""WITH {_ORDERED_CTE}
SELECT wl_customer_id, CASE WHEN idx < floor(n * 60 / 100) THEN 'train' ELSE 'test' END AS side
FROM o"""

KEYED_SPLIT_SQL = f"""WITH {_KEYED_CTE}
SELECT wl_customer_id, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS side FROM k"""

LABELED_EXAMPLES_SQL = f"""WITH a AS ({CATEGORY_AFFINITY_SQL})
SELECT wl_customer_id, CAST(interest AS DOUBLE) AS label,
       [{", ".join(f"CAST({c} AS DOUBLE)" for c in _X)}] AS features
FROM a"""

_RULE_CTE = f"""
a AS ({CATEGORY_AFFINITY_SQL}),
r AS (SELECT interest AS label,
             CAST(CASE WHEN clicks_in_1 > clicks_in_2 THEN 1 ELSE 0 END AS INTEGER) AS prediction,
             clicks_in_1 - clicks_in_2 AS score FROM a)
"""

CONFUSION_MATRIX_SQL = f"""WITH {_RULE_CTE},
g AS (SELECT l.v AS label, p.v AS prediction FROM (VALUES (0), (1)) l(v), (VALUES (0), (1)) p(v))
SELECT g.label, g.prediction, count(r.label) AS n
FROM g LEFT JOIN r ON r.label = g.label AND r.prediction = g.prediction
GROUP BY g.label, g.prediction"""

ACCURACY_ERROR_SQL = f"""WITH {_RULE_CTE}
SELECT count(*) AS n, avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS accuracy,
       1 - avg(CASE WHEN label = prediction THEN 1.0 ELSE 0.0 END) AS error_rate
FROM r"""

CLASSIFICATION_REPORT_SQL = f"""WITH {_RULE_CTE},
c AS (SELECT v FROM (VALUES (0), (1)) t(v)),
m AS (SELECT c.v,
             count(*) FILTER (WHERE r.label = c.v AND r.prediction = c.v) AS tp,
             count(*) FILTER (WHERE r.prediction = c.v) AS predicted,
             count(*) FILTER (WHERE r.label = c.v) AS support
      FROM c, r GROUP BY c.v),
p AS (SELECT CAST(v AS VARCHAR) AS class,
             CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support FROM m),
f AS (SELECT class, precision, recall,
             CASE WHEN precision + recall = 0 THEN 0.0
                  ELSE 2 * precision * recall / (precision + recall) END AS f1, support FROM p)
SELECT class, precision, recall, f1, support FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support) FROM f"""


def _auc_sql(score: str) -> str:
    return f"""(SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL
                   ELSE sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END
            FROM (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED
                         PRECEDING AND 1 PRECEDING), 0) AS below
                  FROM (SELECT {score} AS s, count(*) FILTER (WHERE label = 1) AS pos,
                               count(*) FILTER (WHERE label <> 1) AS neg
                        FROM r GROUP BY {score}) g) h)"""


ROC_AREA_SQL = f"""WITH {_RULE_CTE}
SELECT {_auc_sql("score")} AS auc_score, {_auc_sql("prediction")} AS auc_label"""


def bayes_model_sql(train: str) -> str:
    """Naive Bayes log prior and log conditionals (smoothing 1) per class."""
    sums = ", ".join(f"coalesce(sum(t.{c}), 0) AS w{j}" for j, c in enumerate(_X))
    total = " + ".join(f"w{j}" for j in range(len(_X)))
    logs = ", ".join(f"ln((w{j} + 1.0) / (({total}) + {len(_X)}.0)) AS l{j}" for j in range(len(_X)))
    return f"""
cls AS (SELECT v AS c FROM (VALUES (0), (1)) t(v)),
nc AS (SELECT cls.c, count(t.interest) AS n_c, {sums}
       FROM cls LEFT JOIN ({train}) t ON t.interest = cls.c GROUP BY cls.c),
nt AS (SELECT count(*) AS n FROM ({train}) t),
model AS (SELECT c, ln((n_c + 1.0) / (n + 2.0)) AS lp, {logs} FROM nc, nt)
"""


def bayes_scores_sql(rows: str) -> str:
    dot = " + ".join(f"x.{c} * m.l{j}" for j, c in enumerate(_X))
    return f"""
sc AS (SELECT x.wl_customer_id, x.interest,
              max(CASE WHEN m.c = 0 THEN m.lp + {dot} END) AS s0,
              max(CASE WHEN m.c = 1 THEN m.lp + {dot} END) AS s1
       FROM ({rows}) x, model m GROUP BY x.wl_customer_id, x.interest)
"""


NAIVE_BAYES_TABLES_SQL = (
    f"WITH a AS ({CATEGORY_AFFINITY_SQL}), {bayes_model_sql('SELECT * FROM a')} "
    + " UNION ALL ".join(
        f"SELECT c AS class, exp(lp) AS prior, '{name}' AS feature, exp(l{j}) AS conditional "
        "FROM model" for j, name in enumerate(_X)))

CLASS_PROBABILITIES_SQL = f"""WITH a AS ({CATEGORY_AFFINITY_SQL}),
{bayes_model_sql('SELECT * FROM a')}, {bayes_scores_sql('SELECT * FROM a')}
SELECT wl_customer_id, 0 AS class, 1.0 / (1.0 + exp(s1 - s0)) AS probability FROM sc
UNION ALL
SELECT wl_customer_id, 1, 1.0 / (1.0 + exp(s0 - s1)) FROM sc"""

MODEL_SAVE_RELOAD_SQL = f"""WITH a AS ({CATEGORY_AFFINITY_SQL}),
{bayes_model_sql('SELECT * FROM a')}, {bayes_scores_sql('SELECT * FROM a')}
SELECT wl_customer_id, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction FROM sc"""

INTEREST_BAYES_SQL = f"""WITH {_KEYED_CTE},
{bayes_model_sql('SELECT * FROM k WHERE u < 0.7')},
{bayes_scores_sql('SELECT * FROM k WHERE u >= 0.7')},
p AS (SELECT CAST(interest AS DOUBLE) AS label,
             CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction FROM sc),
g AS (SELECT l.v AS label, q.v AS prediction FROM (VALUES (0.0), (1.0)) l(v),
      (VALUES (0.0), (1.0)) q(v))
SELECT g.label, g.prediction, count(p.label) AS n
FROM g LEFT JOIN p ON p.label = g.label AND p.prediction = g.prediction
GROUP BY g.label, g.prediction"""

INTEREST_BAYES_ORDERED_SQL = f"""WITH {_ORDERED_CTE},
{bayes_model_sql('SELECT * FROM o WHERE idx < floor(n * 60 / 100)')},
{bayes_scores_sql('SELECT * FROM o WHERE idx >= floor(n * 60 / 100)')}
SELECT wl_customer_id, 0 AS class, 1.0 / (1.0 + exp(s1 - s0)) AS probability FROM sc
UNION ALL
SELECT wl_customer_id, 1, 1.0 / (1.0 + exp(s0 - s1)) FROM sc"""
