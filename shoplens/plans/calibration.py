"""Interest scores turned into probabilities that can be taken at their word.

Naive Bayes counts every click as independent evidence, so its probabilities
crowd at 0 and 1. Its scores still rank customers well. The model learns from
the first 60% of customers in key order; the next 20% tell how often customers
with a given score really are interested (isotonic regression); the rest shows
what that is worth.
"""

from __future__ import annotations

import logging

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.features import labeled_examples
from shoplens.operators.models import fit_naive_bayes
from shoplens.operators.ordering import row_index
from shoplens.plans.features import AFFINITY_FEATURES, CATEGORY_AFFINITY_SQL, affinity_table
from shoplens.plans.interest import KEY, bayes_model_sql, bayes_scores_sql
from shoplens.sources.storage import materialize

log = logging.getLogger("shoplens.calibration")

FIT_PERCENT = 60
CALIBRATE_PERCENT = 80


def build_scores(affinity: DataFrame) -> DataFrame:
    """``(wl_customer_id, interest, part, score)``: the log odds of interest under a
    model of part ``fit``."""
    indexed = row_index(affinity, KEY, "idx", total_col="n")
    part = (F.when(F.col("idx") < F.floor(F.col("n") * FIT_PERCENT / 100), "fit")
            .when(F.col("idx") < F.floor(F.col("n") * CALIBRATE_PERCENT / 100), "calibrate").otherwise("test"))
    rows = materialize(indexed.withColumn("part", part).drop("idx", "n"), "calibration-parts")
    train = labeled_examples(rows.where(F.col("part") == "fit"), KEY, "interest", AFFINITY_FEATURES)
    model = fit_naive_bayes(train, 2, len(AFFINITY_FEATURES))
    prior, weights = (v[1] - v[0] for v in (model.pi.toArray(), model.theta.toArray()))
    score = F.lit(float(prior))
    for name, weight in zip(AFFINITY_FEATURES, weights):
        score = score + F.col(name) * float(weight)
    return materialize(rows.select(KEY, "interest", "part", F.round(score, 6).alias("score")), "interest-scores")


def calibrate(scores: DataFrame) -> DataFrame:
    """``scores`` with ``probability``, learned from part ``calibrate``.

    One interested customer at the lowest score and one uninterested at the
    highest keep probabilities off 0 and 1. Customers with one score are a single
    weighted point, so the regression handles distinct scores only. Without rows
    to learn from, the score is taken as log odds.
    """
    known = scores.where(F.col("part") == "calibrate")
    span = known.agg(F.min("score").alias("low"), F.max("score").alias("high")).first()
    if span.low is None:
        return scores.withColumn("probability", 1.0 / (1.0 + F.exp(-F.col("score"))))
    edges = scores.sparkSession.createDataFrame([(span.low, 1), (span.high, 0)], "score double, interest int")
    points = known.select("score", "interest").union(edges).groupBy("score").agg(
        F.avg("interest").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    model = IsotonicRegression(featuresCol="score", weightCol="weight", predictionCol="probability").fit(points)
    return model.transform(scores)


def log_losses(calibrated: DataFrame) -> DataFrame:
    """One row: customers of part ``test`` and their mean log loss, by the raw log
    odds and by the calibrated probabilities."""
    right = F.when(F.col("interest") == 1, F.col("score")).otherwise(-F.col("score"))
    raw = F.greatest(-right, F.lit(0.0)) + F.log1p(F.exp(-F.abs("score")))
    chance = F.when(F.col("interest") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    return calibrated.where(F.col("part") == "test").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(raw).alias("log_loss_raw"),
        F.avg(-F.log(chance)).alias("log_loss_calibrated"))


# -------------------------------------------------------------------- jobs

def calibrated_interest(spark: SparkSession, root: str | None) -> DataFrame:
    calibrated = calibrate(build_scores(affinity_table(spark, root)))
    losses = log_losses(calibrated).first()
    log.info("calibrated_interest: log loss over %d rows %s raw, %s calibrated", *losses)
    return calibrated.select(KEY, "part", "score", "probability")


def interest_calibration_loss(spark: SparkSession, root: str | None) -> DataFrame:
    """Held-out log loss before and after calibration."""
    return log_losses(calibrate(build_scores(affinity_table(spark, root))))


# ---------------------------------------------------- reference SQL (DuckDB)
# The value of the regression at a point is the greatest, over earlier points, of
# the least mean of interest from there to a later point.

CALIBRATED_INTEREST_SQL = f"""
WITH a AS ({CATEGORY_AFFINITY_SQL}),
o AS (SELECT *, row_number() OVER (ORDER BY wl_customer_id NULLS FIRST) - 1 AS idx, count(*) OVER () AS n FROM a),
{bayes_model_sql(f"SELECT * FROM o WHERE idx < n * {FIT_PERCENT} // 100")}, {bayes_scores_sql("SELECT * FROM o")},
s AS (SELECT o.wl_customer_id, o.interest, round(s1 - s0, 6) AS score,
             CASE WHEN idx < n * {FIT_PERCENT} // 100 THEN 'fit'
                  WHEN idx < n * {CALIBRATE_PERCENT} // 100 THEN 'calibrate' ELSE 'test' END AS part
      FROM o JOIN sc ON sc.wl_customer_id IS NOT DISTINCT FROM o.wl_customer_id),
c AS (SELECT score, interest FROM s WHERE part = 'calibrate'),
p AS (SELECT score, sum(interest) AS hits, count(*) AS w
      FROM (FROM c UNION ALL SELECT min(score), 1 FROM c UNION ALL SELECT max(score), 0 FROM c) q GROUP BY score),
t AS (SELECT score, hits, w, sum(hits) OVER (ORDER BY score) AS h, sum(w) OVER (ORDER BY score) AS m FROM p),
spans AS (SELECT j.score AS first, k.score AS last, (k.h - j.h + j.hits) / (k.m - j.m + j.w) AS mean
          FROM t j JOIN t k ON k.score >= j.score),
least AS (SELECT first, last AS score, min(mean) OVER (PARTITION BY first ORDER BY last DESC) AS mean FROM spans),
g AS (SELECT score, max(mean) AS value FROM least GROUP BY score)
SELECT s.wl_customer_id, part, s.score,
       CASE WHEN b.score IS NULL THEN u.value WHEN u.score IS NULL OR u.score = b.score THEN b.value
            ELSE b.value + (u.value - b.value) * (s.score - b.score) / (u.score - b.score) END AS probability
FROM s ASOF LEFT JOIN g b ON s.score >= b.score ASOF LEFT JOIN g u ON s.score <= u.score
"""
