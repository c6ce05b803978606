"""Evaluation aggregates over any table of labels and predictions.

Each is one aggregation over the scored rows (partial on the map side) and
then arithmetic over a handful of rows: the class grid is tiny.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.ordering import prefix_sum


def accuracy(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: ``n``, ``accuracy`` and ``error_rate``."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return df.agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy")).select(
        "n", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error_rate"))


def confusion_matrix(df: DataFrame, classes: Sequence, label: str = "label",
                     prediction: str = "prediction", count_col: str = "n") -> DataFrame:
    """``(label, prediction, n)`` for every pair of classes, zero cells included."""
    spark = df.sparkSession
    ltype = dict(df.dtypes)[label]
    ptype = dict(df.dtypes)[prediction]
    grid = spark.createDataFrame([(float(a), float(b)) for a in classes for b in classes],
                                 "l double, p double").select(
        F.col("l").cast(ltype).alias(label), F.col("p").cast(ptype).alias(prediction))
    counts = df.groupBy(label, prediction).agg(F.count(F.lit(1)).alias(count_col))
    joined = grid.join(F.broadcast(counts), [label, prediction], "left")
    return joined.select(label, prediction, F.coalesce(F.col(count_col), F.lit(0)).alias(count_col))


def classification_report(df: DataFrame, classes: Sequence, label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class plus the support-weighted mean.

    A measure with an empty denominator is 0. Classes are named by their
    integer value as text. One aggregation over the scored rows gives, per
    class, the true positives, predicted and actual counts; every measure is
    then arithmetic on that single row, exploded into one row per class and
    one for the weighted mean.
    """
    lab = F.col(label).cast("double")
    pred = F.col(prediction).cast("double")
    counts = []
    for i, c in enumerate(float(c) for c in classes):
        counts += [F.sum(((lab == c) & (pred == c)).cast("bigint")).alias(f"tp{i}"),
                   F.sum((pred == c).cast("bigint")).alias(f"pr{i}"),
                   F.sum((lab == c).cast("bigint")).alias(f"ac{i}")]
    totals = df.agg(*counts)

    def ratio(num, den):
        return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))

    rows, precisions, recalls, f1s = [], [], [], []
    for i, c in enumerate(classes):
        p = ratio(F.col(f"tp{i}"), F.col(f"pr{i}"))
        r = ratio(F.col(f"tp{i}"), F.col(f"ac{i}"))
        f = ratio(2.0 * p * r, p + r)
        support = F.coalesce(F.col(f"ac{i}"), F.lit(0)).cast("bigint")
        precisions.append(p * support)
        recalls.append(r * support)
        f1s.append(f * support)
        rows.append(F.struct(F.lit(str(int(float(c)))).alias("class"), p.alias("precision"),
                             r.alias("recall"), f.alias("f1"), support.alias("support")))
    n = sum((F.coalesce(F.col(f"ac{i}"), F.lit(0)) for i in range(len(classes))), F.lit(0))
    rows.append(F.struct(F.lit("weighted avg").alias("class"),
                         ratio(sum(precisions, F.lit(0.0)), n).alias("precision"),
                         ratio(sum(recalls, F.lit(0.0)), n).alias("recall"),
                         ratio(sum(f1s, F.lit(0.0)), n).alias("f1"),
                         n.cast("bigint").alias("support")))
    out = totals.select(F.explode(F.array(*rows)).alias("r"))
    return out.select("r.class", "r.precision", "r.recall", "r.f1", "r.support")


def area_under_roc(df: DataFrame, score: str, label: str = "label",
                   out_col: str = "auc") -> DataFrame:
    """Trapezoid area under the ROC curve of ``label`` ranked by ``score``.

    Rows are first reduced to one row per distinct score (positives and
    negatives there), so tied scores form one point. Then
    ``sum(pos * (neg below + neg / 2)) / (P * N)``; NULL when P or N is 0.
    The running count of negatives uses the range-partitioned prefix sum.
    """
    positive = (F.col(label).cast("double") == 1.0)
    per_score = df.groupBy(F.col(score).cast("double").alias("__s")).agg(
        F.sum(positive.cast("bigint")).alias("__pos"),
        F.sum((~positive).cast("bigint")).alias("__neg"))
    ranked = prefix_sum(per_score, "__s", "__neg", "__neg_below", inclusive=False)
    pairs = F.col("__pos") * (F.col("__neg_below") + F.col("__neg") / 2.0)
    return ranked.agg(F.try_divide(F.sum(pairs),
                                   F.sum("__pos").cast("double") * F.sum("__neg"))
                      .cast("double").alias(out_col))

