"""Exports of the feature tables for tools outside Spark, and read-backs.

Each job writes into a new folder under the shared work folder and returns
what it reads back, so the result shows that the files round-trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.ordering import ordered_split
from shoplens.operators.projection import split_label_features
from shoplens.plans.features import (AFFINITY_FEATURES, CATEGORY_AFFINITY_SQL,
                                     CUSTOMER_CLASS_PROFILE_SQL, LABELED_REVIEWS_SQL,
                                     PROFILE_FEATURES, affinity_table, profile_table,
                                     reviews_table)
from shoplens.session import work_path
from shoplens.sources.storage import materialize
from shoplens.sources.csv_io import (csv_export, csv_scan, matrix_export, text_csv_export,
                                     text_csv_scan)

PROFILE_SCHEMA = ", ".join(["cid bigint"] + [f"{c} bigint" for c in PROFILE_FEATURES])
AFFINITY_SCHEMA = ", ".join(["wl_customer_id bigint", "interest int"]
                            + [f"{c} bigint" for c in AFFINITY_FEATURES])
REVIEWS_SCHEMA = "pr_review_id bigint, pr_r_rating string, pr_content string"


def export_profiles(spark: SparkSession, root: str) -> str:
    """Write the class profiles as headerless CSV; returns the folder."""
    profile = profile_table(spark, root)
    return csv_export(profile.select("cid", *PROFILE_FEATURES), work_path(spark, "export", "clusterData"))


def cluster_data_export(spark: SparkSession, root: str) -> DataFrame:
    return csv_scan(spark, export_profiles(spark, root), PROFILE_SCHEMA)


def feature_csv_scan(spark: SparkSession, root: str, path: str | None = None,
                     schema: str = PROFILE_SCHEMA) -> DataFrame:
    """Read a headerless profile file set (by default, a fresh export)."""
    return csv_scan(spark, path or export_profiles(spark, root), schema)


def class_data_export(spark: SparkSession, root: str) -> DataFrame:
    affinity = affinity_table(spark, root).select("wl_customer_id", "interest", *AFFINITY_FEATURES)
    path = csv_export(affinity, work_path(spark, "export", "classData"))
    return csv_scan(spark, path, AFFINITY_SCHEMA)


def review_csv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    reviews = reviews_table(spark, root)
    path = text_csv_export(reviews, work_path(spark, "export", "classificationData"))
    return text_csv_scan(spark, path, REVIEWS_SCHEMA)


def matrix_export_kmeans(spark: SparkSession, root: str) -> DataFrame:
    profile = profile_table(spark, root).select("cid", *PROFILE_FEATURES)
    return matrix_export(profile, work_path(spark, "matrix", "X"), "X")


def matrix_export_svm(spark: SparkSession, root: str, percent: int = 60) -> DataFrame:
    """Train and test feature (X) and label (Y) matrices, ordered 60/40.

    Every line starts with the customer key, so X and Y rows align by key
    rather than by line number.
    """
    affinity = affinity_table(spark, root)
    sided = materialize(ordered_split(affinity, "wl_customer_id", percent), "svm_split")
    base = work_path(spark, "matrix", "svm")
    parts = []
    for side in ("train", "test"):
        rows = sided.where(F.col("side") == side)
        x, y = split_label_features(rows, "wl_customer_id", "interest", AFFINITY_FEATURES)
        parts.append(matrix_export(x, f"{base}/X_{side}", f"X_{side}"))
        parts.append(matrix_export(y, f"{base}/Y_{side}", f"Y_{side}"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------- reference SQL (DuckDB)
# What each export reads back: the exported table itself, or its shape.

CLUSTER_DATA_EXPORT_SQL = CUSTOMER_CLASS_PROFILE_SQL
FEATURE_CSV_SCAN_SQL = CUSTOMER_CLASS_PROFILE_SQL
CLASS_DATA_EXPORT_SQL = CATEGORY_AFFINITY_SQL
REVIEW_CSV_ROUNDTRIP_SQL = LABELED_REVIEWS_SQL

MATRIX_EXPORT_KMEANS_SQL = f"""
SELECT 'X' AS name, count(*) AS rows, 17 AS cols FROM ({CUSTOMER_CLASS_PROFILE_SQL}) p
"""

MATRIX_EXPORT_SVM_SQL = f"""
WITH o AS (SELECT row_number() OVER (ORDER BY wl_customer_id ASC NULLS FIRST) - 1 AS idx,
                  count(*) OVER () AS n FROM ({CATEGORY_AFFINITY_SQL}) a),
s AS (SELECT CASE WHEN idx < floor(n * 60 / 100) THEN 'train' ELSE 'test' END AS side FROM o)
SELECT 'X_' || side AS name, count(*) AS rows, 20 AS cols FROM s GROUP BY side
UNION ALL
SELECT 'Y_' || side, count(*), 2 FROM s GROUP BY side
"""
