"""Every job whose result can be stated in SQL equals its DuckDB statement.

Run on the smallest table set and on the set with NULLs, repeated rows and
repeated keys.
"""

from __future__ import annotations

import functools
import os

import pytest
from pyspark.ml.feature import HashingTF

from shoplens.operators.features import HASH_WIDTH
from shoplens.plans import (baskets, calibration, complaints, exports, features, forecasts, interest,
                            journeys, recommendations, segments, sentiment)
from shoplens.streaming import clicks
from shoplens.streaming import interest as interest_stream
from tests.conftest import bag, duck_for

CASES = {
    "transaction_baskets": (baskets.transaction_baskets, baskets.TRANSACTION_BASKETS_SQL),
    "market_baskets": (baskets.market_baskets, baskets.MARKET_BASKETS_SQL),
    "category_baskets": (baskets.category_baskets, baskets.CATEGORY_BASKETS_SQL),
    "association_rules": (baskets.association_rules, baskets.ASSOCIATION_RULES_SQL),
    "category_association_rules": (baskets.category_association_rules,
                                   baskets.CATEGORY_ASSOCIATION_RULES_SQL),
    "sales_item_join": (features.sales_item_join, features.SALES_ITEM_JOIN_SQL),
    "listed_category_sales": (features.listed_category_sales, features.LISTED_CATEGORY_SALES_SQL),
    "customer_class_profile": (features.customer_class_profile, features.CUSTOMER_CLASS_PROFILE_SQL),
    "customer_class_profile_literal": (features.customer_class_profile_literal,
                                       features.CUSTOMER_CLASS_PROFILE_LITERAL_SQL),
    "category_clicks": (features.category_clicks, features.CATEGORY_CLICKS_SQL),
    "click_mean": (features.click_mean, features.CLICK_MEAN_SQL),
    "category_affinity": (features.category_affinity, features.CATEGORY_AFFINITY_SQL),
    "category_affinity_literal": (features.category_affinity_literal,
                                  features.CATEGORY_AFFINITY_LITERAL_SQL),
    "review_sample": (features.review_sample, features.REVIEW_SAMPLE_SQL),
    "rating_labels": (features.rating_labels, features.RATING_LABELS_SQL),
    "labeled_reviews": (features.labeled_reviews, features.LABELED_REVIEWS_SQL),
    "build_feature_tables": (features.build_feature_tables, features.BUILD_FEATURE_TABLES_SQL),
    "matrix_shape": (features.matrix_shape, features.MATRIX_SHAPE_SQL),
    "category_interest_labels": (features.category_interest_labels,
                                 features.CATEGORY_INTEREST_LABELS_SQL),
    "review_tokens": (sentiment.review_tokens, sentiment.REVIEW_TOKENS_SQL),
    "review_term_counts": (sentiment.review_term_counts, sentiment.REVIEW_TERM_COUNTS_SQL),
    "review_tf_idf": (sentiment.review_tf_idf, sentiment.REVIEW_TF_IDF_SQL),
    "sentiment_bayes_vocab": (sentiment.sentiment_bayes_vocab, sentiment.SENTIMENT_BAYES_VOCAB_SQL),
    "sentiment_scoring_vocab": (sentiment.sentiment_scoring_vocab,
                                sentiment.SENTIMENT_SCORING_VOCAB_SQL),
    "also_bought_items": (recommendations.also_bought_items, recommendations.ALSO_BOUGHT_ITEMS_SQL),
    "customer_recommendations": (recommendations.customer_recommendations,
                                 recommendations.CUSTOMER_RECOMMENDATIONS_SQL),
    "complaint_terms": (complaints.complaint_terms, complaints.COMPLAINT_TERMS_SQL),
    "viewed_before_buying": (journeys.viewed_before_buying, journeys.VIEWED_BEFORE_BUYING_SQL),
    "repurchase_curve": (journeys.repurchase_curve, journeys.REPURCHASE_CURVE_SQL),
    "demand_forecast": (forecasts.demand_forecast, forecasts.DEMAND_FORECAST_SQL),
    "interest_scoring_stream": (interest_stream.interest_scoring_stream,
                                interest_stream.INTEREST_SCORING_STREAM_SQL),
    "calibrated_interest": (calibration.calibrated_interest, calibration.CALIBRATED_INTEREST_SQL),
    "labeled_examples": (interest.labeled_examples, interest.LABELED_EXAMPLES_SQL),
    "row_index": (interest.row_index, interest.ROW_INDEX_SQL),
    "ordered_split": (interest.ordered_split, interest.ORDERED_SPLIT_SQL),
    "keyed_split": (interest.keyed_split, interest.KEYED_SPLIT_SQL),
    "confusion_matrix": (interest.confusion_matrix, interest.CONFUSION_MATRIX_SQL),
    "accuracy_error": (interest.accuracy_error, interest.ACCURACY_ERROR_SQL),
    "classification_report": (interest.classification_report, interest.CLASSIFICATION_REPORT_SQL),
    "roc_area": (interest.roc_area, interest.ROC_AREA_SQL),
    "interest_bayes": (interest.interest_bayes, interest.INTEREST_BAYES_SQL),
    "interest_bayes_ordered": (interest.interest_bayes_ordered, interest.INTEREST_BAYES_ORDERED_SQL),
    "naive_bayes_tables": (interest.naive_bayes_tables, interest.NAIVE_BAYES_TABLES_SQL),
    "class_probabilities": (interest.class_probabilities, interest.CLASS_PROBABILITIES_SQL),
    "model_save_reload": (interest.model_save_reload, interest.MODEL_SAVE_RELOAD_SQL),
    "category_clicks_stream": (clicks.category_clicks_stream, clicks.CATEGORY_CLICKS_STREAM_SQL),
    "profile_vectors": (segments.profile_vectors, segments.PROFILE_VECTORS_SQL),
    "cluster_data_export": (exports.cluster_data_export, exports.CLUSTER_DATA_EXPORT_SQL),
    "class_data_export": (exports.class_data_export, exports.CLASS_DATA_EXPORT_SQL),
    "feature_csv_scan": (exports.feature_csv_scan, exports.FEATURE_CSV_SCAN_SQL),
    "review_csv_roundtrip": (exports.review_csv_roundtrip, exports.REVIEW_CSV_ROUNDTRIP_SQL),
    "matrix_export_kmeans": (exports.matrix_export_kmeans, exports.MATRIX_EXPORT_KMEANS_SQL),
    "matrix_export_svm": (exports.matrix_export_svm, exports.MATRIX_EXPORT_SVM_SQL),
}

TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def table_set(request, data_root):
    root = os.path.join(data_root, request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no table set {request.param}")
    return root, duck_for(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, table_set, name):
    root, con = table_set
    job, sql = CASES[name]
    got = bag(job(spark, root).collect())
    expected = bag(con.execute(sql).fetchall())
    assert got == expected


@pytest.mark.parametrize("name", ["sentiment_bayes_binary", "sentiment_scoring"])
def test_hashed_naive_bayes_equals_reference_sql(spark, table_set, name):
    # The statement calls term_bucket(term); register Spark's own hash of terms.
    root, con = table_set
    if "term_bucket" not in {r[0] for r in con.execute(
            "SELECT function_name FROM duckdb_functions()").fetchall()}:
        con.create_function("term_bucket", functools.cache(HashingTF(numFeatures=HASH_WIDTH).indexOf),
                            ["VARCHAR"], "BIGINT")
    job = getattr(sentiment, name)
    sql = getattr(sentiment, f"{name.upper()}_SQL")
    got = bag(job(spark, root).collect())
    expected = bag(con.execute(sql).fetchall())
    assert got == expected
