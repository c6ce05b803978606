"""Physical plans keep the shapes the jobs are designed for."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from shoplens.operators.features import tf_idf
from shoplens.operators.ordering import row_index
from shoplens.plans.features import (build_category_clicks, build_class_profile,
                                     build_listed_sales)
from shoplens.plans.forecasts import build_activity
from shoplens.plans.recommendations import build_recommendations
from shoplens.sources.tables import RetailTables


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _nodes(plan: str, name: str) -> list[str]:
    """The detail sections of every node called ``name`` in a formatted plan."""
    sections = re.split(r"\n(?=\(\d+\) )", plan)
    return [s for s in sections if re.match(rf"\(\d+\) {name}\b", s)]


def _hash_shuffles(plan: str) -> int:
    return sum("hashpartitioning" in s for s in _nodes(plan, "Exchange"))


def test_class_profile_has_one_shuffle_and_pushed_filters(spark, small_root, capsys):
    t = RetailTables(spark, small_root)
    plan = _plan(build_class_profile(t.store_sales, t.product_items), capsys)
    assert _hash_shuffles(plan) == 1
    assert "BroadcastExchange" in plan
    assert "IsNotNull(ss_customer_id)" in plan
    assert re.search(r"PushedFilters: \[In\(i_category_name", plan)
    assert "partial_count" in plan


def test_click_table_prunes_columns_and_aggregates_map_side(spark, small_root, capsys):
    clicks = RetailTables(spark, small_root).web_clickstreams
    plan = _plan(build_category_clicks(clicks), capsys)
    assert "ReadSchema: struct<wl_customer_id:bigint,i_category_id:int>" in plan
    assert _hash_shuffles(plan) == 1
    assert "partial_count" in plan


def test_listed_sales_join_broadcasts_the_checked_catalog(spark, small_root, capsys):
    t = RetailTables(spark, small_root)
    plan = _plan(build_listed_sales(t.store_sales, t.product_items), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_row_index_windows_are_partitioned_by_range(spark, small_root, capsys):
    clicks = RetailTables(spark, small_root).web_clickstreams.select("wl_click_id").distinct()
    plan = _plan(row_index(clicks, "wl_click_id"), capsys)
    windows = _nodes(plan, "Window")
    fact_windows = [w for w in windows if re.search(r"Input \[\d+\]: \[.*wl_click_id", w)]
    assert fact_windows and all(re.search(r"\[__range#\d+\]", w) for w in fact_windows)


def test_tf_idf_splits_a_term_that_most_documents_hold(spark):
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        docs = spark.range(0, 40_000, 1, 8)
        terms = F.when(F.col("id") % 10 > 0, "the").otherwise(F.col("id").cast("string"))
        found = tf_idf(docs.select("id", terms.alias("term"), F.lit(1).alias("n")), docs, "id")
        assert len(found.collect()) == 40_000
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_activity_deals_events_by_key_before_it_looks_for_copies(spark, small_root, capsys):
    t = RetailTables(spark, small_root)
    plan = _plan(build_activity(t.web_clickstreams, t.store_sales, [1_780_000_000_000_000]), capsys)
    first = {name: min(int(s[1:s.index(")")]) for s in _nodes(plan, name)) for name in ("Exchange", "HashAggregate")}
    assert first["Exchange"] < first["HashAggregate"]
    for key in ("wl_click_id", "ss_transaction_id"):
        assert any(f"hashpartitioning({key}" in s for s in _nodes(plan, "Exchange"))


def test_recommendations_move_purchases_not_candidates(spark, capsys):
    purchases = spark.range(40).selectExpr("id % 8 AS ss_customer_id", "id div 8 AS ss_item_id")
    links = spark.range(5).selectExpr("id AS item_id", "id + 3 AS other_item_id", "1.5D AS strength")
    plan = _plan(build_recommendations(purchases, links, purchases_at_once=10), capsys)
    moved = [s for s in _nodes(plan, "Exchange") if "hashpartitioning(ss_customer_id" in s]
    assert len(moved) == 1 and re.search(r"hashpartitioning\(ss_customer_id#\d+L, 5\)", moved[0])
    assert "strength" not in moved[0]
