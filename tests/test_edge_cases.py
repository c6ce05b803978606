"""Hand-built rows with the awkward cases of each building block."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from shoplens.functions.labels import modulo_sample, rating_label, threshold_label
from shoplens.functions.text import tokenize
from shoplens.operators import evaluation as ev
from shoplens.operators.aggregates import collect_baskets
from shoplens.operators.features import (hashed_term_counts, numbered_terms, term_counts, term_vectors,
                                         tf_idf)
from shoplens.operators.mining import association_rules, fit_itemsets, frequent_itemsets
from shoplens.operators.ordering import keyed_split, ordered_split, row_index
from shoplens.plans.features import (LITERAL_CATEGORIES, build_category_clicks,
                                     build_class_profile)
from shoplens.session import work_path
from shoplens.sources.csv_io import text_csv_export, text_csv_scan

SALES = "ss_transaction_id long, ss_customer_id long, ss_item_id long"
ITEMS = "i_item_id long, i_class_id int, i_category_id int, i_category_name string"


def _profile_rows(spark, sales, items, categories=None):
    s = spark.createDataFrame(sales, SALES)
    i = spark.createDataFrame(items, ITEMS)
    df = build_class_profile(s, i) if categories is None else build_class_profile(s, i, categories)
    return {r["cid"]: r for r in df.collect()}


def test_profile_needs_more_than_three_lines(spark):
    items = [(1, 2, 1, "cat#01")]
    sales = [(1, 10, 1)] * 3 + [(2, 20, 1)] * 4
    rows = _profile_rows(spark, sales, items)
    assert set(rows) == {20}
    assert rows[20]["id2"] == 4


def test_profile_counts_lines_of_unlisted_classes(spark):
    items = [(1, 17, 1, "cat#01")]
    rows = _profile_rows(spark, [(1, 30, 1)] * 4, items)
    assert set(rows) == {30}
    assert all(rows[30][f"id{k}"] == 0 for k in range(1, 17))


def test_profile_drops_null_customer_unknown_item_and_odd_names(spark):
    items = [(1, 3, 7, "cat#07"), (2, 3, 7, "Cat#07"), (3, 3, 7, " cat#07"), (4, 3, None, None)]
    sales = ([(1, None, 1)] * 5 + [(2, 40, 99)] * 5 + [(3, 50, 2)] * 5 + [(4, 60, 3)] * 5
             + [(5, 70, 4)] * 5)
    assert _profile_rows(spark, sales, items) == {}


def test_profile_literal_list_leaves_out_category_13(spark):
    items = [(1, 5, 13, "cat#13")]
    sales = [(1, 80, 1)] * 4
    assert set(_profile_rows(spark, sales, items)) == {80}
    assert _profile_rows(spark, sales, items, LITERAL_CATEGORIES) == {}


def test_clicks_null_customer_and_uncounted_category(spark):
    clicks = spark.createDataFrame([(None, 3), (None, 3), (7, 20), (8, None)],
                                   "wl_customer_id long, i_category_id int")
    rows = {r["wl_customer_id"]: r for r in build_category_clicks(clicks).collect()}
    assert set(rows) == {None, 7, 8}
    assert rows[None]["clicks_in_3"] == 2
    assert all(rows[7][f"clicks_in_{k}"] == 0 for k in range(20))


def test_threshold_label(spark):
    df = spark.createDataFrame([(2,), (3,), (None,)], "v long")
    assert [r[0] for r in df.select(threshold_label("v", 2)).collect()] == [0, 1, 0]


def test_modulo_sample_uses_non_negative_remainder(spark):
    df = spark.createDataFrame([(k,) for k in (-4, 0, 1, 3, 4, 5)], "k long")
    kept = sorted(r[0] for r in df.where(modulo_sample("k")).collect())
    assert kept == [-4, 1, 3]


@pytest.mark.parametrize("scheme,expected", [("binary", [0, 1, None, None, None]),
                                             ("ternary", [1, 2, None, None, None]),
                                             ("named", ["NEU", "POS", None, None, None])])
def test_rating_label(spark, scheme, expected):
    df = spark.createDataFrame([(3,), (5,), (0,), (6,), (None,)], "r int")
    assert [r[0] for r in df.select(rating_label("r", scheme)).collect()] == expected


def test_baskets_are_distinct_sorted_and_skip_null(spark):
    df = spark.createDataFrame([(1, 9), (1, 7), (1, 7), (1, None)], "t long, i long")
    assert collect_baskets(df, "t", "i").first()["items"] == [7, 9]


def test_ordered_split_and_row_index_ignore_partitioning(spark):
    df = spark.createDataFrame([(k,) for k in (5, None, 3, 9, 1, 7, 2)], "k long")
    a = {r["k"]: r["idx"] for r in row_index(df, "k").collect()}
    b = {r["k"]: r["idx"] for r in row_index(df.repartition(5), "k", num_ranges=3).collect()}
    assert a == b == {None: 0, 1: 1, 2: 2, 3: 3, 5: 4, 7: 5, 9: 6}
    sides = [r["side"] for r in ordered_split(df, "k").orderBy(F.col("k").asc_nulls_first()).collect()]
    assert sides == ["train"] * 4 + ["test"] * 3


def test_keyed_split_depends_on_key_alone(spark):
    full = spark.range(2000).withColumnRenamed("id", "k")
    part = full.where("k % 3 = 0")
    a = {r["k"]: r["side"] for r in keyed_split(full, "k").collect()}
    b = {r["k"]: r["side"] for r in keyed_split(part, "k").collect()}
    assert all(a[k] == side for k, side in b.items())
    share = sum(s == "train" for s in a.values()) / len(a)
    assert abs(share - 0.7) <= 3 * math.sqrt(0.21 / len(a))


def test_tokenize_edge_cases(spark):
    df = spark.createDataFrame([(" A  b,\nC  ",), ("",), ("  ",), (None,)], "t string")
    assert [r[0] for r in df.select(tokenize("t")).collect()] == [
        ["", "a", "", "b,", "c"], [""], [], []]


def test_tf_idf_weights(spark):
    docs = spark.createDataFrame([(1, ["x", "y"]), (2, ["x"]), (3, ["x"])], "d long, tokens array<string>")
    rows = {(r["d"], r["term"]): r["tf_idf"] for r in tf_idf(term_counts(docs, "d"), docs, "d").collect()}
    assert rows[(1, "x")] == pytest.approx(0.0)
    assert rows[(1, "y")] == pytest.approx(math.log(2.0))


def test_hashed_counts_add_colliding_terms(spark):
    docs = spark.createDataFrame([(1, ["a", "b", "a"]), (2, []), (3, ["😀", "", ""])], "d long, tokens array<string>")
    bucket = HashingTF(numFeatures=1 << 18).indexOf
    got = [tuple(r) for r in hashed_term_counts(docs, "d").collect()]
    assert sorted(got) == sorted([(1, bucket("a"), 2), (1, bucket("b"), 1), (3, bucket("😀"), 1), (3, bucket(""), 2)])
    assert sorted(tuple(r) for r in hashed_term_counts(docs, "d", width=1).collect()) == [(1, 0, 3), (3, 0, 3)]


def test_term_vectors_number_every_term_once(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b"]), (2, ["c"]), (3, [])], "d long, tokens array<string>")
    counts = term_counts(docs.repartition(3), "d")
    terms = numbered_terms(counts)
    place = {r.term: r.i for r in terms.collect()}
    assert sorted(place) == ["a", "b", "c"] and sorted(place.values()) == [0, 1, 2]
    vectors = {r.d: r.features for r in term_vectors(counts, terms, "d").collect()}
    assert set(vectors) == {1, 2} and vectors[1].size == 3
    assert (vectors[1][place["a"]], vectors[1][place["b"]], vectors[2][place["c"]]) == (1.0, 2.0, 1.0)


def test_itemsets_and_rules(spark):
    baskets = spark.createDataFrame([([1, 2],), ([1, 2],), ([1, 3],), ([4],)], "items array<long>")
    model = fit_itemsets(baskets, min_support=0.5, min_confidence=0.01)
    sets = {tuple(r["items"]): r["freq"] for r in frequent_itemsets(model).collect()}
    assert sets == {(1,): 3, (2,): 2, (1, 2): 2}
    rules = {(tuple(r["antecedent"]), tuple(r["consequent"])): r["confidence"]
             for r in association_rules(model).collect()}
    assert rules == {((2,), (1,)): pytest.approx(1.0), ((1,), (2,)): pytest.approx(2 / 3)}


def test_accuracy_and_report_with_empty_denominator(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (1, 0)], "label int, prediction int")
    assert ev.accuracy(df).first()["accuracy"] == pytest.approx(0.5)
    report = {r["class"]: r for r in ev.classification_report(df, [0, 1]).collect()}
    assert (report["1"]["precision"], report["1"]["recall"], report["1"]["f1"]) == (0.0, 0.0, 0.0)
    cells = {(r["label"], r["prediction"]): r["n"] for r in ev.confusion_matrix(df, [0, 1]).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 2, (1, 1): 0}


def test_roc_area_with_ties_and_single_class(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, s double")
    assert ev.area_under_roc(df, "s").first()[0] == pytest.approx(0.75)
    tied = spark.createDataFrame([(0, 1.0), (1, 1.0)], "label int, s double")
    assert ev.area_under_roc(tied, "s").first()[0] == pytest.approx(0.5)
    one = spark.createDataFrame([(1, 1.0), (1, 2.0)], "label int, s double")
    assert ev.area_under_roc(one, "s").first()[0] is None


def test_text_csv_round_trip_keeps_every_character(spark):
    # Made-up review texts with the characters CSV tends to lose.
    texts = ['a, "quoted" text\nnext line', "  edge spaces  ", "tab\there\r\nwindows", "",
             None, "ümlaut ﬁ Ｆ 😀", '"', ",", "\\N", "line\n"]
    df = spark.createDataFrame([(i, str(i % 2), t) for i, t in enumerate(texts)],
                               "pr_review_id long, pr_r_rating string, pr_content string")
    path = text_csv_export(df, work_path(spark, "test", "csv"))
    back = text_csv_scan(spark, path, "pr_review_id long, pr_r_rating string, pr_content string")
    assert sorted(back.collect(), key=lambda r: r[0]) == sorted(df.collect(), key=lambda r: r[0])


def test_project_rename_and_label_split(spark):
    from shoplens.operators.projection import project_rename, split_label_features
    df = spark.createDataFrame([(1, 0, 5, 6), (None, 1, 7, 8)], "k long, y int, a long, b long")
    assert project_rename(df, {"a": "x1", "k": "key"}).columns == ["x1", "key"]
    x, y = split_label_features(df, "k", "y", ["a", "b"])
    assert x.columns == ["k", "a", "b"] and y.columns == ["k", "y"]
    joined = x.join(y, x["k"].eqNullSafe(y["k"])).count()
    assert joined == 2


def test_row_index_with_many_ranges_matches_sorted_order(spark):
    import random
    rng = random.Random(3)
    keys = rng.sample(range(-10**12, 10**12), 3000) + [None]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(7)
    got = {r["k"]: r["idx"] for r in row_index(df, "k", num_ranges=64).collect()}
    expected = {k: i for i, k in enumerate([None] + sorted(k for k in keys if k is not None))}
    assert got == expected


def test_store_table_replaces_only_its_own_external_tables(spark):
    from shoplens.sources.storage import store_table
    first = store_table(spark.range(3), "shoplens_test_store")
    assert first.count() == 3
    assert store_table(spark.range(5), "shoplens_test_store").count() == 5
    spark.range(2).createOrReplaceTempView("shoplens_test_view")
    with pytest.raises(ValueError):
        store_table(spark.range(1), "shoplens_test_view")


def test_stored_feature_table_is_reused_until_sources_change(spark, small_root, tmp_path):
    import shutil
    import pyarrow.parquet as pq
    from shoplens.plans.features import affinity_table, category_affinity

    root = tmp_path / "tables"
    root.mkdir()
    shutil.copyfile(f"{small_root}/web_clickstreams.parquet", root / "web_clickstreams.parquet")
    built = category_affinity(spark, str(root))
    assert affinity_table(spark, str(root)) is built

    clicks = pq.read_table(root / "web_clickstreams.parquet")
    pq.write_table(clicks.slice(0, clicks.num_rows // 2), root / "web_clickstreams.parquet")
    rebuilt = affinity_table(spark, str(root))
    assert rebuilt is not built
    expected = spark.read.parquet(str(root / "web_clickstreams.parquet")).select(
        "wl_customer_id").distinct().count()
    assert rebuilt.count() == expected


def test_command_line_runs_a_job(spark, small_root, capsys):
    from shoplens.__main__ import main
    main(["plans.features:click_mean", small_root, "--master", spark.sparkContext.master])
    out = capsys.readouterr().out
    assert "n_customers" in out and "mean_clicks_in_0" in out


def test_rules_from_stored_itemsets_match_the_model(spark):
    from shoplens.operators.mining import rules_from_itemsets
    baskets = spark.createDataFrame([([1, 2, 3],), ([1, 2],), ([1, 3],), ([2, 3],), ([1, 2, 3],)],
                                    "items array<long>")
    model = fit_itemsets(baskets, min_support=0.2, min_confidence=0.01)
    expected = {(tuple(r["antecedent"]), tuple(r["consequent"])): round(r["confidence"], 9)
                for r in association_rules(model).collect()}
    got = {(tuple(r["antecedent"]), tuple(r["consequent"])): round(r["confidence"], 9)
           for r in rules_from_itemsets(frequent_itemsets(model), 0.01).collect()}
    assert got == expected and len(got) == 9
