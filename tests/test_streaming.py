"""The click stream counts each event once across stops and restarts."""

from __future__ import annotations

import glob
import os
import subprocess
import sys

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shoplens.session import work_path
from shoplens.streaming.clicks import current_click_counts, click_events, start_click_counts
from tests.conftest import bag


def test_click_stream_resumes_without_loss_or_double_count(spark, data_root, tmp_path):
    source = os.path.join(data_root, "sf0.001", "web_clickstreams.parquet")
    events = pq.read_table(source)
    n = events.num_rows
    first, second = events.slice(0, n // 2), events.slice(n // 2)
    # Redeliver some events of the first file inside the second one.
    second = pa.concat_tables([second, first.slice(0, 200)])
    folder = tmp_path / "arrivals"
    folder.mkdir()
    pq.write_table(first, folder / "web_clickstreams-0001.parquet")

    schema = spark.read.parquet(source).schema
    base = work_path(spark, "test", "click_stream")
    table, checkpoint = f"{base}/table", f"{base}/checkpoint"
    start_click_counts(click_events(spark, str(folder), schema), table, checkpoint).awaitTermination()

    pq.write_table(second, folder / "web_clickstreams-0002.parquet")
    start_click_counts(click_events(spark, str(folder), schema), table, checkpoint).awaitTermination()

    got = bag(current_click_counts(spark, table).collect())
    counts = ", ".join(f"count(CASE WHEN i_category_id = {k} THEN 1 END)" for k in range(20))
    expected = bag(duckdb.sql(
        f"SELECT wl_customer_id, {counts} FROM (SELECT DISTINCT ON (wl_click_id) * "
        f"FROM read_parquet('{source}')) GROUP BY wl_customer_id").fetchall())
    assert got == expected


def test_review_stream_scores_each_review_once_across_restarts(spark, data_root, tmp_path):
    from shoplens.plans.sentiment import score_reviews, sentiment_model
    from shoplens.sources.storage import save_model
    from shoplens.streaming.reviews import review_events, start_review_scoring

    root = os.path.join(data_root, "sf0.001")
    model = sentiment_model(spark, root)
    model_path = save_model(model, spark, "test_sentiment")
    source = os.path.join(root, "product_reviews.parquet")
    reviews = pq.read_table(source)
    half = reviews.num_rows // 2
    folder = tmp_path / "reviews"
    folder.mkdir()
    pq.write_table(reviews.slice(0, half), folder / "product_reviews-0001.parquet")

    schema = spark.read.parquet(source).schema
    base = work_path(spark, "test", "review_stream")
    sink, checkpoint = f"{base}/scored", f"{base}/checkpoint"
    start_review_scoring(review_events(spark, str(folder), schema), model_path, sink,
                         checkpoint).awaitTermination()
    pq.write_table(reviews.slice(half), folder / "product_reviews-0002.parquet")
    start_review_scoring(review_events(spark, str(folder), schema), model_path, sink,
                         checkpoint).awaitTermination()

    streamed = spark.read.parquet(sink).collect()
    assert len(streamed) == len({r["pr_review_id"] for r in streamed})
    batch = score_reviews(model, spark.read.parquet(source)).collect()
    assert bag(streamed) == bag(batch)


def test_streams_read_folder_tables_and_go_on(spark, small_root, tmp_path):
    """Tables stored as part files; a file that arrives later is read once."""
    from shoplens.plans.features import category_clicks
    from shoplens.streaming.clicks import category_clicks_stream
    from shoplens.streaming.reviews import sentiment_scoring_stream

    root = str(tmp_path)
    for name in ("web_clickstreams", "product_reviews"):
        table = spark.read.parquet(f"{small_root}/{name}.parquet")
        first, second = table.randomSplit([0.6, 0.4], seed=5)
        first.repartition(3).write.parquet(f"{root}/{name}.parquet")
        second.coalesce(1).write.parquet(f"{root}/later-{name}")
    for later in (False, True):
        for name in ("web_clickstreams", "product_reviews") if later else ():
            spark.read.parquet(f"{root}/later-{name}").write.mode("append").parquet(f"{root}/{name}.parquet")
        spark.catalog.refreshByPath(f"{root}/web_clickstreams.parquet")
        events = spark.read.parquet(f"{root}/web_clickstreams.parquet").dropDuplicates(["wl_click_id"])
        counted = category_clicks_stream(spark, root)
        assert counted.count() == events.select("wl_customer_id").distinct().count()
        total = counted.selectExpr("sum(clicks_in_3)").first()[0]
        assert total == events.where("i_category_id = 3").count()
        scored = sentiment_scoring_stream(spark, root)
        assert scored.count() == scored.select("pr_review_id").distinct().count() > 0
    assert category_clicks(spark, root).count() == counted.count()


_RUN = """
import sys
from shoplens.session import build_session
from shoplens.streaming import clicks, interest, reviews
spark = build_session("local[4]", shuffle_partitions=4, extra={"spark.checkpoint.dir": sys.argv[2]})
for job in (clicks.category_clicks_stream, interest.interest_scoring_stream, reviews.sentiment_scoring_stream):
    job(spark, sys.argv[1]).coalesce(1).write.parquet(f"{sys.argv[3]}/{job.__name__}")
"""


def test_streams_resume_in_another_process(spark, small_root, tmp_path):
    """Each event counts once, and the models of the first process stay in use."""
    from pyspark.ml.classification import NaiveBayesModel

    from shoplens.plans.features import build_category_clicks
    from shoplens.streaming.interest import score_customers

    root, shared = tmp_path / "shop", tmp_path / "shared"
    shared.mkdir()
    outputs = []
    for run in range(2):
        for name in ("web_clickstreams", "product_reviews"):
            (root / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            rows = pq.read_table(os.path.join(small_root, f"{name}.parquet"))
            cut = rows.num_rows * 2 // 3
            part = rows.slice(cut) if run else rows.slice(0, cut)
            if run and name == "web_clickstreams":
                part = pa.concat_tables([part, rows.slice(0, 100)])  # delivered again
            pq.write_table(part, root / f"{name}.parquet" / f"part-{run}.parquet")
        outputs.append(tmp_path / f"out-{run}")
        subprocess.run([sys.executable, "-c", _RUN, str(root), str(shared), str(outputs[-1])], check=True,
                       cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), capture_output=True)

    events = spark.read.parquet(f"{root}/web_clickstreams.parquet").dropDuplicates(["wl_click_id"])
    counts = build_category_clicks(events)
    assert bag(spark.read.parquet(f"{outputs[1]}/category_clicks_stream").collect()) == bag(counts.collect())
    models = glob.glob(f"{shared}/shoplens-jobs/streams/interest_scoring/*/*/models/model-*[0-9]")
    assert len(models) == 1
    want = score_customers(NaiveBayesModel.load(models[0]), counts)
    assert bag(spark.read.parquet(f"{outputs[1]}/interest_scoring_stream").collect()) == bag(want.collect())
    first, last = (spark.read.parquet(f"{out}/sentiment_scoring_stream").collect() for out in outputs)
    assert set(first) < set(last) and len({r["pr_review_id"] for r in last}) == len(last)


def test_replaced_files_start_a_stream_anew(spark, small_root, tmp_path):
    from shoplens.streaming.clicks import category_clicks_stream

    clicks = pq.read_table(os.path.join(small_root, "web_clickstreams.parquet"))
    for part in (clicks.slice(0, 500), clicks.slice(500, 100)):
        pq.write_table(part, tmp_path / "web_clickstreams.parquet")
        customers = category_clicks_stream(spark, str(tmp_path)).count()
        assert customers == len(part["wl_customer_id"].unique())
