"""Each web customer's predicted interest, kept current as clicks arrive.

The stream counts clicks per category as the click feature table does, each
event once. For the customers whose counts changed, every micro-batch applies
the saved naive Bayes model and appends their new scores to a table in the
catalog. Its rows carry the number of their micro-batch, so a batch that is
repeated after a failure changes nothing, and the current score of a customer
is that of the latest batch (``current_scores``).
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.features import assemble_features
from shoplens.plans.features import AFFINITY_FEATURES, CATEGORY_AFFINITY_SQL
from shoplens.plans.interest import bayes_model_sql, bayes_scores_sql, interest_model
from shoplens.sources.storage import register_table, saved_once
from shoplens.sources.tables import WEB_CLICKSTREAMS, source_name, table_path
from shoplens.streaming.clicks import KEY, latest_rows, start_counting
from shoplens.streaming.progress import stream_folder

SCORES = ("probability", "prediction")


def score_customers(model: NaiveBayesModel, counts: DataFrame) -> DataFrame:
    """``(wl_customer_id, probability, prediction)`` of interest from click counts.
    A customer without clicks in the counted categories gets the prior."""
    scored = model.transform(assemble_features(counts, AFFINITY_FEATURES))
    return scored.select(KEY, vector_to_array("probability")[1].alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"))


def current_scores(spark: SparkSession, table: str) -> DataFrame:
    """The latest score of every customer in the catalog table ``table``."""
    spark.catalog.refreshTable(table)
    return latest_rows(spark.table(table), SCORES)


def start_interest_scoring(events: DataFrame, model_path: str, location: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Load the saved model once and append the scores of changed customers to
    the Parquet folder ``location``."""
    model = NaiveBayesModel.load(model_path)

    def write(changed: DataFrame, batch_id: int) -> None:
        versions = score_customers(model, changed).withColumns(
            {"batch": F.lit(batch_id).cast("long"), "attempt": F.lit(uuid.uuid4().hex)})
        versions.write.mode("append").parquet(location)

    return start_counting(events, write, checkpoint, available_now)


def interest_scoring_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the scoring stream over the clicks under ``root`` to the end and return
    every customer's current score.

    Clicks, features and scores are catalog tables. The first run fits and saves
    the model; later runs, also in other processes, load it, read new clicks only
    and update the same score table.
    """
    base = stream_folder(spark, "interest_scoring", root, WEB_CLICKSTREAMS)
    model = saved_once(spark, f"{base}/models", lambda: interest_model(spark, root))
    # As a pattern, the path may be one file or a folder of them.
    clicks = register_table(spark, f"{WEB_CLICKSTREAMS}_{source_name(root)}", f"{table_path(root, WEB_CLICKSTREAMS)}*")
    location = f"{base}/scores"
    start_interest_scoring(spark.readStream.table(clicks), model, location, f"{base}/checkpoint").awaitTermination()
    return current_scores(spark, register_table(spark, f"interest_scores_{source_name(root)}", location))


# ---------------------------------------------------- reference SQL (DuckDB)
# The end state of the stream: scores of the clicks counted once each, by the
# model fitted on the stored click features.

_COUNTS = ", ".join(f"count(CASE WHEN i_category_id = {k} THEN 1 END) AS {name}"
                    for k, name in enumerate(AFFINITY_FEATURES, 1))

INTEREST_SCORING_STREAM_SQL = f"""
WITH a AS ({CATEGORY_AFFINITY_SQL}), {bayes_model_sql("SELECT * FROM a")},
d AS (SELECT wl_customer_id, 0 AS interest, {_COUNTS}
      FROM (SELECT DISTINCT ON (wl_click_id) * FROM web_clickstreams) e GROUP BY wl_customer_id),
{bayes_scores_sql("SELECT * FROM d")}
SELECT wl_customer_id, 1.0 / (1.0 + exp(s0 - s1)) AS probability, CAST(s1 > s0 AS INTEGER) AS prediction FROM sc
"""
