"""Scoring reviews with the saved sentiment model as they arrive.

The saved model is a ``PipelineModel`` (tokenizer, hashing, IDF, naive
Bayes) loaded once when the stream starts; every micro-batch is scored by
the same pipeline as the batch job. Scored rows go to a Parquet file sink,
which commits each micro-batch exactly once against the checkpoint, so a
restarted stream neither repeats nor skips reviews.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoplens.plans.sentiment import score_reviews, sentiment_model
from shoplens.sources.storage import saved_once
from shoplens.sources.tables import PRODUCT_REVIEWS, table_path
from shoplens.streaming.progress import stream_folder

def review_events(spark: SparkSession, folder: str, schema, file_glob: str = f"{PRODUCT_REVIEWS}*",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(schema).parquet(f"{folder.rstrip('/')}/{file_glob}")


def start_review_scoring(reviews: DataFrame, model_path: str, sink: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Load the saved model once and append scored reviews to ``sink``."""
    model = PipelineModel.load(model_path)
    scored = score_reviews(model, reviews)
    writer = (scored.writeStream.outputMode("append").format("parquet")
              .option("path", sink).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def sentiment_scoring_stream(spark: SparkSession, root: str) -> DataFrame:
    """Train and save the sentiment model, then score the review files under
    ``root`` as a stream; returns the appended table. A later call, also in
    another process, keeps the model and scores new files only."""
    base = stream_folder(spark, "sentiment_scoring", root, PRODUCT_REVIEWS)
    model = saved_once(spark, f"{base}/models", lambda: sentiment_model(spark, root))
    schema = spark.read.parquet(table_path(root, PRODUCT_REVIEWS)).schema
    reviews = review_events(spark, root, schema)
    sink, checkpoint = f"{base}/scored", f"{base}/checkpoint"
    start_review_scoring(reviews, model, sink, checkpoint).awaitTermination()
    return spark.read.parquet(sink)
