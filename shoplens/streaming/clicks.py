"""Per-customer category click counts, kept current from a click stream.

Events are read with Structured Streaming. A repeated delivery of an event
(same ``wl_click_id``) counts once: the stream de-duplicates on the click id
in its state store. Late events count whenever they arrive -- there is no
watermark, so the id state keeps every id seen; on a cluster the RocksDB
state store provider keeps that state on local disk and in checkpoints
rather than in executor memory. The per-customer counts are a streaming
aggregation in update mode, so each micro-batch emits only the customers
whose counts changed, with their new totals.

Each micro-batch upserts those rows into the click feature table, a Parquet
folder partitioned by micro-batch id: a batch writes only its changed rows,
and the current table is, per customer, the row of the latest batch
(``current_click_counts``). A micro-batch that is re-run after a failure
writes a second attempt folder with the same rows; readers take one of them,
so nothing is counted twice and nothing written earlier is deleted. The
checkpoint records progress durably; restarting with the same checkpoint
and table resumes where the stream stopped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.plans.features import build_category_clicks
from shoplens.sources.tables import WEB_CLICKSTREAMS, table_path
from shoplens.streaming.progress import stream_folder

KEY = "wl_customer_id"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def click_events(spark: SparkSession, folder: str, schema,
                 file_glob: str = f"{WEB_CLICKSTREAMS}*",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Click files arriving in ``folder`` as a stream, in arrival order.

    ``file_glob`` names files or folders of part files below ``folder``.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(schema).parquet(f"{folder.rstrip('/')}/{file_glob}")


def latest_rows(versions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each customer's row as of the last completed micro-batch.

    Per customer, the row of the highest batch wins (attempts of one batch
    hold the same rows, so any of them will do). ``max_by`` is a grouped
    aggregate, so each task reduces its versions before the shuffle.
    """
    latest = versions.groupBy(KEY).agg(F.max_by(F.struct(*columns), F.struct("batch", "attempt")).alias("row"))
    return latest.select(KEY, *[F.col(f"row.{c}").alias(c) for c in columns])


def current_click_counts(spark: SparkSession, table: str) -> DataFrame:
    """The click feature table as of the last completed micro-batch."""
    versions = spark.read.parquet(table)
    return latest_rows(versions, [c for c in versions.columns if c.startswith("clicks_in_")])


def _upsert(table: str):
    def write(changed: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex[:12]
        changed.write.mode("errorifexists").parquet(f"{table}/batch={batch_id}/attempt={attempt}")
    return write


def start_counting(events: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Count each event of a stream once; ``write`` gets the customers whose
    counts changed in a micro-batch, with all their counts, and its number."""
    spark = events.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    counts = build_category_clicks(events.dropDuplicates(["wl_click_id"]))
    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_click_counts(events: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the stream that keeps ``table`` current; returns the query."""
    return start_counting(events, _upsert(table), checkpoint, available_now, processing_time)


def category_clicks_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the click stream over the click files under ``root`` to the end
    and return the resulting click feature table. A later call, also in another
    process, goes on where the last one ended and reads new files only."""
    schema = spark.read.parquet(table_path(root, WEB_CLICKSTREAMS)).schema
    events = click_events(spark, root, schema)
    base = stream_folder(spark, "category_clicks", root, WEB_CLICKSTREAMS)
    table, checkpoint = f"{base}/table", f"{base}/checkpoint"
    query = start_click_counts(events, table, checkpoint)
    query.awaitTermination()
    return current_click_counts(spark, table)


# ---------------------------------------------------- reference SQL (DuckDB)
# The end state of the stream: click counts over distinct events.

CATEGORY_CLICKS_STREAM_SQL = "SELECT wl_customer_id, " + ", ".join(
    f"count(CASE WHEN i_category_id = {k} THEN 1 END) AS clicks_in_{k}" for k in range(20)
) + (" FROM (SELECT * FROM web_clickstreams QUALIFY row_number() OVER "
     "(PARTITION BY wl_click_id ORDER BY wl_ts) = 1) e GROUP BY wl_customer_id")
