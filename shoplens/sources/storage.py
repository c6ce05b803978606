"""Storing derived tables and models in the shared work folder.

Feature tables are written once as Parquet and read back, which cuts the
lineage: iterative estimators then scan a compact table instead of
re-running the aggregation over the raw facts on every pass.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoplens.session import work_path


def store_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder and register it as table ``name``.

    The table is external: its data lives in a folder of its own under the
    work folder. An earlier external definition of ``name`` is replaced --
    dropping an external table removes only the catalog entry, never files.
    A managed table or a view of that name is left alone and is an error.
    """
    spark = df.sparkSession
    location = path or work_path(spark, "tables", name)
    df.write.mode("errorifexists").parquet(location)
    return spark.table(register_table(spark, name, location))


def register_table(spark: SparkSession, name: str, location: str) -> str:
    """Let the catalog table ``name`` stand for the Parquet files at ``location``,
    under the rules of ``store_table``; returns the name."""
    if spark.catalog.tableExists(name):
        existing = spark.catalog.getTable(name)
        if (existing.tableType or "").upper() != "EXTERNAL":
            raise ValueError(f"{name} exists as a {existing.tableType} table or view; "
                             "not replacing it")
        spark.sql(f"DROP TABLE `{name}`")
    spark.catalog.createTable(name, path=location, source="parquet")
    return name


_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_storing: dict[str, int | str] = {"writers": 0, "before": "false"}
_lock = threading.Lock()


@contextmanager
def _shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a write's shuffle files when it ends. Writers of several
    threads share the setting; the last one puts the session's own value back."""
    with _lock:
        if not _storing["writers"]:
            _storing["before"] = spark.conf.get(_DROP_SHUFFLES, "false")
            spark.conf.set(_DROP_SHUFFLES, "true")
        _storing["writers"] += 1
    try:
        yield
    finally:
        with _lock:
            _storing["writers"] -= 1
            if not _storing["writers"]:
                spark.conf.set(_DROP_SHUFFLES, _storing["before"])


def materialize(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the work folder and read it back, as
    ``schema`` if given.

    Later steps read the stored rows, so the shuffle files behind them go at
    once instead of filling the executors' disks until the driver collects
    its garbage.
    """
    spark = df.sparkSession
    location = work_path(spark, "stage", name)
    with _shuffles_dropped(spark):
        df.write.mode("errorifexists").parquet(location)
    return (spark.read.schema(schema) if schema else spark.read).parquet(location)


@contextmanager
def stored_for_now(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` stored as by ``materialize`` until the block ends, for large rows that only
    the next steps read. What is derived from them has to be stored within the block."""
    spark = df.sparkSession
    location = work_path(spark, "stage", name)
    try:
        with _shuffles_dropped(spark):
            df.write.mode("errorifexists").parquet(location)
        yield spark.read.parquet(location)
    finally:
        files, made = _file(spark, location)
        files.delete(made, True)


def _file(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as it knows it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()), location


def file_exists(spark: SparkSession, path: str) -> bool:
    files, location = _file(spark, path)
    return files.exists(location)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text as one new file on any file system Spark can reach."""
    files, location = _file(spark, path)
    out = files.create(location, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def saved_once(spark: SparkSession, path: str, fit: Callable[[], MLWritable]) -> str:
    """The path of a model saved below ``path``, fitted and saved if there is none.

    Another process finds it again. A model whose writing was cut short has no
    mark beside it; it stays as it is and a new one is saved under the next number.
    """
    for attempt in count():
        location = f"{path}/model-{attempt}"
        if file_exists(spark, f"{location}.saved"):
            return location
        if not file_exists(spark, location):
            save_model(fit(), spark, "model", location)
            write_text(spark, f"{location}.saved", "")
            return location


def save_model(model: MLWritable, spark: SparkSession, name: str,
               path: str | None = None) -> str:
    """Save a fitted model or pipeline to a new folder and return its path."""
    location = path or work_path(spark, "models", name)
    model.write().save(location)
    return location
