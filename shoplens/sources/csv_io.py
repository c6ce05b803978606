"""Comma-separated file sets for tools outside Spark.

* ``csv_export`` / ``csv_scan``: headerless numeric tables, columns by
  position, an empty field is NULL.
* ``text_csv_export`` / ``text_csv_scan``: tables with free text, quoted
  where needed (RFC 4180 style: a quote inside a field is doubled), with
  every character kept -- commas, quotes, tabs, line breaks, edge spaces.
  An empty text is written as ``""`` and read back empty; NULL is an empty
  field and reads back NULL. The record separator is fixed to ``\n``: left
  to detect it per file, the reader would take ``\r\n`` as the separator of
  a file whose first multi-line text holds one and turn every ``\r\n``
  inside quotes into ``\n``.
* ``matrix_export``: a numeric matrix plus a metadata file
  ``{"rows": R, "cols": C, "format": "csv"}`` beside it, as matrix tools expect.

Every writer writes a folder of part files in parallel; only a matrix's two
sizes pass through the driver.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.storage import write_text

_TEXT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": None,
    "emptyValue": '""',
    "encoding": "UTF-8",
    "lineSep": "\n",
}


# What an unquoted empty field reads as: NUL-delimited, so no text equals it.
_NULL_MARK = "\u0000shoplens-null\u0000"


def csv_export(df: DataFrame, path: str) -> str:
    """Write ``df`` as headerless CSV; returns ``path``."""
    df.write.mode("errorifexists").option("header", "false").csv(path)
    return path


def csv_scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read headerless CSV with the caller's column names and types."""
    return (spark.read.schema(schema).option("header", "false").option("mode", "FAILFAST")
            .csv(path))


def text_csv_export(df: DataFrame, path: str) -> str:
    writer = df.write.mode("errorifexists").option("header", "false")
    for key, value in _TEXT_OPTIONS.items():
        if value is not None:
            writer = writer.option(key, value)
    writer.option("quoteAll", "false").csv(path)
    return path


def text_csv_scan(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file set written by ``text_csv_export``.

    Spark maps a field equal to its null marker to NULL, and by default both
    the unquoted empty field (NULL) and the quoted ``""`` (empty text) read
    as that marker. Here unquoted empty fields read as a private marker no
    review contains, so only they become NULL and ``""`` stays empty.
    """
    reader = spark.read.schema(schema).option("header", "false").option("multiLine", "true")
    for key, value in _TEXT_OPTIONS.items():
        if value is not None and key != "emptyValue":
            reader = reader.option(key, value)
    return (reader.option("nullValue", _NULL_MARK).option("emptyValue", "")
            .option("mode", "FAILFAST").csv(path))


def matrix_export(df: DataFrame, path: str, name: str) -> DataFrame:
    """Write a numeric matrix and its metadata file ``{path}.mtd``.

    Returns one row ``(name, rows, cols)``; the row count is taken from the
    written files, so it describes exactly what was exported.
    """
    spark = df.sparkSession
    csv_export(df, path)
    rows, cols = spark.read.option("header", "false").csv(path).count(), len(df.columns)
    write_text(spark, f"{path}.mtd", json.dumps({"rows": rows, "cols": cols, "format": "csv"}) + "\n")
    return spark.createDataFrame([(name, rows, cols)], "name string, rows bigint, cols int")
