"""Where a stream keeps its progress, so that a later process finds it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.session import lasting_path
from shoplens.sources.tables import source_name


def _oldest_file(files: DataFrame) -> str:
    oldest = files.agg(F.min(F.struct("modificationTime", "path", "length")).alias("f"))
    return oldest.select(F.sha2(F.to_json("f"), 256)).first()[0][:16]


def stream_folder(spark: SparkSession, job: str, root: str, table: str) -> str:
    """The lasting folder of ``job`` over the files of ``table`` under ``root``.

    A source that only gains files keeps its folder. Once its oldest file is
    replaced, what was read before no longer holds, so the stream starts anew
    in another folder.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(f"{root.rstrip('/')}/{table}*").select("path", "modificationTime", "length"))
    return lasting_path(spark, "streams", job, source_name(root), _oldest_file(files))
