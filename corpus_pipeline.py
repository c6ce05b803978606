"""From raw documents to token ids, stage by stage.

Each stage takes (spark, docs, folder of source tables) and works on all that
the one before it kept. Its result is stored before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.language import UNKNOWN, fit_language_model, identify_languages
from shoplens.llm.lines import remove_repeated_lines
from shoplens.llm.merges import encode_decode
from shoplens.llm.overlap import find_overlaps
from shoplens.llm.set_join import drop_near_duplicates
from shoplens.sources.storage import materialize

#: Texts whose most probable language is less probable than this are dropped.
LEAST_LANGUAGE_SCORE = 0.5


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with only the ``used`` columns under their own names, and what to
    select from it afterwards. Columns that an operator adds cannot clash then."""
    names = {c: c if c in used else f"aside_{i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(now).alias(c) for c, now in names.items()]


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those that fit no known language. Where no
    text has a language to learn from, nothing is known to be wrong: all stay."""
    rows, columns = _set_aside(docs, "doc_id", "text", "lang")
    model = fit_language_model(rows) if "lang" in docs.columns else None
    if model is None:
        return docs
    clear = (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE)
    return identify_languages(rows, model).where(clear).select(*columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out lines that an earlier line holds, and documents of only such lines.
    The length in ``n_chars``, if there is one, follows the text."""
    rows, columns = _set_aside(docs, "doc_id", "text")
    left = remove_repeated_lines(rows)
    kept = left.where((F.col("n_removed") == 0) | (F.trim(F.regexp_replace("text", r"\s+", " ")) != "")).select(*columns)
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first of documents that are nearly equal."""
    rows, columns = _set_aside(docs, "doc_id", "text")
    return drop_near_duplicates(rows).select(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item."""
    rows, columns = _set_aside(docs, "doc_id", "text")
    found = find_overlaps(rows, spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.where(F.size("overlap.spans") == 0).select(*columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add token ids and the text that they decode to."""
    return encode_decode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark overlap", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, on the table ``documents`` in ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
