"""Ready-made jobs over a folder of Parquet tables.

Each takes (spark, folder) and runs one operator over a whole table. Where
the operator returns texts, spans or ids, the job reduces them to counts and
SHA-256 digests, which are small enough to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.language import fit_language_model, identify_languages
from shoplens.llm.lexical_search import search_documents
from shoplens.llm.lines import remove_repeated_lines
from shoplens.llm.merges import encode_decode
from shoplens.llm.likelihood import fit_unit_model, score_texts
from shoplens.llm.neighbors import nearest_neighbors
from shoplens.llm.overlap import find_overlaps
from shoplens.llm.repeats import remove_repeated_strings
from shoplens.llm.secret_scan import scan_secrets
from shoplens.llm.set_join import near_duplicates
from shoplens.llm.sharding import byte_shards
from shoplens.llm.token_counts import token_counts


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _vocabulary(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _crc(column: str, parts: int) -> F.Column:
    """crc32 of a value's decimal text, modulo ``parts``: a fixed fold of rows."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % parts


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that benchmark items cover, ten or more in a row."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = find_overlaps(docs, _table(spark, root, "benchmark"))
    hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))


def deduplicated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes seen before."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that an earlier line already holds."""
    return remove_repeated_lines(_table(spark, root, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by a model that saw three quarters of them."""
    docs = (_table(spark, root, "documents").select("doc_id", "text", "lang")
            .withColumn("held_out", _crc("doc_id", 4) == 2))
    model = fit_language_model(docs.where(~F.col("held_out")))
    found = identify_languages(docs.select("doc_id", "held_out", "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their five-word shingles."""
    return near_duplicates(_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 512."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    counted = token_counts(docs, _vocabulary("byte_bpe_50k.json"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > 512).alias("over_limit"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under a model of six sevenths of them,
    beside a plain count of words with one added to each."""
    docs = (_table(spark, root, "documents").select("doc_id", "text")
            .withColumn("held_out", _crc("doc_id", 7) == 2))
    model = fit_unit_model(docs.where(~F.col("held_out")), _vocabulary("piece_bpe_32k.model"))
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).alias("train_tokens"),
        "base_score", "score")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    coded = encode_decode(docs, _vocabulary("word_bpe_49k.json"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = _table(spark, root, "embeddings")
    return nearest_neighbors(rows, rows.where(F.col("vec_id") % 20 == 0))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards of nearly equal bytes. Equal texts follow each other, so
    copies share a shard unless they fill more than one."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = _table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    cut = byte_shards(docs, 40, "size", "text_crc32", "text_hash", "doc_id")
    return cut.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                      F.col("slot").cast("long").alias("slot"),
                      F.lit(None).cast("int").alias("grown_shard"))


def item_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return search_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in each document: counts of the known forms and all spans."""
    found = scan_secrets(_table(spark, root, "documents").select("doc_id", "text"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def spans(rows: F.Column) -> F.Column:
        return F.array_join(F.transform(rows, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    known = F.filter("secrets", lambda s: s["kind"] != "novel")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(spans(known), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))
