"""Feature operators: numeric vectors, term counts and TF-IDF.

Term tables are long-form ``(doc, term, n)`` rows built by ``explode`` and
one ``groupBy``; the shuffle is keyed by (doc, term), which spreads even a
very common term over all tasks. Model inputs use ``pyspark.ml`` stages
(``HashingTF``, ``IDF``) that keep sparse vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shoplens.functions.text import tokenize_sql
from shoplens.sources.storage import materialize

HASH_WIDTH = 1 << 18


def as_double(c: str) -> Column:
    """A numeric column as double, NULL as 0.0."""
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def feature_array(cols: Sequence[str]) -> Column:
    """The listed columns, in order, as ``array<double>``."""
    return F.array(*[as_double(c) for c in cols])


def assemble_features(df: DataFrame, cols: Sequence[str], out_col: str = "features") -> DataFrame:
    """Add a dense vector of the listed columns (NULL as 0.0)."""
    staged = df.select("*", *[as_double(c).alias(f"__f{i}") for i, c in enumerate(cols)])
    assembler = VectorAssembler(inputCols=[f"__f{i}" for i in range(len(cols))],
                                outputCol=out_col)
    return assembler.transform(staged).drop(*[f"__f{i}" for i in range(len(cols))])


def class_count_metadata(label_col: str, num_classes: int) -> dict:
    """Column metadata declaring a nominal label with ``num_classes`` values.

    Estimators that read label metadata (logistic regression, decision
    trees) then size their model to all classes, even one absent from the
    training rows. Naive Bayes does not; see ``models.fit_naive_bayes``.
    """
    return {"ml_attr": {"type": "nominal", "num_vals": int(num_classes), "name": label_col}}


def labeled_examples(df: DataFrame, key: str, label: str, cols: Sequence[str],
                     num_classes: int = 2, label_col: str = "label",
                     features_col: str = "features") -> DataFrame:
    """``(key, label double, features vector)`` from a label and feature columns."""
    out = assemble_features(df, cols, features_col)
    meta = class_count_metadata(label_col, num_classes)
    return out.select(key, F.col(label).cast("double").alias(label_col, metadata=meta),
                      features_col)



def term_counts(docs: DataFrame, doc_col: str, tokens_col: str = "tokens") -> DataFrame:
    """``(doc, term, n)``: occurrences of each term in each document."""
    terms = docs.select(doc_col, F.explode(tokens_col).alias("term"))
    return terms.groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("n"))


def hashed_term_counts(docs: DataFrame, doc_col: str, width: int = HASH_WIDTH, tokens_col: str = "tokens") -> DataFrame:
    """``(doc, bucket, n)``: terms folded into hash buckets; colliding terms add up."""
    vectors = HashingTF(inputCol=tokens_col, outputCol="__tf", numFeatures=width).transform(docs)
    sparse = F.unwrap_udt("__tf")
    counts = F.arrays_zip(sparse["indices"].alias("bucket"), sparse["values"].alias("n"))
    return vectors.select(doc_col, F.explode(counts).alias("t")).select(
        doc_col, "t.bucket", F.col("t.n").cast("bigint").alias("n"))


def numbered_terms(counts: DataFrame) -> DataFrame:
    """``(term, i)``: the distinct terms of ``counts`` numbered from 0 without gaps.

    Each partition numbers its own terms; one row a partition tells where it starts.
    """
    stored = materialize(counts.select("term").distinct().withColumn("at", F.monotonically_increasing_id()), "terms")
    stored = stored.select("term", F.shiftright("at", 33).alias("part"), F.col("at").bitwiseAND((1 << 33) - 1).alias("at"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return materialize(stored.join(F.broadcast(starts), "part").select("term", (F.col("at") + F.col("start")).alias("i")),
                       "numbered-terms")


def term_vectors(counts: DataFrame, terms: DataFrame, doc_col: str) -> DataFrame:
    """``(doc, features)``: sparse vectors of term counts, with every term of ``terms``
    as a position. The vocabulary is joined, so no single machine has to hold it."""
    entry = F.struct(F.col("i").cast("int").alias("i"), F.col("n").cast("double").alias("n"))
    entries = counts.join(terms, "term").groupBy(doc_col).agg(F.array_sort(F.collect_list(entry)).alias("e"))
    # The stored form of a sparse vector, read back as one.
    parts = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(terms.count()).cast("int").alias("size"),
                     F.col("e.i").alias("indices"), F.col("e.n").alias("values"))
    schema = StructType([entries.schema[doc_col], StructField("features", VectorUDT())])
    return materialize(entries.select(doc_col, parts.alias("features")), "term-vectors", schema)


def tf_idf(counts: DataFrame, docs: DataFrame, doc_col: str) -> DataFrame:
    """``(doc, term, tf_idf)`` with ``n * ln((N + 1) / (df + 1))``.

    N counts every document of ``docs`` (also those without terms). The
    document frequency is one row per term; a term in nearly every document
    is a hot join key, which adaptive execution splits as a skewed partition.
    It can do so only because the frequencies are stored first: an aggregation
    by term within the join would hold the partitions as they are.
    ``counts`` is read twice (for the frequencies and for the join), so pass a
    stored table when it is expensive to compute.
    """
    n_docs = docs.agg(F.count(F.lit(1)).cast("double")).scalar()
    doc_freq = materialize(counts.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "term-frequencies")
    joined = counts.join(doc_freq, "term", "inner")
    weight = F.col("n") * F.log((n_docs + F.lit(1.0)) / (F.col("df") + F.lit(1.0)))
    return joined.select(doc_col, "term", weight.alias("tf_idf"))


def token_stage(text_col: str, tokens_col: str = "tokens") -> SQLTransformer:
    """The tokenizer as a pipeline stage, so saved models carry it."""
    return SQLTransformer(statement=f"SELECT *, {tokenize_sql(text_col)} AS `{tokens_col}` "
                                    "FROM __THIS__")


def text_featurizer(text_col: str, num_features: int = HASH_WIDTH, use_idf: bool = True,
                    features_col: str = "features") -> Pipeline:
    """Tokens -> hashed term counts -> optional IDF."""
    tf_col = "raw_tf" if use_idf else features_col
    stages = [token_stage(text_col), HashingTF(inputCol="tokens", outputCol=tf_col, numFeatures=num_features)]
    if use_idf:
        stages.append(IDF(inputCol=tf_col, outputCol=features_col))
    return Pipeline(stages=stages)
