"""Review text: tokens, term tables, sentiment classifiers and topics.

Text is tokenised by lower-casing and splitting at whitespace (punctuation
and stop words kept). Model features are term counts folded into 2^18 hash
buckets, or kept as rows keyed by term, and scaled by inverse document
frequency. The featuriser is a ``pyspark.ml`` pipeline whose first
stage is the tokenizer, so a saved sentiment model scores raw review text.

Splits are keyed by review id with seed 112, so a review's side depends on
its id alone.
"""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVCModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.labels import rating_label
from shoplens.functions.text import tokenize
from shoplens.operators import evaluation as ev
from shoplens.operators import models as md
from shoplens.operators.features import (HASH_WIDTH, class_count_metadata, hashed_term_counts,
                                         numbered_terms, term_counts, term_vectors, text_featurizer,
                                         tf_idf)
from shoplens.operators.model_tables import margin
from shoplens.operators.ordering import keyed_split
from shoplens.operators.partitioning import fit_on_cached, spread
from shoplens.operators.term_bayes import TermBayes, fit_term_bayes, score_terms
from shoplens.operators.topics import fit_topics, topic_mixtures
from shoplens.plans.features import REVIEW_SAMPLE_SQL, build_review_sample, source_fingerprint
from shoplens.sources.storage import materialize, save_model
from shoplens.sources.tables import PRODUCT_REVIEWS, RetailTables

log = logging.getLogger("shoplens.sentiment")

KEY = "pr_review_id"
TEXT = "pr_content"
SPLIT_SEED = 112
TOPIC_SEED = 112


# ------------------------------------------------------------ tokens and terms

def _reviews(spark: SparkSession, root: str) -> DataFrame:
    """The review table, spread over the cores when it arrives in few files."""
    return spread(RetailTables(spark, root).product_reviews.select(KEY, "pr_rating", TEXT), KEY)


def review_tokens(spark: SparkSession, root: str) -> DataFrame:
    return _reviews(spark, root).select(KEY, tokenize(TEXT).alias("tokens"))


def _sample_tokens(spark: SparkSession, root: str) -> DataFrame:
    sample = build_review_sample(_reviews(spark, root))
    return sample.select(KEY, tokenize(TEXT).alias("tokens"))


def review_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return term_counts(_sample_tokens(spark, root), KEY)


def review_hashed_terms(spark: SparkSession, root: str, width: int = HASH_WIDTH) -> DataFrame:
    return hashed_term_counts(_sample_tokens(spark, root), KEY, width)


def review_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF over the sample. The term counts are stored once, so the
    document frequencies and the weights both scan them instead of
    tokenising every review twice."""
    sample = build_review_sample(RetailTables(spark, root).product_reviews)
    counts = materialize(term_counts(_sample_tokens(spark, root), KEY), "review_term_counts")
    return tf_idf(counts, sample, KEY)


# ------------------------------------------------------------ labelled text

def _with_class_count(df: DataFrame, num_classes: int) -> DataFrame:
    return df.withColumn("label", F.col("label").alias(
        "label", metadata=class_count_metadata("label", num_classes)))


def _labelled(reviews: DataFrame, scheme: str) -> DataFrame:
    """Reviews with a ``label`` and a ``side`` (60 % train, 40 % test); those
    whose rating has no label go."""
    label = rating_label("pr_rating", scheme).cast("double")
    known = reviews.withColumn("label", label).where(F.col("label").isNotNull())
    return keyed_split(known, KEY, (0.6, 0.4), SPLIT_SEED)


# Linear models train on the columns that occur while these are fewer than this.
# Slicing takes time for each column, and with many texts almost all occur.
SLICED_COLUMNS = 1 << 15

# (application, root) -> (review fingerprint, (featuriser, stored features))
_FEATURISED: dict[tuple, tuple] = {}


def review_features(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    """The fitted featuriser and (pr_review_id, pr_rating, features, compact)
    of all sampled reviews, for every job on hashed terms.

    ``compact`` leaves out columns that are zero in every review. They can
    carry no weight in a linear model, which is far smaller without them.

    They are stored once and reused in this application while the review
    files are unchanged, so no later job tokenises the texts again.
    """
    key = (spark.sparkContext.applicationId, root)
    fingerprint = source_fingerprint(spark, root, (PRODUCT_REVIEWS,))
    entry = _FEATURISED.get(key)
    if fingerprint is not None and entry is not None and entry[0] == fingerprint:
        return entry[1]
    sample = build_review_sample(_reviews(spark, root))
    featurizer = text_featurizer(TEXT).fit(sample)
    data = featurizer.transform(sample).select(KEY, "pr_rating", "features")
    occurring = [i for i, n in enumerate(featurizer.stages[-1].docFreq) if n > 0]
    if 0 < len(occurring) < SLICED_COLUMNS:
        data = VectorSlicer(inputCol="features", outputCol="compact", indices=occurring).transform(data)
    else:
        data = data.withColumn("compact", F.col("features"))
    found = featurizer, materialize(data, "text_features")
    if fingerprint is not None:
        _FEATURISED[key] = (fingerprint, found)
    return found


def text_training_data(spark: SparkSession, root: str, scheme: str = "binary", vectors: str = "features"):
    """(featuriser, train, test, class count) for one way to label ratings.

    The document frequencies cover all sampled reviews, those for testing
    and those without a label included.
    """
    featurizer, features = review_features(spark, root)
    num_classes = 2 if scheme == "binary" else 3
    data = _with_class_count(_labelled(features, scheme).select(
        KEY, "label", F.col(vectors).alias("features"), "side"), num_classes)
    return (featurizer, data.where(F.col("side") == "train").drop("side"),
            data.where(F.col("side") == "test").drop("side"), num_classes)


def _bayes(train: DataFrame, num_classes: int):
    """Naive Bayes over the text features, every class present."""
    return md.fit_naive_bayes(train, num_classes, HASH_WIDTH)


def _fit(estimator, train: DataFrame):
    return fit_on_cached(estimator, train)


def _confusion_job(name: str, scored: DataFrame, num_classes: int) -> DataFrame:
    row = ev.accuracy(scored).first()
    log.info("%s: test accuracy %s over %d reviews", name, row["accuracy"], row["n"])
    return ev.confusion_matrix(scored.select("label", "prediction"), list(range(num_classes)))


def sentiment_bayes_binary(spark: SparkSession, root: str) -> DataFrame:
    _, train, test, c = text_training_data(spark, root, "binary")
    return _confusion_job("sentiment_bayes_binary", _bayes(train, c).transform(test), c)


def sentiment_bayes_ternary(spark: SparkSession, root: str) -> DataFrame:
    _, train, test, c = text_training_data(spark, root, "ternary")
    return _confusion_job("sentiment_bayes_ternary", _bayes(train, c).transform(test), c)


def _term_model(spark: SparkSession, root: str) -> tuple[TermBayes, DataFrame]:
    """Naive Bayes over all terms of the training reviews, and the test reviews."""
    sample = _labelled(build_review_sample(_reviews(spark, root)), "binary")
    stored = materialize(sample.select("label", "side", tokenize(TEXT).alias("tokens")), "labelled_tokens")
    model = fit_term_bayes(stored.where(F.col("side") == "train").drop("side"), 2)
    return model, stored.where(F.col("side") == "test").drop("side")


def sentiment_bayes_vocab(spark: SparkSession, root: str) -> DataFrame:
    model, test = _term_model(spark, root)
    return _confusion_job("sentiment_bayes_vocab", materialize(score_terms(test, model), "scored_terms"), 2)


def _accuracy_job(train: DataFrame, test: DataFrame, estimator) -> DataFrame:
    scored = _fit(estimator, train).transform(test)
    n_train = train.agg(F.count(F.lit(1))).scalar()
    return ev.accuracy(scored).select(n_train.alias("n_train"), F.col("n").alias("n_test"),
                                      "accuracy")


def sentiment_logistic_binary(spark: SparkSession, root: str) -> DataFrame:
    _, train, test, _ = text_training_data(spark, root, "binary", "compact")
    return _accuracy_job(train, test, md.logistic(family="binomial"))


def sentiment_logistic_ternary(spark: SparkSession, root: str) -> DataFrame:
    _, train, test, _ = text_training_data(spark, root, "ternary", "compact")
    return _accuracy_job(train, test, md.logistic(family="multinomial"))


def sentiment_svm(spark: SparkSession, root: str) -> DataFrame:
    """Fit, save, reload, and score the test reviews with the reloaded model."""
    _, train, test, _ = text_training_data(spark, root, "binary", "compact")
    model = _fit(md.linear_svm(0.01, intercept=False), train)
    reloaded = LinearSVCModel.load(save_model(model, spark, "sentiment_svm"))
    scored = reloaded.transform(test)
    with_margin = scored.select("label", "prediction", margin(scored).alias("score"))
    n_test = with_margin.agg(F.count(F.lit(1))).scalar()
    by_label = ev.area_under_roc(with_margin, "prediction", out_col="auc_label").scalar()
    by_score = ev.area_under_roc(with_margin, "score", out_col="auc_score")
    return by_score.select(n_test.alias("n_test"), "auc_score", by_label.alias("auc_label"))


# ------------------------------------------------------------ scoring

def sentiment_model(spark: SparkSession, root: str) -> PipelineModel:
    """The binary naive Bayes model with its tokenizer, hashing and IDF."""
    featurizer, train, _, _ = text_training_data(spark, root, "binary")
    return PipelineModel(stages=[*featurizer.stages, _bayes(train, 2)])


def score_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``(pr_review_id, prediction, probability_positive)`` for every review
    whose tokens are non-empty."""
    with_text = reviews.where(F.size(tokenize(TEXT)) > 0).select(KEY, TEXT)
    scored = model.transform(with_text)
    return scored.select(KEY, F.col("prediction"),
                         vector_to_array("probability")[1].alias("probability_positive"))


def sentiment_scoring(spark: SparkSession, root: str) -> DataFrame:
    model = sentiment_model(spark, root)
    return score_reviews(model, _reviews(spark, root))


def sentiment_scoring_vocab(spark: SparkSession, root: str) -> DataFrame:
    """Score every review with text by the vocabulary model whose vocabulary
    and IDF were learned from training reviews only; terms never seen in
    training are ignored."""
    model, _ = _term_model(spark, root)
    tokens = _reviews(spark, root).select(KEY, tokenize(TEXT).alias("tokens")).where(F.size("tokens") > 0)
    positive = 1 / (1 + F.exp(F.col("scores")[0] - F.col("scores")[1]))
    return score_terms(tokens, model).select(KEY, "prediction", positive.alias("probability_positive"))


# ------------------------------------------------------------ topics

def _topic_corpus(spark: SparkSession, root: str) -> DataFrame:
    sample = build_review_sample(_reviews(spark, root))
    docs = sample.where(F.size(tokenize(TEXT)) > 0).select(KEY, TEXT)
    return text_featurizer(TEXT, use_idf=False).fit(docs).transform(docs).select(KEY, "features")


def review_topic_mixtures(spark: SparkSession, root: str, k: int = 3,
                          seed: int = TOPIC_SEED) -> DataFrame:
    """Each sampled review's weight on each of the ``k`` topics (summing to 1
    per review), from the hashed-count topic model."""
    corpus = _topic_corpus(spark, root)
    mixed = topic_mixtures(corpus, KEY, fit_topics(corpus, HASH_WIDTH, k, seed), HASH_WIDTH)
    return mixed.select(KEY, F.posexplode("weights").alias("topic", "weight"))


def review_topics(spark: SparkSession, root: str, k: int = 3, seed: int = TOPIC_SEED) -> DataFrame:
    """Each topic's normalised weight on every hash bucket in the corpus."""
    model = fit_topics(_topic_corpus(spark, root), HASH_WIDTH, k, seed)
    return model.weights().select("topic", F.col("i").alias("bucket"), "weight")


def review_topics_vocab(spark: SparkSession, root: str, k: int = 3, seed: int = TOPIC_SEED,
                        top: int = 10) -> DataFrame:
    """The ``top`` heaviest terms of each topic over the full term vocabulary.

    Ties are broken by term. The vocabulary is a table, and Spark finds the
    heaviest terms of each topic partition by partition.
    """
    counts = materialize(term_counts(_sample_tokens(spark, root), KEY), "review_term_counts")
    terms = numbered_terms(counts)
    model = fit_topics(term_vectors(counts, terms, KEY), terms.count(), k, seed)
    order = Window.partitionBy("topic").orderBy(F.col("weight").desc(), F.col("term").asc())
    ranked = model.weights().join(terms, "i").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("topic", F.col("rank").cast("int"), "term", "weight")


# ---------------------------------------------------- reference SQL (DuckDB)

# The tokenizer in DuckDB: lower-case, drop trailing separators, split.
_SEP = r"'[ \t\n\x0B\f\r]'"
_TRAIL = r"'[ \t\n\x0B\f\r]+$'"
_TOKENS_SQL = (f"CASE WHEN pr_content IS NULL THEN CAST([] AS VARCHAR[]) "
               f"WHEN length(pr_content) > 0 AND length(regexp_replace(lower(pr_content), {_TRAIL}, "
               f"'')) = 0 THEN CAST([] AS VARCHAR[]) "
               f"ELSE regexp_split_to_array(regexp_replace(lower(pr_content), {_TRAIL}, ''), {_SEP}) END")

REVIEW_TOKENS_SQL = f"SELECT pr_review_id, {_TOKENS_SQL} AS tokens FROM product_reviews"

REVIEW_TERM_COUNTS_SQL = f"""
SELECT pr_review_id, term, count(*) AS n
FROM (SELECT pr_review_id, unnest({_TOKENS_SQL}) AS term FROM ({REVIEW_SAMPLE_SQL}) s) t
GROUP BY pr_review_id, term
"""

REVIEW_TF_IDF_SQL = f"""
WITH tc AS ({REVIEW_TERM_COUNTS_SQL}),
nd AS (SELECT count(*) AS n_docs FROM ({REVIEW_SAMPLE_SQL}) s),
df AS (SELECT term, count(*) AS df FROM tc GROUP BY term)
SELECT tc.pr_review_id, tc.term, tc.n * ln((nd.n_docs + 1.0) / (df.df + 1.0)) AS tf_idf
FROM tc JOIN df ON tc.term = df.term, nd
"""

# Naive Bayes on the training vocabulary with training-only IDF. The model
# tables are shared by the held-out confusion matrix and by scoring every
# review; terms outside the vocabulary are ignored.
_VOCAB_BAYES_MODEL_SQL = f"""
WITH s AS (SELECT pr_review_id AS id,
                  CASE WHEN pr_rating IN (1, 2, 3) THEN 0.0 WHEN pr_rating IN (4, 5) THEN 1.0 END
                    AS label,
                  {_TOKENS_SQL} AS tokens
           FROM ({REVIEW_SAMPLE_SQL}) r),
k AS (SELECT *, CAST(('0x' || substr(md5('112:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT)
                / 4294967296.0 AS u FROM s WHERE label IS NOT NULL),
tr AS (SELECT id, label FROM k WHERE u < 0.6),
te AS (SELECT id, label FROM k WHERE u >= 0.6),
tc AS (SELECT id, term, count(*) AS n FROM (SELECT id, unnest(tokens) AS term FROM k) t
       GROUP BY id, term),
ntr AS (SELECT count(*) AS m FROM tr),
idf AS (SELECT tc.term, ln((ntr.m + 1.0) / (count(*) + 1.0)) AS w
        FROM tc JOIN tr ON tc.id = tr.id, ntr GROUP BY tc.term, ntr.m),
v AS (SELECT count(*) AS size FROM idf),
x AS (SELECT tc.id, tc.term, tc.n * idf.w AS x FROM tc JOIN idf ON tc.term = idf.term),
cls AS (SELECT c FROM (VALUES (0.0), (1.0)) t(c)),
nc AS (SELECT cls.c, count(tr.id) AS n_c FROM cls LEFT JOIN tr ON tr.label = cls.c GROUP BY cls.c),
wt AS (SELECT tr.label AS c, x.term, sum(x.x) AS w FROM x JOIN tr ON x.id = tr.id
       GROUP BY tr.label, x.term),
tot AS (SELECT cls.c, coalesce(sum(wt.w), 0.0) AS w FROM cls LEFT JOIN wt ON wt.c = cls.c
        GROUP BY cls.c)
"""


def _vocab_bayes_scores_sql(docs: str) -> str:
    """Class scores ``s`` of the documents ``docs`` (columns id, label)."""
    return f"""
sc AS (SELECT d.id, d.label, cls.c,
              ln((nc.n_c + 1.0) / ((SELECT m FROM ntr) + 2.0))
              + coalesce((SELECT sum(x.x * ln((coalesce(wt.w, 0.0) + 1.0) / (tot.w + v.size)))
                          FROM x LEFT JOIN wt ON wt.term = x.term AND wt.c = cls.c
                          WHERE x.id = d.id), 0.0) AS s
       FROM ({docs}) d, cls JOIN nc ON nc.c = cls.c JOIN tot ON tot.c = cls.c, v),
p AS (SELECT id, label, max(CASE WHEN c = 0.0 THEN s END) AS s0,
             max(CASE WHEN c = 1.0 THEN s END) AS s1 FROM sc GROUP BY id, label)
"""


SENTIMENT_BAYES_VOCAB_SQL = _VOCAB_BAYES_MODEL_SQL + "," + _vocab_bayes_scores_sql(
    "SELECT id, label FROM te") + """,
g AS (SELECT l.v AS label, q.v AS prediction FROM (VALUES (0.0), (1.0)) l(v),
      (VALUES (0.0), (1.0)) q(v)),
pp AS (SELECT label, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction FROM p)
SELECT CAST(g.label AS DOUBLE) AS label, CAST(g.prediction AS DOUBLE) AS prediction,
       count(pp.label) AS n
FROM g LEFT JOIN pp ON pp.label = g.label AND pp.prediction = g.prediction
GROUP BY g.label, g.prediction
"""

# Every review whose tokens are non-empty, scored by the same model.
SENTIMENT_SCORING_VOCAB_SQL = (
    _VOCAB_BAYES_MODEL_SQL.replace(
        "tc AS (SELECT id, term, count(*) AS n FROM (SELECT id, unnest(tokens) AS term FROM k) t",
        "a AS (SELECT pr_review_id AS id, " + _TOKENS_SQL.replace("pr_content", "r.pr_content")
        + " AS tokens FROM product_reviews r),\n"
        "tc AS (SELECT id, term, count(*) AS n FROM (SELECT id, unnest(tokens) AS term FROM a) t")
    + "," + _vocab_bayes_scores_sql("SELECT id, NULL AS label FROM a WHERE len(tokens) > 0") + """
SELECT id AS pr_review_id, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction,
       1.0 / (1.0 + exp(s0 - s1)) AS probability_positive
FROM p
""")

# Naive Bayes on hashed term counts (2^18 buckets) with IDF over the whole
# sample, as sentiment_bayes_binary computes it. It calls term_bucket(term),
# the HashingTF bucket of a term, which the caller registers in DuckDB.
SENTIMENT_BAYES_BINARY_SQL = f"""
WITH s AS (SELECT pr_review_id AS id,
                  CASE WHEN pr_rating IN (1, 2, 3) THEN 0.0 WHEN pr_rating IN (4, 5) THEN 1.0 END
                    AS label,
                  {_TOKENS_SQL} AS tokens
           FROM ({REVIEW_SAMPLE_SQL}) r),
k AS (SELECT *, CAST(('0x' || substr(md5('112:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT)
                / 4294967296.0 AS u FROM s WHERE label IS NOT NULL),
tr AS (SELECT id, label FROM k WHERE u < 0.6),
te AS (SELECT id, label FROM k WHERE u >= 0.6),
terms AS (SELECT id, term, count(*) AS n FROM (SELECT id, unnest(tokens) AS term FROM s) t
          GROUP BY id, term),
tc AS (SELECT id, term_bucket(term) AS term, sum(n) AS n FROM terms GROUP BY id, term_bucket(term)),
nd AS (SELECT count(*) AS m FROM s),
idf AS (SELECT tc.term, ln((nd.m + 1.0) / (count(*) + 1.0)) AS w FROM tc, nd GROUP BY tc.term, nd.m),
ntr AS (SELECT count(*) AS m FROM tr),
v AS (SELECT {HASH_WIDTH} AS size),
x AS (SELECT tc.id, tc.term, tc.n * idf.w AS x FROM tc JOIN idf ON tc.term = idf.term),
cls AS (SELECT c FROM (VALUES (0.0), (1.0)) t(c)),
nc AS (SELECT cls.c, count(tr.id) AS n_c FROM cls LEFT JOIN tr ON tr.label = cls.c GROUP BY cls.c),
wt AS (SELECT tr.label AS c, x.term, sum(x.x) AS w FROM x JOIN tr ON x.id = tr.id
       GROUP BY tr.label, x.term),
tot AS (SELECT cls.c, coalesce(sum(wt.w), 0.0) AS w FROM cls LEFT JOIN wt ON wt.c = cls.c
        GROUP BY cls.c),
{_vocab_bayes_scores_sql("SELECT id, label FROM te").strip()},
g AS (SELECT l.v AS label, q.v AS prediction FROM (VALUES (0.0), (1.0)) l(v),
      (VALUES (0.0), (1.0)) q(v)),
pp AS (SELECT label, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction FROM p)
SELECT CAST(g.label AS DOUBLE) AS label, CAST(g.prediction AS DOUBLE) AS prediction,
       count(pp.label) AS n
FROM g LEFT JOIN pp ON pp.label = g.label AND pp.prediction = g.prediction
GROUP BY g.label, g.prediction
"""

# Every review with tokens scored by that hashed model. A bucket that no
# sampled review contains keeps IDF ln(N + 1), as Spark's IDF gives it.
SENTIMENT_SCORING_SQL = f"""
WITH s AS (SELECT pr_review_id AS id,
                  CASE WHEN pr_rating IN (1, 2, 3) THEN 0.0 WHEN pr_rating IN (4, 5) THEN 1.0 END
                    AS label
           FROM ({REVIEW_SAMPLE_SQL}) r),
k AS (SELECT *, CAST(('0x' || substr(md5('112:' || CAST(id AS VARCHAR)), 1, 8)) AS BIGINT)
                / 4294967296.0 AS u FROM s WHERE label IS NOT NULL),
tr AS (SELECT id, label FROM k WHERE u < 0.6),
a AS (SELECT pr_review_id AS id, {_TOKENS_SQL} AS tokens FROM product_reviews),
terms AS (SELECT id, term, count(*) AS n FROM (SELECT id, unnest(tokens) AS term FROM a) t
          GROUP BY id, term),
tc_all AS (SELECT id, term_bucket(term) AS term, sum(n) AS n FROM terms
           GROUP BY id, term_bucket(term)),
tc AS (SELECT * FROM tc_all WHERE id IN (SELECT id FROM s)),
nd AS (SELECT count(*) AS m FROM s),
idf AS (SELECT tc.term, ln((nd.m + 1.0) / (count(*) + 1.0)) AS w FROM tc, nd GROUP BY tc.term, nd.m),
ntr AS (SELECT count(*) AS m FROM tr),
v AS (SELECT {HASH_WIDTH} AS size),
x AS (SELECT tc_all.id, tc_all.term, tc_all.n * coalesce(idf.w, ln(nd.m + 1.0)) AS x
      FROM tc_all LEFT JOIN idf ON tc_all.term = idf.term, nd),
cls AS (SELECT c FROM (VALUES (0.0), (1.0)) t(c)),
nc AS (SELECT cls.c, count(tr.id) AS n_c FROM cls LEFT JOIN tr ON tr.label = cls.c GROUP BY cls.c),
wt AS (SELECT tr.label AS c, x.term, sum(x.x) AS w FROM x JOIN tr ON x.id = tr.id
       GROUP BY tr.label, x.term),
tot AS (SELECT cls.c, coalesce(sum(wt.w), 0.0) AS w FROM cls LEFT JOIN wt ON wt.c = cls.c
        GROUP BY cls.c),
{_vocab_bayes_scores_sql("SELECT id, NULL AS label FROM a WHERE len(tokens) > 0").strip()}
SELECT id AS pr_review_id, CASE WHEN s1 > s0 THEN 1.0 ELSE 0.0 END AS prediction,
       1.0 / (1.0 + exp(s0 - s1)) AS probability_positive
FROM p
"""
