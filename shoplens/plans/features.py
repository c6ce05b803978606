"""The four feature tables every model reads, and their building blocks.

* ``customer_class_profile``: per loyalty customer, purchased lines in item
  classes 1..16 over the listed categories (clustering input).
* ``category_clicks``: per web customer, clicks in categories 0..19.
* ``category_affinity``: interest in category 0 (clicks above the mean) with
  the clicks in categories 1..19 as features (classification input).
* ``labeled_reviews``: a repeatable 60% review sample with a two-class
  sentiment label (text classification input).

Each ``build_*`` function is a lazy DataFrame plan over DataFrames; each job
``name(spark, root)`` reads the source tables under ``root``, stores the
table under the work folder and returns the stored table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.labels import modulo_sample, rating_label, threshold_label
from shoplens.operators.aggregates import count_pivot, matrix_shape as shape_of
from shoplens.operators.joins import join_sales_items
from shoplens.sources.storage import store_table
from shoplens.sources.tables import (PRODUCT_ITEMS, PRODUCT_REVIEWS, STORE_SALES,
                                     WEB_CLICKSTREAMS, RetailTables, table_path)

# The category names whose sales count towards a class profile.
LISTED_CATEGORIES = tuple(f"cat#{i:02d}" for i in range(1, 16))
# The earlier published category list, kept so that its results can be
# reproduced: it names 'cat#013', which matches no category, so cat#13 is
# left out.
LITERAL_CATEGORIES = ("cat#01", "cat#02", "cat#03", "cat#04", "cat#05", "cat#06", "cat#07",
                      "cat#08", "cat#09", "cat#10", "cat#11", "cat#12", "cat#013", "cat#14",
                      "cat#15")
PROFILE_CLASSES = tuple(range(1, 17))
CLICK_CATEGORIES = tuple(range(0, 20))
# A fixed interest threshold, the alternative to the computed mean used by
# the earlier published classification results.
LITERAL_INTEREST_THRESHOLD = 3.871510156577754
PROFILE_FEATURES = tuple(f"id{k}" for k in PROFILE_CLASSES)
AFFINITY_FEATURES = tuple(f"clicks_in_{k}" for k in range(1, 20))

PROFILE_TABLE = "customer_class_profile"
CLICKS_TABLE = "category_clicks"
AFFINITY_TABLE = "category_affinity"
REVIEWS_TABLE = "labeled_reviews"

SALES_ITEM_COLUMNS = ("ss_transaction_id", "ss_customer_id", "ss_item_id",
                      "i_class_id", "i_category_name")


# ---------------------------------------------------------------- builders

def build_sales_items(sales: DataFrame, items: DataFrame) -> DataFrame:
    """Sales lines with their item's class and category name."""
    lines = sales.select("ss_transaction_id", "ss_customer_id", "ss_item_id")
    return join_sales_items(lines, items).select(*SALES_ITEM_COLUMNS)


def build_listed_sales(sales: DataFrame, items: DataFrame,
                       categories: Sequence[str] = LISTED_CATEGORIES) -> DataFrame:
    """Sales lines of known customers whose item is in a listed category.

    The category filter is applied to the catalog before the join, so the
    broadcast side holds only listed items; the customer filter reaches the
    Parquet scan of the sales.
    """
    listed_items = items.where(F.col("i_category_name").isin(list(categories)))
    known = sales.where(F.col("ss_customer_id").isNotNull())
    return build_sales_items(known, listed_items)


def build_class_profile(sales: DataFrame, items: DataFrame,
                        categories: Sequence[str] = LISTED_CATEGORIES,
                        min_lines_above: int = 3) -> DataFrame:
    """Lines per customer in classes 1..16, for customers with more than
    ``min_lines_above`` listed lines of any class."""
    lines = build_listed_sales(sales, items, categories)
    return count_pivot(lines, "ss_customer_id", "i_class_id", PROFILE_CLASSES, "id",
                       key_alias="cid", min_rows_above=min_lines_above,
                       count_col="ss_item_id")


def build_category_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per customer (NULL is one group) in categories 0..19."""
    return count_pivot(clicks, "wl_customer_id", "i_category_id", CLICK_CATEGORIES,
                       "clicks_in_")


def click_mean_of(click_table: DataFrame) -> DataFrame:
    """One row: customers of the click table and their mean category-0 clicks."""
    return click_table.agg(F.count(F.lit(1)).alias("n_customers"),
                           F.avg(F.col("clicks_in_0").cast("double")).alias("mean_clicks_in_0"))


def build_category_affinity(click_table: DataFrame, threshold: float | None = None,
                            as_double: bool = False) -> DataFrame:
    """Interest label from category-0 clicks and clicks 1..19 as features.

    Without ``threshold`` the mean of ``clicks_in_0`` is the threshold; it is
    a scalar subquery that Spark computes before labelling.
    """
    if threshold is None:
        cut = click_table.agg(F.avg(F.col("clicks_in_0").cast("double"))).scalar()
    else:
        cut = F.lit(float(threshold))
    label = threshold_label("clicks_in_0", cut, as_double=as_double).alias("interest")
    return click_table.select("wl_customer_id", label, *AFFINITY_FEATURES)


def build_category_interest(click_table: DataFrame) -> DataFrame:
    """Long form ``(wl_customer_id, category, clicks, interest)`` for every
    category 0..19: interest is 1 when the customer's clicks in that category
    exceed the mean over all customers of the click table.

    The twenty means come from one aggregation, used as a single scalar
    subquery; each customer row becomes twenty rows without a shuffle.
    """
    means = click_table.agg(F.array(*[F.avg(F.col(f"clicks_in_{k}").cast("double"))
                                      for k in CLICK_CATEGORIES])).scalar()
    pairs = F.explode(F.array(*[
        F.struct(F.lit(k).alias("category"), F.col(f"clicks_in_{k}").alias("clicks"))
        for k in CLICK_CATEGORIES]))
    long = click_table.select("wl_customer_id", pairs.alias("p"), means.alias("__means"))
    interest = threshold_label(F.col("p.clicks"), F.element_at("__means", F.col("p.category") + 1))
    return long.select("wl_customer_id", F.col("p.category").cast("int").alias("category"),
                       F.col("p.clicks").alias("clicks"), interest.cast("int").alias("interest"))


def build_review_sample(reviews: DataFrame, mod: int = 5, keep: Sequence[int] = (1, 2, 3)) -> DataFrame:
    return (reviews.where(modulo_sample("pr_review_id", mod, keep))
            .select("pr_review_id", "pr_rating", "pr_content"))


def build_rating_labels(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        "pr_review_id",
        rating_label("pr_rating", "binary").cast("int").alias("label_binary"),
        rating_label("pr_rating", "ternary").cast("int").alias("label_ternary"),
        rating_label("pr_rating", "named").alias("label_named"))


def build_labeled_reviews(reviews: DataFrame) -> DataFrame:
    """The 60% sample with the binary label as the text '0' or '1'."""
    sample = build_review_sample(reviews)
    return sample.select("pr_review_id",
                         rating_label("pr_rating", "binary").cast("string").alias("pr_r_rating"),
                         "pr_content")


# ------------------------------------------------------- stored table reuse
# Model jobs read the feature tables. Rebuilding a table for every model
# would re-aggregate all raw facts each time; instead the table stored by the
# last build in this application is reused while its source files are
# unchanged. The check is one small job over the file listing: the number of
# files and an order-free digest of (path, modification time, length).

# Tasks that digest the listing, however many files there are.
LISTING_TASKS = 64

# (application, root, table name) -> (source fingerprint, stored table)
_STORED: dict[tuple, tuple] = {}


def source_fingerprint(spark: SparkSession, root: str | None, tables: Sequence[str]):
    if root is None:
        return None
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
               .load([table_path(root, t) for t in tables])
               .select("path", "modificationTime", "length").coalesce(LISTING_TASKS))
    row = listing.agg(F.count(F.lit(1)).alias("n"),
                      F.bit_xor(F.xxhash64("path", "modificationTime", "length")).alias("h")).first()
    return (row["n"], row["h"])


def remember_stored(spark: SparkSession, root: str | None, name: str, sources: Sequence[str],
                    make) -> DataFrame:
    """Build and store a table with ``make()`` and remember it for reuse.

    The fingerprint is taken before the sources are read, so a file that
    changes during the build makes the next reader rebuild rather than reuse.
    """
    fingerprint = source_fingerprint(spark, root, sources)
    table = make()
    if fingerprint is not None:
        _STORED[(spark.sparkContext.applicationId, root, name)] = (fingerprint, table)
    return table


def stored_or_build(spark: SparkSession, root: str | None, name: str, sources: Sequence[str],
                    build) -> DataFrame:
    """The stored table ``name`` if it was built from the current sources in
    this application, else ``build(spark, root)`` (which stores it)."""
    entry = _STORED.get((spark.sparkContext.applicationId, root, name))
    if entry is not None and entry[0] == source_fingerprint(spark, root, sources):
        return entry[1]
    return build(spark, root)


# -------------------------------------------------------------------- jobs

def sales_item_join(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return build_sales_items(t.store_sales, t.product_items)


def listed_category_sales(spark: SparkSession, root: str,
                          categories: Sequence[str] = LISTED_CATEGORIES) -> DataFrame:
    t = RetailTables(spark, root)
    return build_listed_sales(t.store_sales, t.product_items, categories)


def customer_class_profile(spark: SparkSession, root: str,
                           categories: Sequence[str] = LISTED_CATEGORIES,
                           tables: RetailTables | None = None) -> DataFrame:
    """Build and store the clustering feature table."""
    t = tables or RetailTables(spark, root)

    def make() -> DataFrame:
        return store_table(build_class_profile(t.store_sales, t.product_items, categories),
                           PROFILE_TABLE)

    if tuple(categories) != LISTED_CATEGORIES:
        return make()
    return remember_stored(spark, root, PROFILE_TABLE, (STORE_SALES, PRODUCT_ITEMS), make)


def customer_class_profile_literal(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return build_class_profile(t.store_sales, t.product_items, LITERAL_CATEGORIES)


def category_clicks(spark: SparkSession, root: str,
                    tables: RetailTables | None = None) -> DataFrame:
    """Build and store the click feature table."""
    t = tables or RetailTables(spark, root)
    return remember_stored(spark, root, CLICKS_TABLE, (WEB_CLICKSTREAMS,),
                   lambda: store_table(build_category_clicks(t.web_clickstreams), CLICKS_TABLE))


def click_mean(spark: SparkSession, root: str) -> DataFrame:
    t = RetailTables(spark, root)
    return click_mean_of(build_category_clicks(t.web_clickstreams))


def category_affinity(spark: SparkSession, root: str,
                      tables: RetailTables | None = None) -> DataFrame:
    """Store the click table, label it by its mean and store the result."""
    return remember_stored(spark, root, AFFINITY_TABLE, (WEB_CLICKSTREAMS,),
                   lambda: store_table(build_category_affinity(category_clicks(spark, root, tables)),
                                       AFFINITY_TABLE))


def category_affinity_literal(spark: SparkSession, root: str,
                              threshold: float = LITERAL_INTEREST_THRESHOLD) -> DataFrame:
    t = RetailTables(spark, root)
    return build_category_affinity(build_category_clicks(t.web_clickstreams),
                                   threshold=threshold, as_double=True)


def category_interest_labels(spark: SparkSession, root: str) -> DataFrame:
    """Interest labels for all twenty categories from the stored click table."""
    return build_category_interest(clicks_table(spark, root))


def review_sample(spark: SparkSession, root: str) -> DataFrame:
    return build_review_sample(RetailTables(spark, root).product_reviews)


def rating_labels(spark: SparkSession, root: str) -> DataFrame:
    return build_rating_labels(RetailTables(spark, root).product_reviews)


def labeled_reviews(spark: SparkSession, root: str,
                    tables: RetailTables | None = None) -> DataFrame:
    """Build and store the review classification table."""
    t = tables or RetailTables(spark, root)
    return remember_stored(spark, root, REVIEWS_TABLE, (PRODUCT_REVIEWS,),
                   lambda: store_table(build_labeled_reviews(t.product_reviews), REVIEWS_TABLE))


def build_feature_tables(spark: SparkSession, root: str | None = None) -> DataFrame:
    """Refresh the source tables and store all four feature tables.

    Returns one row per stored table with its row count.
    """
    t = RetailTables(spark, root, refresh=True)
    stored = [customer_class_profile(spark, root, tables=t)]
    clicks = category_clicks(spark, root, tables=t)
    stored.append(clicks)
    stored.append(remember_stored(spark, root, AFFINITY_TABLE, (WEB_CLICKSTREAMS,),
                                  lambda: store_table(build_category_affinity(clicks), AFFINITY_TABLE)))
    stored.append(labeled_reviews(spark, root, tables=t))
    names = [PROFILE_TABLE, CLICKS_TABLE, AFFINITY_TABLE, REVIEWS_TABLE]
    counts = [(name, df.count()) for name, df in zip(names, stored)]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column counts of the three model input tables."""
    t = RetailTables(spark, root)
    profile = build_class_profile(t.store_sales, t.product_items)
    affinity = build_category_affinity(build_category_clicks(t.web_clickstreams))
    reviews = build_labeled_reviews(t.product_reviews)
    return (shape_of(profile, PROFILE_TABLE)
            .unionByName(shape_of(affinity, AFFINITY_TABLE))
            .unionByName(shape_of(reviews, REVIEWS_TABLE)))


def profile_table(spark: SparkSession, root: str | None) -> DataFrame:
    """The stored class profiles, rebuilt only if the sources changed."""
    return stored_or_build(spark, root, PROFILE_TABLE, (STORE_SALES, PRODUCT_ITEMS),
                           customer_class_profile)


def clicks_table(spark: SparkSession, root: str | None) -> DataFrame:
    """The stored click table, rebuilt only if the clicks changed."""
    return stored_or_build(spark, root, CLICKS_TABLE, (WEB_CLICKSTREAMS,), category_clicks)


def affinity_table(spark: SparkSession, root: str | None) -> DataFrame:
    """The stored labelled click table, rebuilt only if the clicks changed."""
    return stored_or_build(spark, root, AFFINITY_TABLE, (WEB_CLICKSTREAMS,), category_affinity)


def reviews_table(spark: SparkSession, root: str | None) -> DataFrame:
    """The stored review classification table, rebuilt only if reviews changed."""
    return stored_or_build(spark, root, REVIEWS_TABLE, (PRODUCT_REVIEWS,), labeled_reviews)


# ---------------------------------------------------- reference SQL (DuckDB)
# The same tables stated in plain SQL over views named like the source
# tables; the tests compare each job with its statement.

def _sql_list(values: Sequence[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


SALES_ITEM_JOIN_SQL = """
SELECT s.ss_transaction_id, s.ss_customer_id, s.ss_item_id, i.i_class_id, i.i_category_name
FROM store_sales s JOIN product_items i ON s.ss_item_id = i.i_item_id
"""

LISTED_CATEGORY_SALES_SQL = SALES_ITEM_JOIN_SQL + f"""
WHERE s.ss_customer_id IS NOT NULL AND i.i_category_name IN ({_sql_list(LISTED_CATEGORIES)})
"""


def _class_profile_sql(categories: Sequence[str]) -> str:
    counts = ", ".join(f"count(CASE WHEN i.i_class_id = {k} THEN 1 END) AS id{k}"
                       for k in PROFILE_CLASSES)
    return f"""
SELECT s.ss_customer_id AS cid, {counts}
FROM store_sales s JOIN product_items i ON s.ss_item_id = i.i_item_id
WHERE i.i_category_name IN ({_sql_list(categories)}) AND s.ss_customer_id IS NOT NULL
GROUP BY s.ss_customer_id HAVING count(s.ss_item_id) > 3
"""


CUSTOMER_CLASS_PROFILE_SQL = _class_profile_sql(LISTED_CATEGORIES)
CUSTOMER_CLASS_PROFILE_LITERAL_SQL = _class_profile_sql(LITERAL_CATEGORIES)

CATEGORY_CLICKS_SQL = "SELECT wl_customer_id, " + ", ".join(
    f"count(CASE WHEN i_category_id = {k} THEN 1 END) AS clicks_in_{k}" for k in CLICK_CATEGORIES
) + " FROM web_clickstreams GROUP BY wl_customer_id"

CLICK_MEAN_SQL = f"""
SELECT count(*) AS n_customers, avg(clicks_in_0) AS mean_clicks_in_0
FROM ({CATEGORY_CLICKS_SQL}) c
"""

_FEATURE_LIST = ", ".join(AFFINITY_FEATURES)

CATEGORY_AFFINITY_SQL = f"""
WITH c AS ({CATEGORY_CLICKS_SQL})
SELECT wl_customer_id,
       CAST(CASE WHEN clicks_in_0 > (SELECT avg(clicks_in_0) FROM c) THEN 1 ELSE 0 END AS INTEGER)
         AS interest,
       {_FEATURE_LIST}
FROM c
"""

CATEGORY_AFFINITY_LITERAL_SQL = f"""
WITH c AS ({CATEGORY_CLICKS_SQL})
SELECT wl_customer_id,
       CAST(CASE WHEN clicks_in_0 > {LITERAL_INTEREST_THRESHOLD!r} THEN 1.0 ELSE 0.0 END AS DOUBLE)
         AS interest,
       {_FEATURE_LIST}
FROM c
"""

REVIEW_SAMPLE_SQL = """
SELECT pr_review_id, pr_rating, pr_content FROM product_reviews
WHERE ((pr_review_id % 5) + 5) % 5 IN (1, 2, 3)
"""

RATING_LABELS_SQL = """
SELECT pr_review_id,
       CASE WHEN pr_rating IN (1, 2, 3) THEN 0 WHEN pr_rating IN (4, 5) THEN 1 END AS label_binary,
       CASE WHEN pr_rating IN (1, 2) THEN 0 WHEN pr_rating = 3 THEN 1
            WHEN pr_rating IN (4, 5) THEN 2 END AS label_ternary,
       CASE WHEN pr_rating IN (1, 2) THEN 'NEG' WHEN pr_rating = 3 THEN 'NEU'
            WHEN pr_rating IN (4, 5) THEN 'POS' END AS label_named
FROM product_reviews
"""

LABELED_REVIEWS_SQL = f"""
SELECT pr_review_id,
       CASE WHEN pr_rating IN (1, 2, 3) THEN '0' WHEN pr_rating IN (4, 5) THEN '1' END
         AS pr_r_rating,
       pr_content
FROM ({REVIEW_SAMPLE_SQL}) r
"""

MATRIX_SHAPE_SQL = f"""
SELECT 'customer_class_profile' AS table_name, count(*) AS rows, 17 AS cols
FROM ({CUSTOMER_CLASS_PROFILE_SQL}) p
UNION ALL
SELECT 'category_affinity', count(*), 21 FROM ({CATEGORY_CLICKS_SQL}) c
UNION ALL
SELECT 'labeled_reviews', count(*), 3 FROM ({REVIEW_SAMPLE_SQL}) r
"""

BUILD_FEATURE_TABLES_SQL = f"""
SELECT 'customer_class_profile' AS table_name, count(*) AS rows
FROM ({CUSTOMER_CLASS_PROFILE_SQL}) p
UNION ALL SELECT 'category_clicks', count(*) FROM ({CATEGORY_CLICKS_SQL}) c
UNION ALL SELECT 'category_affinity', count(*) FROM ({CATEGORY_CLICKS_SQL}) c
UNION ALL SELECT 'labeled_reviews', count(*) FROM ({REVIEW_SAMPLE_SQL}) r
"""

CATEGORY_INTEREST_LABELS_SQL = f"""
WITH c AS ({CATEGORY_CLICKS_SQL}),
m AS (SELECT {", ".join(f"avg(clicks_in_{k}) AS m{k}" for k in CLICK_CATEGORIES)} FROM c)
""" + " UNION ALL ".join(
    f"SELECT wl_customer_id, {k} AS category, clicks_in_{k} AS clicks, "
    f"CAST(CASE WHEN clicks_in_{k} > m.m{k} THEN 1 ELSE 0 END AS INTEGER) AS interest FROM c, m"
    for k in CLICK_CATEGORIES)

