"""What unhappy buyers write about: terms that mark negative reviews.

Terms are compared within each item category, since the words of a category
("sole", "battery") would otherwise hide what its buyers complain about.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import tokenize
from shoplens.operators.association import attracts, log_likelihood, top_ranked
from shoplens.operators.joins import sized_broadcast
from shoplens.operators.partitioning import spread
from shoplens.plans.recommendations import log_likelihood_sql
from shoplens.plans.sentiment import REVIEW_TOKENS_SQL
from shoplens.sources.storage import materialize
from shoplens.sources.tables import RetailTables

TOP = 10
NEGATIVE_RATINGS = (1, 2)
POSITIVE_RATINGS = (4, 5)


def build_complaint_terms(reviews: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """``(i_category_id, rank, term, negative, positive, strength)``.

    ``negative`` and ``positive`` count the reviews of each kind that hold the
    term, once each. Terms stay rows throughout; only the review counts of the
    categories are small enough to be broadcast.
    """
    known = items.where(F.col("i_category_id").isNotNull())
    rated = reviews.where(F.col("pr_rating").isin(*NEGATIVE_RATINGS, *POSITIVE_RATINGS)).join(
        sized_broadcast(known.select(F.col("i_item_id").alias("pr_item_id"), "i_category_id")), "pr_item_id")
    kind = F.col("pr_rating").isin(*NEGATIVE_RATINGS).alias("unhappy")
    held = materialize(rated.select("i_category_id", kind, F.array_distinct(tokenize("pr_content")).alias("terms")),
                       "review-terms")
    sizes = held.groupBy("i_category_id").agg(F.count(F.lit(1)).alias("reviews"),
                                              F.count_if("unhappy").alias("all_negative"))
    terms = held.select("i_category_id", "unhappy", F.explode("terms").alias("term")).where(F.col("term") != "")
    counted = terms.groupBy("i_category_id", "term").agg(F.count_if("unhappy").alias("negative"),
                                                         F.count_if(~F.col("unhappy")).alias("positive"))
    cells = (F.col("negative"), F.col("all_negative"), F.col("negative") + F.col("positive"), F.col("reviews"))
    typical = counted.join(sized_broadcast(sizes), "i_category_id").where(attracts(*cells)).withColumn(
        "strength", F.round(log_likelihood(*cells), 3))
    return top_ranked(typical, "i_category_id", "strength", "term", top).select(
        "i_category_id", "rank", "term", "negative", "positive", "strength")


def complaint_terms(spark: SparkSession, root: str | None, top: int = TOP) -> DataFrame:
    t = RetailTables(spark, root)
    reviews = spread(t.product_reviews.select("pr_review_id", "pr_item_id", "pr_rating", "pr_content"), "pr_review_id")
    return build_complaint_terms(reviews, t.product_items, top)


# ---------------------------------------------------- reference SQL (DuckDB)

COMPLAINT_TERMS_SQL = f"""
WITH r AS (SELECT i.i_category_id AS g, p.pr_rating <= 2 AS unhappy, list_distinct(t.tokens) AS terms
           FROM product_reviews p JOIN product_items i ON i.i_item_id = p.pr_item_id
           JOIN ({REVIEW_TOKENS_SQL}) t ON t.pr_review_id = p.pr_review_id
           WHERE i.i_category_id IS NOT NULL AND p.pr_rating IN (1, 2, 4, 5)),
s AS (SELECT g, count(*) AS n, count(*) FILTER (WHERE unhappy) AS bad FROM r GROUP BY g),
u AS (SELECT g, unhappy, unnest(terms) AS term FROM r),
c AS (SELECT g, term, count(*) FILTER (WHERE unhappy) AS negative, count(*) FILTER (WHERE NOT unhappy) AS positive
      FROM u WHERE term <> '' GROUP BY g, term),
k AS (SELECT g, term, negative, positive,
             {log_likelihood_sql("negative", "bad", "(negative + positive)", "n")} AS strength
      FROM c JOIN s USING (g) WHERE negative * n > bad * (negative + positive))
SELECT g AS i_category_id, CAST(row_number() OVER (PARTITION BY g ORDER BY strength DESC, term) AS INTEGER) AS rank,
       term, negative, positive, strength
FROM k QUALIFY rank <= {TOP}
"""
