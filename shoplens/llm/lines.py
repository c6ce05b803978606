"""Removal of lines that repeat or nearly repeat an earlier line.

The work is an exact set-similarity join of lines, made of DataFrame
operations only. A line is the set of its word shingles. Two similar lines
share several of their first shingles in any fixed order. A first pass orders
them by the hash of their first word, so that it builds only those few, and
leaves the lines that share enough. These are joined with all their shingles in
order of rarity, under filters on position and length, and every candidate is
verified by its Jaccard similarity.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.set_join import SHARED_PART, may_have_partner, similar_to_earlier
from shoplens.sources.storage import materialize, stored_for_now


# What a split at line ends leaves of white space.
_SPACE = " \t\x0b\f\r"


def _normal(line: Column) -> Column:
    return F.btrim(F.lower(line), F.lit(_SPACE))


def _word_hashes(line: Column) -> Column:
    return F.transform(F.split(_normal(line), f"[{_SPACE}]+"), lambda word: F.xxhash64(word))


def _places(size: int) -> Column:
    """How many runs of ``size`` of ``words`` there are. Fewer words are one run
    of them all; a line without words has none."""
    return F.when(F.get("words", F.lit(0)) == F.xxhash64(F.lit("")), 0).otherwise(
        F.greatest(F.size("words") - size + 1, F.lit(1)))


def _shingles_at(places: Column, size: int) -> Column:
    """Hashes of the distinct runs of ``size`` of ``words`` that start at ``places``."""
    return F.array_distinct(F.transform(places, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(-1, size - 1)))))


def _early_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, first, at, node, least, early) of all lines.

    ``node`` stands for the line. ``early`` has its first shingles in order of their
    first word's hash, and ``least`` the number that it shares with any similar
    line, as ``may_have_partner`` wants them. Without words ``early`` is null.
    """
    lines = (texts.select("key", "first", F.posexplode(F.split("text", "\n")).alias("at", "line"))
             .select("key", "first", "at", F.xxhash64(_normal(F.col("line"))).alias("node"),
                     _word_hashes(F.col("line")).alias("words")))
    n = _places(size)
    # Shingles may repeat in a line. It has at least as many as they have first words.
    opened = lines.withColumn("openings", F.sort_array(F.array_distinct(F.slice("words", F.lit(1), n))))
    needed = n - F.ceil(n * percent / 100) + F.greatest(F.lit(1), F.floor(n / SHARED_PART))
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.size("openings") * percent / 100) / SHARED_PART))
    every = F.sequence(F.lit(1), n)
    # With fewer different first words than that, all shingles are early.
    early = F.when(F.col("last").isNull(), every).otherwise(
        F.filter(every, lambda i: F.get("words", i - 1) <= F.col("last")))
    return (opened.withColumn("last", F.get("openings", (needed - 1).cast("int")))
            .select("key", "first", "at", "node", least.alias("least"), F.when(n > 0, _shingles_at(early, size)).alias("early")))


def _without(parts: str, removed: str) -> Column:
    """The array ``parts`` less the places in the sorted array ``removed``: what
    lies between each two of them, put together again."""
    def between(i: Column) -> Column:
        before = F.coalesce(F.get(removed, i - 1), F.lit(-1))
        return F.slice(parts, before + 2, F.coalesce(F.get(removed, i), F.size(parts)) - before - 1)
    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(removed)), between))


def remove_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                          percent: int = 80) -> DataFrame:
    """``docs`` with ``text`` less its repeated lines, and ``n_lines`` and
    ``n_removed`` (long).

    A line goes if its ``size``-word shingles have a Jaccard similarity of
    ``percent`` in a hundred or more, A-Z in lower case, with those of an earlier
    line of any text, whether that one stays or not. Earlier is what has the
    smaller ``key`` (null first), then what is higher in its text. A line of fewer than
    ``size`` words, such as a heading, is one shingle of all its words. Lines
    without words always stay.

    Every row stays, even if no line of it does; its text is empty then. A null
    text stays null with 0 lines. Rows that repeat both key and text count as
    one document and are treated alike. Other columns are kept; input columns
    named like the new ones are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    texts = docs.select(F.xxhash64(key, text).alias("key"), F.col(key).alias("first"), F.col(text).alias("text"),
                        F.struct(*docs.columns).alias("row"))
    rank = F.struct(F.col("first").isNotNull().alias("known"), "first", "key", "at")
    # Early shingles take more room than the rest, and only the search for partners reads them.
    with ExitStack() as later_steps:
        with stored_for_now(_early_shingles(texts, size, percent), "early-lines") as found:
            # Stored before blank lines go: a filter would split every line twice.
            worded = found.where(F.col("early").isNotNull())
            lines = materialize(worded.select("key", "first", "at", "node"), "lines")
            early = later_steps.enter_context(stored_for_now(worded.groupBy("node").agg(
                F.min(rank).alias("rank"), F.count("*").alias("size"),
                F.first("least").alias("least"), F.first("early").alias("early")), "early-distinct"))
        distinct = materialize(early.select("node", "rank", "size"), "distinct")
        some = may_have_partner(early, early.select("node", F.explode("early").alias("s")))
    # The lines that may have a partner, once each, with all their shingles.
    found = (texts.select(F.explode(F.split("text", "\n")).alias("line"))
             .select(F.xxhash64(_normal(F.col("line"))).alias("node"), "line")
             .join(some, "node").dropDuplicates(["node"]).select("node", _word_hashes(F.col("line")).alias("words")))
    everywhere = F.sequence(F.lit(1), _places(size))
    sets = materialize(found.select("node", _shingles_at(everywhere, size).alias("shingles")), "sets")
    similar = similar_to_earlier(sets, distinct.join(some, "node").select("node", "rank"), percent)
    # The first line of a kind stays unless it resembles an earlier one.
    stay = materialize(distinct.join(similar.withColumn("similar", F.lit(True)), "node", "left").where("size > 1 OR similar")
                       .select("node", F.when(F.col("similar").isNull(), F.col("rank")).alias("stay")), "stay")
    later = lines.join(stay, "node").where(~rank.eqNullSafe(F.col("stay")))
    # Small tables are stored before they meet the texts: Spark then knows their
    # size and shuffles texts only where it has to.
    removed = materialize(later.groupBy("key").agg(F.sort_array(F.collect_set("at")).alias("removed")), "removed")
    rows = texts.join(removed, "key", "left").withColumn("parts", F.split("text", "\n"))
    left = F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(_without("parts", "removed"), "\n"))
    return rows.select(
        *((left if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("parts")).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"))
