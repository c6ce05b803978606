"""Exact join of texts whose sets of word shingles are nearly equal.

Two texts link when their shingles have a Jaccard similarity of the threshold
or more. Most texts have no partner, and their first shingles in a fixed order
show it: similar sets share several of these. Sets that share fewer drop out
before any pair is compared.

For the rest, index lists hold each set under its rarest shingles only. A set is
compared with a whole list's most typical member first, and sets that are linked
with it share its answer, so they need no comparison with each other. What
remains are members of a list that belong to different groups. A list is cut into
blocks of sets of about one size, and a set's size and its position in the order
of rarity tell which blocks may hold a partner; it skips the others. All pairs
left are verified, so no link between groups is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import connected_components
from shoplens.llm.text_arrays import (SPACED_WORDS, lower_case, mix, prefix_hashes, shingle_hashes,
                                      slices, span_hashes, word_spans)
from shoplens.sources.storage import materialize

#: Similar sets of n shingles share at least n / SHARED_PART of their early ones.
SHARED_PART = 10
# Sets of one block of a list differ in size by less than this factor.
_BLOCK_WIDTH = 1.1


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles, sorted."""
    for _, _, data, offsets in slices(column):
        data = lower_case(data)
        starts, ends, firsts = word_spans(data, offsets, SPACED_WORDS)
        found, at = shingle_hashes(span_hashes(prefix_hashes(data), starts, ends), firsts, size)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            yield np.unique(found[a:b])


def _nodes(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """A hash of each whole set, from the number and the sum of its shingles."""
    return mix(sums + counts.astype(np.uint64)).view(np.int64)


def _summaries(size: int, percent: int):
    """Row key, number of shingles, a hash of the whole set, and the ``least``
    that ``may_have_partner`` needs to know."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            counts, sums = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.uint64)
            for row, found in enumerate(shingle_sets(batch.column(1), size)):
                counts[row], sums[row] = len(found), found.sum()
            least = np.maximum(1, -(-counts * percent // 100) // SHARED_PART)
            # A text without words equals no other: its own key stands for it.
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), batch.column(0), pa.array(counts),
                 pa.array(np.where(counts > 0, _nodes(counts, sums), keys)), pa.array(least)],
                names=["id", "key", "n", "node", "least"])
    return run


def _early_shingles(size: int, percent: int):
    """(node, s) for the first shingles of each text, as ``may_have_partner`` wants
    them. Copies that meet in a batch are listed once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, sums = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.uint64)
            early = []
            for row, found in enumerate(shingle_sets(batch.column(0), size)):
                n = counts[row] = len(found)
                sums[row] = found.sum()
                early.append(found[:n * (100 - percent) // 100 + max(1, n // SHARED_PART)].copy())
            nodes, rows = np.unique(_nodes(counts, sums), return_index=True)
            lists = [early[row] for row in rows]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(nodes, [len(e) for e in lists])),
                 pa.array(np.concatenate([np.zeros(0, np.uint64), *lists]).view(np.int64))], names=["node", "s"])
    return run


def may_have_partner(sets: DataFrame, early: DataFrame) -> DataFrame:
    """``node`` of the distinct ``sets`` of which others hold ``least`` or more
    ``early`` shingles; these are rows (node, s), which may repeat.

    Let a set of n shingles lack at most d of those of a similar one. Then the first k
    that both hold are among its first d + k, in any order common to all sets.
    ``early`` has these for k = n / SHARED_PART, and ``least`` is the k of the
    smallest possible partner.
    """
    # A window moves the rows once. Counts that are joined with them move them twice.
    same = Window.partitionBy("s")
    shared = (early.select("node", "s", (F.min("node").over(same) < F.max("node").over(same)).alias("shared"))
              .where("shared").select("node", "s").distinct())
    held = materialize(shared.groupBy("node").agg(F.count("*").alias("held")), "held")
    return materialize(sets.select("node", "least").join(held, "node").where("held >= least").select("node"), "some")


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["node", "shingles"])
    return run


def _enough(shared: Column, n: Column | str, m: Column | str, percent: int) -> Column:
    """Whether ``shared`` of ``n`` and ``m`` shingles make a link."""
    n, m = (F.col(x) if isinstance(x, str) else x for x in (n, m))
    return 100 * shared >= percent * (n + m - shared)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes whose sets are similar enough."""
    # Stored first, so that Spark knows how few they are and need not shuffle the sets.
    pairs = materialize(pairs, "pairs")
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("s"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("t"))
    shared = F.size(F.array_intersect("s", "t"))
    return (pairs.join(one, "a").join(two, "b")
            .where(_enough(shared, F.size("s"), F.size("t"), percent)).select("a", "b"))


def _candidates(docs: DataFrame, seen: DataFrame, size: int, percent: int) -> DataFrame:
    """(node, shingles) of distinct sets that may have a partner."""
    distinct = materialize(seen.where("n > 0").groupBy("node").agg(
        F.min("key").alias("key"), F.first("least").alias("least")), "distinct")
    # Read from the texts again: stored, these shingles would take half the room of the texts.
    early = docs.select("text").mapInArrow(_early_shingles(size, percent), "node long, s long")
    kept = materialize(distinct.select("node", "key").join(may_have_partner(distinct, early), "node"), "kept")
    texts = docs.select("key", "text").join(kept, "key").dropDuplicates(["node"]).select("node", "text")
    return materialize(texts.mapInArrow(_sets(size), "node long, shingles array<long>"), "sets")


def _parity(part: int) -> Column:
    """64 bits, of which each shingle of a quarter of all flips one. Sets differ
    in at least as many shingles as their bits do."""
    return F.expr(f"aggregate(shingles, 0L, (bits, s) -> IF((s & 3) = {part}, "
                  "bits ^ shiftleft(1L, CAST(shiftright(s, 2) & 63 AS INT)), bits))")


_BITS = [f"bits{i}" for i in range(4)]


def _rare_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Each set under those of its rarest shingles ``s`` of which any similar set
    holds one, with what ``_possible`` needs to know."""
    single = sets.select("node", F.explode("shingles").alias("s"))
    # The join needs no shingles, only what is told of them here.
    told = sets.select("node", F.size("shingles").alias("n"), *(_parity(i).alias(b) for i, b in enumerate(_BITS)))
    n = F.col("n")
    common = (single.withColumn("df", F.count("*").over(Window.partitionBy("s"))).where("df > 1").groupBy("node")
              .agg(F.sort_array(F.collect_list(F.struct("df", "s"))).alias("common")))
    # Of n shingles in order of rarity, a partner shares one of the first
    # n - ceil(n * percent / 100) + 1. Those that no other set holds come first.
    first = n - F.ceil(n * percent / 100) + 1
    alone = n - F.size("common")
    return materialize(
        told.join(common, "node").where(first > alone)
        .select("node", "n", alone.alias("alone"), *_BITS,
                F.posexplode(F.slice("common", F.lit(1), (first - alone).cast("int"))).alias("at", "c"))
        .select("node", "n", "alone", *_BITS, (F.col("at") + F.col("alone")).alias("at"), F.col("c.s").alias("s")), "lists")


def _possible(percent: int) -> Column:
    """Whether two members of a list may link; names of the one end in 1."""
    reach = F.least(F.col("n") - F.col("at"), F.col("n1") - F.col("at1"))
    differ = sum(F.bit_count(F.col(b).bitwiseXOR(F.col(f"{b}1"))) for b in _BITS)
    most = (F.col("n") + F.col("n1") - differ) / 2  # shingles that both may hold
    return _enough(reach, "n", "n1", percent) & _enough(most, "n", "n1", percent)


def _block(n: Column) -> Column:
    """The block of a list in which sets of ``n`` shingles stand."""
    return F.floor(F.log(n) / math.log(_BLOCK_WIDTH))


def _met(members: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Each of ``members`` (names end in 1) beside those of ``others`` in the same
    list that stand in blocks where it may have a partner.

    A partner has at least ``percent`` in a hundred of its shingles. All that both
    hold stand at its position or later, so a late position rules out large sets.
    """
    fewest = F.ceil(F.col("n1") * percent / 100)
    most = F.floor((F.col("n1") - F.col("at1")) * (100 + percent) / percent) - F.col("n1")
    visits = members.withColumn("block", F.explode(F.sequence(_block(fewest), _block(most))))
    return visits.join(others.withColumn("block", _block(F.col("n"))), ["s", "block"]).where(_possible(percent))


def similar_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of a group, though not every
    pair of it. ``sets`` has a long ``node`` and its distinct ``shingles``."""
    lists = _rare_lists(sets, percent)
    # The most typical member of a list has the fewest shingles of its own.
    typical = materialize(lists.groupBy("s").agg(
        F.min(F.struct(F.col("alone") / F.col("n"), "node"))["node"].alias("b"),
        F.count("*").alias("size")).where("size > 1").select("s", "b"), "typical")
    votes = lists.join(typical, "s").groupBy("node", "b").agg(F.count("*").alias("votes"))
    chosen = votes.groupBy("node").agg(F.max_by("b", F.struct("votes", "b")).alias("b"))
    near = materialize(_verified(chosen.where("node != b").withColumnRenamed("node", "a"), sets, percent), "near")
    groups = connected_components(near)
    placed = materialize(lists.join(groups, "node", "left")
                         .withColumn("component", F.coalesce("component", "node")), "placed")
    # Any pair across groups has a member outside the list's largest group.
    main = materialize(placed.groupBy("s", "component").agg(F.count("*").alias("k")).groupBy("s")
                       .agg(F.max_by("component", F.struct("k", "component")).alias("main"), F.count("*").alias("groups"))
                       .where("groups > 1").select("s", "main"), "main")
    mixed = materialize(placed.join(main, "s"), "mixed")
    one = mixed.where("component != main").select("s", *(F.col(c).alias(f"{c}1") for c in ("node", "n", "at", "component", *_BITS)))
    pairs = (_met(one, mixed, percent).where("component != component1")
             .select(F.least("node", "node1").alias("a"), F.greatest("node", "node1").alias("b")).distinct())
    return near.union(_verified(pairs, sets, percent))


def similar_to_earlier(sets: DataFrame, order: DataFrame, percent: int) -> DataFrame:
    """Each ``node`` of ``sets`` that is similar to one of a smaller ``rank``;
    ``order`` has the rank of every node.

    Most are known from the links that connect a group, or by a comparison with
    the first of the group. The others are compared with the earlier members of
    their group that share a rare shingle with them.
    """
    links = materialize(similar_links(sets, percent), "links")
    ranked = materialize(connected_components(links).join(order, "node"), "ranked")
    one = ranked.select(F.col("node").alias("a"), F.col("rank").alias("rank1"))
    two = ranked.select(F.col("node").alias("b"), "rank")
    linked = links.join(one, "a").join(two, "b").select(F.when(F.col("rank") > F.col("rank1"), F.col("b")).otherwise(F.col("a")).alias("node"))
    known = materialize(linked.distinct(), "known")
    firsts = ranked.groupBy("component").agg(F.min_by("node", "rank").alias("b"))
    others = materialize(ranked.join(known, "node", "left_anti").join(firsts, "component").where("node != b"), "others")
    near = materialize(_verified(others.select(F.col("node").alias("a"), "b"), sets, percent).select(F.col("a").alias("node")), "near")
    known = known.union(near)
    left = materialize(others.join(near, "node", "left_anti").select("node", "component"), "left")
    if left.isEmpty():
        return known
    members = ranked.join(left.select("component").distinct(), "component")
    lists = _rare_lists(sets.join(members.select("node"), "node"), percent)
    placed = materialize(lists.join(members, "node"), "placed")
    later = placed.join(left.select("node"), "node").select(
        "s", *(F.col(c).alias(f"{c}1") for c in ("node", "n", "at", "component", "rank", *_BITS)))
    pairs = (_met(later, placed, percent).where("component = component1 AND rank < rank1")
             .select(F.col("node1").alias("a"), F.col("node").alias("b")).distinct())
    return known.union(_verified(pairs, sets, percent).select(F.col("a").alias("node")).distinct())


def _grouped(rows: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(id, key, n, node) for each row of (key, text, id), and (node, component)."""
    kind = rows.schema["id"].dataType.simpleString()
    seen = materialize(rows.mapInArrow(_summaries(size, percent), f"id {kind}, key long, n long, node long, "
                                       "least long"), "summaries")
    return seen, connected_components(similar_links(_candidates(rows, seen, size, percent), percent))


def _keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.xxhash64(key, text).alias("key"), F.col(text).cast("string").alias("text"),
                       F.col(key).alias("id"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                    percent: int = 80) -> DataFrame:
    """(``key``, ``n_shingles``, ``component_id``) for every row of ``docs``.

    A component holds all rows that links connect; its id is its smallest
    ``key``. Rows link when the sets of their distinct ``size``-word shingles
    share ``percent`` of a hundred or more of their union. Words end at ASCII
    white space, A-Z count as a-z; fewer words than ``size`` are one shingle.
    Null texts and texts without words have no shingles and link with nothing.
    Repeated rows link with each other; a null key never names a component
    unless all its rows have none.
    """
    seen, groups = _grouped(_keyed(docs, key, text), size, percent)
    lowest = seen.groupBy("node").agg(F.min("id").alias("low"))
    joined = materialize(lowest.join(groups, "node", "left")
                         .withColumn("component", F.coalesce("component", "node")), "groups")
    names = materialize(joined.groupBy("component").agg(F.min("low").alias("component_id")), "names")
    by_node = materialize(joined.join(names, "component").select("node", "component_id"), "named")
    return seen.join(by_node, "node").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                         percent: int = 80) -> DataFrame:
    """``docs`` with one row of each component of ``near_duplicates``: that of
    the smallest ``key`` (null last). Rows without words all stay, save exact
    repeats of key and text."""
    seen, groups = _grouped(_keyed(docs, key, text), size, percent)
    rank = F.struct(F.col("id").isNull().alias("unknown"), "id", "key")
    kept = materialize(
        seen.groupBy("node").agg(F.min(rank).alias("first")).join(groups, "node", "left")
        .groupBy(F.coalesce("component", "node")).agg(F.min("first")["key"].alias("key")).select("key"), "kept")
    whole = docs.select(F.xxhash64(key, text).alias("key"), F.struct(*docs.columns).alias("row"))
    return whole.join(kept, "key").dropDuplicates(["key"]).select("row.*")
