"""The trie of conversation prefixes, with totals of every subtree.

Conversations that open with the same turns share a path of the trie, so a
model that keeps the state of a prefix has to read it only once. The trie
tells where such sharing pays.

Its subtree totals come from an Euler tour. The tour enters every node, visits
its children one after the other and leaves it again; each node has an arc for
entering and one for leaving, and each arc names the next one. The arcs are
ranked as a linked list, and running totals along the tour then give any
subtree as a difference of two of them. Depth costs nothing: a chain of a
million turns is no harder than a broad trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.list_ranking import WALK_ROWS, list_positions
from shoplens.sources.storage import materialize

# Running totals are taken over runs of 2**16 arcs and siblings are linked in
# runs of 2**14 nodes, so that no task holds a whole tour or a broad node.
_TOUR_BITS = 16
_SIBLING_BITS = 14
# Bits of a row number that count within one partition.
_ROW_BITS = 33

_ROOT = -1
_PREFIX = ("depth", "key_a", "key_b")


def _in_order(turns: DataFrame, *carried: F.Column) -> DataFrame:
    """Stored turns with a row number ``at`` that ascends within a conversation.

    Rows are dealt by ranges of the whole order, so a conversation that holds
    a large share of all turns is spread over several parts.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = materialize(placed.select("conv_id", *carried, F.monotonically_increasing_id().alias("at")),
                         "turns")
    return stored.withColumn("part", F.shiftright("at", _ROW_BITS))


def _with_positions(ordered: DataFrame) -> DataFrame:
    """``position`` of each turn from 0, and whether it is the ``last`` one.

    What a part must know of its neighbours is one row for each end of a part
    at most, which every task can hold.
    """
    parts = Window.partitionBy("conv_id").orderBy("part")
    cut = (ordered.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
           .select("conv_id", "part", F.sum("n").over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
                   F.lead("part").over(parts).isNotNull().alias("goes_on"))
           .where(F.col("before").isNotNull() | F.col("goes_on")))
    within = Window.partitionBy("conv_id", "part").orderBy("at")
    return (ordered.withColumn("row", F.row_number().over(within) - 1)
            .withColumn("final", F.lead("at").over(within).isNull())
            .join(F.broadcast(cut), ["conv_id", "part"], "left")
            .withColumn("position", F.col("row") + F.coalesce("before", F.lit(0)))
            .withColumn("last", F.col("final") & ~F.coalesce("goes_on", F.lit(False)))
            .drop("row", "final", "before", "goes_on"))


def number_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, position, role, text): the turns of each conversation, counted
    from 0 in the order of ``turn``, null first; ties go by role, then text.

    A null role or text becomes empty. Repeated rows stay. Rows without a
    conv_id belong to no conversation and are left out.
    """
    return _with_positions(_in_order(turns, F.col("role"), F.col("text"))).select(
        "conv_id", "position", "role", "text")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every prefix of every conversation, known by two 64-bit keys.

    A key combines the hashes of (position, role, text) of all turns so far by
    exclusive or, so it grows turn by turn and also gives the key before.
    """
    ordered = _in_order(turns, F.xxhash64(F.lit(1), "role", "text").alias("hash_a"),
                        F.xxhash64(F.lit(2), "role", "text").alias("hash_b"),
                        F.octet_length("text").cast("long").alias("bytes"))
    own = materialize(_with_positions(ordered).select(
        "conv_id", "part", "at", (F.col("position") + 1).alias("depth"), "last", "bytes",
        F.xxhash64("position", "hash_a").alias("own_a"), F.xxhash64("position", "hash_b").alias("own_b")), "turns")
    parts = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (own.groupBy("conv_id", "part").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
              .select("conv_id", "part", F.bit_xor("a").over(parts).alias("before_a"),
                      F.bit_xor("b").over(parts).alias("before_b")).where(F.col("before_a").isNotNull()))
    so_far = Window.partitionBy("conv_id", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    keyed = own.select("*", F.bit_xor("own_a").over(so_far).alias("a"), F.bit_xor("own_b").over(so_far).alias("b"))
    keys = keyed.join(F.broadcast(before), ["conv_id", "part"], "left")
    key_a = F.col("a").bitwiseXOR(F.coalesce("before_a", F.lit(0)))
    key_b = F.col("b").bitwiseXOR(F.coalesce("before_b", F.lit(0)))
    return keys.select("conv_id", "depth", "last", "bytes", key_a.alias("key_a"), key_b.alias("key_b"),
                       key_a.bitwiseXOR(F.col("own_a")).alias("up_a"), key_b.bitwiseXOR(F.col("own_b")).alias("up_b"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, whose runs of ids arrive in
    order. Only the digest under way is held, never the ids of a node."""
    open_key, digest = None, None
    names = [*_PREFIX, "ends_sha256"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        done = []
        for *key, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if key == open_key:
                digest.update(b"," + ids.encode())
                continue
            if open_key is not None:
                done.append((*open_key, digest.hexdigest()))
            open_key, digest = key, hashlib.sha256(ids.encode())
        columns = list(zip(*done)) or [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
    if open_key is not None:
        last = (*open_key, digest.hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(last, types)], names=names)


def _end_digests(ends: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each prefix.

    Ids are first joined in runs of 4096 possible values, which bounds every
    group; the runs of a node are then digested one after the other.
    """
    runs = ends.groupBy(*_PREFIX, F.shiftright("conv_id", 12).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (runs.repartition(*_PREFIX).sortWithinPartitions(*_PREFIX, "run")
            .mapInArrow(_digests, "depth long, key_a long, key_b long, ends_sha256 string"))


def _tour(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Links of the Euler tour: arc 2 * node enters a node, the next one leaves it."""
    run = F.shiftright("node", _SIBLING_BITS).alias("run")
    siblings = nodes.where(F.col("parent").isNotNull()).select("node", "parent", run)
    firsts = siblings.groupBy("parent", "run").agg(F.min("node").alias("first")).select(
        "parent", "run", F.lead("first").over(Window.partitionBy("parent").orderBy("run")).alias("next_run"))
    following = F.lead("node").over(Window.partitionBy("parent", "run").orderBy("node"))
    linked = (siblings.withColumn("sibling", following).join(firsts, ["parent", "run"])
              .select("node", F.coalesce("sibling", "next_run").alias("sibling")))
    known = (nodes.select("node", "parent").join(linked, "node", "left")
             .join(children.select(F.col("parent").alias("node"), "first_child"), "node", "left"))
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    arcs = F.array(
        F.struct(enter.alias("id"), F.coalesce(F.col("first_child") * 2, leave).alias("next")),
        F.struct(leave.alias("id"), F.coalesce(F.col("sibling") * 2, F.col("parent") * 2 + 1).alias("next")))
    return known.select(F.inline(arcs))


def _subtree_totals(positions: DataFrame, values: DataFrame) -> DataFrame:
    """For each node, the sums of ``leaf`` and ``saved`` over its subtree: the
    running total when the tour leaves it, less the total before it entered."""
    arcs = (positions.withColumn("node", F.shiftright("id", 1)).join(values, "node")
            .withColumn("run", F.shiftright("position", _TOUR_BITS)))
    entering = F.col("id") == F.col("node") * 2
    arcs = arcs.select("node", "run", "position", *[F.when(entering, F.col(c)).otherwise(0).alias(c)
                                                    for c in ("leaf", "saved")])
    arcs = materialize(arcs, "tour")
    before = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = arcs.groupBy("run").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")).select(
        "run", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("leaf", "saved")])
    within = Window.partitionBy("run").orderBy("position")
    totals = arcs.select("*", *[F.sum(c).over(within).alias(f"{c}_within") for c in ("leaf", "saved")]).join(runs, "run")

    def subtree(column: str) -> F.Column:
        total = F.col(f"{column}_before") + F.col(f"{column}_within")
        return F.max(total) - F.min(total - F.col(column))

    return totals.groupBy("node").agg(subtree("leaf").alias("n_leaves"), subtree("saved").alias("saved_tokens"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                walk_rows: int = WALK_ROWS) -> DataFrame:
    """One row for each distinct prefix of the conversations in ``turns``
    (conv_id, turn, role, text), ordered as ``number_turns`` says.

    A prefix of ``depth`` turns is named by ``conv_id``, the smallest
    conversation that starts with it. Further columns: ``parent_conv_id``
    (null for the root), ``n_convs`` that start with it, ``n_children``,
    ``n_leaves`` of its subtree, ``saved_tokens`` (what a cache saves in its
    subtree: the UTF-8 bytes of a prefix's last text for every conversation but
    the first), and ``ends_sha256``, a digest of the ids that end there.

    ``conversations`` (conv_id) adds conversations without turns; they end at
    the root. No conversations at all give no rows. Other columns are ignored.
    """
    prefixes = materialize(_prefixes(turns), "prefixes")
    ids = prefixes.where(F.col("depth") == 1).select("conv_id")
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        ids = ids.union(listed.where(F.col("conv_id").isNotNull())).distinct()
    ids = materialize(ids, "conversations")
    # Each distinct prefix is a node, which gets a number for its arcs.
    grouped = prefixes.groupBy(*_PREFIX).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("bytes").alias("bytes"),
        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"))
    numbered = materialize(grouped.withColumn("node", F.monotonically_increasing_id()), "prefixes")
    above = numbered.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"),
                            F.col("key_b").alias("up_b"), F.col("node").alias("parent"),
                            F.col("conv_id").alias("parent_conv_id"))
    columns = ["node", "parent", "parent_conv_id", "conv_id", *_PREFIX, "n_convs", "bytes"]
    zero, smallest = F.lit(0).cast("long"), F.min("conv_id")
    root = ids.agg(smallest.alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        F.lit(_ROOT).cast("long").alias("node"), F.lit(None).cast("long").alias("parent"),
        F.lit(None).cast("long").alias("parent_conv_id"), "conv_id", *[zero.alias(c) for c in _PREFIX],
        "n_convs", zero.alias("bytes"))
    top = numbered.where(F.col("depth") == 1).crossJoin(F.broadcast(root.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))))
    deeper = numbered.where(F.col("depth") > 1).join(above, ["depth", "up_a", "up_b"])
    nodes = materialize(root.unionByName(top.select(columns)).unionByName(deeper.select(columns)), "nodes")
    children = materialize(nodes.where(F.col("parent").isNotNull()).groupBy("parent").agg(
        F.count(F.lit(1)).alias("n_children"), F.min("node").alias("first_child")), "children")

    positions = list_positions(_tour(nodes, children), walk_rows)
    nodes = nodes.join(children.select(F.col("parent").alias("node"), "n_children"), "node", "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0)))
    values = nodes.select("node", (F.col("n_children") == 0).cast("long").alias("leaf"),
                          ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    turnless = ids.join(prefixes.where(F.col("depth") == 1).select("conv_id"), "conv_id", "left_anti")
    ends = prefixes.where("last").select("conv_id", *_PREFIX).union(
        turnless.select("conv_id", *[zero] * len(_PREFIX)))
    return (nodes.join(_subtree_totals(positions, values), "node").join(_end_digests(ends), list(_PREFIX), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")))
