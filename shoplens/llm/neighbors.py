"""Approximate nearest neighbours by inner product on pruned graphs.

Vectors are dealt over shards of bounded size. Each shard builds a directed
graph: a greedy search over the graph so far proposes neighbours for a vector,
and pruning keeps an edge only if no kept neighbour is clearly nearer to its
end, which leaves a few short and a few long edges. Queries run a beam search
on every shard, and their best answers are merged.

An extra coordinate makes all vectors of a shard equally long, so that the
largest inner product is the smallest distance. Copies of a vector are one
node; a node keeps as many of their ids as a result can show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of a shard, about: what one task holds in memory.
SHARD_ROWS = 20_000
EDGES = 32
BEAM = 96
# How much nearer a kept neighbour must be to make an edge superfluous.
RELAXED = 1.2
_BATCH, _ENTRIES, _STEP = 256, 48, 4


class Graph:
    """A searchable graph over the rows of ``vectors``."""

    def __init__(self, vectors: np.ndarray):
        norms = np.einsum("ij,ij->i", vectors, vectors)
        extra = np.sqrt(np.maximum(norms.max() - norms, 0))
        self.points = np.column_stack([vectors, extra]).astype(np.float32)
        self.norms = np.einsum("ij,ij->i", self.points, self.points)
        n = len(vectors)
        self.edges = np.full((n, EDGES), -1, dtype=np.int64)
        order = np.random.default_rng(11).permutation(n)
        self.entries = order[:_ENTRIES]
        done = 0
        while done < n:
            # Batches grow with the graph, so that early points find neighbours.
            rows = order[done:done + max(_ENTRIES, min(_BATCH, done))]
            self._insert(rows)
            done += len(rows)

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        near = self.norms[nodes] - 2 * np.einsum("bkd,bd->bk", self.points[nodes], queries)
        return np.where(nodes >= 0, near, np.inf)

    def search(self, queries: np.ndarray) -> np.ndarray:
        """The beam of each query, nearest first; -1 fills what is missing."""
        b = len(queries)
        rows = np.arange(b)[:, None]
        nodes = np.full((b, BEAM), -1, dtype=np.int64)
        nodes[:, :len(self.entries)] = self.entries
        far = self._distances(queries, nodes)
        seen = nodes < 0
        while True:
            waiting = np.where(seen, np.inf, far)
            step = np.argpartition(waiting, _STEP, axis=1)[:, :_STEP]
            if np.isinf(waiting[rows, step]).all():
                break
            live = np.isfinite(waiting[rows, step])
            seen[rows, step] = True
            new = np.where(live[:, :, None], self.edges[nodes[rows, step]], -1).reshape(b, -1)
            new.sort(axis=1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = -1
            new[(new[:, :, None] == nodes[:, None, :]).any(axis=2)] = -1
            nodes = np.concatenate([nodes, new], axis=1)
            far = np.concatenate([far, self._distances(queries, new)], axis=1)
            seen = np.concatenate([seen, new < 0], axis=1)
            best = np.argpartition(far, BEAM, axis=1)[:, :BEAM]
            nodes, far, seen = nodes[rows, best], far[rows, best], seen[rows, best]
        order = np.argsort(far, axis=1)
        return nodes[rows, order]

    def _prune(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Up to ``EDGES`` diverse neighbours of each point among ``nodes``."""
        nodes = np.where(nodes == points[:, None], -1, nodes)
        own = self.points[points]
        far = self._distances(own, nodes) + self.norms[points][:, None]
        order = np.argsort(far, axis=1)
        rows = np.arange(len(points))
        nodes, far = nodes[rows[:, None], order], far[rows[:, None], order]
        vectors = self.points[nodes]
        kept = np.full((len(points), EDGES), -1, dtype=np.int64)
        alive = np.isfinite(far)
        for k in range(EDGES):
            first = alive.argmax(axis=1)
            some = alive[rows, first]
            if not some.any():
                break
            kept[some, k] = nodes[rows, first][some]
            chosen = vectors[rows, first]
            apart = (self.norms[nodes] + self.norms[nodes[rows, first]][:, None]
                     - 2 * np.einsum("bkd,bd->bk", vectors, chosen))
            alive &= RELAXED ** 2 * apart > far
            alive[rows, first] = False
        return kept

    def _insert(self, rows: np.ndarray) -> None:
        beams = self.search(self.points[rows])
        self.edges[rows] = self._prune(rows, beams)
        # Edges back, pruned again where a node has too many.
        source = np.repeat(rows, EDGES)
        target = self.edges[rows].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        for start in range(0, len(nodes), _BATCH):
            own = slice(start, start + _BATCH)
            width = int(counts[own].max())
            back = np.full((len(nodes[own]), width), -1, dtype=np.int64)
            place = np.arange(width)[None, :] < counts[own][:, None]
            back[place] = source[first[own][0]:first[own][0] + counts[own].sum()]
            both = np.concatenate([self.edges[nodes[own]], back], axis=1)
            self.edges[nodes[own]] = self._prune(nodes[own], both)


class Shard:
    """The vectors of a shard: one node for each distinct one."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, top: int):
        order = np.argsort(ids, kind="stable")
        self.vectors, node = np.unique(vectors[order] + 0.0, axis=0, return_inverse=True)
        by_node = np.argsort(node, kind="stable")
        firsts = np.searchsorted(node[by_node], np.arange(len(self.vectors) + 1))
        # One more than a result shows, as a query is not its own neighbour.
        self.members = [ids[order][by_node[a:min(b, a + top + 1)]] for a, b in zip(firsts, firsts[1:])]
        self.graph, self.top = Graph(self.vectors), top

    def answers(self, ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(query id, ids, inner products) of the nearest found."""
        padded = np.column_stack([queries, np.zeros(len(queries))]).astype(np.float32)
        for start in range(0, len(ids), _BATCH):
            beams = self.graph.search(padded[start:start + _BATCH])
            for query, vector, beam in zip(ids[start:], queries[start:], beams):
                beam = beam[beam >= 0]
                scores = (self.vectors[beam] * vector).sum(axis=1)
                found = [self.members[k] for k in beam]
                near = np.concatenate(found)
                scores = np.repeat(scores, [len(m) for m in found])
                order = np.lexsort((near, -scores))
                order = order[near[order] != query][:self.top]
                yield int(query), near[order], scores[order]


def _search(top: int):
    """Reads each shard's vectors, then its queries as they come."""
    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, shard, ids, vectors = None, None, [], []
        for batch in batches:
            shards, asks = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            cuts = np.flatnonzero((np.diff(shards) != 0) | (np.diff(asks) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shards)]):
                part = batch.slice(a, b - a)
                own, values = part.column(2).to_numpy(), matrix(part.column(3))
                if shards[a] != number:
                    number, shard, ids, vectors = shards[a], None, [], []
                if asks[a] == 0:
                    ids.append(own)
                    vectors.append(values)
                    continue
                if shard is None and ids:
                    shard = Shard(np.concatenate(ids), np.concatenate(vectors), top)
                    ids, vectors = [], []
                for query, near, scores in shard.answers(own, values) if shard else ():
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(near), query)), pa.array(near), pa.array(scores)],
                        names=["query_id", "vec_id", "score"])
    return run


def nearest_neighbors(vectors: DataFrame, queries: DataFrame, top: int = 20, key: str = "vec_id",
                      vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``top`` rows of ``vectors`` with
    the largest inner product found for each row of ``queries``.

    Both tables have a long ``key`` and an array ``vector``. Ranks start at 1;
    ties go to the smaller id. A query is not its own neighbour. Vectors that
    are null or zero, hold a null or a value that is not finite, or differ in
    length from most take no part. Rows that repeat an id and a vector count
    once each. Scores are exact; which rows are found is approximate.
    """
    def usable(df: DataFrame) -> DataFrame:
        odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return (df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & ~odd & F.exists(vector, lambda x: x != 0)))

    rows = usable(vectors)
    sizes = rows.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    length, count = (sizes["size"], sizes["count"]) if sizes else (0, 0)
    shards = max(1, -(-count // shard_rows))
    data = rows.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(0).alias("asks"), "id", "v")
    asked = usable(queries).select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                                   F.lit(1).alias("asks"), "id", "v")
    found = (data.union(asked).where(F.size("v") == length).repartitionById(shards, "shard")
             .sortWithinPartitions("shard", "asks").mapInArrow(_search(top), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
