"""Topics of texts: latent Dirichlet allocation by expectation-maximisation.

The random start and the updates are those of ``pyspark.ml``'s ``LDA`` with the
optimizer ``em``, and so are the topics. That one sends messages along a graph with an
edge for every term of every document. Here documents lie in blocks of one Arrow
batch. Every round, NumPy goes over a block's counts at once, and Spark adds up
the topic counts of each term over the blocks and joins them back to the blocks
that hold the term. No machine needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from shoplens.sources.storage import materialize

# A partition of blocks stays below about 100 MB.
BLOCKS_PER_PARTITION = 16

_COUNTS = "state binary, totals array<double>, terms array<struct<i: int, n: array<double>>>"


@dataclass
class TopicModel:
    """``counts`` has ``(i, n)``: how many occurrences of term ``i`` belong to each topic;
    ``totals`` are their sums over all terms."""
    counts: DataFrame
    totals: list[float]

    def weights(self) -> DataFrame:
        """``(topic, i, weight)`` for every term that occurs; a topic's weights sum to 1."""
        totals = F.array(*map(F.lit, self.totals))
        return self.counts.select("i", F.posexplode("n").alias("topic", "n")).select(
            "topic", "i", (F.col("n") / totals[F.col("topic")]).alias("weight"))


class _Uniform:
    """The numbers of ``java.util.Random.nextDouble``, many at a time."""

    def __init__(self, seed: int):
        self.state = np.uint64((seed ^ 0x5DEECE66D) & ((1 << 48) - 1))

    def draw(self, n: int) -> np.ndarray:
        if not n:
            return np.empty(0)
        powers = np.cumprod(np.full(2 * n, 0x5DEECE66D, np.uint64))
        steps = np.cumsum(np.concatenate([np.ones(1, np.uint64), powers[:-1]])) * np.uint64(0xB)
        states = (powers * self.state + steps) & np.uint64((1 << 48) - 1)
        self.state = states[-1]
        high, low = states[::2] >> np.uint64(22), states[1::2] >> np.uint64(21)
        return ((high << np.uint64(27)) + low) * 2.0 ** -53


def _counted(shares: np.ndarray, doc: np.ndarray, at: np.ndarray, docs: int, terms: np.ndarray) -> list[pa.Array]:
    """The columns ``_COUNTS`` of one block from each entry's share in each topic."""
    k = len(shares)
    state = np.stack([np.bincount(doc, s, docs) for s in shares])
    by_term = np.stack([np.bincount(at, s, len(terms)) for s in shares], axis=1)
    n = pa.ListArray.from_arrays(pa.array(np.arange(len(terms) + 1, dtype=np.int32) * k), pa.array(by_term.ravel()))
    entries = pa.StructArray.from_arrays([pa.array(terms), n], names=["i", "n"])
    return [pa.array([state.tobytes()], pa.binary()), pa.array([shares.sum(axis=1)]),
            pa.ListArray.from_arrays(pa.array([0, len(terms)], pa.int32()), entries)]


def _blocks(corpus: DataFrame, k: int, seed: int) -> DataFrame:
    """The documents in blocks, each occurrence dealt to the topics at random."""
    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        uniform = _Uniform(part + seed)
        for number, batch in enumerate(batches):
            indices, values = batch.column(0), batch.column(1)
            lengths = indices.value_lengths().to_numpy().astype(np.int32)
            terms, at = np.unique(indices.flatten().to_numpy(), return_inverse=True)
            n = values.flatten().to_numpy()
            shares = uniform.draw(k * len(n)).reshape(-1, k).T
            shares = shares * (n / shares.sum(axis=0))
            yield pa.RecordBatch.from_arrays(
                [pa.array([(part << 33) + number]),
                 *(pa.array([a.tobytes()], pa.binary()) for a in (lengths, at.astype(np.int32), n)),
                 *_counted(shares, np.repeat(np.arange(len(lengths)), lengths), at, len(lengths), terms)],
                names=["block", "lengths", "at", "n", "state", "totals", "terms"])

    vector = F.unwrap_udt("features")
    return corpus.select(vector["indices"].alias("i"), vector["values"].alias("n")).mapInArrow(
        start, f"block long, lengths binary, at binary, n binary, {_COUNTS}")


def _term_counts(dealt: DataFrame, k: int) -> DataFrame:
    """``(i, n)``: the topic counts of each term over all blocks."""
    return dealt.select(F.explode("terms").alias("t")).groupBy("t.i").agg(
        F.array(*[F.sum(F.col("t.n")[j]) for j in range(k)]).alias("n"))


def _block_terms(dealt: DataFrame, counts: DataFrame) -> DataFrame:
    """``(block, terms)``: the entries of ``counts`` for the terms of each block, by term."""
    held = dealt.select("block", F.explode("terms.i").alias("i"))
    return held.join(counts, "i").groupBy("block").agg(F.collect_list(F.struct("i", "n")).alias("terms"))


def _totals(dealt: DataFrame, k: int) -> list[float]:
    return list(dealt.agg(*[F.sum(F.col("totals")[j]) for j in range(k)]).first())


def fit_topics(corpus: DataFrame, size: int, k: int = 3, seed: int = 112, rounds: int = 20,
               term_prior: float = 1.1) -> TopicModel:
    """Fit ``k`` topics to the sparse term counts ``features`` of ``size`` terms.

    The document prior is 50/k + 1. As with ``LDA``, the start depends on the seed and
    on how ``corpus`` is partitioned.
    """
    document, term = 50.0 / k, term_prior - 1.0
    stored = materialize(_blocks(corpus, k, seed), "topic-blocks")
    number, cores = stored.count(), corpus.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(number, 3 * cores), number // BLOCKS_PER_PARTITION)
    blocks = stored.select("block", "lengths", "at", "n").repartition(parts, "block").persist()
    try:
        dealt = stored.select("block", "state", "totals", "terms")
        for _ in range(rounds):
            scale = np.array(_totals(dealt, k)) + size * term

            def deal(batches: Iterator[pa.RecordBatch], scale: np.ndarray = scale) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for row in range(len(batch)):
                        block, lengths, at, n, state = (batch.column(c)[row].as_py() for c in range(5))
                        lengths, at, n = np.frombuffer(lengths, np.int32), np.frombuffer(at, np.int32), np.frombuffer(n)
                        entries = batch.column(5)[row].values
                        terms, counts = entries.field("i").to_numpy(), entries.field("n").flatten().to_numpy().reshape(-1, k)
                        order = np.argsort(terms)
                        by_term = ((counts[order] + term) / scale).T
                        by_doc = np.frombuffer(state).reshape(k, -1) + document
                        doc = np.repeat(np.arange(len(lengths)), lengths)
                        shares = np.stack([t[at] * d[doc] for t, d in zip(by_term, by_doc)])
                        shares *= n / shares.sum(axis=0)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([block]), *_counted(shares, doc, at, len(lengths), terms[order])],
                            names=["block", "state", "totals", "terms"])

            joined = blocks.join(dealt.select("block", "state"), "block").join(
                _block_terms(dealt, _term_counts(dealt, k)), "block")
            dealt = materialize(joined.mapInArrow(deal, f"block long, {_COUNTS}"), "topic-counts", dealt.schema)
        return TopicModel(_term_counts(dealt, k), _totals(dealt, k))
    finally:
        blocks.unpersist()


def _digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of the logarithm of the gamma function, for x > 0."""
    y = x + 6
    series = np.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6) + 1 / (240 * y**8)
    return series - sum(1 / (x + i) for i in range(6))


def topic_mixtures(corpus: DataFrame, key: str, model: TopicModel, size: int) -> DataFrame:
    """``(key, weights)``: each document's weight on each topic, by variational inference.

    Every task holds the model, so ``size`` has to be bounded, like a hash width.
    Documents are refined together until each one's weights stay.
    """
    k = len(model.totals)
    found = model.counts.toPandas()
    by_term = np.zeros((k, size))
    by_term[:, found["i"].to_numpy()] = np.exp(
        _digamma(np.maximum(np.stack(found["n"].to_numpy()), 1e-300)) - _digamma(np.array(model.totals))).T
    prior = 50.0 / k + 1.0

    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(1).value_lengths().to_numpy()
            doc = np.repeat(np.arange(len(batch)), lengths)
            terms, n = by_term[:, batch.column(1).flatten().to_numpy()], batch.column(2).flatten().to_numpy()
            gamma, change = np.ones((k, len(batch))), np.inf
            while change > 1e-6:
                theta = np.exp(_digamma(gamma) - _digamma(gamma.sum(axis=0)))
                share = n / ((terms * theta[:, doc]).sum(axis=0) + 1e-100)
                refined = prior + theta * np.stack([np.bincount(doc, t * share, len(batch)) for t in terms])
                change, gamma = np.abs(refined - gamma).max(initial=0.0), refined
            weights = (gamma / gamma.sum(axis=0) * (lengths > 0)).T
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(np.arange(len(batch) + 1, dtype=np.int32) * k), pa.array(weights.ravel()))], names=[key, "weights"])

    vector = F.unwrap_udt("features")
    rows = corpus.select(key, vector["indices"].alias("i"), vector["values"].alias("n"))
    return rows.mapInArrow(infer, StructType([corpus.schema[key], StructField("weights", ArrayType(DoubleType()))]))
