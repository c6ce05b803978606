"""Ranked lexical search: the documents that best match the words of each item.

A posting list holds, for one term, the documents with it and the term's
impact on their scores. Beside each list stands a sparse table that answers
"where is the greatest impact between these two documents" in one step. The
sum of these answers over an item's terms bounds the score of every document
in between. A search starts with all documents as one interval, always takes
the intervals with the highest bounds, scores the document that holds their
greatest impact, and splits them there. It ends when no bound reaches the
worst of the best documents found, so the result is exact although most
documents are never scored.

Documents are indexed in blocks of a bounded number of postings; each task
keeps the best documents of its blocks, and Spark ranks what the tasks found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.text_arrays import (ALPHANUMERIC_WORDS, lower_case, prefix_hashes, slices,
                                      span_hashes, word_spans)
from shoplens.sources.storage import materialize

# Items are searched in groups with about this many (item, term) pairs, so that
# what each task must hold of them is a few megabytes.
PAIRS = 500_000
# Postings indexed at once. The sparse tables take about 60 bytes for each.
POSTINGS = 500_000
# Intervals split at once.
_WIDTH = 128
# Stands for a null id inside a task; it sorts first, as null does.
_NO_ID = np.iinfo(np.int64).min
# Counts of documents and of all their words, kept beside those of the terms.
_DOCUMENTS, _WORDS = -1, -2


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, word hashes, first word of each text) of slices of a column."""
    for first, _, data, offsets in slices(column):
        data = lower_case(data)
        starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC_WORDS)
        yield first, span_hashes(prefix_hashes(data), starts, ends), firsts


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, words, firsts in _words(batch.column(1)):
            rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts)) + first
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(words.view(np.int64))], names=["item_id", "term"])


def _lists(owner: np.ndarray, values: np.ndarray, rows: int) -> pa.Array:
    """A list array whose row i holds the values with owner i, in their order."""
    offsets = np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """(doc_id, n words, places in ``terms`` that occur, how often each does)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, words, firsts in _words(batch.column(1)):
                counts = np.diff(firsts)
                place = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
                held = terms[place] == words if len(terms) else np.zeros(len(words), bool)
                rows = np.repeat(np.arange(len(counts)), counts)[held]
                found, times = np.unique(rows * max(len(terms), 1) + place[held], return_counts=True)
                rows, place = np.divmod(found, max(len(terms), 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(counts)), pa.array(counts.astype(np.int64)),
                     _lists(rows, place, len(counts)), _lists(rows, times, len(counts))],
                    names=["doc_id", "n", "terms", "times"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term, and the two totals over documents."""
    for batch in batches:
        n = batch.column(0).to_numpy()
        held, times = np.unique(batch.column(1).flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(held, [_DOCUMENTS, _WORDS]).astype(np.int64)),
             pa.array(np.append(times, [np.count_nonzero(n), n.sum()]).astype(np.int64))], names=["term", "n"])


@dataclass
class _Items:
    """A group of items: the terms of item i are ``terms[at[i]:at[i + 1]]``."""

    ids: pa.Array
    at: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    documents: int
    words: int


class _Best:
    """The documents found so far for one item, best first, smaller ids first among equals."""

    def __init__(self, top: int):
        self.top = top
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        some = scores > 0
        scores, ids = np.append(self.scores, scores[some]), np.append(self.ids, ids[some])
        order = np.lexsort((ids, -scores))[:self.top]
        self.scores, self.ids = scores[order], ids[order]

    def open(self, bounds: np.ndarray, least_ids: np.ndarray) -> np.ndarray:
        """Whether an interval may hold a document that belongs to the best."""
        if len(self.scores) < self.top:
            return bounds > 0
        last = self.scores[-1]
        return (bounds > last) | ((bounds == last) & (least_ids < self.ids[-1]))


class _Index:
    """Posting lists of one block of documents, with their sparse tables."""

    def __init__(self, ids: np.ndarray, n: np.ndarray, doc: np.ndarray, term: np.ndarray, times: np.ndarray,
                 items: _Items):
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        self.ids = ids[order]
        lengths, which = np.unique(n, return_inverse=True)
        # Python integers, since the product may exceed 64 bits.
        m = np.array([50 + 50 * int(x) * items.documents // items.words for x in lengths], np.int64)[which]
        keys = term * len(ids) + place[doc]
        order = np.argsort(keys)
        self.keys, times, doc, term = keys[order], times[order], doc[order], term[order]
        self.impacts = items.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * m[doc]))
        self.starts = np.searchsorted(self.keys, np.arange(len(items.weights) + 1) * len(ids))
        # tables[k][i] is the place of the greatest impact among 2**k postings from i on.
        longest = int(np.diff(self.starts).max(initial=1))
        self.tables = np.zeros((longest.bit_length(), len(keys)), np.int32)
        self.tables[0] = np.arange(len(keys))
        for k in range(1, len(self.tables)):
            half = 1 << (k - 1)
            one, other = self.tables[k - 1][:-half], self.tables[k - 1][half:]
            self.tables[k][:-half] = np.where(self.impacts[one] >= self.impacts[other], one, other)
            self.tables[k][-half:] = self.tables[k - 1][-half:]
        self.logs = np.concatenate([[0], np.arange(1, longest + 1)]).astype(np.float64)
        self.logs[1:] = np.floor(np.log2(self.logs[1:]))
        self.logs = self.logs.astype(np.int64)

    def peaks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each interval (a row of posting ranges, one for each term): the
        bound of its scores and the document with its greatest impact."""
        some = right > left
        k = self.logs[np.where(some, right - left, 1)]
        first = np.where(some, left, 0)
        one, other = self.tables[k, first], self.tables[k, np.where(some, right - (1 << k), 0)]
        a, b = self.impacts[one], self.impacts[other]
        greatest = np.where(some, np.maximum(a, b), 0)
        where = np.where(a >= b, one, other)
        rows = np.arange(len(left))
        return greatest.sum(axis=1), self.keys[where[rows, greatest.argmax(axis=1)]] % len(self.ids)

    def search(self, terms: np.ndarray, best: _Best) -> None:
        """Add the best documents of this block for an item with these terms."""
        terms = terms[self.starts[terms + 1] > self.starts[terms]]
        if not len(terms):
            return
        base = terms * len(self.ids)
        left, right = self.starts[terms][None, :], self.starts[terms + 1][None, :]
        low = np.zeros(1, np.int64)
        bounds, peaks = self.peaks(left, right)
        while True:
            live = np.flatnonzero(best.open(bounds, self.ids[low]))
            if not len(live):
                return
            if len(live) > _WIDTH:
                live = live[np.argsort(-bounds[live], kind="stable")]
            now, later = live[:_WIDTH], live[_WIDTH:]
            peak = peaks[now]
            at = np.searchsorted(self.keys, base + peak[:, None])
            held = (at < right[now]) & (self.keys[np.minimum(at, len(self.keys) - 1)] == base + peak[:, None])
            impacts = np.where(held, self.impacts[np.minimum(at, len(self.keys) - 1)], 0)
            best.add(impacts.sum(axis=1), self.ids[peak])
            # The two parts beside the scored document.
            new_left, new_right = np.concatenate([left[now], at + held]), np.concatenate([at, right[now]])
            new_low = np.concatenate([low[now], np.minimum(peak + 1, len(self.ids) - 1)])
            new_bounds, new_peaks = self.peaks(new_left, new_right)
            keep = best.open(new_bounds, self.ids[new_low])
            left, right = np.concatenate([left[later], new_left[keep]]), np.concatenate([right[later], new_right[keep]])
            low = np.concatenate([low[later], new_low[keep]])
            bounds = np.concatenate([bounds[later], new_bounds[keep]])
            peaks = np.concatenate([peaks[later], new_peaks[keep]])


def _blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[list[np.ndarray]]:
    """Documents in blocks of about ``most`` postings: ids, lengths and flat postings."""
    held, size = [], 0
    for batch in batches:
        sizes = np.diff(batch.column(2).offsets.to_numpy())
        first = 0
        while first < len(sizes):
            fits = int(np.searchsorted(np.cumsum(sizes[first:]), most - size, side="right"))
            part = batch.slice(first, max(fits, 0 if held else 1))
            if part.num_rows:
                held.append(part)
                size += int(sizes[first:first + part.num_rows].sum())
                first += part.num_rows
            if first < len(sizes):
                yield _flat(held)
                held, size = [], 0
    if held:
        yield _flat(held)


def _flat(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    rows = pa.Table.from_batches(batches).combine_chunks()
    ids, n, terms, times = (rows.column(i).combine_chunks() for i in range(4))
    counts = np.diff(terms.offsets.to_numpy())
    return [ids.fill_null(_NO_ID).to_numpy(), n.to_numpy(), np.repeat(np.arange(len(counts)), counts),
            terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64)]


def _search(postings: DataFrame, items: _Items, item_type: str, top: int, most: int) -> DataFrame:
    """The best documents that each task finds for each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(top) for _ in range(len(items.ids))]
        for block in _blocks(batches, most):
            index = _Index(*block, items)
            for i, found in enumerate(best):
                index.search(items.terms[items.at[i]:items.at[i + 1]], found)
        for i, found in enumerate(best):
            ids = pa.array(found.ids, mask=found.ids == _NO_ID)
            yield pa.RecordBatch.from_arrays(
                [items.ids.take(pa.array(np.full(len(ids), i))), ids, pa.array(found.scores)],
                names=["item_id", "doc_id", "score"])

    return postings.mapInArrow(run, f"item_id {item_type}, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 50, pairs: int = PAIRS,
                     postings: int = POSTINGS) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of ``docs``
    (doc_id, text) for each of ``items`` (item_id, text), best first, equal
    scores by ascending doc_id.

    Terms are runs of letters, digits and characters beyond ASCII; A-Z count as
    a-z. A document's score sums, over the distinct terms of the item, the
    term's rarity times a share of its occurrences that falls with the length
    of the document, all in whole numbers. Documents that share no weighty term
    with an item do not appear, so an item without terms, or null, has no rows.
    Rows of ``items`` with one id are one item with all their terms. A null text
    of a document has no terms, and a null doc_id counts as the smallest.
    Repeated documents are ranked one by one. Other columns are ignored.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    asked = materialize(items.select("item_id", "text").mapInArrow(
        _item_terms, f"item_id {item_type}, term long").distinct(), "item_terms")
    groups = max(1, math.ceil(asked.count() / pairs))
    found = []
    for group in range(groups):
        # At most about ``pairs`` rows, whatever the number of items.
        own = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).orderBy("item_id").toArrow()
        terms, places = np.unique(own["term"].to_numpy().view(np.uint64), return_inverse=True)
        ids = own["item_id"].combine_chunks()
        new = np.append(True, _differs(ids)) if len(ids) else np.zeros(0, bool)
        index = materialize(_postings(docs, terms), "postings")
        counts = dict(index.select("n", "terms").mapInArrow(_counts, "term long, n long")
                      .groupBy("term").agg(F.sum("n")).toArrow().to_pandas().itertuples(index=False))
        documents, words = counts.get(_DOCUMENTS, 0), counts.get(_WORDS, 0)
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1)))
                            for t in range(len(terms))], np.int64)
        asked_items = _Items(ids.filter(pa.array(new)), np.append(np.flatnonzero(new), len(ids)), places, weights,
                             documents, max(words, 1))
        found.append(_search(index, asked_items, item_type, top, postings))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _differs(ids: pa.Array) -> np.ndarray:
    """Whether each id but the first differs from the one before; null equals null."""
    codes = ids.dictionary_encode(null_encoding="encode").indices.to_numpy()
    return codes[1:] != codes[:-1]
