"""Passages of benchmark items inside documents (decontamination).

An item's text is cut into windows of consecutive words. A window occurs in a
document only if all its shingles (runs of three words) do, so it is enough to
look for one of them: its rarest, counted over all documents. Where a document
holds that shingle, the window's offset and length say where the whole window
would have to lie. If it fits, all its words are compared.

Items are taken in blocks of bounded size, which are sent to all workers; the
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow_map import add_columns
from shoplens.llm.text_arrays import (ALPHANUMERIC_WORDS, lower_case, prefix_hashes,
                                      shingle_hashes, slices, span_hashes, word_spans)
from shoplens.sources.storage import materialize

SHINGLE = 3
# Windows sent to the workers at once: about 100 bytes each.
BLOCK_WINDOWS = 250_000


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a slice of texts and the first word of each text."""
    data = lower_case(data)
    starts, ends, firsts = word_spans(data, offsets, ALPHANUMERIC_WORDS)
    return span_hashes(prefix_hashes(data), starts, ends), firsts


def item_windows(items: DataFrame, key: str, text: str, window: int) -> DataFrame:
    """One row per distinct window: its word hashes and the items that hold it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(1)):
                words, firsts = text_words(data, offsets)
                own, ids = words.view(np.int64), batch.column(0).slice(first, end - first)
                for row in np.flatnonzero(np.diff(firsts)):
                    part = own[firsts[row]:firsts[row + 1]]
                    size = min(window, len(part))
                    found = np.lib.stride_tricks.sliding_window_view(part, size)
                    flat = pa.array(np.ascontiguousarray(found).ravel())
                    bounds = pa.array(np.arange(len(found) + 1, dtype=np.int32) * size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.ListArray.from_arrays(bounds, flat),
                         pa.array([ids[int(row)].as_py()] * len(found), pa.string())],
                        names=["words", "item"])

    rows = items.select(F.col(key).cast("string"), F.col(text).cast("string"))
    found = rows.mapInArrow(cut, "words array<long>, item string")
    return found.groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items"))


class WindowIndex:
    """Windows of one block, found by their rarest shingle."""

    def __init__(self, words: list[np.ndarray], items: list[list[str]]):
        order = np.argsort([len(w) for w in words], kind="stable")
        self.items = [items[i] for i in order]
        self.lengths = np.array([len(words[i]) for i in order], dtype=np.int64)
        self.firsts = np.concatenate([[0], np.cumsum(self.lengths)])
        self.words = np.concatenate([words[i] for i in order]).view(np.uint64)
        # Shorter windows than a shingle are one shingle of all their words. It is
        # hashed by its own size, as documents are searched for it.
        sizes = np.minimum(self.lengths, SHINGLE)
        self.sizes = np.unique(sizes).tolist()
        ends = np.searchsorted(sizes, self.sizes, side="right").tolist()
        self.shingles = np.concatenate([shingle_hashes(self.words, self.firsts[a:b + 1], size)[0]
                                        for size, a, b in zip(self.sizes, [0, *ends], ends)])
        self.bounds = np.concatenate([[0], np.cumsum(self.lengths - sizes + 1)])
        self.keys = np.unique(self.shingles)

    def choose(self, counts: np.ndarray) -> None:
        """Keep each window's rarest shingle; ``counts`` follows ``keys``."""
        owner = np.repeat(np.arange(len(self.lengths)), np.diff(self.bounds))
        often = counts[np.searchsorted(self.keys, self.shingles)]
        order = np.lexsort((self.shingles, often, owner))
        best = order[self.bounds[:-1]]
        by_key = np.argsort(self.shingles[best], kind="stable")
        self.prefix = self.shingles[best][by_key]
        self.window = by_key
        self.offset = (best - self.bounds[:-1])[by_key]
        self.keys = np.unique(self.prefix)
        del self.shingles

    def positions(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shingles of ``keys`` in documents: (place in ``keys``, first word)."""
        places, at = [], []
        for size in self.sizes:
            found, bounds = shingle_hashes(words, firsts, size)
            near = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
            hits = np.flatnonzero(self.keys[near] == found)
            text = np.searchsorted(bounds, hits, side="right") - 1
            places.append(near[hits])
            at.append(firsts[text] + hits - bounds[text])
        return np.concatenate(places), np.concatenate(at)

    def matches(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows that occur in documents: (window, first word)."""
        place, at = self.positions(words, firsts)
        low = np.searchsorted(self.prefix, self.keys[place], side="left")
        high = np.searchsorted(self.prefix, self.keys[place], side="right")
        # One candidate for each window that has this shingle as its prefix.
        many = high - low
        rank = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        window, start = self.window[rank], np.repeat(at, many) - self.offset[rank]
        text = np.repeat(np.searchsorted(firsts, at, side="right") - 1, many)
        length = self.lengths[window]
        fits = (start >= firsts[text]) & (start + length <= firsts[text + 1])
        window, start, length = window[fits], start[fits], length[fits]
        same = np.ones(len(window), dtype=bool)
        for k in range(int(length.max(initial=0))):
            inside = np.flatnonzero(same & (k < length))
            same[inside] = self.words[self.firsts[window[inside]] + k] == words[start[inside] + k]
        return window[same], start[same]


def _count(index: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = index.value.keys
        counts = np.zeros(len(keys), dtype=np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                place, _ = index.value.positions(*text_words(data, offsets))
                counts += np.bincount(place, minlength=len(keys))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["k", "n"])
    return run


def _mark(index: Broadcast):
    def compute(column: pa.Array, before: pa.Array | None = None) -> list[pa.Array]:
        counts, spans, items = [], [], []
        for _, _, data, offsets in slices(column):
            words, firsts = text_words(data, offsets)
            counts += np.diff(firsts).tolist()
            found = [([], set()) for _ in range(len(offsets) - 1)]
            if index is not None:
                windows, starts = index.value.matches(words, firsts)
                texts = np.searchsorted(firsts, starts, side="right") - 1
                ends = starts + index.value.lengths[windows]
                for row, a, b, w in zip(texts.tolist(), (starts - firsts[texts]).tolist(),
                                        (ends - firsts[texts]).tolist(), windows.tolist()):
                    found[row][0].append((a, b))
                    found[row][1].update(index.value.items[w])
            spans += [x[0] for x in found]
            items += [x[1] for x in found]
        if before is not None:
            for row, old in enumerate(before.to_pylist()):
                spans[row] += [(s["start"], s["end"]) for s in old["spans"]]
                items[row].update(old["items"])
        kind = pa.struct([("n_words", pa.int64()), ("spans", _SPANS), ("items", pa.list_(pa.string()))])
        return [pa.array([{"n_words": n, "spans": _merged(s), "items": sorted(i)}
                          for n, s, i in zip(counts, spans, items)], kind)]
    return compute


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    """Overlapping and adjoining spans as one."""
    out: list[dict] = []
    for start, end in sorted(set(spans)):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
        else:
            out.append({"start": start, "end": end})
    return out


def find_overlaps(docs: DataFrame, items: DataFrame, item: str = "item_id", text: str = "text",
                  item_text: str = "text", window: int = 10,
                  block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """``docs`` with a struct column ``overlap``: ``n_words`` of the text, the
    ``spans`` of words that windows of items cover (start and end, counted in
    words, merged) and the ids of these ``items``, sorted.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z in
    lower case. A window has ``window`` consecutive words; an item of fewer is
    one window. Null and empty texts have no words: such items match nothing.
    Rows that repeat an item id count as one item; an item without an id marks
    spans but is not listed. All documents stay, repeated ones too; an input
    column named ``overlap`` is replaced.
    """
    spark = docs.sparkSession
    windows = materialize(item_windows(items, item, item_text, window), "windows")
    blocks = -(-windows.count() // block_windows)
    numbered = windows.withColumn("block", F.pmod(F.xxhash64("words"), F.lit(max(blocks, 1))))
    schema = "overlap struct<n_words:long,spans:array<struct<start:long,end:long>>,items:array<string>>"
    out = docs if blocks else add_columns(docs, schema, _mark(None), text)
    for block in range(blocks):
        rows = numbered.where(F.col("block") == block).select("words", "items").toArrow()
        if not rows.num_rows:
            continue
        index = WindowIndex([np.array(w, dtype=np.int64) for w in rows["words"].to_pylist()],
                            rows["items"].to_pylist())
        shared = spark.sparkContext.broadcast(index)
        counts = (docs.select(F.col(text).cast("string")).mapInArrow(_count(shared), "k long, n long")
                  .groupBy("k").agg(F.sum("n").alias("n")).toArrow())
        often = np.zeros(len(index.keys), dtype=np.int64)
        often[counts["k"].to_numpy()] = counts["n"].to_numpy()
        index.choose(often)
        chosen = spark.sparkContext.broadcast(index)
        earlier = ["overlap"] if "overlap" in out.columns and out is not docs else []
        out = add_columns(out, schema, _mark(chosen), text, *earlier)
    return out
