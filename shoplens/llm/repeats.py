"""Removal of long strings that repeat, wherever they start.

A suffix array would sort every position of every text. Here positions are put
into buckets, and only buckets that hold different texts are looked at again,
once, by a hash of each full string. It is put together inside the text from
hashes of 32-byte pieces, so no sort needs the outcome of another one. Hashes
depend on content alone, so they agree between tasks.

The first buckets hold anchors. The anchor of a string is its 32-byte piece
with the least hash, so equal strings have equal anchors at equal places, and
neighbouring strings mostly share theirs. Such a block of neighbours is one row.
If its whole text occurs earlier, all its strings do. Only blocks that share an
anchor with a different block are split into single strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow_map import add_columns
from shoplens.llm.text_arrays import mix, prefix_hashes, slices, span_hashes
from shoplens.sources.storage import materialize

PIECE = 32
# Longest part of a text whose anchors are found at once.
_PART = 1 << 22
_ADDED = ("kept", "n_bytes", "n_removed", "n_spans")


def identifiers(pieces: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all strings of ``length`` bytes, by doubling those
    of ``PIECE`` bytes."""
    size, names = PIECE, pieces
    while size < length:
        step = min(size, length - size)
        names = mix(names[:-step] * np.uint64(0x9E3779B97F4A7C15) + names[step:])
        size += step
    return names


def _pieces(data: np.ndarray, sums: np.ndarray) -> np.ndarray:
    at = np.arange(len(data) - PIECE + 1)
    return span_hashes(sums, at, at + PIECE)


def _blocks(length: int):
    """One row for each run of strings with the same anchor."""
    def of(data: np.ndarray) -> tuple[np.ndarray, ...]:
        sums = prefix_hashes(data)
        pieces = _pieces(data, sums)
        best = (pieces >> np.uint64(24) << np.uint64(24)) | np.arange(len(pieces), dtype=np.uint64)
        width, size = length - PIECE + 1, 1
        while size < width:
            step = min(size, width - size)
            best = np.minimum(best[:-step], best[step:])
            size += step
        anchor = (best & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        end = np.append(first[1:], len(anchor))
        return pieces[anchor[first]], span_hashes(sums, first, end - 1 + length), first, end - first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column(2)):
                ids = batch.column(0).slice(first, end - first)
                keys = batch.column(1).slice(first, end - first).to_numpy()
                rows, found = [], []
                for row in np.flatnonzero(np.diff(offsets) >= length):
                    for a in range(int(offsets[row]), int(offsets[row + 1]) - length + 1, _PART):
                        bucket, block, at, size = of(data[a:min(a + _PART + length - 1, offsets[row + 1])])
                        found.append((bucket, block, at + a - offsets[row], size))
                        rows.append(np.full(len(at), row))
                if rows:
                    row = np.concatenate(rows)
                    bucket, block, at, size = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket.view(np.int64)), pa.array(block.view(np.int64)), ids.take(pa.array(row)),
                         pa.array(keys[row]), pa.array(at), pa.array(size)],
                        names=["bucket", "string", "id", "key", "at", "size"])
    return run


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reads rows in order of bucket, string and place. Later rows of the same
    string repeat it; first ones are open if the bucket has other strings."""
    names = ["key", "at", "size", "repeats"]
    last = None  # bucket, string, key, at and size of the latest first row; whether it was sent
    for batch in batches:
        bucket, string, key, at, size = (batch.column(i).to_numpy() for i in (0, 1, 3, 4, 5))
        if not len(bucket):
            continue
        if last is not None:
            bucket, string, key, at, size = (np.append(x, y) for x, y in zip(last[:5], (bucket, string, key, at, size)))
        new = np.append(True, (bucket[1:] != bucket[:-1]) | (string[1:] != string[:-1]))
        firsts = np.flatnonzero(new)
        source = firsts[np.cumsum(new) - 1]
        repeats = (key != key[source]) | (at != at[source])
        same = bucket[firsts[1:]] == bucket[firsts[:-1]]
        open_ = np.append(False, same) | np.append(same, False)
        if last is not None and last[5]:
            open_[0] = False
        sent = open_[-1] or (len(firsts) == 1 and last is not None and last[5])
        tail = firsts[-1]
        last = (*(x[tail:tail + 1] for x in (bucket, string, key, at, size)), sent)
        out = np.sort(np.concatenate([np.flatnonzero(repeats), firsts[open_]]))
        yield pa.RecordBatch.from_arrays([pa.array(x[out]) for x in (key, at, size, repeats)], names=names)


def _strings(length: int):
    """The single strings of open blocks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            for first, end, data, offsets in slices(column):
                for row in range(end - first):
                    own = data[offsets[row]:offsets[row + 1]]
                    names = identifiers(_pieces(own, prefix_hashes(own)), length)
                    blocks = batch.column(3)[first + row].values
                    at, size = (blocks.field(i).to_numpy() for i in (0, 1))
                    places = np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())
                    found = names[places].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found), pa.array(found), batch.column(0).take(pa.array([first + row] * len(found))),
                         pa.array(np.full(len(found), batch.column(1)[first + row].as_py())), pa.array(places),
                         pa.array(np.ones(len(found), np.int64))], names=["bucket", "string", "id", "key", "at", "size"])
    return run


def _cut(length: int):
    def compute(texts: pa.Array, repeats: pa.Array) -> list[pa.Array]:
        kept, counts = [], []
        for first, end, data, offsets in slices(texts):
            for row in range(end - first):
                own = data[offsets[row]:offsets[row + 1]]
                spans = repeats[first + row].values
                gone = np.zeros(len(own) + 1, dtype=np.int64)
                if spans is not None and len(spans):
                    at, size = (spans.field(i).to_numpy() for i in (0, 1))
                    np.add.at(gone, at, 1)
                    np.add.at(gone, at + size + length - 1, -1)
                covered = np.cumsum(gone)[:-1] > 0
                kept.append(own[~covered].tobytes())
                runs = int(covered[:1].sum() + (covered[1:] & ~covered[:-1]).sum())
                counts.append((len(own), int(covered.sum()), runs))
        return [pa.array(kept, pa.binary()), *(pa.array([c[i] for c in counts], pa.int64()) for i in range(3))]
    return compute


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            length: int = 100) -> DataFrame:
    """``docs`` with ``kept`` (binary: the UTF-8 bytes of the text that are
    left), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if it lies in a string of ``length`` bytes (32 or more) that
    also starts earlier: in a row of smaller ``key`` (null first), or further
    ahead in the same text. Strings may overlap and are judged on the input;
    none crosses texts. Rows that share a key are ordered by a hash of their
    text; rows that repeat key and text count as one and are treated alike. A
    null text is empty. Every row and column stays; input columns named like
    the new ones are replaced.
    """
    placed = docs.withColumn("key__", F.xxhash64(key, text))
    kind = docs.schema[key].dataType.simpleString()
    schema = f"bucket long, string long, id {kind}, key long, at long, size long"

    def compared(found: DataFrame) -> DataFrame:
        return (found.repartition("bucket").sortWithinPartitions("bucket", "string", "id", "key", "at")
                .mapInArrow(_compare, "key long, at long, size long, repeats boolean"))

    blocks = materialize(compared(placed.select(key, "key__", text).mapInArrow(_blocks(length), schema)), "blocks")
    open_ = (blocks.where(~F.col("repeats")).distinct().groupBy(F.col("key").alias("key__"))
             .agg(F.collect_list(F.struct("at", "size")).alias("blocks__")))
    # Both joins deal the texts alike, so that Spark moves them only once.
    strings = placed.join(open_, "key__").select(key, "key__", text, "blocks__").mapInArrow(_strings(length), schema)
    repeated = (blocks.where("repeats").union(compared(strings).where("repeats"))
                .groupBy(F.col("key").alias("key__")).agg(F.collect_set(F.struct("at", "size")).alias("repeats__")))
    found = add_columns(placed.join(repeated, "key__", "left"),
                        "kept binary, n_bytes long, n_removed long, n_spans long", _cut(length), text, "repeats__")
    return found.select(*(c for c in docs.columns if c not in _ADDED), *_ADDED)
