"""Probability of whole texts under a lattice of lines, words and subwords.

A text can be read in many ways: a line as one unit that the corpus repeats or
as its words; a word as one known unit or as pieces of an existing subword
vocabulary. Every unit has a score. The probability of the text is the sum
over all these readings, worked out by a forward recursion in log space.

Counts of words and lines come from all training texts and may outgrow any
single machine. They stay in a table; only the most frequent ones, up to a
fixed number, go to every worker. Rarer ones are found by a join on hashes.
"""

from __future__ import annotations

import math
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shoplens.llm.text_arrays import (SPACED_WORDS, Remembered, lower_case, mix, prefix_hashes, slices,
                                      span_hashes, word_spans)
from shoplens.sources.storage import materialize

#: Most units whose counts are sent to every worker (16 bytes each).
FREQUENT_UNITS = 1 << 20
# Longer words are read one at a time instead of side by side.
LONG_BYTES = 64
# Positions of a long word whose pieces are looked up at once.
LOOKED_UP = 1 << 12
# Rounds in which the scores of subword pieces are fitted to the training words.
REFINEMENTS = 2
# Words whose pieces are found together, in bytes.
LATTICE_BYTES = 1 << 17
# Distinct units a counting task gathers before it passes them on.
GATHERED_UNITS = 1 << 20
_TOP = np.uint64(44)  # leaves the top 20 bits of a hash


class Pieces:
    """A subword vocabulary and the lattice of its pieces over words.

    A word starts with a piece of one table and goes on with pieces of another;
    that it ends is part of their scores. Any single byte is a piece as well,
    so every word has a reading. The vocabulary file scores its pieces by rank
    only: a piece of rank r starts with a weight of 1 / (r + 10), as word
    frequencies fall, and ``expected`` refines the weights on training texts.
    """

    def __init__(self, path: str, scores: tuple[np.ndarray, np.ndarray] | None = None):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        weights = {bytes([b]): 1e-6 for b in range(256)}
        for i in range(model.get_piece_size()):
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
                key = model.id_to_piece(i).replace("▁", "").lower().encode()
                weights[key] = weights.get(key, 0) + 1 / (10 - model.get_score(i))
        weights.pop(b"", None)
        data = np.frombuffer(b"".join(weights), dtype=np.uint8)
        ends = np.cumsum([len(k) for k in weights])
        keys = span_hashes(prefix_hashes(data), np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(keys)
        self.keys, self.longest = keys[order], max(map(len, weights))
        self.some = np.zeros(1 << 20, dtype=bool)
        self.some[(keys >> _TOP).astype(np.intp)] = True
        start = np.array(list(weights.values()))[order]
        self.first, self.inner = scores or self.fitted(start, 2 * start)
        self.known = Remembered(np.float64)

    @staticmethod
    def fitted(first: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log scores from (expected) counts of pieces at word starts and later."""
        first, inner = first + 1e-3, inner + 1e-3
        words, total = first.sum(), first.sum() + inner.sum()
        # The next piece starts a new word with probability words / total.
        return np.log(first / words * (words / total)), np.log(inner / total)

    def held(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are those of pieces, and of which ones."""
        # Most spans are no piece; the top bits of their hash tell.
        rows = np.flatnonzero(self.some[(hashes >> _TOP).astype(np.intp)])
        near = np.minimum(np.searchsorted(self.keys, hashes[rows]), len(self.keys) - 1)
        hit = self.keys[near] == hashes[rows]
        return rows[hit], near[hit]

    def lattice(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                counts: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """Log of the summed probability of all readings of each word. ``counts``
        takes up how often each piece is expected at word starts and later."""
        order = np.argsort(starts - ends, kind="stable")  # the longest first
        starts, sizes = starts[order], (ends - starts)[order]
        most = int(sizes.max(initial=0))
        upto = np.full((most + 1, len(starts)), -np.inf)
        upto[0] = 0
        reach = np.searchsorted(-sizes, -np.arange(most + 1), side="right")  # spans of that size or more
        edges = []
        for end in range(1, most + 1):
            at = starts[:reach[end]] + end
            for size in range(1, min(end, self.longest) + 1):
                rows, near = self.held(span_hashes(sums, at - size, at))
                score = (self.first if size == end else self.inner)[near]
                upto[end, rows] = np.logaddexp(upto[end, rows], upto[end - size, rows] + score)
                if counts:
                    edges.append((end, size, rows, near, score))
        whole = upto[sizes, np.arange(len(starts))]
        if counts:
            after = np.full_like(upto, -np.inf)
            after[sizes, np.arange(len(starts))] = 0
            for end, size, rows, near, score in reversed(edges):
                share = np.exp(upto[end - size, rows] + score + after[end, rows] - whole[rows])
                own = counts[0 if size == end else 1]
                own += np.bincount(near, weights=share, minlength=len(own))
                after[end - size, rows] = np.logaddexp(after[end - size, rows], after[end, rows] + score)
        out = np.empty(len(starts))
        out[order] = whole
        return out

    def edges(self, sums: np.ndarray, start: int, low: int, high: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Pieces of the word at ``start`` that end after its byte ``low`` and up
        to ``high``, by their end: (end, size, piece, score)."""
        found = []
        for size in range(1, min(high, self.longest) + 1):
            ends = np.arange(max(low + 1, size), high + 1)
            rows, near = self.held(span_hashes(sums, start + ends - size, start + ends))
            found.append((ends[rows], np.full(len(rows), size), near))
        end, size, near = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(end, kind="stable")
        end, size, near = end[order], size[order], near[order]
        return end, size, near, np.where(size == end, self.first[near], self.inner[near])

    def long_word(self, sums: np.ndarray, start: int, length: int,
                  counts: tuple[np.ndarray, np.ndarray] | None = None) -> float:
        """``lattice`` for one word of any length: 8 bytes for each of its own."""
        blocks = [(low, min(low + LOOKED_UP, length)) for low in range(0, length, LOOKED_UP)]
        upto = array("d", [0.0])
        for low, high in blocks:
            end, size, _, score = self.edges(sums, start, low, high)
            cuts = np.searchsorted(end, np.arange(low + 1, high + 2)).tolist()
            before, score = (end - size).tolist(), score.tolist()
            for a, b in pairwise(cuts):
                ways = [upto[i] + x for i, x in zip(before[a:b], score[a:b])]
                most = max(ways)
                upto.append(most + math.log(sum(math.exp(x - most) for x in ways)))
        if counts:
            after = array("d", [-math.inf]) * length + array("d", [0.0])
            for low, high in reversed(blocks):
                end, size, near, score = self.edges(sums, start, low, high)
                before = end - size
                for i, j, x in zip(before[::-1].tolist(), end[::-1].tolist(), score[::-1].tolist()):
                    more, less = after[j] + x, after[i]
                    if more < less:
                        more, less = less, more
                    after[i] = more + math.log1p(math.exp(less - more))
                share = np.exp(np.frombuffer(upto)[before] + score + np.frombuffer(after)[end] - upto[-1])
                for own, mask in zip(counts, (before == 0, before > 0)):
                    own += np.bincount(near[mask], weights=share[mask], minlength=len(own))
        return upto[-1]

    def words(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              counts: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
        """``lattice`` for words of any length."""
        long = ends - starts > LONG_BYTES
        out = np.empty(len(starts))
        out[~long] = self.lattice(sums, starts[~long], ends[~long], counts)
        for i in np.flatnonzero(long).tolist():
            out[i] = self.long_word(sums, int(starts[i]), int(ends[i] - starts[i]), counts)
        return out


_held: dict[str, Pieces] = {}


def pieces(path: str, shared: Broadcast) -> Pieces:
    """The table a worker used last, or a new one for other scores."""
    version, scores = shared.value
    if version not in _held:
        _held.clear()
        _held[version] = Pieces(path, scores)
    return _held[version]


def _share(docs: DataFrame, scores: tuple[np.ndarray, np.ndarray] | None) -> Broadcast:
    return docs.sparkSession.sparkContext.broadcast((uuid.uuid4().hex, scores))


def _expected(path: str, scores: Broadcast):
    """Expected uses of each piece over a column of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(path, scores)
        counts = (np.zeros(len(table.keys)), np.zeros(len(table.keys)))
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0), LATTICE_BYTES):
                own = units(data, offsets)
                table.words(own.sums, own.starts, own.ends, counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table.keys))), *map(pa.array, counts)],
                                         names=["piece", "first", "inner"])
    return run


@dataclass
class Units:
    """Words of a slice of texts, and the lines that they form."""

    sums: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # first word of each text
    words: np.ndarray
    line_firsts: np.ndarray
    lines: np.ndarray


def units(data: np.ndarray, offsets: np.ndarray) -> Units:
    """Hashes of words are even, those of lines odd."""
    data = lower_case(data)
    starts, ends, firsts = word_spans(data, offsets, SPACED_WORDS)
    sums = prefix_hashes(data)
    words = span_hashes(sums, starts, ends) & ~np.uint64(1)
    line = np.cumsum(data == 10)[starts] if len(starts) else np.zeros(0, np.int64)
    new = np.zeros(len(starts), dtype=bool)
    new[1:] = line[1:] != line[:-1]
    new[firsts[:-1][firsts[:-1] < len(starts)]] = True
    line_firsts = np.append(np.flatnonzero(new), len(starts))
    lines = span_hashes(prefix_hashes(words), line_firsts[:-1], line_firsts[1:]) | np.uint64(1)
    return Units(sums, starts, ends, firsts, words, line_firsts, lines)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of units in this task's texts, in one or more parts, and the
    spelling of each word when it is first met."""
    def rows(units: np.ndarray, n: np.ndarray, words: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(units.view(np.int64)), pa.array(n), words], names=["unit", "n", "word"])

    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        for _, _, data, offsets in slices(batch.column(0)):
            own = units(data, offsets)
            found, at, n = np.unique(np.concatenate([own.words, own.lines]), return_index=True, return_counts=True)
            place = np.searchsorted(keys, found)
            new = place == len(keys)
            new[~new] = keys[place[~new]] != found[~new]
            counts[place[~new]] += n[~new]
            keys, counts = np.insert(keys, place[new], found[new]), np.insert(counts, place[new], n[new])
            at = at[new & (at < len(own.words))]
            raw = data.tobytes()
            spelt = [raw[a:b] for a, b in zip(own.starts[at].tolist(), own.ends[at].tolist())]
            yield rows(own.words[at], np.zeros(len(at), np.int64), pa.array(spelt, pa.binary()))
            if len(keys) > GATHERED_UNITS:
                yield rows(keys, counts, pa.nulls(len(keys), pa.binary()))
                keys, counts = keys[:0], counts[:0]
    yield rows(keys, counts, pa.nulls(len(keys), pa.binary()))


@dataclass
class UnitModel:
    """Counts of words and lines in training texts."""

    counts: DataFrame
    path: str
    texts: int
    tokens: int  # words and one end for each text
    types: int
    single_words: int
    lines: int
    repeats: int  # lines beyond the first of each kind
    frequent: tuple[np.ndarray, np.ndarray]
    scores: tuple[np.ndarray, np.ndarray]  # of pieces, see Pieces

    @property
    def known_share(self) -> float:
        """Mass of known words: the rest is the share of words seen once."""
        return 1 - max(self.single_words, 1) / self.tokens if self.tokens else 0.0

    @property
    def line_share(self) -> float:
        """How often a whole repeated line is the next unit."""
        return self.repeats / (self.repeats + self.tokens) if self.repeats else 0.0


def fit_unit_model(docs: DataFrame, path: str, text: str = "text",
                   frequent_units: int = FREQUENT_UNITS) -> UnitModel:
    """Count words and lines of all texts in ``docs``; ``path`` is the subword
    vocabulary (a SentencePiece file that every worker can read)."""
    rows = docs.select(F.col(text).cast("string"))
    counted = materialize(rows.mapInArrow(_counted, "unit long, n long, word binary").groupBy("unit")
                          .agg(F.sum("n").alias("n"), F.first("word", ignorenulls=True).alias("word")), "units")
    counts = counted.select("unit", "n")
    # Few tasks may have stored the words, but finding their pieces takes many.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = materialize(counted.where("word IS NOT NULL").select("word").repartition(parts), "words")
    is_line = F.col("unit").bitwiseAND(1) == 1
    total = counts.agg(
        F.sum(F.when(~is_line, F.col("n"))).alias("words"), F.count(F.when(~is_line, 1)).alias("types"),
        F.count(F.when(~is_line & (F.col("n") == 1), 1)).alias("single"),
        F.sum(F.when(is_line, F.col("n"))).alias("lines"),
        F.sum(F.when(is_line, F.col("n") - 1)).alias("repeats")).first()
    # The least power of two that no more than frequent_units counts reach.
    sizes = dict(counts.groupBy(F.floor(F.log2("n")).cast("int").alias("b")).count().collect())
    power, reached = max(sizes, default=0) + 1, 0
    while power > 0 and reached + sizes.get(power - 1, 0) <= frequent_units:
        power -= 1
        reached += sizes.get(power, 0)
    often = counts.where(F.col("n") >= 2 ** power).toArrow()
    keys = often["unit"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    texts = docs.count()
    scores = None
    for _ in range(REFINEMENTS):
        shared = _share(docs, scores)
        uses = (words.mapInArrow(_expected(path, shared), "piece long, first double, inner double").groupBy("piece")
                .agg(F.sum("first").alias("first"), F.sum("inner").alias("inner")).toArrow().to_pandas().sort_values("piece"))
        if len(uses):
            scores = Pieces.fitted(uses["first"].to_numpy(), uses["inner"].to_numpy())
    return UnitModel(counts, path, texts, (total["words"] or 0) + texts, total["types"] + bool(texts),
                     total["single"], total["lines"] or 0, total["repeats"] or 0,
                     (keys[order], often["n"].to_numpy()[order]), scores)


def _rows(size: int, **columns: np.ndarray) -> list[pa.Array]:
    """Columns of ``_ROW``; those not given are null."""
    kinds = {"row": pa.int64(), "line": pa.int32(), "unit": pa.int64(), "count": pa.int64(), "sub": pa.float64(),
             "score": pa.float64(), "base": pa.float64(), "words": pa.int64(), "known": pa.int64()}
    return [pa.array(columns[name], kind) if name in columns else pa.nulls(size, kind)
            for name, kind in kinds.items()]


_ROW = ("row long, line int, unit long, count long, sub double, score double, base double, "
        "words long, known long")


def score_texts(docs: DataFrame, model: UnitModel, text: str = "text") -> DataFrame:
    """``docs`` without ``text`` and with ``n_tokens`` (words and one end),
    ``n_known`` of them in the training texts, ``score`` (log10 probability of
    the text) and ``base_score`` (each token alone, with one added to counts).

    A null or empty text has the end only. Every row stays, repeated ones too;
    input columns named like the new ones are replaced. Words are split at
    ASCII white space, A-Z count as a-z.
    """
    total, share = max(model.tokens, 1), model.known_share
    base_total = model.tokens + model.types + 1
    carried = docs.drop(text, "n_tokens", "n_known", "score", "base_score")
    rows = docs.select(F.monotonically_increasing_id(), F.col(text).cast("string"), F.struct(*carried.columns))
    shared = docs.sparkSession.sparkContext.broadcast(model.frequent)
    path, scores = model.path, _share(docs, model.scores)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, each line and each word whose count is not here."""
        keys, counts = shared.value
        lattice = pieces(path, scores)
        names = [x.split()[0] for x in _ROW.split(", ")] + ["carried"]
        for batch in batches:
            kind = batch.column(2).type

            def out(size: int, **columns: np.ndarray) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([*_rows(size, **columns), pa.nulls(size, kind)], names=names)

            for first, end, data, offsets in slices(batch.column(1)):
                own = units(data, offsets)
                ids = batch.column(0).slice(first, end - first).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [*_rows(end - first, row=ids, line=np.full(end - first, -1),
                            unit=mix(ids).view(np.int64)), batch.column(2).slice(first, end - first)], names=names)
                hashes = np.concatenate([own.words, own.lines])
                found = np.zeros(len(hashes), dtype=np.int64)
                if len(keys):
                    near = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    found = np.where(keys[near] == hashes, counts[near], 0)
                n, line_n = found[:len(own.words)], found[len(own.words):]
                sub = lattice.known.values(own.words, lambda new: lattice.words(
                    own.sums, own.starts[new], own.ends[new])) / np.log(10)
                often = n > 0
                score, base = np.zeros(len(n)), np.zeros(len(n))
                score[often] = np.log10(share * n[often] / total + (1 - share) * 10.0 ** sub[often])
                base[often] = np.log10((n[often] + 1) / base_total)
                number = np.arange(len(own.lines))
                line = np.repeat(number, np.diff(own.line_firsts))
                row = ids[np.searchsorted(own.firsts, own.line_firsts[:-1], side="right") - 1]
                # A line of known count gets a key of its own, so that the join
                # never meets one of the frequent units.
                key = np.where(line_n > 0, mix(row.view(np.uint64) + mix(number)), own.lines)
                sums = [np.bincount(line, weights=x, minlength=len(number)) for x in (score, base, often)]
                yield out(len(number), row=row, line=number, unit=key.view(np.int64), count=line_n,
                          score=sums[0], base=sums[1], words=np.diff(own.line_firsts), known=sums[2].astype(np.int64))
                rare = np.flatnonzero(~often)
                yield out(len(rare), row=row[line[rare]], line=line[rare], unit=own.words[rare].view(np.int64),
                          sub=sub[rare])

    seen = rows.mapInArrow(read, StructType([*StructType.fromDDL(_ROW).fields,
                                             StructField("carried", rows.schema.fields[2].dataType)]))
    n = F.coalesce("n", F.lit(0))
    word = F.col("sub").isNotNull()
    known = F.log10(F.lit(share) * n / total + F.lit(1 - share) * F.pow(F.lit(10.0), "sub"))
    unknown = F.log10(F.lit(1 - share)) + F.col("sub")
    counted = seen.join(model.counts, "unit", "left").select(
        "row", "line", "carried", "words",
        F.when(word, F.when(n > 0, known).otherwise(unknown)).otherwise(F.col("score")).alias("score"),
        F.when(word, F.log10((n + 1) / base_total)).otherwise(F.col("base")).alias("base"),
        F.when(word, (n > 0).cast("long")).otherwise(F.col("known")).alias("known"),
        F.when(~word, F.greatest(F.coalesce("count", F.lit(0)), n)).alias("line_n"))
    # One exchange serves both sums: all rows of a text meet in one task.
    by_line = counted.repartition("row").groupBy("row", "line").agg(
        F.first("carried", ignorenulls=True).alias("carried"), F.sum("words").alias("words"),
        F.sum("score").alias("score"), F.sum("base").alias("base"), F.sum("known").alias("known"),
        F.max("line_n").alias("line_n"))
    apart = F.col("score") + F.col("words") * F.log10(F.lit(1 - model.line_share))
    whole = F.log10(F.lit(model.line_share) * F.col("line_n") / max(model.lines, 1))
    both = F.greatest(apart, whole) + F.log10(1 + F.pow(F.lit(10.0), F.least(apart, whole) - F.greatest(apart, whole)))
    repeated = (F.col("line_n") > 0) & F.lit(model.line_share > 0)
    scored = by_line.withColumn("score", F.when(F.col("line") < 0, 0.0).when(repeated, both).otherwise(apart))
    ends = np.log10(share * model.texts / total) if model.texts else np.log10(1 / 256)
    base_end = np.log10((model.texts + 1) / base_total)
    texts = scored.groupBy("row").agg(
        F.first("carried", ignorenulls=True).alias("carried"),
        (F.coalesce(F.sum("words"), F.lit(0)) + 1).alias("n_tokens"),
        (F.coalesce(F.sum("known"), F.lit(0)) + int(model.texts > 0)).alias("n_known"),
        (F.sum("score") + float(ends)).alias("score"),
        (F.coalesce(F.sum("base"), F.lit(0.0)) + float(base_end)).alias("base_score"))
    return texts.select("carried.*", "n_tokens", "n_known", "score", "base_score")
