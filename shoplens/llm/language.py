"""Language identification with a sparse linear model on character n-grams.

A text's features are its character 1- to 3-grams, hashed into a fixed number
of columns and weighted by TF-IDF. A multinomial logistic regression learns
from a bounded sample of labelled rows by follow-the-regularised-leader steps
with an elastic-net penalty, which leaves most weights exactly zero. A last
part of the sample sets a temperature that makes its probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow_map import add_columns
from shoplens.llm.splitting import LETTER, character_symbols
from shoplens.llm.text_arrays import slices

COLUMNS = 1 << 16
LONGEST = 3
# Texts whose columns are marked at once, 64 KB each.
MARKED_TEXTS = 256
#: Labelled rows of each language that the model is fitted on, about.
SAMPLE_ROWS = 600
UNKNOWN = "und"

_WEIGHTS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each character in lower case; 0 for all but letters."""
    table = np.arange(0x110000, dtype=np.uint32)
    table[character_symbols() != LETTER] = 0
    for code in np.flatnonzero(table[:0x2000]).tolist():
        lower = chr(code).lower()
        table[code] = ord(lower) if len(lower) == 1 else code
    return table


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Columns of the 1-, 2- and 3-grams that start at each character, where
    each text starts, and its number of letters.

    Between texts lies a gap as between words, so no n-gram joins two of them
    with letters of both.
    """
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    at = offsets
    if len(codes) != len(data):
        at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    letters = _letters()[codes]
    spread = np.zeros(len(codes) + LONGEST * len(offsets), dtype=np.uint32)
    place = np.arange(len(codes)) + np.repeat(LONGEST * np.arange(1, len(offsets)), np.diff(at))
    spread[place] = letters
    starts = at + LONGEST * np.arange(len(offsets))
    held = np.concatenate([[0], np.cumsum(letters != 0)])[at]
    total = np.zeros(len(spread), dtype=np.uint32)
    out = []
    for n in range(LONGEST):
        total[:len(total) - n] += (spread[n:] + np.uint32(1)) * _WEIGHTS[n]
        mixed = total ^ (total >> np.uint32(15))
        out.append(((mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(16)).astype(np.intp))
    return out, starts, np.diff(held)


def _text_features(columns: list[np.ndarray], start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct columns and their shares of its n-grams."""
    found, counts = np.unique(np.concatenate([c[start:end] for c in columns]), return_counts=True)
    return found, counts / max(1, LONGEST * (end - start))


def _document_frequency(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, texts = np.zeros(COLUMNS, dtype=np.int64), 0
    for batch in batches:
        for _, _, data, offsets in slices(batch.column(0)):
            columns, starts, _ = features(data, offsets)
            for first in range(0, len(starts) - 1, MARKED_TEXTS):
                own = starts[first:first + MARKED_TEXTS + 1]
                text = np.repeat(np.arange(len(own) - 1), np.diff(own)) * COLUMNS
                seen = np.zeros((len(own) - 1) * COLUMNS, dtype=bool)
                for column in columns:
                    seen[text + column[own[0]:own[-1]]] = True
                counts += seen.reshape(-1, COLUMNS).sum(axis=0)
            texts += len(starts) - 1
    used = np.flatnonzero(counts)
    # Column -1 carries the number of texts.
    yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)),
                                      pa.array(np.append(counts[used], texts))], names=["k", "n"])


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, data, offsets in slices(batch.column(0)):
            columns, starts, _ = features(data, offsets)
            found = [_text_features(columns, a, b) for a, b in zip(starts, starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(first, end - first),
                 pa.array([x[0] for x in found], pa.list_(pa.int64())),
                 pa.array([x[1] for x in found], pa.list_(pa.float64()))], names=["lang", "k", "v"])


def _softmax(scores: np.ndarray) -> np.ndarray:
    shown = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return shown / shown.sum(axis=-1, keepdims=True)


def fit_weights(rows: list[tuple[int, np.ndarray, np.ndarray]], classes: int, passes: int = 4,
                alpha: float = 0.5, beta: float = 1.0, l1: float = 0.002, l2: float = 0.001) -> np.ndarray:
    """Weights by column and class after follow-the-regularised-leader steps
    over ``rows`` of (class, columns, values)."""
    z, n = np.zeros((COLUMNS, classes)), np.zeros((COLUMNS, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            label, columns, values = rows[i]
            own = weights(columns)
            error = _softmax(values @ own)
            error[label] -= 1
            slope = values[:, None] * error
            grown = n[columns] + slope * slope
            z[columns] += slope - (np.sqrt(grown) - np.sqrt(n[columns])) / alpha * own
            n[columns] = grown
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores under which ``labels`` are most probable."""
    choices = np.geomspace(0.05, 20, 200)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-300).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    """Languages and, for each column of features, its weight towards each."""

    languages: list[str]
    weights: np.ndarray

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability."""
        names, best = [], np.zeros(len(column))
        for first, end, data, offsets in slices(column):
            columns, starts, letters = features(data, offsets)
            scores = np.zeros((end - first, len(self.languages)))
            for k in range(len(self.languages)):
                own = np.ascontiguousarray(self.weights[:, k])
                sums = np.concatenate([[0.0], np.cumsum(sum(own[c] for c in columns))])
                scores[:, k] = sums[starts[1:]] - sums[starts[:-1]]
            shares = _softmax(scores / np.maximum(1, LONGEST * np.diff(starts))[:, None])
            chosen = shares.argmax(axis=1)
            known = letters > 0
            names += [self.languages[c] if k else UNKNOWN for c, k in zip(chosen, known)]
            best[first:end] = np.where(known, shares[np.arange(len(chosen)), chosen], 0.0)
        return names, best


def fit_language_model(docs: DataFrame, text: str = "text", language: str = "lang",
                       sample_rows: int = SAMPLE_ROWS) -> LanguageModel | None:
    """Learn from rows that have a text and a language; None without any.

    Document frequencies come from all of them. The classifier sees about
    ``sample_rows`` rows of each language, chosen by a hash of the text.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return None
    counts = (labelled.select("text").mapInArrow(_document_frequency, "k long, n long")
              .groupBy("k").agg(F.sum("n").alias("n")).toArrow().to_pandas().set_index("k")["n"])
    texts = int(counts.pop(-1))
    often = np.zeros(COLUMNS)
    often[counts.index.to_numpy()] = counts.to_numpy()
    idf = np.log((1 + texts) / (1 + often)) + 1
    chance = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, sample_rows / n)))
    sample = (labelled.where(chance < share[F.col("lang")])
              .mapInArrow(_sample_features, "lang string, k array<long>, v array<double>").toArrow().to_pandas())
    languages = sorted(sample["lang"].unique())
    if not languages:
        return None
    # Shares of n-grams are small; in this unit a typical feature is near 1.
    rows = [(languages.index(lang), k, 100 * v * idf[k]) for lang, k, v in sample.itertuples(index=False)]
    rows = [rows[i] for i in np.random.default_rng(3).permutation(len(rows))]
    held = max(1, len(rows) // 5)
    fitted = rows[held:] or rows
    weights = fit_weights(fitted, len(languages))
    scores = np.array([v @ weights[k] for _, k, v in rows[:held]])
    heat = fit_temperature(scores, np.array([r[0] for r in rows[:held]]))
    return LanguageModel(languages, 100 * idf[:, None] * weights / heat)


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and its probability ``lang_score``.

    A null text, or one without letters, is ``und`` with probability 0; so is
    every text if there is no model. Every row stays; input columns named like
    the new ones are replaced. Texts are read whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        if shared.value is None:
            names, best = [UNKNOWN] * len(column), np.zeros(len(column))
        else:
            names, best = shared.value.predict(column)
        return [pa.array(names, pa.string()), pa.array(best)]

    return add_columns(docs, "lang_pred string, lang_score double", compute, text)
