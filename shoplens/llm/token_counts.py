"""Token counts of whole texts through a finite-state splitter.

A byte-level BPE vocabulary first splits a text into pieces. That split is
compiled into a deterministic transducer whose transitions say where a piece
starts. A slice of text is cut into chunks; each chunk is read from every
state at once, which gives its map from entry to exit state, and a parallel
prefix scan composes these maps into the state in which each chunk begins.
The transition that closes a piece emits that piece's number of tokens, which
a worker asks of the vocabulary once for each new piece.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoplens.llm.arrow_map import add_columns
from shoplens.llm.splitting import SPACED, piece_starts, read_symbols
from shoplens.llm.text_arrays import Remembered, prefix_hashes, slices, span_hashes


class PieceCounts:
    """Numbers of tokens by piece, each asked of the library once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.library = Tokenizer.from_file(path)
        self.specials = [t["content"] for t in content["added_tokens"]]
        self.known = Remembered(np.int32)

    def of(self, text: str, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """The number of tokens of each piece text[start:end]."""
        def count(new: np.ndarray) -> np.ndarray:
            pieces = [text[a:b] for a, b in zip(starts[new].tolist(), ends[new].tolist())]
            found = self.library.encode_batch_fast(pieces, add_special_tokens=False)
            return np.array([len(x) for x in found], dtype=np.int32)

        return self.known.values(span_hashes(sums, starts, ends), count)


@lru_cache(maxsize=2)
def piece_counts(path: str) -> PieceCounts:
    """One table for each worker and vocabulary file."""
    return PieceCounts(path)


def count_plain(data: np.ndarray, offsets: np.ndarray, known: PieceCounts) -> np.ndarray:
    """Tokens of each text of a slice, special tokens aside."""
    text = data.tobytes().decode()
    if not text:
        return np.zeros(len(offsets) - 1, dtype=np.int64)
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    if len(codes) == len(data):
        at = offsets
    else:
        at = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    starts = piece_starts(read_symbols(codes, at[:-1]), SPACED)
    ends = np.append(starts[1:], len(codes))
    totals = np.concatenate([[0], np.cumsum(known.of(text, starts, ends, prefix_hashes(codes)))])
    return np.diff(totals[np.searchsorted(starts, at)])


def count_texts(column: pa.Array, path: str) -> np.ndarray:
    """Tokens of each text of a column."""
    known, out = piece_counts(path), np.zeros(len(column), dtype=np.int64)
    for first, end, data, offsets in slices(column):
        out[first:end] = count_plain(data, offsets, known)
    for special in known.specials:
        # A special token's string splits its text: one token between two texts.
        held = pc.fill_null(pc.match_substring(column, special), False)
        for row in np.flatnonzero(held.to_numpy(zero_copy_only=False)):
            parts = column[int(row)].as_py().split(special)
            out[row] = len(parts) - 1 + count_texts(pa.array(parts, pa.string()), path).sum()
    return out


def token_counts(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``: the tokens of each whole text under the
    byte-level BPE vocabulary file at ``path``, which every worker can read.

    A null or empty text has 0 tokens. Every row stays, repeated ones too; an
    input column named ``n_tokens`` is replaced. The string of a special token
    within a text counts as that one token.
    """
    return add_columns(docs, "n_tokens long",
                       lambda column: [pa.array(count_texts(column, path), pa.int64())], text)
