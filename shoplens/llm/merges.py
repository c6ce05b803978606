"""Byte-pair encoding and decoding of whole texts with an existing vocabulary.

A word starts as a doubly linked list of characters. A priority queue holds
the merge ranks of adjacent pairs; the best pair is joined until none is left.
Joining makes queue entries of its neighbours stale, and these are skipped
when they come up. Decoding reads the vocabulary strings of the ids.

Words repeat, so a worker merges a word once and remembers its ids.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoplens.llm.arrow_map import add_columns
from shoplens.llm.splitting import BARE, WHITE, character_symbols, piece_starts, read_symbols
from shoplens.llm.text_arrays import prefix_hashes, slices, span_hashes

# Words a task remembers before it starts afresh; about 60 bytes each.
REMEMBERED_WORDS = 500_000

# Texts of these characters only need lower case. Others (and the dotted
# capital I, which becomes two characters) take the library's own normaliser.
_LATIN = re.compile("[\t\n\r -~¡-įı-ɏ]*")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class WordMerger:
    """Encodes single words."""

    def __init__(self, model: dict):
        self.vocabulary = ids = model["vocab"]
        self.suffix = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [ids[a + b] for a, b in pairs]
        self.characters = byte_characters()

    def encode(self, word: str) -> list[int]:
        """Ids of a word that is not empty."""
        shown = [self.characters[b] for b in word.encode()]
        shown[-1] += self.suffix
        return self.merge([self.vocabulary[s] for s in shown if s in self.vocabulary])

    def merge(self, symbols: list[int]) -> list[int]:
        """Join pairs of ``symbols`` in order of rank, the leftmost first."""
        rank_of, joined, n = self.ranks.get, self.joined, len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        # The rank of the pair that now starts at each symbol; -1: no merge.
        current = [rank_of(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])]
        current.append(-1)
        queue = [rank << 32 | i for i, rank in enumerate(current) if rank >= 0]
        heapq.heapify(queue)
        while queue:
            entry = heapq.heappop(queue)
            left, rank = entry & 0xFFFFFFFF, entry >> 32
            if current[left] != rank:
                continue  # stale: one of the two was joined with another symbol
            right = after[left]
            symbols[left], symbols[right], current[right] = joined[rank], -1, -1
            end = after[left] = after[right]
            start = before[left]
            current[left] = -1
            if end < n:
                before[end] = left
                rank = current[left] = rank_of(symbols[left] << 32 | symbols[end], -1)
                if rank >= 0:
                    heapq.heappush(queue, rank << 32 | left)
            if start >= 0:
                rank = current[start] = rank_of(symbols[start] << 32 | symbols[left], -1)
                if rank >= 0:
                    heapq.heappush(queue, rank << 32 | start)
        return [s for s in symbols if s >= 0]


class TextCoder:
    """Encodes and decodes texts as the vocabulary file at ``path`` says: lower
    case, no white space, words of letters, single digits or runs of signs."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.normalizer = Tokenizer.from_file(path).normalizer
        self.merger = WordMerger(content["model"])
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        tokens = content["model"]["vocab"] | self.added
        self.strings = [""] * (max(tokens.values()) + 1)
        for token, at in tokens.items():
            self.strings[at] = token
        self.forget()

    def forget(self) -> None:
        """Words met so far: sorted hashes, and where their ids lie."""
        self.keys, self.places = np.zeros(1, np.uint64), np.zeros((1, 2), np.int64)
        self.ids = np.zeros(0, np.int32)

    def places_of(self, text: str, starts: np.ndarray, ends: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """First and end position in ``self.ids`` for each word text[start:end]."""
        keys, first, back = np.unique(span_hashes(sums, starts, ends), return_index=True,
                                      return_inverse=True)
        if len(self.keys) + len(keys) > REMEMBERED_WORDS:
            self.forget()
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        new = np.flatnonzero(self.keys[at] != keys)
        if len(new):
            encode, spans = self.merger.encode, zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            found = [encode(text[a:b]) for a, b in spans]
            bounds = len(self.ids) + np.cumsum([0, *map(len, found)])
            self.ids = np.append(self.ids, np.array([i for x in found for i in x], dtype=np.int32))
            where = np.searchsorted(self.keys, keys[new])
            self.keys = np.insert(self.keys, where, keys[new])
            self.places = np.insert(self.places, where, np.stack([bounds[:-1], bounds[1:]], 1), axis=0)
            at = np.searchsorted(self.keys, keys)
        return self.places[at][back]

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Ids of each text; the string of a special token becomes that token."""
        out: list[np.ndarray] = []
        for first, end, *_ in slices(column):
            texts = [t or "" for t in column.slice(first, end - first).to_pylist()]
            shown = [t.lower() if t.isascii() or _LATIN.fullmatch(t)
                     else self.normalizer.normalize_str(t) for t in texts]
            out += self.encode_shown(shown)
            for row, text in enumerate(texts):
                if "<|" in text and self.specials.search(text):
                    parts = self.encode(pa.array(self.specials.split(text), pa.string()))
                    found = [np.array([self.added[s]], np.int32) for s in self.specials.findall(text)]
                    mixed = [x for pair in zip(parts, found) for x in pair]
                    out[first + row] = np.concatenate([*mixed, parts[-1]])
        return out

    def encode_shown(self, shown: list[str]) -> list[np.ndarray]:
        """Ids of texts in their normal form."""
        text = "".join(shown)
        if not text:
            return [np.zeros(0, np.int32) for _ in shown]
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        at = np.cumsum([0, *map(len, shown)])
        starts = piece_starts(read_symbols(codes, at[:-1]), BARE)
        ends = np.append(starts[1:], len(codes))
        words = character_symbols()[codes[starts]] != WHITE
        starts, ends = starts[words], ends[words]
        places = self.places_of(text, starts, ends, prefix_hashes(codes))
        lengths = places[:, 1] - places[:, 0]
        totals = np.concatenate([[0], np.cumsum(lengths)])
        flat = self.ids[np.arange(totals[-1]) + np.repeat(places[:, 0] - totals[:-1], lengths)]
        return np.split(flat, totals[np.searchsorted(starts, at[1:-1])])

    def decode(self, ids: np.ndarray) -> str:
        """Vocabulary strings with a space between them, which is what the
        library returns for a vocabulary file that names no decoder."""
        return " ".join(map(self.strings.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def coder(path: str) -> TextCoder:
    """One coder for each worker and file."""
    return TextCoder(path)


def encode_decode(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) and ``decoded`` (string).

    ``path`` is a BPE vocabulary file that every worker can read. A null text
    counts as empty: no ids and an empty string. Every row stays, repeated ones
    too; input columns named like the new ones are replaced. Texts are encoded
    whole, however long.
    """
    def compute(column: pa.Array) -> list[pa.Array]:
        own = coder(path)
        ids = own.encode(column)
        ends = np.cumsum([0, *map(len, ids)])
        flat = np.concatenate([np.zeros(0, np.int32), *ids])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32())),
                pa.array([own.decode(x) for x in ids], pa.string())]

    return add_columns(docs, "token_ids array<int>, decoded string", compute, text,
                       done=lambda: coder(path).forget())
