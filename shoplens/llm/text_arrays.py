"""Whole texts as NumPy arrays: words, shingles and their 64-bit hashes.

Operators that compare texts need the hash of every word or shingle. Inside
a Spark task these functions compute them for a slice of many texts at once,
on the UTF-8 bytes of the Arrow column, instead of word by word.

Hashes depend on the content alone, never on where a text lies, so equal
words hash alike in every task. A hash has 64 bits: among ten billion
distinct shingles about three pairs collide by chance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once, so that the arrays of a slice stay small. A
# single longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = values.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Words end at ASCII white space only. A table holds 1 for bytes of words.
SPACED_WORDS = bytes(b not in b" \t\n\v\f\r" for b in range(256))

#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC_WORDS = bytes(b >= 128 or chr(b).isalnum() for b in range(256))

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the multiplier and of its inverse, modulo 2**64."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("_powers", _MULTIPLIER), ("_inverses", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and its n + 1 offsets; a
    null is empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type)
                                  or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1]
    at = at.astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def slices(column: pa.Array, most: int = SLICE_BYTES
           ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of about ``most`` bytes: (first row,
    end row, bytes, offsets)."""
    data, offsets = text_bytes(column)
    first, n = 0, len(column)
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z turned into a-z; every other byte stays."""
    return np.frombuffer(data.tobytes().translate(_LOWER), dtype=np.uint8)


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: bytes
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words in ``data``, and the first word of each text
    (n + 1 positions). ``inside`` is 1 for bytes that belong to words."""
    held = np.zeros(len(data) + 1, dtype=np.uint8)
    held[:-1] = np.frombuffer(data.tobytes().translate(inside), dtype=np.uint8)
    first = np.zeros(len(data) + 1, dtype=bool)
    first[0] = held[0]
    np.greater(held[1:], held[:-1], out=first[1:])
    last = np.zeros(len(data) + 1, dtype=bool)
    np.less(held[1:], held[:-1], out=last[1:])
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    both = cuts[(held[cuts] == 1) & (held[cuts - 1] == 1)]
    first[both] = True
    last[both] = True
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last), np.searchsorted(starts, offsets)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hashes, from which ``span_hashes`` reads any span."""
    powers, _ = _tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.multiply(data, powers[:len(data)], out=sums[1:])
    np.cumsum(sums[1:], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of each span of bytes; the empty span has one as well."""
    _, inverses = _tables(len(sums))
    return mix((sums[ends] - sums[starts]) * inverses[starts]
               + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int
                   ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words and the first run of each text.

    A text of fewer words, but not none, has one run of all its words.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate([[0], np.cumsum(runs)])
    starts = np.arange(at[-1]) + np.repeat(firsts[:-1] - at[:-1], runs)
    sums = np.zeros(len(starts), dtype=np.uint64)
    weight = 1
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    for k in range(size):
        weight = weight * _MULTIPLIER % (1 << 64)
        sums += padded[starts + k] * np.uint64(weight)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        own, total, weight = words[firsts[row]:firsts[row + 1]], 0, 1
        for h in own.tolist():
            weight = weight * _MULTIPLIER % (1 << 64)
            total = (total + h * weight) % (1 << 64)
        sums[at[row]] = (total + len(own)) % (1 << 64)
    return mix(sums), at


class Remembered:
    """Values by hash that a worker computes once and keeps.

    Beyond ``most`` values it starts afresh, which costs time but no result.
    """

    def __init__(self, kind: type, most: int = 2_000_000):
        self.most = most
        self.keys, self.known = np.zeros(0, np.uint64), np.zeros(0, kind)

    def values(self, hashes: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The value of each hash; ``compute`` gets positions of unseen ones."""
        keys, first, back = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.keys) + len(keys) > self.most:
            self.keys, self.known = self.keys[:0], self.known[:0]
        at = np.searchsorted(self.keys, keys)
        unseen = at == len(self.keys)
        unseen[~unseen] = self.keys[at[~unseen]] != keys[~unseen]
        if unseen.any():
            self.known = np.insert(self.known, at[unseen], compute(first[unseen]))
            self.keys = np.insert(self.keys, at[unseen], keys[unseen])
            at = np.searchsorted(self.keys, keys)
        return self.known[at][back]
