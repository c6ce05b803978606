"""Credentials left in texts: known forms, and strings too novel for their place.

Three patterns find assigned values, access keys and long hexadecimal strings.
Other credentials have no fixed form, but they stand near words like "secret"
or "auth", and unlike names and prose they do not compress. Each such string
is measured by the bytes it adds when zstandard compresses it behind the text
around it, primed with the parts of identifiers that usually stand near such
words. What costs most of its own length is reported as ``novel``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.arrow_map import add_columns

#: Kinds of findings, in the order in which those with one start are listed.
KINDS = ("assign", "access", "hex", "novel")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Words that announce a credential, and the strings of 16 characters or more
# that follow within 40 characters on the same line.
_SENSITIVE = re.compile(r"passw|passphrase|pwd|secret|token|api.?key|access.?key|private.?key|auth|credential|bearer",
                        re.IGNORECASE | re.ASCII)
_VALUE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
_REACH = 40
# Characters of text on either side that a candidate is compared with.
_AROUND = 200
# Parts of identifiers: words as camelCase, snake_case and digits divide them.
_PART = re.compile(r"[A-Z]?[a-z]{3,20}|[A-Z]{4,20}")

#: Parts of identifiers that the compression starts from, the commonest ones.
DICTIONARY_PARTS = 4096
#: Added bytes for each character from which a string counts as novel. Random
#: letters and digits add 0.8 to 1.3, names made of known words less than 0.5.
NOVELTY = 0.75


def _near_sensitive_words(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of text around sensitive words; those that overlap are joined."""
    start = end = None
    for word in _SENSITIVE.finditer(text):
        if end is not None and word.start() - _AROUND <= end:
            end = word.end() + _AROUND
            continue
        if end is not None:
            yield start, min(end, len(text))
        start, end = max(0, word.start() - _AROUND), word.end() + _AROUND
    if end is not None:
        yield start, min(end, len(text))


def _texts(column: pa.Array) -> Iterator[str]:
    """One text after the other, so that a batch is never held twice; null is empty."""
    return (value.as_py() or "" for value in column)


def identifier_parts(docs: DataFrame, most: int = DICTIONARY_PARTS) -> list[str]:
    """The ``most`` parts of identifiers that stand near sensitive words in most
    documents of ``docs``, commonest first, ties in alphabetical order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = Counter()
            for text in _texts(batch.column(0)):
                held.update({part.lower() for start, end in _near_sensitive_words(text)
                             for part in _PART.findall(text, start, end)})
            yield pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["part", "n"])

    counts = docs.select("text").mapInArrow(count, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    return [row.part for row in counts.orderBy(F.desc("n"), "part").limit(most).collect()]


@lru_cache(maxsize=1)
def _compressor(parts: tuple[str, ...]) -> zstandard.ZstdCompressor:
    # What stands last in a dictionary is cheapest to refer to.
    content = " ".join(reversed(parts)).encode()
    primer = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if len(content) > 7 else None
    if primer:
        primer.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=primer, write_content_size=False)


def novelty(text: str, start: int, end: int, parts: tuple[str, ...]) -> float:
    """Bytes that ``text[start:end]`` adds, for each of its own, when compressed
    behind the text on both sides of it."""
    around = (text[max(0, start - _AROUND):start] + text[end:end + _AROUND]).encode()
    own = text[start:end].encode()
    compress = _compressor(parts).compress
    return (len(compress(around + own)) - len(compress(around))) / len(own)


def find_secrets(text: str, parts: tuple[str, ...] = (), least_novelty: float = NOVELTY) -> list[tuple[int, int, int]]:
    """(start, place in ``KINDS``, end) of every finding, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    known = np.array(sorted((start, end) for start, _, end in found), np.int64).reshape(-1, 2)
    starts, ends, seen = known[:, 0], np.maximum.accumulate(known[:, 1]), 0
    for word in _SENSITIVE.finditer(text):
        first = max(word.end(), seen)
        stop = text.find("\n", word.end(), word.end() + _REACH)
        limit = stop if stop >= 0 else word.end() + _REACH
        value = _VALUE.search(text, first, limit + 16)
        if not value:
            continue
        value = _VALUE.match(text, value.start())
        seen = value.end()
        # Known findings that start before the value ends must end before it starts.
        before = int(np.searchsorted(starts, value.end()))
        if before and ends[before - 1] > value.start():
            continue
        if novelty(text, *value.span(), parts) >= least_novelty:
            found.append((value.start(), 3, value.end()))
    return sorted(found)


def scan_secrets(docs: DataFrame, parts: list[str] | None = None, least_novelty: float = NOVELTY) -> DataFrame:
    """``docs`` with the column ``secrets``: an array of (kind, start, end) for
    every finding in the whole ``text``, by start, then kind as in ``KINDS``.

    Positions count characters; ``end`` is the first one behind. ``parts``
    primes the compression; without it, ``identifier_parts`` takes them from
    ``docs``. A null or empty text has no findings. Findings of the three known
    forms may overlap each other; a novel string overlaps none of them. Every
    row stays, repeated ones too; a column named ``secrets`` is replaced.
    """
    known = tuple(identifier_parts(docs) if parts is None else parts)
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(column: pa.Array) -> list[pa.Array]:
        rows = [[{"kind": KINDS[k], "start": start, "end": end}
                 for start, k, end in find_secrets(text, known, least_novelty)] for text in _texts(column)]
        return [pa.array(rows, pa.list_(kind))]

    return add_columns(docs, "secrets array<struct<kind:string,start:int,end:int>>", scan, "text")
