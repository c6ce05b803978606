"""Finite-state splitting of texts into the pieces that a vocabulary encodes.

A deterministic transducer reads one symbol for each character and says where
a piece starts. Many chunks of text are read side by side: each from every
state at once, which gives its map from entry to exit state. A parallel prefix
scan composes these maps into the state in which each chunk begins, and a
second pass from there marks the pieces.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np

# Symbols read by the splitter. A space or other white space is "last" when a
# visible character follows; an apostrophe is "short" before s, t, m or d and
# "long" before re, ve or ll.
LETTER, NUMBER, SIGN, LAST_SPACE, SPACE, LAST_WHITE, WHITE, SHORT, LONG = range(9)
SYMBOLS = 9
# States: between pieces, in a run of letters, numbers or signs, after a space
# that joins the next run, in white space, one or two letters from the end of
# a contraction.
FREE, LETTERS, NUMBERS, SIGNS, JOINING, BLANK, ONE_MORE, TWO_MORE = range(8)
STATES = 8
CHUNK = 128
_WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
          0x205F, 0x3000]


def splitter(spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece starts, by state * 2 * SYMBOLS + symbol.
    Symbols from SYMBOLS on are the first of their text.

    With ``spaces`` a space belongs to the word behind it and numbers are runs,
    as in byte-level vocabularies. Without, each run of white space is a piece
    of its own, for the caller to drop, and so is each digit.
    """
    step = np.zeros((STATES, 2 * SYMBOLS), dtype=np.uint8)
    start = np.ones((STATES, 2 * SYMBOLS), dtype=bool)
    runs = {LETTER: LETTERS, NUMBER: NUMBERS, SIGN: SIGNS, LAST_SPACE: JOINING, SPACE: BLANK,
            LAST_WHITE: FREE, WHITE: BLANK, SHORT: ONE_MORE, LONG: TWO_MORE}
    if not spaces:
        runs |= {NUMBER: FREE, LAST_SPACE: BLANK, LAST_WHITE: BLANK}
    for symbol, state in runs.items():
        step[:, [symbol, symbol + SYMBOLS]] = state

    def joins(state: int, symbol: int, to: int) -> None:
        step[state, symbol], start[state, symbol] = to, False

    for symbol in (LETTER, NUMBER, SIGN):
        if runs[symbol] != FREE:
            joins(runs[symbol], symbol, runs[symbol])
        joins(JOINING, symbol, runs[symbol])
    for symbol in (SHORT, LONG):  # an apostrophe within a run of signs
        joins(SIGNS, symbol, SIGNS)
        joins(JOINING, symbol, SIGNS)
    for symbol in (SPACE, WHITE) if spaces else (SPACE, WHITE, LAST_SPACE, LAST_WHITE):
        joins(BLANK, symbol, BLANK)
    joins(ONE_MORE, LETTER, FREE)
    joins(TWO_MORE, LETTER, ONE_MORE)
    return step.ravel(), start.ravel()


#: Pieces that carry the space before them.
SPACED = splitter(spaces=True)
#: Pieces and white space apart.
BARE = splitter(spaces=False)


@lru_cache(maxsize=1)
def character_symbols() -> np.ndarray:
    """LETTER, NUMBER, SIGN or WHITE for every Unicode character."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)),
                        dtype=np.uint8, count=0x110000)
    table[_WHITE] = WHITE
    return table


def read_symbols(codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Splitter symbols of characters; ``firsts`` are positions where texts start."""
    out = np.zeros(len(codes) + 1, dtype=np.uint8)
    np.take(character_symbols(), codes, out=out[:-1])
    out[-1] = WHITE
    ends = np.zeros(len(codes) + 1, dtype=bool)
    ends[firsts] = True  # a new text: nothing follows the character before it
    white = out[:-1] == WHITE
    last = white & (out[1:] != WHITE) & ~ends[1:]
    space = codes == 32
    symbols = out[:-1]
    symbols[last] = LAST_WHITE
    symbols[space] = np.where(last[space], LAST_SPACE, SPACE)
    at = np.flatnonzero(codes == 39)
    if len(at):
        padded, stop = np.append(codes, [0, 0]), np.append(ends, [True, True])
        one = np.where(stop[at + 1], 0, padded[at + 1])
        two = np.where((one == 0) | stop[at + 2], 0, padded[at + 2])
        symbols[at[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        symbols[at[pairs[0] | pairs[1] | pairs[2]]] = LONG
    symbols[firsts[firsts < len(codes)]] += SYMBOLS
    return symbols


def piece_starts(symbols: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Positions at which the splitter ``table`` starts a piece."""
    step, start = table
    n = len(symbols)
    lanes = -(-n // CHUNK)
    # One column for each chunk; what pads the last one comes after the text.
    chunks = np.zeros(lanes * CHUNK, dtype=np.intp)
    chunks[:n] = symbols
    chunks = np.ascontiguousarray(chunks.reshape(lanes, CHUNK).T)
    width = 2 * SYMBOLS
    maps = np.repeat(np.arange(STATES, dtype=np.intp)[:, None], lanes, axis=1)
    for row in chunks:
        maps = step[maps * width + row].astype(np.intp)
    # Prefix scan: after the pass with distance d, a map covers 2d chunks.
    distance = 1
    while distance < lanes:
        maps[:, distance:] = np.take_along_axis(maps[:, distance:], maps[:, :-distance].copy(), axis=0)
        distance *= 2
    state = np.concatenate([[FREE], maps[FREE, :-1]])
    starts = np.empty((CHUNK, lanes), dtype=bool)
    for k, row in enumerate(chunks):
        at = state * width + row
        starts[k] = start[at]
        state = step[at].astype(np.intp)
    return np.flatnonzero(starts.T.ravel()[:n])
