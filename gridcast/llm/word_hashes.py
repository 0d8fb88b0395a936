"""Vectorised word splitting and 64-bit hashing of word sequences.

A word is a run of bytes other than space and the controls 0x09 to 0x0D. The hash of a span is a
pair of polynomials modulo the prime 2^31 - 1, one over the low halves of its values and one over
the high halves. Each is taken as a difference of prefix sums and scaled back by the inverse power,
so that equal spans hash alike wherever they stand. Modulo a power of two, two letters in a
Thue-Morse pattern would hash like the pattern with both exchanged.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
GOLDEN = 0x9E3779B97F4A7C15
PRIME = (1 << 31) - 1
#: One base for each half of the values.
BASES = (1_214_336_833, 1_716_591_377)
#: Elements hashed at once, few enough for a processor's cache; a longer single span gets a table of its own.
SEGMENT = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(GOLDEN))
#: The same for A-Z as for a-z.
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def _folded(x: np.ndarray) -> np.ndarray:
    """Numbers below 2^33 that equal ``x`` modulo the prime."""
    return (x & np.uint64(PRIME)) + (x >> np.uint64(31))


def _rest(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime."""
    x = _folded(_folded(x))
    return np.where(x >= PRIME, x - np.uint64(PRIME), x)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate([out, _rest(out * np.uint64(pow(base, len(out), PRIME)))])
    return out[:size]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the non-empty spans [start, end) of ``values``, both bounds in rising order."""
    out = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        begin = int(starts[done])
        stop = max(done + 1, int(np.searchsorted(ends, begin + SEGMENT, side="right")))
        size = int(ends[stop - 1]) - begin
        table = max(SEGMENT, size) + 1
        first, last = starts[done:stop] - begin, ends[done:stop] - begin
        halves = []
        for base, half in zip(BASES, (values[begin:begin + size] & np.uint64(PRIME), values[begin:begin + size] >> np.uint64(33))):
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(_folded(half * _powers(base, table)[:size]), out=sums[1:])
            halves.append(_rest(_rest(sums[last] - sums[first]) * _powers(pow(base, -1, PRIME), table)[first]))
        out[done:stop] = (halves[0] << np.uint64(31)) | halves[1]
        done = stop
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and where each document's words begin among them."""
    solid = ~WHITE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    opens = bounds[:-1][bounds[:-1] < len(data)]
    closes = bounds[1:][bounds[1:] > 0] - 1
    first[opens] = solid[opens]
    last[closes] = solid[closes]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, bounds: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and where each document's words begin. fold_case merges A-Z and a-z."""
    starts, ends, rows = words(data, bounds)
    return span_hashes((FOLDED_VALUES if fold_case else BYTE_VALUES)[data], starts, ends), rows


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each document's runs begin.

    A document of fewer words has its whole word sequence as its only run; one without words has none.
    """
    at = np.arange(len(hashes))
    closes = np.repeat(rows[1:], np.diff(rows))
    opens = np.repeat(rows[:-1], np.diff(rows))
    starts = at[(at + size <= closes) | (at == opens)]
    ends = np.minimum(starts + size, closes[starts])
    return span_hashes(hashes, starts, ends), np.searchsorted(starts, rows)
