"""Words of many texts at once: numpy over the bytes of an Arrow column.

Texts are UTF-8, A-Z are lower-cased, and a word is a run of bytes of a given set. Hashes are
polynomials over random byte values modulo 2**64, read off a prefix sum, so that a hash of any
byte range takes constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Words between white space: everything but space and the controls 9 to 13.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False

#: Words of letters and digits: 0-9, a-z and every byte of a non-ASCII character.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[48:58] = LETTERS_DIGITS[97:123] = LETTERS_DIGITS[128:] = True

_powers = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64; kept by the process and grown when a longer text comes."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """The bytes of several texts end to end; text i is data[offsets[i]:offsets[i + 1]]. Null is empty."""

    def __init__(self, column: pa.Array, lower: bool = True):
        column = column.cast(pa.large_string()).fill_null("")
        _, ends, data = column.buffers()
        offsets = np.frombuffer(ends, np.int64, len(column) + 1 + column.offset)[column.offset:]
        raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and data.size else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = LOWER[raw] if lower else raw
        self._sums = None

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each range."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(BYTE_VALUES[self.data] * powers(BASE, len(self.data)), out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * powers(INVERSE, len(self.data) + 1)[starts])

    def words(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word, and for each text the number of words before it (one more at the end)."""
        inside = kind[self.data]
        edge = self.offsets[self.offsets < len(inside)]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        begins[edge] = inside[edge]
        ends[:-1] &= ~inside[1:]
        last = edge[edge > 0] - 1
        ends[last] = inside[last]
        starts = np.flatnonzero(begins)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)


def sequences(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive word hashes, also across texts: the caller leaves those out."""
    h = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        h = mix(h + words[k:k + len(h)] + np.uint64(k + 1))
    return h


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut so that their texts hold about SLICE_BYTES; a longer text comes alone."""
    for batch in batches:
        lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), np.int64)
        total, at = np.cumsum(lengths), 0
        while at < len(lengths):
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + SLICE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to
