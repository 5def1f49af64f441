"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A batch of texts is one array of UTF-8 bytes. Word edges come from a table of
the bytes that separate words, and word hashes from running sums of byte codes
times powers of an odd number modulo 2**64: the difference of two sums, scaled
back, depends only on the bytes between them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
#: Bytes of space, tab, line feed, vertical tab, form feed and carriage return.
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything but ASCII letters and the bytes of other scripts' characters.
NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A 64-bit code for each byte; capital ASCII letters have those of small ones.
CODES = mixed((np.arange(256, dtype=np.uint64) + np.where(np.isin(np.arange(256), range(65, 91)), 32, 0).astype(np.uint64) + np.uint64(1)) * np.uint64(BASE))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors)

    return run(BASE), run(pow(BASE, -1, 1 << 64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    return _powers(max(1 << 21, 1 << (n - 1).bit_length() if n > 1 else 1))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts (with the end); nulls count as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


class Words:
    """Words of a batch of texts: ``start``, ``end`` (bytes of the batch), ``hash``, and ``first`` by text."""

    def __init__(self, column: pa.Array, gaps: np.ndarray = BLANK):
        self.data, self.offsets = flat(column)
        n = len(self.data)
        inside = ~gaps[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cuts = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        begins[cuts] |= inside[cuts]
        ends[cuts - 1] |= inside[cuts - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.power, self.inverse = powers(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(CODES[self.data] * self.power[:n], out=self.sums[1:])
        self.hash = self.hash_of(self.start, self.end)
        #: Index of each text's first word, and the number of words at the end.
        self.first = np.searchsorted(self.start, self.offsets)

    def hash_of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from ``start`` up to ``end``, small and capital ASCII letters alike."""
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def shingles(self, k: int) -> np.ndarray:
        """Hash of the ``k`` words from each word on; the last ``k - 1`` of a text are not valid."""
        n = max(0, len(self.hash) - k + 1)
        out = np.zeros(n, np.uint64)
        for j in range(k):
            out = mixed(out * np.uint64(BASE) + self.hash[j : j + n])
        return out
