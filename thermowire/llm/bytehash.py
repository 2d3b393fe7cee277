"""Vectorised work on the UTF-8 bytes of a whole column of texts.

Tasks that look at every byte or word of a corpus cannot afford a Python
loop.  These helpers see a batch of texts as one byte array and find words,
lines and substring hashes in it with NumPy.  The hash is a polynomial over
64-bit values of the bytes, so the hash of any substring follows from two
prefix sums.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

#: Bytes looked at together; a longer text is looked at alone.
SLICE_BYTES = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all 64 bits (one to one)."""
    h = h.astype(np.uint64, copy=True)
    h ^= h >> np.uint64(30)
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` for ``i < n``, modulo ``2 ** 64``."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[base] = np.multiply.accumulate(steps)
    return known[:n]


class PrefixHash:
    """Hashes of runs of 64-bit ``values`` (of bytes, or of word hashes) in constant time each."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self._sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(values * _power(_BASE, n), out=self._sums[1:])
        self._back = _power(_BASE_INVERSE, n + 1)

    @classmethod
    def of_bytes(cls, data: np.ndarray) -> PrefixHash:
        return cls(_BYTE_VALUES[data])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for each pair; equal runs give equal hashes."""
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts] + (ends - starts).astype(np.uint64))

    def of_length(self, k: int) -> np.ndarray:
        """Hash of every run of ``k`` values, by start."""
        n = max(0, len(self._sums) - k)
        return mix((self._sums[k:] - self._sums[:n]) * self._back[:n] + np.uint64(k))


@dataclass
class Texts:
    """Some consecutive rows of a column: their bytes, one after the other, and where each row starts."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of bytes that ``inside`` (a table of 256 booleans) accepts: starts, ends and rows."""
        flags = np.zeros(len(self.data) + 2, dtype=bool)
        flags[1:-1] = inside[self.data]
        change = flags[1:] != flags[:-1]
        inner = self.bounds[1:-1]
        inner = inner[(inner > 0) & (inner < len(self.data))]
        split = np.unique(inner[flags[inner] & flags[inner + 1]])
        at = np.flatnonzero(change)
        starts = np.sort(np.concatenate([at[0::2], split]))
        ends = np.sort(np.concatenate([at[1::2], split]))
        return starts, ends, self.row_of(starts)

    def count(self, accepted: np.ndarray) -> np.ndarray:
        """Per row, how many of its bytes ``accepted`` (one boolean for each byte) marks."""
        before = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum(accepted, out=before[1:])
        return before[self.bounds[1:]] - before[self.bounds[:-1]]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """The row that each byte position lies in."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def texts_of(column: pa.Array | pa.ChunkedArray, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """The rows of a string column in slices of about ``most`` bytes; null counts as empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for chunk in chunks:
        chunk = chunk.fill_null("").cast(pa.large_string()) if len(chunk) else chunk
        if not len(chunk):
            continue
        _, where, raw = chunk.buffers()
        offsets = np.frombuffer(where, dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, dtype=np.uint8)
        row = 0
        while row < len(chunk):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
            bounds = offsets[row : end + 1]
            yield Texts(first + row, data[bounds[0] : bounds[-1]], bounds - bounds[0])
            row = end
        first += len(chunk)


def byte_table(separators: str) -> np.ndarray:
    """A table that accepts every byte but the ASCII characters of ``separators``."""
    table = np.ones(256, dtype=bool)
    table[np.frombuffer(separators.encode("ascii"), dtype=np.uint8)] = False
    return table


#: White space inside ASCII: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE = " \t\n\x0b\x0c\r"
NOT_WHITE = byte_table(WHITE)
NOT_LINE_FEED = byte_table("\n")
#: A-Z to a-z, every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes that begin a character: all but the continuation bytes of UTF-8.
BEGINS_CHARACTER = (np.arange(256) & 0xC0) != 0x80


def within_rows(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Hashes that are equal only inside one row."""
    return mix(hashes + rows.astype(np.uint64) * np.uint64(_BASE))


def ship_to_workers(module: str) -> None:
    """Send ``module`` and this one along with their functions, so that executors need no copy of the package."""
    for name in (__name__, module):
        cloudpickle.register_pickle_by_value(sys.modules[name])
