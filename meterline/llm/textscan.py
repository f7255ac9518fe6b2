"""Vectorised scanning of text columns inside Arrow tasks.

A text column is scanned as one byte array per slice of rows. Words are maximal
runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return, and never cross rows. Hashes are 64-bit polynomial hashes taken
from one running sum over the bytes, so hashing a span costs the same whatever
its length. Null texts are scanned as empty ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
SLICE_ROWS = 4096

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WORD_BASE = U(0xD1342543DE82EF95)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (a bijection)."""
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    h = (h ^ (h >> U(32))) * U(0xD6E8FEB86659FD93)
    return h ^ (h >> U(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * U(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept and extended for later slices."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, SLICE_BYTES + 1)
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if size <= 8 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Scan:
    """A slice of rows: ``data`` holds their bytes, row i from offsets[i] to offsets[i + 1]."""

    first_row: int
    offsets: np.ndarray
    data: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()

    def running_hash(self, data: np.ndarray | None = None) -> np.ndarray:
        data = self.data if data is None else data
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _power(_BASE, len(data)), out=sums[1:])
        return sums

    @staticmethod
    def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes start..end of each span; equal bytes have equal hashes anywhere."""
        return mix((sums[end] - sums[start]) * _power(_BASE_INVERSE, len(sums))[start] + (end - start).astype(np.uint64))


def scans(column: pa.Array, slice_bytes: int = SLICE_BYTES, slice_rows: int = SLICE_ROWS) -> Iterator[Scan]:
    """Slices of whole rows of up to ``slice_bytes`` (one longer row is a slice of its own)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + slice_bytes, "right")) - 1
        hi = min(max(lo + 1, hi), lo + slice_rows)
        yield Scan(lo, offsets[lo : hi + 1] - offsets[lo], data[offsets[lo] : offsets[hi]])
        lo = hi


@dataclass
class Words:
    """Words of a scan in order; row i has the words first[i] .. first[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def words(scan: Scan, separators: np.ndarray = SPACE) -> Words:
    """Maximal runs of bytes that are not ``separators`` (a flag for each byte value)."""
    solid = ~separators[scan.data]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    full = scan.offsets[1:] > scan.offsets[:-1]
    at, last = scan.offsets[:-1][full], scan.offsets[1:][full] - 1
    start[at] = solid[at]
    end[last] = solid[last]
    starts = np.flatnonzero(start)
    return Words(starts, np.flatnonzero(end) + 1, np.searchsorted(starts, scan.offsets))


def word_hashes(scan: Scan, found: Words, lower: bool = False) -> np.ndarray:
    sums = scan.running_hash(LOWER[scan.data] if lower else None)
    return Scan.span_hash(sums, found.start, found.end)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each row, and where each row's hashes begin.

    A row with fewer words has one hash, of all its words; a row without words has none.
    """
    counts = np.diff(first)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(made)))
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], made)
    length = np.repeat(np.minimum(counts, width), made)
    total = length.astype(np.uint64)
    for j in range(width):
        inside = length > j
        if inside.all():
            total = total * _WORD_BASE + hashes[at + j]
        else:
            total[inside] = total[inside] * _WORD_BASE + hashes[at[inside] + j]
    return mix(total), begin


@dataclass
class Lines:
    """Lines of a scan in order, cut at line feeds; every row has at least one."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def lines(scan: Scan) -> Lines:
    feeds = np.flatnonzero(scan.data == 10)
    start = np.sort(np.concatenate((scan.offsets[:-1], feeds + 1)))
    end = np.sort(np.concatenate((feeds, scan.offsets[1:])))
    return Lines(start, end, np.searchsorted(feeds, scan.offsets) + np.arange(len(scan) + 1))


def code_points(scan: Scan) -> np.ndarray:
    """Code points that begin before each byte position (one more entry than bytes)."""
    out = np.zeros(len(scan.data) + 1, np.int64)
    np.cumsum((scan.data & 0xC0) != 0x80, out=out[1:])
    return out
