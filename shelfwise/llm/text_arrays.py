"""Whole columns of text as numpy arrays: words, word hashes and hashes of word windows.

A batch of texts is one array of UTF-8 bytes with an offset per text, as Arrow
keeps it, so nothing here loops over texts or words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

U = np.uint64
SLICE_BYTES = 2_000_000  # of text worked on at a time; a longer text is a slice of its own


class Texts:
    """``data`` holds the bytes of all texts; text i is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int = 0) -> None:
        self.data, self.offsets, self.first = data, offsets, first

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def slices(self) -> Iterator[Texts]:
        """Runs of whole texts of about ``SLICE_BYTES`` each; ``first`` is the place of a run's first text."""
        i, n = 0, len(self)
        while i < n:
            j = int(np.searchsorted(self.offsets, self.offsets[i] + SLICE_BYTES, side="right")) - 1
            j = min(n, max(j, i + 1))
            lo, hi = self.offsets[i], self.offsets[j]
            yield Texts(self.data[lo:hi], self.offsets[i : j + 1] - lo, self.first + i)
            i = j


def texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The texts of an Arrow column of strings; NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others (the finaliser of splitmix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


@cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of an odd base and of its inverse, modulo 2**64."""
    inverse = pow(base, -1, 1 << 64)
    up, down = np.full(size, base, U), np.full(size, inverse, U)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _powers(base, 1 << max(16, int(size).bit_length()))
    return up[:size], down[:size]


@cache
def _byte_values() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=U) * U(0x9E3779B97F4A7C15))


WORD_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
WINDOW_BASES = (0x9FB21C651E98DF25, 0xF1357AEA2E62A9C5)


def piece_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each piece ``data[start:end]``, whatever its place."""
    up, down = powers(WORD_BASES[seed], len(data) + 1)
    total = np.zeros(len(data) + 1, U)
    np.cumsum(_byte_values()[data] * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(U))


def run_hashes(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``lengths`` consecutive values from ``starts`` on, whatever its place."""
    up, down = powers(WINDOW_BASES[seed], len(values) + 1)
    total = np.zeros(len(values) + 1, U)
    np.cumsum(values * up[:-1], out=total[1:])
    return mix((total[starts + lengths] - total[starts]) * down[starts] + lengths.astype(U))


def window_hashes(values: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of k consecutive values."""
    starts = np.arange(max(0, len(values) - k + 1))
    return run_hashes(values, starts, np.full(len(starts), k), seed)


@cache
def _spaces() -> np.ndarray:
    """Space, tab, line feed, vertical tab, form feed, carriage return."""
    gap = np.zeros(256, bool)
    gap[[32, 9, 10, 11, 12, 13]] = True
    return gap


def word_bounds(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each word: a run of anything but ASCII white space."""
    inside = np.zeros(len(t.data) + 2, bool)
    np.logical_not(_spaces()[t.data], out=inside[1:-1])
    edge = np.zeros(len(t.data) + 1, bool)
    edge[t.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends, np.searchsorted(t.offsets, starts, side="right") - 1


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case; other letters stay."""
    return data | ((data >= 65) & (data <= 90)).astype(np.uint8) << 5
