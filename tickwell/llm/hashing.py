"""Vectorised hashing of whole texts: words, word windows and byte windows.

Arrow hands a batch of texts over as one byte buffer plus row offsets.  The functions here
hash every word or window of such a buffer with a few numpy passes: a prefix sum of
``value[i] * BASE**i`` (mod 2**64) gives the hash of any span as one subtraction, and a
mixing step spreads it over all 64 bits.  Equal spans have equal hashes wherever they
stand; different spans collide with a probability of about 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)

# Words are runs of bytes other than space, tab, line feed, vertical tab, form feed, return.
SEPARATORS = b" \t\n\v\f\r"


class Texts(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch, their bytes laid end to end."""

    first: int
    data: np.ndarray  # uint8
    offsets: np.ndarray  # int64, one more than rows, starting at 0


class Words(NamedTuple):
    start: np.ndarray  # byte position of each word
    end: np.ndarray
    row: np.ndarray  # row of each word, counted from the first row of the texts
    hash: np.ndarray  # uint64


def text_blocks(column: pa.Array, block_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Whole texts in blocks of about ``block_bytes`` (one longer text is a block of its own).

    A null text counts as empty.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.empty(0, np.uint8)
    low = 0
    while low < len(column):
        high = int(np.searchsorted(offsets, offsets[low] + block_bytes, "right")) - 1
        high = min(max(high, low + 1), len(column))
        yield Texts(low, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low])
        low = high


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def powers(base: int, count: int) -> np.ndarray:
    """``base**0 .. base**(count - 1)`` mod 2**64; sizes are rounded up so that calls share a table."""
    return _powers(base, 1 << max(16, int(count).bit_length()))[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (an invertible finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def byte_values(lower_ascii: bool) -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64))
    if lower_ascii:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running sums of ``values[i] * BASE**i``, starting with 0."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values in ``start:end`` for each pair, from :func:`prefix_sums`."""
    back = powers(INVERSE, len(sums))[start]
    return mixed((sums[end] - sums[start]) * back + (end - start).astype(np.uint64))


def byte_sums(data: np.ndarray, lower_ascii: bool = False) -> np.ndarray:
    return prefix_sums(byte_values(lower_ascii)[data])


def words(texts: Texts, lower_ascii: bool = False) -> Words:
    """Every word of the texts with its place and hash."""
    separator = np.zeros(256, bool)
    separator[list(SEPARATORS)] = True
    inside = ~separator[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[texts.offsets] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(start, end, row, span_hashes(byte_sums(texts.data, lower_ascii), start, end))


def window_hashes(values: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive values, and where such windows start.

    ``rows`` is ascending; windows never cross from one row to the next.
    """
    if len(values) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    start = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :])
    return span_hashes(prefix_sums(values), start, start + size), start


def leading_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` hashes, the position of its smallest (the leftmost of ties).

    Only the upper bits are compared, the rest of the word holds the position.
    """
    bits = np.uint64(max(24, len(hashes).bit_length()))
    packed = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while reach * 2 <= width:
        packed = np.minimum(packed[:-reach], packed[reach:])
        reach *= 2
    if reach < width:
        packed = np.minimum(packed[: len(packed) - (width - reach)], packed[width - reach :])
    return (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
