"""Splits and hashes the words of whole Arrow text columns with NumPy.

Texts stay UTF-8 bytes and are handled in blocks of about a megabyte, so a
task's memory follows the block or the longest text, never the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1

#: Each byte in lower case (A-Z only), 0 where it separates words: ASCII other
#: than letters and digits.  Bytes of other characters belong to words.
WORD_BYTES = np.array([b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
                       else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields ``(first row, bytes, bounds)`` for runs of rows.

    ``bounds[i]:bounds[i + 1]`` are the bytes of row ``first + i``; a null
    counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8) if n else np.zeros(1, np.int64)
    raw = column.buffers()[2] if n else None
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        p = np.full(size, base, np.uint64)
        p[0] = 1
        out.append(np.multiply.accumulate(p))
    return out[0], out[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SliceHasher:
    """64-bit hashes of slices of ``data``, the same wherever the bytes stand:
    differences of a running polynomial sum, scaled back to place 0."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = _powers(1 << max(20, int(len(data)).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start]
                   + (end - start).astype(np.uint64))


def word_places(low: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of all words of a block (as ``WORD_BYTES``), and the
    words per row."""
    inside = np.zeros(len(low) + 2, bool)
    inside[1:-1] = low != 0
    edge = np.zeros(len(low) + 1, bool)
    edge[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    start = start[:len(end)]
    return start, end, np.diff(np.searchsorted(start, bounds))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block in order, and the words per row."""
    low = WORD_BYTES[data]
    start, end, counts = word_places(low, bounds)
    return SliceHasher(low)(start, end), counts


def shingle_hashes(words: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``k`` consecutive words of each row, and their number
    per row.  A row of fewer words, but not none, has one shingle of them all.
    """
    row = np.repeat(np.arange(len(counts)), counts)
    padded = np.zeros(len(words) + len(counts) * (k - 1) + k, np.uint64)
    padded[np.arange(len(words)) + row * (k - 1)] = words
    total = np.zeros(len(padded) - k + 1, np.uint64)
    for i in range(k):
        total = total * np.uint64(_BASE) + padded[i:i + len(total)]
    n = np.where(counts > 0, np.maximum(counts - k + 1, 1), 0)
    first = np.cumsum(counts) - counts + np.arange(len(counts)) * (k - 1)
    return mix(total[spans(first, n)]), n


def spans(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The indexes ``first[i] .. first[i] + n[i] - 1`` of every row, joined."""
    before = np.cumsum(n) - n
    return np.arange(int(n.sum())) + np.repeat(first - before, n)
