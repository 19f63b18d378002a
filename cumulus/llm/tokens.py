"""Words of many texts at once, as NumPy arrays over an Arrow column's bytes.

Operators that look at every word of a large corpus read the UTF-8 bytes of a
whole Arrow batch, mark the word boundaries and hash all words together, with no
Python work per word. A word's hash is a polynomial over its bytes modulo 2**64
followed by a mixing step; it is the same in every batch, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANK_BYTES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def _byte_values(fold_case: bool) -> np.ndarray:
    letters = np.arange(256, dtype=np.uint64)
    if fold_case:
        letters[65:91] += np.uint64(32)
    return mix((letters + np.uint64(1)) * np.uint64(_BASE))


class _Powers:
    """Powers of the base and of its inverse, grown to the longest slice met."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES + 4096)
            ups, downs = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            ups[0] = downs[0] = 1
            self.up, self.down = np.multiply.accumulate(ups), np.multiply.accumulate(downs)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its row offsets; NULL is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = pc.fill_null(column, b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(batches, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text at most, or one row."""
    for batch in batches:
        _, offsets = utf8(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def counted(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For counts 2, 3: the items 0 0 1 1 1 and the places 0 1 0 1 2."""
    return np.repeat(np.arange(len(counts)), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


@dataclass
class Words:
    """All words of a column: hash, row, and first and last-plus-one byte."""

    hashes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def row_bounds(self, n_rows: int) -> np.ndarray:
        """Where each row's words begin, with the total at the end."""
        return np.searchsorted(self.rows, np.arange(n_rows + 1))


class Splitter:
    """Finds words: runs of bytes that are not separators, never across rows."""

    def __init__(self, separators: bytes = BLANK_BYTES, fold_case: bool = True):
        self.separator = np.zeros(256, bool)
        self.separator[list(separators)] = True
        self.values = _byte_values(fold_case)
        self.values[self.separator] = 0

    def words(self, data: np.ndarray, offsets: np.ndarray) -> Words:
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        found = [self._slice(data, first, a, b) for a, b in self._slices(data, first)]
        hashes, starts, ends = (np.concatenate(x) if found else np.zeros(0, t) for x, t in zip(
            zip(*found) if found else ((), (), ()), (np.uint64, np.int64, np.int64)))
        return Words(hashes, np.searchsorted(offsets, starts, "right") - 1, starts, ends)

    def _slices(self, data: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int]]:
        """Stretches of about SLICE_BYTES that end where a word may end."""
        a = 0
        while a < len(data):
            b = a + SLICE_BYTES
            while b < len(data):
                window = slice(b, b + 4096)
                cuts = np.flatnonzero(self.separator[data[window]] | first[:-1][window])
                if len(cuts):
                    b += int(cuts[0])
                    break
                b += 4096
            yield a, min(b, len(data))
            a = b

    def _slice(self, data, first, a, b):
        part = data[a:b]
        inside = ~self.separator[part]
        edge = first[a:b + 1].copy()
        edge[0] = edge[-1] = True
        before = np.concatenate(([False], inside[:-1]))
        after = np.concatenate((inside[1:], [False]))
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        if not len(starts):
            return np.zeros(0, np.uint64), starts, ends
        up, down = _powers.upto(len(part))
        sums = np.add.reduceat(self.values[part] * up, starts)
        return mix(sums * down[starts]), starts + a, ends + a


def shingles(words: Words, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and where each row's begin.

    A row with fewer words, but at least one, has its whole sequence as its
    only shingle.
    """
    bounds = words.row_bounds(n_rows)
    lengths = np.diff(bounds)
    h = words.hashes
    if not len(h):
        return h, np.zeros(n_rows + 1, np.int64)

    def combined(starts: np.ndarray, n: int) -> np.ndarray:
        total = np.full(len(starts), n, np.uint64)
        for k in range(n):
            total = mix(total * np.uint64(_BASE) + h[starts + k])
        return total

    counts = np.where(lengths >= size, lengths - size + 1, (lengths > 0).astype(np.int64))
    firsts = np.concatenate(([0], np.cumsum(counts)))
    out = np.empty(firsts[-1], np.uint64)
    row = np.repeat(np.arange(n_rows), counts)
    start = np.arange(len(out)) - firsts[row] + bounds[row]
    full = lengths[row] >= size
    out[full] = combined(start[full], size)
    for n in range(1, size):
        short = np.flatnonzero(~full & (lengths[row] == n))
        out[short] = combined(start[short], n)
    return out, firsts


def distinct_per_row(values: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted and without repeats, and where each row's begin."""
    rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    return values[new], np.searchsorted(rows[new], np.arange(len(firsts)))


def lists(values: np.ndarray, firsts: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """An Arrow list column from flat values and row bounds."""
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(firsts.astype(np.int32)), pa.array(values, kind))
