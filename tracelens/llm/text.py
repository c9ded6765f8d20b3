"""Texts of an Arrow column as flat byte arrays, split into words and hashed without Python loops.

The operators of this package that run NumPy inside Spark tasks share these
helpers.  A column is handled in slices of a bounded number of bytes, so a
task's memory does not grow with its partition; one text is never split.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * U64(2) + U64(1)
_powers = [np.ones(1, U64), np.ones(1, U64)]

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base and its inverse to the powers 0 to ``n`` modulo 2**64."""
    if len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _INVERSE)):
            table = np.full(size, base, U64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=U64)
    return _powers[0][: n + 1], _powers[1][: n + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = x ^ (x >> U64(33))
    x *= U64(0xFF51AFD7ED558CCD)
    x ^= x >> U64(33)
    x *= U64(0xC4CEB9FE1A85EC53)
    x ^= x >> U64(33)
    return x


def running_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` gives the hash of any run of ``values``."""
    out = np.zeros(len(values) + 1, U64)
    np.cumsum(values * powers(len(values))[0][:-1], out=out[1:], dtype=U64)
    return out


def span_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the runs ``start`` to ``end``, equal for equal contents wherever they stand."""
    value = (running[end] - running[start]) * powers(len(running))[1][start]
    return mix(value + (end - start).astype(U64) * U64(0xD6E8FEB86659FD93))


def window_hash(running: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` values, by their starts."""
    n = len(running) - width
    if n <= 0:
        return np.zeros(0, U64)
    value = (running[width:] - running[:n]) * powers(len(running))[1][:n]
    return mix(value + U64(width) * U64(0xD6E8FEB86659FD93))


def byte_slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first_row, data, offsets)`` of runs of whole texts, about ``limit`` bytes or one text each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    large = column.type in (pa.large_string(), pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64 if large else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8) if len(column) and column.buffers()[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def frees_memory(run: Callable) -> Callable:
    """``run`` for ``mapInArrow``, giving Arrow's unused memory back to the system when it ends.

    Workers stay for later tasks, often several for each task slot, and
    Arrow's allocator keeps most of what a task had.
    """

    def freeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return freeing


class Words:
    """The words of a slice: maximal runs of bytes that are not separators, within one text.

    ``starts`` and ``ends`` are byte positions; the words of text ``r`` are
    numbered ``first[r]`` to ``first[r + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE):
        inside = np.zeros(len(data) + 1, bool)
        np.logical_not(separators[data], out=inside[:-1])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        begins |= inside & edge
        closes = inside[:-1] & (~inside[1:] | edge[1:])
        self.data = data
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        return span_hash(running_hash(_BYTE_VALUES[self.data]), self.starts, self.ends)

    def rows(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def byte_values(data: np.ndarray) -> np.ndarray:
    """The value that stands for each byte in running hashes."""
    return _BYTE_VALUES[data]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The concatenated ranges ``starts[i]`` to ``starts[i] + counts[i]``."""
    total = int(counts.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(counts) - counts
    return np.arange(total) + np.repeat(starts - before, counts)


def covered(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``length`` positions lie in any of the spans."""
    change = np.bincount(starts, minlength=length + 1) - np.bincount(ends, minlength=length + 1)
    return np.cumsum(change)[:length] > 0


def spans_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.diff(np.concatenate(([False], mask, [False])).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` neighbouring values, by the run's start."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[: len(values) - step], values[step:])
        span += step
    return values
