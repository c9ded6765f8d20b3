"""Count-min sketches of hashed keys, built in parts and merged, that tell which keys may repeat.

A sketch has a few rows of cells; a key adds to one cell of each row, and the
least of its cells is never below its count.  Only the levels that a count
reaches matter here, so a merged sketch keeps one bit of each cell for the
first level, and one of each :data:`FOLD` neighbouring cells for the higher
ones, which few reach.  With too few cells it puts more keys on a higher level,
never on a lower one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tracelens.llm.text import frees_memory, mix

DEPTH = 2
PART_BITS = 20
FOLD = 8
# The first level of a sketch sent to tasks has at most 2**31 bits, 256 MB, in all its rows.
LARGEST_BITS = 31
# Keys that a task sorts and sends together; more compress better but need more memory.
KEYS_AT_ONCE = 1 << 21


def cells(keys: np.ndarray, row: int, bits: int) -> np.ndarray:
    return mix(keys ^ np.uint64(0x9E3779B97F4A7C15 * (row + 1) & (1 << 64) - 1)) >> np.uint64(64 - bits)


def _gathered(parts: Iterator[np.ndarray], size: int = KEYS_AT_ONCE) -> Iterator[np.ndarray]:
    """The same keys in arrays of about ``size``."""
    held, n = [], 0
    for keys in parts:
        held.append(keys)
        n += len(keys)
        if n >= size:
            yield np.concatenate(held)
            held, n = [], 0
    if n:
        yield np.concatenate(held)


def _bits(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    return marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & np.uint8(1)


class RepeatSketch:
    def __init__(self, bits: int, marks: list[list[np.ndarray]]):
        self.bits, self.marks = bits, marks

    def level(self, keys: np.ndarray) -> np.ndarray:
        """How many of the sketch's levels each key's count may reach; never too few."""
        out = np.full(len(keys), len(self.marks[0]), np.uint8)
        for row, (first, *higher) in enumerate(self.marks):
            at = cells(keys, row, self.bits)
            reached = _bits(first, at)
            if higher:
                at //= np.uint64(FOLD)
                reached *= 1 + sum(_bits(marks, at) for marks in higher)
            np.minimum(out, reached, out=out)
        return out

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        """True for every key added twice or more, and for few others."""
        return self.level(keys) > 0


def sketch_repeats(texts: DataFrame, keys_of: Callable[[pa.Array], Iterator[np.ndarray]], n_cells: int, levels: tuple[int, ...] = (2,), depth: int = DEPTH) -> RepeatSketch:
    """Sketch the keys that ``keys_of`` finds in the column ``text``, with about ``n_cells`` cells in a row.

    ``levels`` are rising counts, from 2.  With ``depth`` rows; one tells more
    than two of half its size if there are about as many keys as cells.
    """
    largest = LARGEST_BITS - (depth - 1).bit_length()
    bits = min(largest, max(PART_BITS, (n_cells - 1).bit_length()))

    @frees_memory
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for found in _gathered(keys for batch in batches for keys in keys_of(batch.column("text"))):
            rows, numbers, data = [], [], []
            for row in range(depth):
                at = cells(found, row, bits).astype(np.uint32)
                at.sort()
                bounds = np.searchsorted(at, np.arange((1 << bits - PART_BITS) + 1) << PART_BITS)
                for number in np.flatnonzero(np.diff(bounds)):
                    rows.append(row)
                    numbers.append(int(number))
                    cell = at[bounds[number] : bounds[number + 1]] & np.uint32((1 << PART_BITS) - 1)
                    gaps = np.diff(cell, prepend=np.uint32(0)).astype("<u4", copy=False)
                    # Byte by byte: all but the low bytes are mostly zero.
                    data.append(compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int32()), pa.array(numbers, pa.int32()), pa.array(data, pa.binary())], ["row", "part", "cells"])

    @frees_memory
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        key, counts = None, None

        def merged() -> pa.RecordBatch:
            most = counts.reshape(-1, FOLD).max(axis=1)
            marks = b"".join(np.packbits((most if i else counts) >= n, bitorder="little").tobytes() for i, n in enumerate(levels))
            return pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()), pa.array([marks], pa.binary())], ["row", "part", "cells"])

        for batch in batches:
            for row, part, data in zip(*(batch.column(c) for c in ("row", "part", "cells"))):
                if (row.as_py(), part.as_py()) != key:
                    if key:
                        yield merged()
                    key, counts = (row.as_py(), part.as_py()), np.zeros(1 << PART_BITS, np.int64)
                gaps = np.frombuffer(decompress(data.as_py()), np.uint8).reshape(4, -1).T.copy().view("<u4")
                np.add.at(counts, np.cumsum(gaps), 1)
        if key:
            yield merged()

    schema = "row int, part int, cells binary"
    sent = texts.select("text").mapInArrow(parts, schema)
    sizes = [1 << PART_BITS - 3] + [(1 << PART_BITS - 3) // FOLD] * (len(levels) - 1)
    marks = [[np.zeros(size << bits - PART_BITS, np.uint8) for size in sizes] for _ in range(depth)]
    for r in sent.repartition("row", "part").sortWithinPartitions("row", "part").mapInArrow(merge, schema).toLocalIterator():
        at = 0
        for level, size in zip(marks[r.row], sizes):
            level[r.part * size : (r.part + 1) * size] = np.frombuffer(r.cells, np.uint8, size, at)
            at += size
    return RepeatSketch(bits, marks)
