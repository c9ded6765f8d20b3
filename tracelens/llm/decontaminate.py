"""Find and remove documents that contain passages of a benchmark, with suffix arrays.

Each slice of a partition is a shard: its words are numbered by the
benchmark's vocabulary, its suffixes are sorted, and every suffix of every
benchmark item is located among them by binary search.  Hits on neighbouring
suffixes join into the longest verbatim matches.  A suffix whose next words
are not all in the benchmark's vocabulary cannot match, so it is left out of
the array.

Documents are only read once, in place: nothing is shuffled.  The benchmark
is sent to the tasks in blocks of at most ``block_bytes`` of text, one pass
over the documents for each block, so its size has no bound but time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracelens.llm.text import LOWER, Words, byte_slices, frees_memory, ranges

WINDOW = 10
BLOCK_BYTES = 32 << 20

# Words are runs of ASCII digits and letters and of all characters beyond ASCII.
SEPARATORS = np.ones(256, bool)
SEPARATORS[48:58] = SEPARATORS[97:123] = SEPARATORS[128:] = False

MATCH = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.StringType()),
            T.StructField("item_start", T.LongType()),
            T.StructField("doc_start", T.LongType()),
            T.StructField("n_words", T.LongType()),
        ]
    )
)
ARROW_MATCH = pa.struct([("item_id", pa.string()), ("item_start", pa.int64()), ("doc_start", pa.int64()), ("n_words", pa.int64())])


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    return Words(LOWER[data], offsets, SEPARATORS)


class Benchmark:
    """The windows of a block of benchmark items, as sorted-key queries."""

    def __init__(self, ids: list, texts: list, window: int):
        self.window = window
        hashes, items, starts, lengths, base = [], [], [], [], 0
        self.ids = ids
        for row, data, offsets in byte_slices(pa.array(texts, pa.large_string())):
            words = _words(data, offsets)
            n = np.diff(words.first)
            width = np.minimum(n, window)
            windows = np.where(n > 0, n - width + 1, 0)
            hashes.append(words.hashes())
            items.append(np.repeat(np.arange(len(n)) + row, windows))
            starts.append(ranges(words.first[:-1], windows) + base)
            lengths.append(np.repeat(width, windows))
            base += len(hashes[-1])
        joined = lambda parts, kind: np.concatenate(parts).astype(kind) if parts else np.zeros(0, kind)
        hashes = joined(hashes, np.uint64)
        self.vocabulary, numbers = np.unique(hashes, return_inverse=True)
        self.item, start, self.length = joined(items, np.int64), joined(starts, np.int64), joined(lengths, np.int64)
        first = np.flatnonzero(np.diff(self.item, prepend=-1))
        self.offset = start - np.repeat(start[first], np.diff(np.append(first, len(start))))
        # Numbers begin at 1; 0 stands for any other word and for the end of a text.
        self.low = _keys(numbers + 1, start, self.length, window, 0)
        self.high = _keys(numbers + 1, start, self.length, window, 0xFFFFFFFF)
        self.shortest = int(self.length.min()) if len(self.length) else 0
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.vocabulary & np.uint64(0xFFFF)] = True

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        out = np.zeros(len(hashes), np.int64)
        at = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        found = np.minimum(np.searchsorted(self.vocabulary, hashes[at]), len(self.vocabulary) - 1)
        out[at] = np.where(self.vocabulary[found] == hashes[at], found + 1, 0)
        return out


def _keys(numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int, fill: int) -> np.ndarray:
    """Byte strings that sort as the runs of ``width`` numbers; places past ``lengths`` hold ``fill``."""
    at = starts[:, None] + np.arange(width)
    inside = np.arange(width) < lengths[:, None]
    padded = np.append(numbers, 0)
    keys = np.where(inside, padded[np.minimum(at, len(numbers))], fill).astype(">u4")
    return np.ascontiguousarray(keys).view(f"S{4 * width}").ravel()


def match_slice(bench: Benchmark, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Word counts of a slice's texts and their longest matches: text, item, start in item, start in text, words."""
    words = _words(data, offsets)
    n_words = np.diff(words.first)
    none = [np.zeros(0, np.int64)] * 5
    if not bench.shortest or not len(words.starts):
        return n_words, none
    numbers = bench.numbers(words.hashes())
    # Words from here to the next one outside the vocabulary or the end of the text.
    stops = np.union1d(np.flatnonzero(numbers == 0), words.first)
    stops = np.append(stops, len(numbers))
    here = np.arange(len(numbers))
    ahead = stops[np.searchsorted(stops, here, "right")] - here
    suffixes = np.flatnonzero((numbers > 0) & (ahead >= bench.shortest))
    keys = _keys(numbers, suffixes, np.minimum(ahead[suffixes], bench.window), bench.window, 0)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    low = np.searchsorted(keys, bench.low, "left")
    count = np.searchsorted(keys, bench.high, "right") - low
    if not count.any():
        return n_words, none
    at = suffixes[order[ranges(low, count)]]
    item, offset, length = (np.repeat(x, count) for x in (bench.item, bench.offset, bench.length))
    order = np.lexsort((at, at - offset, item))
    at, item, offset, length = at[order], item[order], offset[order], length[order]
    text = np.searchsorted(words.first, at, "right") - 1
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) != 1) | (np.diff(at - offset) != 0) | (np.diff(item) != 0) | (np.diff(text) != 0)
    begin = np.flatnonzero(new)
    last = np.append(begin[1:], len(at)) - 1
    return n_words, [text[begin], item[begin], offset[begin], at[begin] - words.first[text[begin]], at[last] + length[last] - at[begin]]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_bytes: int) -> Iterator[Benchmark]:
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), F.col(text_col).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // block_bytes + 1
    for k in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        yield Benchmark([r.item_id for r in rows], [r.text for r in rows], window)


def _matcher(block) -> Callable:
    """A pass over Arrow batches that adds one block's matches to the column ``matches``."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = block.value
        for batch in batches:
            counts, rows, parts = [], [], []
            for row, data, offsets in byte_slices(batch.column("text")):
                n_words, (text, item, item_start, doc_start, length) = match_slice(bench, data, offsets)
                counts.append(n_words)
                rows.append(text + row)
                parts.append((item, item_start, doc_start, length))
            own = [[] for _ in range(len(batch))]
            for at, part in zip(rows, parts):
                for r, item, item_start, doc_start, length in zip(at.tolist(), *(x.tolist() for x in part)):
                    own[r].append({"item_id": bench.ids[item], "item_start": item_start, "doc_start": doc_start, "n_words": length})
            before = batch.column("matches").to_pylist()
            matches = pa.array([(a or []) + b for a, b in zip(before, own)], pa.list_(ARROW_MATCH))
            n = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("text"), n, matches], ["id", "text", "n_words", "matches"])

    return run


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The longest verbatim matches of benchmark items in each document.

    Returns one row per input row: the id, ``text``, ``n_words`` and
    ``matches``, an array of (item_id as a string, first word in the item,
    first word in the document, words matched).  A match has ``window``
    words or more, or is a whole item of fewer.  Case counts only beyond
    ASCII.  A null or empty text has no words; an item without words
    matches nothing; repeated rows each get their own result; other columns
    are left out.
    """
    out = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("n_words"), F.lit(None).cast(MATCH).alias("matches"))
    spark = documents.sparkSession
    for block in _blocks(benchmark, item_col, item_text_col, window, block_bytes):
        out = out.mapInArrow(_matcher(spark.sparkContext.broadcast(block)), out.schema)
    return out.withColumnRenamed("id", id_col)


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, *, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``documents`` without those that hold a match, all columns kept; see :func:`benchmark_matches`."""

    def filtered(block) -> Callable:
        @frees_memory
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for row, data, offsets in byte_slices(batch.column(at)):
                    keep[match_slice(block.value, data, offsets)[1][0] + row] = False
                yield batch.filter(pa.array(keep))

        return run

    at = documents.columns.index(text_col)
    spark, out = documents.sparkSession, documents
    for block in _blocks(benchmark, item_col, item_text_col, window, block_bytes):
        out = out.mapInArrow(filtered(spark.sparkContext.broadcast(block)), out.schema)
    return out


def contamination_report(matches: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Words hit and items found for each row of :func:`benchmark_matches`.

    ``items_sha256`` is the hash of the comma-joined ids of the items found,
    in string order; items without an id mark words but are not listed.
    """
    spans = F.array_sort(F.transform("matches", lambda m: F.struct(m.doc_start, (m.doc_start + m.n_words).alias("end"))))
    zero = F.lit(0).cast("long")
    hit = F.aggregate(
        spans,
        F.struct(zero.alias("end"), zero.alias("n")),
        lambda a, s: F.struct(F.greatest(a.end, s.end).alias("end"), (a.n + F.greatest(zero, s.end - F.greatest(a.end, s.doc_start))).alias("n")),
        lambda a: a.n,
    )
    items = F.array_sort(F.array_distinct(F.filter(F.transform("matches", lambda m: m.item_id), lambda x: x.isNotNull())))
    return (
        matches.select(id_col, "n_words", hit.alias("n_hit"), items.alias("items"))
        .select(
            id_col, "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        )
    )
