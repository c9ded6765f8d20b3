"""Remove byte strings that an earlier document already has, with suffix arrays.

Texts are cut into pieces at content-defined places, so that equal strings of
``width`` bytes always start in pieces with the same anchor, the least hashed
run of ``ANCHOR_BYTES`` bytes inside the string.  Only pieces whose anchor may
repeat travel, each to the bucket of its anchor.  Around a line that very many
documents share, the pieces of one anchor all differ and would fill a bucket;
those are cut into their strings, each a piece that travels by its own hash.

A bucket builds an enhanced suffix array of its pieces: the sorted suffixes
and the lengths of the prefixes that neighbours have in common.  A scan with
a stack reads off the tree of common-prefix intervals.  An interval whose
occurrences are preceded by different bytes is a maximal repeat; the others
are part of a longer one.  Each interval holds all occurrences of its string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.sketch import sketch_repeats
from tracelens.llm.text import byte_slices, byte_values, covered, least_in_windows, mix, powers, ranges, running_hash, spans_of, window_hash

WIDTH = 50
ANCHOR_BYTES = 20
# Anchors in a text, at least: one for about so many bytes.
BYTES_PER_ANCHOR = 16
CELLS_PER_ANCHOR = 4
BUCKET_BYTES = 4 << 20
# Anchors in about so many texts or more, as seen in one of SAMPLED texts, are common.
COMMON_TEXTS = 20_000
SAMPLED = 256
# Pieces with common anchors that are cut into strings at a time.
CUT_PIECES = 4096
KINDS = {"pieces": np.uint8, "ids": np.int64, "keys": np.int64, "starts": np.int32, "counts": np.int32}


def piece_starts(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of string starts that share an anchor: first start, number of starts, anchor."""
    anchor_bytes = min(ANCHOR_BYTES, width)
    longest = width - anchor_bytes + 1
    anchors = least_in_windows(window_hash(running_hash(byte_values(data)), anchor_bytes), longest)
    n = max(0, len(data) - width + 1)
    # No string may cross the end of its text.
    outside = covered(len(data), np.maximum(offsets[1:] - width + 1, offsets[:-1]), offsets[1:])[:n]
    at = np.flatnonzero(~outside)
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    anchors = anchors[at]
    new = np.ones(len(at), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(at) != 1)
    begin = np.flatnonzero(new)
    place = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
    begin = np.flatnonzero(place % longest == 0)
    return at[begin], np.diff(np.append(begin, len(at))), anchors[begin]


def common_prefix_intervals(lcp: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """(length, first, last) of the intervals of a suffix array with a common prefix of ``least`` or more.

    ``lcp[i]`` is the length of the prefix that suffixes ``i`` and ``i + 1`` share.
    """
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*lcp, 0]):
        first = i
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            yield depth, first, i
        if length >= least and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def later_repeats(pieces: np.ndarray, ids: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of maximal repeats whose string also stands in a piece of a smaller id: piece, start in it, length.

    ``pieces`` has one row each, bytes raised by one and padded with zeros.
    Equal ones have the same suffixes, so only one of them is sorted, and
    stands for the occurrences of all.
    """
    size = pieces.shape[1]
    _, number = np.unique(ids, return_inverse=True)
    whole = np.ascontiguousarray(pieces).view(f"S{size}").ravel()
    copies = np.argsort(number, kind="stable")
    copies = copies[np.argsort(whole[copies], kind="stable")]
    head = np.flatnonzero(np.concatenate(([True], whole[copies][1:] != whole[copies][:-1]))) if len(pieces) else copies
    ends_of = np.append(head[1:], len(copies))[: len(head)]
    # Copies in order of their text, then id, and the least and greatest id of each text.
    of_text = np.repeat(np.arange(len(head)), ends_of - head) << 32 | number[copies]
    lowest, highest = number[copies[head]], number[copies[ends_of - 1]]
    pieces, counts = pieces[copies[head]], counts[copies[head]]
    piece, offset = np.repeat(np.arange(len(pieces)), counts), ranges(np.zeros(len(counts), np.int64), counts)
    flat = np.concatenate([np.pad(pieces, ((0, 0), (0, size))).ravel(), np.zeros(size, np.uint8)])
    suffixes = np.lib.stride_tricks.sliding_window_view(flat, size)[piece * 2 * size + offset]
    keys = suffixes.view(f"S{size}").ravel()
    order = np.argsort(keys, kind="stable")
    keys, piece, offset = keys[order], piece[order], offset[order]
    # Equal suffixes are one leaf of the tree.
    leaf = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    text = suffixes[order[leaf]]
    lcp = np.zeros(len(leaf), np.int64)
    for at in range(0, len(leaf) - 1, 1 << 16):
        lcp[at : at + (1 << 16)][: len(leaf) - 1 - at] = (text[at : at + (1 << 16)][: len(leaf) - 1 - at] != text[at + 1 : at + 1 + (1 << 16)]).argmax(1)
    length, first, last = (text > 0).sum(1), np.arange(len(leaf)), np.arange(len(leaf))
    inner = []
    starts, ends = spans_of(lcp >= width)  # between these no interval is long enough
    for a, b in zip(starts.tolist(), ends.tolist()):
        inner += [(n, a + i, a + j) for n, i, j in common_prefix_intervals(lcp[a:b].tolist(), width)]
    if inner:
        more = np.array(inner, np.int64)
        length, first, last = np.concatenate([length, more[:, 0]]), np.concatenate([first, more[:, 1]]), np.concatenate([last, more[:, 2]])
    begin, end = leaf[first], np.append(leaf, len(keys))[last + 1]
    if not len(begin):
        return begin, begin, begin
    over = lambda f, x: f.reduceat(np.append(x, x[-1]), np.stack([begin, end], 1).ravel())[::2]
    least = over(np.minimum, lowest[piece])
    # The byte before each occurrence; what stands before a piece is not known and counts as different.
    before = np.where(offset > 0, flat[piece * 2 * size + offset - 1].astype(np.int64), -1)
    diverse = (over(np.minimum, before) != over(np.maximum, before)) | (over(np.minimum, before) < 0)
    some = np.flatnonzero(diverse & (over(np.maximum, highest[piece]) > least))
    member = ranges(begin[some], end[some] - begin[some])
    of = np.repeat(some, end[some] - begin[some])
    # All copies of each occurrence whose id is greater than the least.
    later = np.searchsorted(of_text, piece[member] << 32 | least[of], "right")
    n = ends_of[piece[member]] - later
    return copies[ranges(later, n)], np.repeat(offset[member], n), np.repeat(length[of], n)


def common_anchors(documents: DataFrame, width: int) -> np.ndarray:
    """Sorted anchors that stand in very many of the texts, judged by a sample."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in byte_slices(batch.column("text")):
                start, _, anchor = piece_starts(data, offsets, width)
                text = np.searchsorted(offsets, start, "right") - 1
                order = np.lexsort((anchor, text))
                text, anchor = text[order], anchor[order]
                new = np.ones(len(order), bool)
                new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
                found, n = np.unique(anchor[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n, pa.int64())], ["anchor", "n"])

    sample = documents.where(F.pmod("key", F.lit(SAMPLED)) == 0).select("text").mapInArrow(run, "anchor long, n long")
    # Half of what is expected, so that chance hides none.
    common = sample.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") * 2 * SAMPLED >= COMMON_TEXTS)
    return np.sort(common.select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64))


def _after_first(pieces: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which pieces equal one of a smaller id."""
    later = np.zeros(len(ids), bool)
    if len(ids):
        order = np.argsort(ids, kind="stable")
        whole = np.ascontiguousarray(pieces).view(f"S{pieces.shape[1]}").ravel()
        order = order[np.argsort(whole[order], kind="stable")]
        head = np.concatenate(([True], whole[order][1:] != whole[order][:-1]))
        later[order] = ids[order] > ids[order[head]][np.cumsum(head) - 1]
    return later


def strings_of(pieces: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The strings of some pieces as pieces of their own: their bytes, piece, start in it and hash."""
    piece, offset = np.repeat(np.arange(len(pieces)), counts), ranges(np.zeros(len(counts), np.int64), counts)
    strings = np.lib.stride_tricks.sliding_window_view(pieces, width, axis=1)[piece, offset]
    hashes = mix((byte_values(strings) * powers(width)[0][:-1]).sum(1, dtype=np.uint64))
    return np.pad(strings, ((0, 0), (0, pieces.shape[1] - width))), piece, offset, hashes


def _merged(ids: np.ndarray, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
    """Overlapping spans of each text joined, as a start and a length in one number."""
    order = np.lexsort((starts, keys, ids))
    ids, keys, starts, ends = ids[order], keys[order], starts[order].astype(np.int64), ends[order].astype(np.int64)
    text = np.cumsum(np.concatenate(([0], (ids[1:] != ids[:-1]) | (keys[1:] != keys[:-1])))) if len(ids) else np.zeros(0, np.int64)
    far = text << 32
    reach = np.maximum.accumulate(ends + far) if len(ids) else far
    new = np.flatnonzero(np.concatenate(([True], starts[1:] + far[1:] > reach[:-1]))) if len(ids) else far
    last = np.append(new[1:], len(ids))[: len(new)] - 1
    runs = (starts[new] << 32) + reach[last] - far[new] - starts[new]
    return pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(keys[new]), pa.array(runs)], ["id", "key", "run"])


def sent_pieces(documents: DataFrame, width: int) -> DataFrame:
    """What of (id, key, text) has to meet, packed by ``bucket``, and spans that are known to repeat a smaller id."""
    spark = documents.sparkSession
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // BUCKET_BYTES)
    size = 2 * width - min(ANCHOR_BYTES, width)

    def anchors(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in byte_slices(texts):
            yield piece_starts(data, offsets, width)[2]

    sketch = spark.sparkContext.broadcast(sketch_repeats(documents, anchors, CELLS_PER_ANCHOR * n_bytes // BYTES_PER_ANCHOR + 1))

    common = spark.sparkContext.broadcast(common_anchors(documents, width))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy() for c in ("id", "key"))
            found = []
            for row, data, offsets in byte_slices(batch.column("text")):
                start, count, anchor = piece_starts(data, offsets, width)
                some = np.flatnonzero(sketch.value.may_repeat(anchor))
                start, count, anchor = start[some], count[some], anchor[some]
                rows = np.searchsorted(offsets, start, "right") - 1
                at = np.minimum(start[:, None] + np.arange(size), len(data) - 1) if len(start) else np.zeros((0, size), np.int64)
                pieces = np.where(np.arange(size) < (count + width - 1)[:, None], data[at] + np.uint8(1), 0).astype(np.uint8)
                found.append((pieces, rows + row, start - offsets[rows], count, anchor))
            if not found:
                continue
            pieces, rows, start, count, anchor = (np.concatenate(x) for x in zip(*found))
            values = {"pieces": pieces, "ids": ids[rows], "keys": keys[rows], "starts": start, "counts": count}
            # Of equal pieces in a batch only the earliest document's can be the first; the others are repeats for certain.
            later = _after_first(pieces, values["ids"])
            yield _sure(values, later)
            cut = ~later & np.isin(anchor, common.value)
            yield _packed(values, np.flatnonzero(~later & ~cut), anchor, compress)
            cut = np.flatnonzero(cut)
            cut = cut[np.argsort(anchor[cut], kind="stable")]
            for at in range(0, len(cut), CUT_PIECES):
                some = cut[at : at + CUT_PIECES]
                strings, piece, offset, hashes = strings_of(pieces[some], count[some], width)
                of = some[piece]
                own = {"pieces": strings, "ids": values["ids"][of], "keys": values["keys"][of], "starts": start[of] + offset, "counts": np.ones(len(of), np.int32)}
                later = _after_first(strings, own["ids"])
                yield _sure(own, later)
                yield _packed(own, np.flatnonzero(~later), hashes, compress)

    def _sure(values: dict[str, np.ndarray], later: np.ndarray) -> pa.RecordBatch:
        ids, keys, start, count = (values[c][later] for c in ("ids", "keys", "starts", "counts"))
        return _sent(_merged(ids, keys, start, start + count + width - 1))

    def _packed(values: dict[str, np.ndarray], some: np.ndarray, hashes: np.ndarray, compress: Callable[[bytes], bytes]) -> pa.RecordBatch:
        bucket = (hashes[some] % np.uint64(n_buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        some, bucket = some[order], bucket[order]
        bounds = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(1, np.int64)
        packed = [[compress(values[c][some[a:b]].astype(kind).tobytes()) for c, kind in KINDS.items()] for a, b in zip(bounds[:-1], bounds[1:])]
        n = len(packed)
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[bounds[:-1]] if n else [], pa.int32()), pa.array(packed, pa.list_(pa.binary())), *(pa.nulls(n, pa.int64()) for _ in range(3))],
            ["bucket", "packed", "id", "key", "run"],
        )

    def _sent(spans: pa.RecordBatch) -> pa.RecordBatch:
        n = len(spans)
        bucket = pa.array(spans.column("key").to_numpy() % n_buckets, pa.int32())
        return pa.RecordBatch.from_arrays([bucket, pa.nulls(n, pa.list_(pa.binary())), *spans.columns], ["bucket", "packed", "id", "key", "run"])

    return documents.mapInArrow(suspects, "bucket int, packed array<binary>, id long, key long, run long")


def repeated_spans(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Byte spans of (id, key, text) that repeat a document with a smaller id, as lists ``runs``."""
    size = 2 * width - min(ANCHOR_BYTES, width)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = zstandard.ZstdDecompressor().decompress
        current, waiting = None, []

        def spans() -> pa.RecordBatch:
            got = {c: np.concatenate([np.frombuffer(decompress(x[k]), kind) for x in waiting]) for k, (c, kind) in enumerate(KINDS.items())}
            piece, offset, length = later_repeats(got["pieces"].reshape(-1, size), got["ids"], got["counts"], width)
            start = got["starts"][piece] + offset
            return _merged(got["ids"][piece], got["keys"][piece], start, start + length)

        for batch in batches:
            passed = batch.filter(pc.is_valid(batch.column("run")))
            yield passed.select(["id", "key", "run"])
            batch = batch.filter(pc.is_null(batch.column("run")))
            for bucket, packed in zip(batch.column("bucket").to_pylist(), batch.column("packed")):
                if bucket != current and waiting:
                    yield spans()
                    waiting = []
                current = bucket
                waiting.append(packed.as_py())
        if waiting:
            yield spans()

    found = sent_pieces(documents, width).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(resolve, "id long, key long, run long")
    return found.groupBy("id", "key").agg(F.collect_list("run").alias("runs"))


def remove_repeats(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """Each document without the bytes that repeat an earlier document.

    A byte of the UTF-8 text goes if a string of ``width`` bytes that covers
    it also starts in a document with a smaller ``id_col`` (a long).  Strings
    are judged on the input.  Returns one row per input row: the id,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the
    bytes left, which may end inside a character.  A null text is empty.
    Rows with a null id are returned whole and are no one's earlier document;
    rows with the same id do not count as earlier than each other.  Other
    columns are left out.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    runs = repeated_spans(rows.where("id is not null"), width).withColumnsRenamed({"id": "of_id", "key": "of_key"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.fill_null(batch.column("runs"), [])
            out = []
            for row, data, offsets in byte_slices(batch.column("text")):
                for r, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    run, own = np.asarray(lists[row + r].values), data[a:b]
                    gone = covered(len(own), run >> 32, (run >> 32) + (run & 0xFFFFFFFF)) if len(run) else np.zeros(len(own), bool)
                    out.append((len(own), int(gone.sum()), len(spans_of(gone)[0]), own[~gone].tobytes()))
            columns = [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))] if out else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = rows.join(runs, (F.col("id") == F.col("of_id")) & (F.col("key") == F.col("of_key")), "left").select("id", "text", "runs")
    return joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col)
