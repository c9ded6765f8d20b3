"""Remove passages that an earlier document already has, word by word.

A window is a run of ``width`` words.  First, partition sketches count the
windows and are merged into one that may overestimate a count but never
underestimates it.  Then only the windows estimated to repeat are grouped
exactly, by their hashes, to find the earliest document with each.

The sketch counts a window by its anchor, the ``ANCHOR_WORDS`` words inside it
with the least hash: equal windows have equal anchors, and neighbouring
windows mostly share one, so there are few keys to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.llm.sketch import sketch_repeats
from tracelens.llm.text import Words, byte_slices, covered, least_in_windows, mix, running_hash, spans_of, window_hash

WIDTH = 13
ANCHOR_WORDS = 7
# Anchors in a text, at least: one for about so many bytes.
BYTES_PER_ANCHOR = 24
CELLS_PER_ANCHOR = 4


def windows(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word starts, hashes and anchors of all windows that lie within one text."""
    running = running_hash(mix(words.hashes()))
    anchor_words = min(ANCHOR_WORDS, width)
    anchors = least_in_windows(window_hash(running, anchor_words), width - anchor_words + 1)
    hashes = window_hash(running, width)
    n = np.diff(words.first)
    left = np.repeat(words.first[1:], n) - np.arange(len(words.starts))
    at = np.flatnonzero(left[: len(hashes)] >= width)
    return at, hashes[at], anchors[at]


def _anchors(width: int):
    def keys(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in byte_slices(texts):
            words = Words(data, offsets)
            at, _, anchors = windows(words, width)
            new = np.ones(len(at), bool)
            # One anchor for a run of windows that share it, and for each text.
            new[1:] = (anchors[1:] != anchors[:-1]) | (np.diff(at) != 1)
            yield anchors[new]

    return keys


def repeated_spans(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """Word spans of (id, key) that are windows of a document with a smaller id: ``starts`` and ``counts`` of window starts."""
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sketch = documents.sparkSession.sparkContext.broadcast(sketch_repeats(documents, _anchors(width), CELLS_PER_ANCHOR * n_bytes // BYTES_PER_ANCHOR + 1))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = (batch.column(c).to_numpy() for c in ("id", "key"))
            found = []
            for row, data, offsets in byte_slices(batch.column("text")):
                words = Words(data, offsets)
                at, hashes, anchors = windows(words, width)
                some = np.flatnonzero(sketch.value.may_repeat(anchors))
                rows = np.searchsorted(words.first, at[some], "right") - 1
                found.append((hashes[some], rows + row, at[some] - words.first[rows]))
            if not found:
                continue
            hashes, rows, at = (np.concatenate(x) for x in zip(*found))
            # Within a batch only the earliest document with a window can be the first to have it.
            order = np.lexsort((ids[rows], hashes))
            hashes, rows, at = hashes[order], rows[order], at[order]
            head = np.ones(len(hashes), bool)
            head[1:] = hashes[1:] != hashes[:-1]
            least = ids[rows[head]][np.cumsum(head) - 1] if len(head) else ids[:0]
            later = ids[rows] > least
            # The others are repeats for certain and travel as runs of starts.
            sure = np.flatnonzero(later)
            sure = sure[np.lexsort((at[sure], rows[sure]))]
            new = np.ones(len(sure), bool)
            new[1:] = (np.diff(rows[sure]) != 0) | (np.diff(at[sure]) != 1)
            first = np.flatnonzero(new)
            runs = np.diff(np.append(first, len(sure)))
            # Sent in the order of the texts, which compresses well.
            open_ = np.flatnonzero(~later)
            open_ = open_[np.lexsort((at[open_], rows[open_]))]
            row = np.concatenate([rows[open_], rows[sure][first]])
            start = np.concatenate([at[open_], at[sure][first]])
            window = np.concatenate([hashes[open_], mix(keys[rows[sure][first]].view(np.uint64) + start[len(open_) :].astype(np.uint64))])
            count = np.concatenate([np.zeros(len(open_), np.int64), runs])
            yield pa.RecordBatch.from_arrays(
                [pa.array(window.view(np.int64)), pa.array(ids[row]), pa.array(keys[row]), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                ["window", "id", "key", "start", "n"],
            )

    sent = documents.mapInArrow(suspects, "window long, id long, key long, start int, n int")
    first = F.min("id").over(Window.partitionBy("window"))
    repeats = sent.withColumn("first", first).where((F.col("n") > 0) | (F.col("id") > F.col("first")))
    # A start and a count in one number: a text has fewer than 2**31 words.
    run = F.shiftleft(F.col("start").cast("long"), 32) + F.greatest("n", F.lit(1))
    return repeats.groupBy("id", "key").agg(F.collect_list(run).alias("runs"))


def remove_repeats(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH) -> DataFrame:
    """Each document without the words that repeat an earlier document.

    A word goes if a window of ``width`` words that covers it also stands in a
    document with a smaller ``id_col`` (a long).  Windows are judged on the
    input.  Returns one row per input row: the id, ``n_words``, ``n_removed``
    and ``kept``, the words left joined by single blanks.  A null text has no
    words.  Rows with a null id are returned whole and are no one's earlier
    document; rows with the same id do not count as earlier than each other.
    Other columns are left out.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("key", F.xxhash64("id", "text"))
    runs = repeated_spans(rows.where("id is not null"), width).withColumnsRenamed({"id": "of_id", "key": "of_key"})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.fill_null(batch.column("runs"), [])
            n_words, n_removed, kept = [], [], []
            for row, data, offsets in byte_slices(batch.column("text")):
                words = Words(data, offsets)
                for r in range(len(offsets) - 1):
                    a, b = words.first[r], words.first[r + 1]
                    run = lists[row + r].values
                    gone = np.zeros(b - a, bool)
                    if len(run):
                        run = np.asarray(run)
                        gone = covered(b - a, run >> 32, (run >> 32) + (run & 0xFFFFFFFF) + width - 1)
                    n_words.append(b - a)
                    n_removed.append(gone.sum())
                    kept.append(_joined(data, words, a, gone))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], ["id", "n_words", "n_removed", "kept"])

    joined = rows.join(runs, (F.col("id") == F.col("of_id")) & (F.col("key") == F.col("of_key")), "left").select("id", "text", "runs")
    return joined.mapInArrow(cut, "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def _joined(data: np.ndarray, words: Words, first: int, gone: np.ndarray) -> str:
    """The words left of one text, joined by blanks."""
    starts, ends = spans_of(~gone)
    parts = [data[words.starts[first + a] : words.ends[first + b - 1]].tobytes() for a, b in zip(starts, ends)]
    return b" ".join(b" ".join(part.split()) for part in parts).decode()

