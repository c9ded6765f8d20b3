"""Find stretches of a text that repeat a phrase over and over, and collapse them.

A run is a stretch of words with a period: words so far apart are equal.  All
runs of a text are found from two suffix trees, of its words and of the same
words backwards.  The least depth that an Euler tour of a tree has between two
leaves tells how far two places agree, ahead or backwards, in constant time.
The phrase behind a run, rotated to start with its least or greatest suffix,
is the longest Lyndon word from that place on, so these words, two for each
place, are the only candidates; each is extended both ways while the text
keeps its period.

Trees are built only where a run can be: every word of one occurs in it as
often as its phrase, so a text is cut at words that are too rare between the
cuts before, until nothing changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.text import Words, byte_slices, covered, mix, ranges, spans_of

LEAST_WORDS = 6
LEAST_REPEATS = 4
# Short stretches share a tree of about so many words.
TREE_WORDS = 1 << 15

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_tree(symbols: list[int]) -> tuple[list[int], list[int], dict[int, int]]:
    """Ukkonen's suffix tree of ``symbols``, whose last one must occur nowhere else.

    Returns where each node's edge starts and stops, leaves to the end, and
    the child of a node by ``node * base + symbol``, with a base above all
    symbols.  Node 0 is the root.
    """
    n, base = len(symbols), max(symbols) + 1
    start, stop, link, child = [0], [0], [0], {}
    node = edge = length = waiting = 0
    for i, symbol in enumerate(symbols):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * base + symbols[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                start.append(i)
                stop.append(n)
                link.append(0)
                link[unlinked] = node
                unlinked = 0
            else:
                first = start[below]
                step = stop[below] - first
                if length >= step:
                    edge += step
                    length -= step
                    node = below
                    continue
                if symbols[first + length] == symbol:
                    length += 1
                    link[unlinked] = node
                    break
                middle = child[key] = len(start)
                start += first, i
                stop += first + length, n
                link += 0, 0
                child[middle * base + symbol] = middle + 1
                start[below] = first + length
                child[middle * base + symbols[first + length]] = below
                link[unlinked] = middle
                unlinked = middle
            link[0] = 0
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
        link[0] = 0
    return start, stop, child


class Agreement:
    """How many symbols two places of a text have in common from there on."""

    def __init__(self, symbols: list[int]):
        start, stop, child = suffix_tree(symbols)
        n, base = len(symbols), max(symbols) + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        order = np.argsort(keys)
        below = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
        first = np.searchsorted(keys[order], np.arange(len(start) + 1) * base).tolist()
        del child, keys, order
        # The tour: leaves as they come, each with the least depth since the one before.
        suffixes, between = [], []
        open_nodes, least = [(0, 0, 0)], 0
        while open_nodes:
            node, depth, least_here = open_nodes.pop()
            if least_here >= 0:
                least = least_here
            depth += stop[node] - start[node]
            a, b = first[node], first[node + 1]
            if a == b:
                suffixes.append(n - depth)
                between.append(least)
            else:
                open_nodes += [(v, depth, depth) for v in below[b - 1 : a : -1]]
                open_nodes.append((below[a], depth, -1))
        #: The place of each suffix among all in order.
        self.rank = np.empty(n, np.int64)
        self.rank[suffixes] = np.arange(n)
        self.least = [np.array(between, np.int32)]
        while 2 << len(self.least) - 1 <= n:
            last, step = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-step], last[step:]))

    def length(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols in common from each of the places ``a`` and ``b``, which differ."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out


def lyndon_words(rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the longest Lyndon words from each place on, in either order of symbols."""
    starts, ends = [], []
    values = rank.tolist()
    for smaller in (True, False):
        waiting = []
        for j, value in enumerate(values):
            while waiting and (value < values[waiting[-1]]) == smaller:
                starts.append(waiting.pop())
                ends.append(j)
            waiting.append(j)
    starts = np.array(starts, np.int64)
    return starts, np.array(ends, np.int64) - starts


def find_runs(pieces: list[list[int]], least_words: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of some lists of word numbers: list, start, length and period of each, in this order."""
    # A mark of its own stands before, between and after the pieces.
    marks = len(pieces) + 1
    symbols, first = [0], []
    for k, piece in enumerate(pieces):
        first.append(len(symbols))
        symbols += [x + marks for x in piece]
        symbols.append(k + 1)
    ahead = Agreement(symbols)
    start, period = lyndon_words(ahead.rank)
    start, period = start[start > 0], period[start > 0]
    right = ahead.length(start, start + period)
    del ahead
    back = Agreement(symbols[::-1])
    before = len(symbols) - start
    left = back.length(before, before - period)
    length = left + right + period
    some = (length >= least_words) & (length >= least_repeats * period)
    found = np.unique(np.stack([start - left, length, period], axis=1)[some], axis=0)
    piece = np.searchsorted(first, found[:, 0], "right") - 1
    return piece, found[:, 0] - np.array(first, np.int64)[piece], found[:, 1], found[:, 2]


def _stretches(words: Words, least_words: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and lengths of the stretches in which every word occurs ``least_repeats`` times."""
    hashes, at = words.hashes(), np.arange(len(words.starts))
    group = words.rows()
    while len(at):
        _, number, counts = np.unique(mix(hashes[at] + mix(group.astype(np.uint64))), return_inverse=True, return_counts=True)
        keep = counts[number] >= least_repeats
        at, old = at[keep], group[keep]
        new = np.ones(len(at), bool)
        new[1:] = (np.diff(at) != 1) | (np.diff(old) != 0)
        group = np.cumsum(new)
        size = np.bincount(group)[group] if len(at) else group
        keep_too = size >= least_words
        at, group = at[keep_too], group[keep_too]
        if keep.all() and keep_too.all():
            break
    first = np.flatnonzero(np.diff(group, prepend=-1))
    return at[first], np.diff(np.append(first, len(at)))


def slice_runs(words: Words, least_words: int, least_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs in a slice of texts; starts count from the slice's first word."""
    starts, sizes = _stretches(words, least_words, least_repeats)
    out = [np.zeros((0, 3), np.int64)]
    numbers: dict[bytes, int] = {}
    pieces, origins, waiting = [], [], 0
    whole = words.data.tobytes() if len(starts) else b""
    for k, (start, size) in enumerate(zip(starts.tolist(), sizes.tolist())):
        ends = words.ends[start : start + size].tolist()
        pieces.append([numbers.setdefault(whole[a:b], len(numbers)) for a, b in zip(words.starts[start : start + size].tolist(), ends)])
        origins.append(start)
        waiting += size
        if waiting >= TREE_WORDS or k == len(starts) - 1:
            piece, at, length, period = find_runs(pieces, least_words, least_repeats)
            out.append(np.stack([at + np.array(origins)[piece], length, period], axis=1))
            numbers, pieces, origins, waiting = {}, [], [], 0
    found = np.concatenate(out)
    return tuple(found[np.lexsort((found[:, 2], found[:, 0]))].T)


def find_periodic_runs(
    documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS,
) -> DataFrame:
    """The periodic runs of each text, and the text with each of them cut to one phrase.

    A run is a stretch of ``least_words`` words or more, and of
    ``least_repeats`` (2 or more) times its period or more, that cannot be
    extended; its period is the smallest there is.  Words are what stands
    between ASCII white space.  Returns one row per input row: the id,
    ``n_words``, ``runs`` by start (counted in words from 0), then period, and
    ``collapsed``, the words left, joined by single blanks: one goes if any
    run has it after its first ``period`` words.  Null and empty texts have
    no words and no runs.  Other columns are left out.  A task needs about
    half a kilobyte of memory for each word of the longest stretch whose
    words all repeat.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column("text")):
                words = Words(data, offsets)
                start, length, period = slice_runs(words, least_words, least_repeats)
                gone = covered(len(words.starts), start + period, start + length)
                text = np.searchsorted(words.first, start, "right") - 1
                bounds = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
                values = [pa.array(x) for x in (start - words.first[text], length, period)]
                runs = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(values, fields=list(ARROW_RUN)))
                whole = data.tobytes()
                collapsed = []
                for r in range(len(offsets) - 1):
                    a, b = words.first[r], words.first[r + 1]
                    parts = [whole[offsets[r] : offsets[r + 1]]]
                    if bounds[r] < bounds[r + 1]:
                        first, last = spans_of(~gone[a:b])
                        parts = [whole[words.starts[a + x] : words.ends[a + y - 1]] for x, y in zip(first, last)]
                    collapsed.append(b" ".join(b" ".join(part.split()) for part in parts).decode())
                ids = batch.column("id").slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(words.first)), runs, pa.array(collapsed, pa.string())], ["id", "n_words", "runs", "collapsed"])

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_words bigint, runs {RUNS}, collapsed string"
    return texts.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def most_repeated(runs: Column) -> Column:
    """The run with the most repeats, exactly compared; the first, then the shorter period, among equals."""

    def compare(a: Column, b: Column) -> Column:
        more = a.length * b.period - b.length * a.period
        return F.when(more != 0, -F.signum(more)).otherwise(F.signum(F.when(a.start != b.start, a.start - b.start).otherwise(a.period - b.period))).cast("int")

    return F.get(F.array_sort(runs, compare), F.lit(0))
