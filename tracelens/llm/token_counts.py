"""Count the tokens of texts under a byte-pair vocabulary without producing their ids.

A piece of text starts as one symbol for each byte.  The adjacent pair of the
lowest rank is merged again and again, taken from a heap over a linked list
of symbols; the count is the symbols at the start less the merges made.
Pieces recur, so each task keeps the counts of the pieces that it has met,
up to a fixed number of them.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level vocabularies split a text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 600_000
REMEMBERED_LENGTH = 64


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in set(shown))
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class PairCounter(dict):
    """Token counts by piece; a piece not yet met is merged on first use."""

    def __init__(self, tokenizer_json: str):
        model = json.loads(tokenizer_json)
        number = model["model"]["vocab"]
        self.of_byte = [number[c] for _, c in sorted(byte_symbols().items())]
        self.merges = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[number[a], number[b]] = rank, number[a + b]
        special = [t["content"] for t in model["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.pieces = regex.compile(PIECES).findall

    def __missing__(self, piece: str) -> int:
        count = self.merged(piece.encode())
        if len(piece) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def merged(self, data: bytes) -> int:
        merges = self.merges
        symbols = [self.of_byte[b] for b in data]
        end = count = len(symbols)
        heap = []
        for at in range(end - 1):
            pair = symbols[at], symbols[at + 1]
            if pair in merges:
                heap.append((merges[pair][0], at, pair))
        heapq.heapify(heap)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        while heap:
            _, at, pair = heapq.heappop(heap)
            right = after[at]
            if right >= end or (symbols[at], symbols[right]) != pair:
                continue
            symbols[at], symbols[right] = merges[pair][1], None
            count -= 1
            after[at] = beyond = after[right]
            if beyond < end:
                before[beyond] = at
                if (new := (symbols[at], symbols[beyond])) in merges:
                    heapq.heappush(heap, (merges[new][0], at, new))
            if (left := before[at]) >= 0 and (new := (symbols[left], symbols[at])) in merges:
                heapq.heappush(heap, (merges[new][0], left, new))
        return count

    def count(self, text: str) -> int:
        if self.special is None or not self.special.search(text):
            return sum(map(self.__getitem__, self.pieces(text)))
        parts = self.special.split(text)
        return len(parts) - 1 + sum(sum(map(self.__getitem__, self.pieces(part))) for part in parts)


def count_tokens(documents: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text", limit: int = 512) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    ``tokenizer_file`` is a byte-level byte-pair vocabulary in the JSON form of
    the tokenizers library, read where the job starts.  Special tokens inside a
    text count as one token each; none are added.  A null text counts as
    empty.  Returns one row per input row; other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared)
        for batch in batches:
            text = pc.fill_null(batch.column("text"), "")
            tokens = pa.array([counter.count(x.as_py()) for x in text], pa.int64())
            n_bytes = pc.cast(pc.binary_length(text), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), n_bytes, tokens], ["id", "n_bytes", "n_tokens"])

    kind = documents.schema[id_col].dataType.simpleString()
    return (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
        .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )


_counters: dict[int, PairCounter] = {}


def _counter(shared) -> PairCounter:
    """This worker's counter, kept from task to task for the vocabulary last used."""
    key = hash(shared.value)
    if key not in _counters:
        _counters.clear()
        _counters[key] = PairCounter(shared.value)
    return _counters[key]
