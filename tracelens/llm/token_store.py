"""Store token ids as compressed bit planes and read them back.

A store is a Parquet table with one row per chunk of whole documents.  The
ids of a chunk are cut into blocks of :data:`BLOCK_IDS`.  A block is
transposed into planes, one for each byte or bit of an id, and each plane is
compressed with zstandard: the high planes of small ids are all zeros and
nearly vanish.  The other columns are the index of the chunk:

- ``part``, ``chunk``: chunks in this order hold the documents in order
- ``first``: ids of the same part before this chunk
- ``doc_ids``, ``lengths``: the documents and how many ids each has
- ``plane_bits``: 8 for byte planes, 1 for bit planes
- ``planes``: the planes of the first block, lowest first, then the next block

Parquet is only the container; Spark's committed writes keep a store whole
when tasks are tried again, on any file system that Spark can reach.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tracelens.llm.text import frees_memory, ranges
from tracelens.llm.token_counts import byte_symbols

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
SLICE_ROWS = 1_000
REMEMBERED = 400_000
# A word and the ASCII marks behind it, which a vocabulary's split takes apart.
MARKED = re.compile(r"([A-Za-zß-öø-ÿ]+)([!-/:-@\[-`{-~]+)").fullmatch
# Lower-case Latin words, and the characters that stand for the bytes of their letters in a vocabulary.
PLAIN = re.compile("[a-zß-öø-ÿ]+").fullmatch
BYTE_SYMBOLS = {b: c for b, c in byte_symbols().items() if b > 126}
ID_BYTES = 4

STORE = "part int, chunk int, first long, doc_ids array<{id}>, lengths array<long>, plane_bits int, planes array<binary>"


class WordEncoder(dict):
    """Encodes texts through the tokenizers library, one run between blanks at a time.

    For vocabularies that lower case and drop white space, where a text's ids
    are those of its runs in order.  Runs recur, so their ids are kept, up to
    a number.  A capitalised word has the ids of the same word in lower case,
    and a word with marks behind it those of the word, then of the marks.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.size = 0
        self.new: list[str | tuple[int, int]] = []
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)
        self.met = np.zeros(0, np.int64)

    def forget(self) -> None:
        """Drop the runs met in one slice only; all of them if most recur."""
        keep = self.met > 1
        if keep.sum() > REMEMBERED // 2:
            return self.reset()
        number = (np.cumsum(keep) - 1).tolist()
        kept = {run: number[at] for run, at in self.items() if keep[at]}
        self.clear()
        self.update(kept)
        count = np.diff(self.bounds)[keep]
        self.ids = self.ids[ranges(self.bounds[:-1][keep], count)]
        self.bounds = np.concatenate(([0], np.cumsum(count)))
        self.met = np.ones(len(count), np.int64)
        self.size = len(count)

    def __missing__(self, run: str) -> int:
        if "A" <= run[:1] <= "Z" and run.isalpha():
            self[run] = at = self[run[0].lower() + run[1:]]
            return at
        new = run
        if marked := MARKED(run):
            new = self[marked[1]], self[marked[2]]
        self[run] = at = self.size
        self.size += 1
        self.new.append(new)
        return at

    def look_up(self, run: str) -> list[int]:
        if PLAIN(run):  # nothing to normalise or to split
            symbols = run if run.isascii() else run.encode().decode("latin-1").translate(BYTE_SYMBOLS)
            return [x.id for x in self.model.tokenize(symbols)]
        return self.tokenizer.encode(run, add_special_tokens=False).ids

    def learn(self) -> None:
        """Look up the ids of the runs met since the last call."""
        known, found = len(self.bounds) - 1, []
        ids_of = lambda at: found[at - known] if at >= known else self.ids[self.bounds[at] : self.bounds[at + 1]].tolist()
        for x in self.new:
            found.append(self.look_up(x) if isinstance(x, str) else ids_of(x[0]) + ids_of(x[1]))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum()))])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])
        self.met = np.concatenate([self.met, np.zeros(len(found), np.int64)])
        self.new = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where those of each text begin and end."""
        if len(self) > REMEMBERED:
            self.forget()
        runs = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = runs.flatten().dictionary_encode()
        known = np.fromiter(map(self.__getitem__, coded.dictionary.to_numpy(zero_copy_only=False)), np.int64, len(coded.dictionary))
        if self.new:
            self.learn()
        self.met[known] += 1
        at = known[np.asarray(coded.indices)]
        count = np.diff(self.bounds)[at]
        ends = np.concatenate(([0], np.cumsum(count)))
        return self.ids[ranges(self.bounds[at], count)], ends[np.asarray(runs.offsets) - runs.offsets[0].as_py()]


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """The compressed planes of the blocks of ``ids``."""
    compress = zstandard.ZstdCompressor(level=3).compress
    out = []
    for at in range(0, len(ids), BLOCK_IDS):
        planes = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, ID_BYTES).T
        if plane_bits == 1:
            bits = np.unpackbits(planes[:, None], axis=1, bitorder="little")
            planes = np.packbits(bits.reshape(ID_BYTES * 8, -1), axis=1)
        out += [compress(np.ascontiguousarray(plane).tobytes()) for plane in planes]
    return out


def from_planes(planes: list[bytes], n_ids: int, plane_bits: int = 8) -> np.ndarray:
    """The ids that :func:`to_planes` was given."""
    decompress = zstandard.ZstdDecompressor().decompress
    each = ID_BYTES * 8 // plane_bits
    out = [np.zeros(0, "<u4")]
    for block in range(0, len(planes), each):
        n = min(BLOCK_IDS, n_ids - block // each * BLOCK_IDS)
        rows = np.stack([np.frombuffer(decompress(p), np.uint8) for p in planes[block : block + each]])
        if plane_bits == 1:
            bits = np.unpackbits(rows, axis=1, count=n).reshape(ID_BYTES, 8, n)
            rows = np.packbits(bits, axis=1, bitorder="little").reshape(ID_BYTES, n)
        out.append(np.ascontiguousarray(rows.T).view("<u4").ravel())
    return np.concatenate(out)


def write_token_store(
    documents: DataFrame, path: str, tokenizer_file: str, *, end_id: int, id_col: str = "doc_id", text_col: str = "text", plane_bits: int = 8,
) -> None:
    """Encode every text and write a store at ``path`` in ascending ``id_col`` order.

    ``tokenizer_file`` is a vocabulary of the tokenizers library that drops
    white space.  Each document ends with ``end_id``; a null or empty text has
    only that.  Null ids come first; rows with the same id stand in order of
    their text; other columns are left out.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    kind = documents.schema[id_col].dataType

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        part = TaskContext.get().partitionId()
        chunk = first = size = 0
        doc_ids, pending = [], []

        def row() -> pa.RecordBatch:
            ids = np.concatenate(pending)
            columns = [[part], [chunk], [first], [doc_ids], [[len(x) for x in pending]], [plane_bits], [to_planes(ids, plane_bits)]]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, arrow.types)], arrow.names)

        arrow = None
        for batch in batches:
            arrow = arrow or pa.schema(
                [("part", pa.int32()), ("chunk", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(batch.schema.field("id").type)),
                 ("lengths", pa.list_(pa.int64())), ("plane_bits", pa.int32()), ("planes", pa.list_(pa.binary()))]
            )
            for at in range(0, len(batch), SLICE_ROWS):
                some = batch.slice(at, SLICE_ROWS)
                ids, bounds = encoder.encode(some.column("text"))
                for doc_id, start, end in zip(some.column("id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    doc_ids.append(doc_id)
                    pending.append(np.append(ids[start:end], np.uint32(end_id)))
                    size += end - start + 1
                    if size >= CHUNK_IDS:
                        yield row()
                        chunk, first, size, doc_ids, pending = chunk + 1, first + size, 0, [], []
        if pending:
            yield row()
        # The worker goes on to other jobs, which need the memory.
        encoder.reset()

    (
        documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(run, STORE.format(id=kind.simpleString()))
        .write.option("compression", "none")
        .parquet(path)
    )


_encoders: dict[int, WordEncoder] = {}


def _encoder(shared) -> WordEncoder:
    """This worker's encoder, kept from task to task for the vocabulary last used."""
    key = hash(shared.value)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(shared.value)
    return _encoders[key]


def read_token_store(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per stored document: id, ``start`` (ids of all documents before it), ``ids`` and ``ids_crc32``.

    The last is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    store = spark.read.parquet(path)
    base, starts = 0, {}
    for part, n in sorted(_part_sizes(store)):  # one row for each written part
        starts[part], base = base, base + n
    kind = store.schema["doc_ids"].dataType.elementType.simpleString()

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                column = {name: batch.column(name)[row] for name in batch.schema.names}
                lengths = np.array(column["lengths"].as_py(), np.int64)
                ids = from_planes(column["planes"].as_py(), int(lengths.sum()), column["plane_bits"].as_py())
                offsets = np.concatenate(([0], np.cumsum(lengths)))
                start = starts[column["part"].as_py()] + column["first"].as_py() + offsets[:-1]
                values = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int64)))
                crc = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.int64())
                yield pa.RecordBatch.from_arrays([column["doc_ids"].values, pa.array(start), values, crc], [id_col, "start", "ids", "ids_crc32"])

    return store.mapInArrow(run, f"`{id_col}` {kind}, start long, ids array<long>, ids_crc32 long")


def _part_sizes(store: DataFrame) -> list[tuple[int, int]]:
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)
    return [tuple(r) for r in store.groupBy("part").agg(F.sum(size)).collect()]


def token_checksums(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Length and CRC-32 of each document's ids, from what :func:`read_token_store` returns.

    The reader takes the checksums from the ids that it has just decoded.
    Sending all ids to Python again for it would need many times their size
    in buffers.
    """
    return tokens.select(id_col, "start", F.size("ids").cast("long").alias("n_tokens"), "ids_crc32")
