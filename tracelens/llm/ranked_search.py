"""Rank all documents for each of a set of queries by the words that they share.

Documents are first cut down to the words that the queries ask for: one row of
word numbers and counts each, stored as a table.  Then every task takes its
documents in shards.  In a shard, the documents that hold a word form its
posting list.  A list is split into blocks of similar documents, told by their
directions in a random projection, and each block keeps the largest weight of
every word in it.  No document of a block can score more than a query scores
on these maxima, so a block is passed over only where that is less than the
query's tenth best score so far.  Lists are taken from the rarest word on,
until the words left could not lift a document into the results.  The results
are those of scoring every document.

A word's weight is ``floor(1000 * ln((2N + 2) / (2df + 1)))`` for ``N``
documents with words, ``df`` of them with this one.  A document with ``tf`` of
its ``n`` words equal to it adds ``weight * (10**9 * tf div (1000 * tf + 8 *
m))``, where ``m = 10 + 90 * n * N div L`` and ``L`` counts all words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracelens.llm.text import LOWER, Words, byte_slices
from tracelens.session import checkpoint_table

TOP = 10
# Queries are handled in blocks of about so many bytes, each a pass over the documents.
BLOCK_BYTES = 256 << 10
# A shard has about so many cells of document and query word.
SHARD_CELLS = 1 << 24
BLOCK_DOCUMENTS = 32
TASK_DOCUMENTS = 1 << 13
DIRECTIONS = 16

# Words are runs of ASCII digits and letters and of all characters beyond ASCII.
SEPARATORS = np.ones(256, bool)
SEPARATORS[48:58] = SEPARATORS[97:123] = SEPARATORS[128:] = False


def split(data: np.ndarray, offsets: np.ndarray) -> Words:
    return Words(LOWER[data], offsets, SEPARATORS)


class Vocabulary:
    """The distinct words of some texts, numbered, and which of them each text has."""

    def __init__(self, texts: list[str | None]):
        numbers: dict[bytes, int] = {}
        self.terms = []
        for _, data, offsets in byte_slices(pa.array(texts, pa.large_string())):
            words = split(data, offsets)
            whole = words.data.tobytes()
            for a, b in zip(words.first[:-1], words.first[1:]):
                found = (whole[s:e] for s, e in zip(words.starts[a:b].tolist(), words.ends[a:b].tolist()))
                self.terms.append(np.array(sorted({numbers.setdefault(w, len(numbers)) for w in found}), np.int64))
        self.size = len(numbers)
        joined = np.frombuffer(b"".join(numbers), np.uint8)
        ends = np.cumsum([len(w) for w in numbers], dtype=np.int64)
        self.joined, self.starts = joined, np.concatenate(([0], ends[:-1])).astype(np.int64)
        self.lengths = ends - self.starts if self.size else ends
        own = Words(joined, np.concatenate((self.starts, [len(joined)])), np.zeros(256, bool)).hashes() if self.size else np.zeros(0, np.uint64)
        self.order = np.argsort(own)
        self.hashes = own[self.order]
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[own & np.uint64(0xFFFF)] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that are in the vocabulary, and their numbers there."""
        hashes = words.hashes()
        at = np.flatnonzero(self.maybe[hashes & np.uint64(0xFFFF)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[at]), self.size - 1)
        same = self.hashes[place] == hashes[at]
        at, number = at[same], self.order[place[same]]
        # Equal hashes are not proof: compare the bytes.
        length = self.lengths[number]
        same = words.ends[at] - words.starts[at] == length
        k, left = 0, np.flatnonzero(same)
        while len(left):
            same[left] = words.data[words.starts[at[left]] + k] == self.joined[self.starts[number[left]] + k]
            k += 1
            left = left[same[left] & (length[left] > k)]
        return at[same], number[same]


def _count_terms(vocabulary):
    """Arrow batches of (id, text) to (id, n_words, terms, counts), only the vocabulary's words listed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column("text")):
                words = split(data, offsets)
                at, number = known.find(words)
                text = np.searchsorted(words.first, at, "right") - 1
                pairs, counts = np.unique(text * known.size + number, return_counts=True)
                bounds = np.searchsorted(pairs, np.arange(len(offsets)) * known.size).astype(np.int32)
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (pairs % known.size, counts)]
                ids = batch.column("id").slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.diff(words.first)), *lists], ["id", "n_words", "terms", "counts"])

    return run


class Shard:
    """The weights of the query words in some documents, with posting lists in blocks."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray):
        self.ids, self.weights = ids, weights
        self.most = weights.max(axis=0)
        self.n_documents = np.count_nonzero(weights, axis=0)
        directions = np.random.default_rng(0).standard_normal((weights.shape[1], DIRECTIONS)).astype(np.float32)
        points = weights @ directions
        self.points = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A word's posting list in blocks: its documents, each one's block, and the largest weights in each block."""
        if term not in self.lists:
            found = np.flatnonzero(self.weights[:, term])
            centres = self.points[found[:: BLOCK_DOCUMENTS]]
            nearest = np.argmax(self.points[found] @ centres.T, axis=1)
            order = np.argsort(nearest, kind="stable")
            found, nearest = found[order], nearest[order]
            first = np.flatnonzero(np.diff(nearest, prepend=-1))
            summary = np.maximum.reduceat(self.weights[found], first, axis=0)
            self.lists[term] = found, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(found)))), summary
        return self.lists[term]

    def search(self, terms: np.ndarray, value: np.ndarray, best: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores, ids) with this shard's documents, for a query of ``terms`` worth ``value``."""
        order = np.argsort(self.n_documents[terms], kind="stable")
        terms, value = terms[order], value[order]
        # What the lists from here on can add at most.
        ahead = np.cumsum((self.most[terms] * value)[::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for term, most in zip(terms.tolist(), ahead):
            least = best[0][-1] if len(best[0]) == top else 1
            if most < least:
                break
            if not self.n_documents[term]:
                continue
            documents, block, summary = self.blocks(term)
            worth = summary[:, terms].astype(np.float64) @ value >= least
            some = documents[worth[block]]
            some = some[~seen[some]]
            seen[some] = True
            best = merged(best, (self.weights[np.ix_(some, terms)].astype(np.float64) @ value, self.ids[some]), top)
        return best


def merged(best: tuple[np.ndarray, np.ndarray], found: tuple[np.ndarray, np.ndarray], top: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``top`` best of two lists of scores and ids; smaller ids first among equals, no scores of 0."""
    some = (found[0] > 0) & (found[0] >= (best[0][-1] if len(best[0]) == top else 0))
    if not some.any():
        return best
    scores, ids = (np.concatenate((b, f[some])) for b, f in zip(best, found))
    order = np.lexsort((ids, -scores))[:top]
    return scores[order], ids[order]


def _search(queries, n_documents: int, n_words: int, top: int):
    """Arrow batches of counted words to each query's best documents in a partition."""

    def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[Shard]:
        step = max(1, SHARD_CELLS // size)
        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                ids, n = (part.column(c).to_numpy() for c in ("id", "n_words"))
                number, count = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                row = np.repeat(np.arange(len(ids)), part.column("terms").value_lengths().to_numpy())
                m = 10 + 90 * n * n_documents // n_words
                # Up to a million, and so exact.
                weights = np.zeros((len(ids), size), np.float32)
                weights[row, number] = 1_000_000_000 * count // (1000 * count + 8 * m[row])
                yield Shard(ids, weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, value = queries.value
        best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in terms]
        for k, shard in enumerate(shards(batches, len(value))):
            for q, own in enumerate(terms):
                if not k:
                    # A few scores at first, so that there is something to beat.
                    few = slice(0, len(shard.ids), max(1, len(shard.ids) // 256))
                    sample = merged(best[q], (shard.weights[few][:, own].astype(np.float64) @ value[own], shard.ids[few]), top)
                    floor = sample[0][-1] if len(sample[0]) == top else 0
                    start = np.full(top, floor), np.full(top, np.iinfo(np.int64).max)
                    found = shard.search(own, value[own], start if floor else best[q], top)
                    real = found[1] != np.iinfo(np.int64).max
                    best[q] = found[0][real], found[1][real]
                else:
                    best[q] = shard.search(own, value[own], best[q], top)
        rows = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        scores, ids = (np.concatenate([b[i] for b in best] or [np.zeros(0)]).astype(np.int64) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    return run


def rank_documents(
    documents: DataFrame, queries: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    query_col: str = "item_id", query_text_col: str = "text", top: int = TOP, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``top`` best documents for each query: ``query_col``, ``rank`` from 1, ``id_col``, ``score``.

    Equal scores rank by ascending id (a long).  Documents without a word of
    the query are not listed, so a query may have fewer rows or none.  Case
    counts only beyond ASCII.  Null and empty texts have no words.  Repeated
    rows are documents, or queries, of their own; a document without an id
    counts in the weights but is never listed.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = queries.select(F.col(query_col).alias("query"), F.col(query_text_col).alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    found = []
    for k in range(n_blocks):
        rows = asked.where(F.pmod(F.xxhash64("query", "text"), F.lit(n_blocks)) == k).collect()
        found.append(_rank_block(spark, texts, [r.query for r in rows], [r.text for r in rows], asked.schema["query"], top))
    return reduce(DataFrame.unionByName, found).select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def _rank_block(spark, texts: DataFrame, ids: list, query_texts: list, id_field, top: int) -> DataFrame:
    """The ranked documents for one block of queries."""
    vocabulary = Vocabulary(query_texts)
    names = spark.createDataFrame([(n, i) for n, i in enumerate(ids)], f"number long, query {id_field.dataType.simpleString()}")
    if not vocabulary.size:
        return names.where("false").select("query", F.lit(0).alias("rank"), F.col("number").alias("id"), F.col("number").alias("score"))
    counted = texts.mapInArrow(_count_terms(spark.sparkContext.broadcast(vocabulary)), "id long, n_words long, terms array<int>, counts array<int>")
    counted = checkpoint_table(spark, counted.where("n_words > 0"), "query-words")
    total = counted.agg(F.count("*").alias("n"), F.sum("n_words").alias("words")).first()
    documents_with = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    value = np.array([math.floor(1000 * math.log((2 * total.n + 2) / (2 * documents_with.get(t, 0) + 1))) for t in range(vocabulary.size)], np.float64)
    block = spark.sparkContext.broadcast((vocabulary.terms, value))
    # The counted words are so small that a task would read very many documents.
    some = counted.where("id is not null and size(terms) > 0").repartition(total.n // TASK_DOCUMENTS + 1, "id")
    best = some.mapInArrow(_search(block, total.n, total.words or 1, top), "query long, id long, score long")
    # Queries are told apart by their numbers, since they may repeat.
    by_rank = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    ranked = best.withColumnRenamed("query", "number").withColumn("rank", F.row_number().over(by_rank)).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(names), "number").select("query", "rank", "id", "score")
