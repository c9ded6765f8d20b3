"""Group documents whose sets of word n-grams have a high Jaccard similarity.

Two similar sets must share a token among the first few of each, whatever the
order of all tokens is; a pair is a candidate only if it does so under several
orders, and only candidates are verified.

1. The first order puts rare tokens first, by the levels of a sketch.  Most
   documents then have only unique tokens ahead and are done, and a passage
   that many documents share stands last.
   Documents that share one are drawn into clusters, in linear space: each is
   tied to the first document with the token, never to all others.
2. Chance ties join unrelated documents into clusters that grow with the
   corpus.  So each is drawn anew from tokens that come first under a second
   order, among sets of similar size only.
3. A cluster's sets meet in blocks of bounded size, each with one common
   pivot.  More orders are intersected there, and the remaining candidates
   verified unless they are already connected.
4. What a large cluster leaves unconnected visits all its blocks, so that
   every pair that could still add a link is tried.

Equal sets are one node throughout, and only one of them is moved to a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracelens.llm.components import connected_components
from tracelens.llm.sketch import sketch_repeats
from tracelens.llm.text import LOWER, Words, byte_slices, frees_memory, mix, ranges, running_hash, span_hash
from tracelens.session import checkpoint_table

SHINGLE_WORDS = 4
PERCENT = 85
BLOCK_NODES = 1024
VISITORS = 512
PARITY_BITS = 4096
ORDERS = 3
LEVELS = (2, 16, 256)
# Cells in the sketch: about one for each word.
BYTES_PER_CELL = 5
# Tables of a few numbers in each row go to every task up to this many rows, and through a shuffle beyond.
BROADCAST_ROWS = 1_000_000


def token_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, and where those of each text begin.

    A text of fewer words has its whole sequence as its only shingle.
    """
    words = Words(LOWER[data], offsets)
    running = running_hash(mix(words.hashes()))
    n = np.diff(words.first)
    count = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
    start = ranges(words.first[:-1], count)
    rows = np.repeat(np.arange(len(n)), count)
    tokens = span_hash(running, start, np.minimum(start + width, words.first[1:][rows]))
    bounds = np.concatenate(([0], np.cumsum(count))).tolist()
    for a, b in zip(bounds, bounds[1:]):
        tokens[a:b].sort()
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (rows[1:] != rows[:-1])
    return tokens[new], np.searchsorted(rows[new], np.arange(len(n) + 1))


def prefix_length(n: np.ndarray, percent: int) -> np.ndarray:
    """How many first tokens of a set of ``n`` must include one of any similar set."""
    return n - -(-percent * n // 100) + 1


def first_under(tokens: np.ndarray, count: int, order: int) -> np.ndarray:
    """Where the ``count`` first tokens of a set stand, under one of several hashed orders."""
    if count >= len(tokens):
        return np.arange(len(tokens))
    return np.argpartition(mix(tokens ^ np.uint64(order + 1)), count - 1)[:count]


def _signatures(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Each document's set as a node, with its text and first tokens if another set could be similar.

    The text is stored in place of the tokens, of which it takes up a fraction, and split again where sets meet.
    """

    def keys(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in byte_slices(texts):
            yield token_sets(data, offsets, width)[0]

    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sketch = documents.sparkSession.sparkContext.broadcast(sketch_repeats(documents, keys, n_bytes // BYTES_PER_CELL + 1, LEVELS, depth=1))

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in byte_slices(batch.column("text")):
                tokens, first = token_sets(data, offsets, width)
                n = np.diff(first)
                node = span_hash(running_hash(mix(tokens)), first[:-1], first[1:]).view(np.int64)
                level = sketch.value.level(tokens).astype(np.int64)
                # The first tokens by level, then by value; a unique one cannot be shared.
                rows = np.repeat(np.arange(len(n)), n)
                order = np.argsort(rows * (len(LEVELS) + 1) + level, kind="stable")
                ahead = (np.arange(len(tokens)) - np.repeat(first[:-1], n) < np.repeat(prefix_length(n, percent), n)) & (level[order] > 0)
                bounds = np.concatenate(([0], np.cumsum(ahead)))[first]
                open_ = np.diff(bounds) > 0
                second = [np.zeros(0, np.int64)] * len(n)
                for i in np.flatnonzero(open_):
                    at = first[i] + first_under(tokens[first[i] : first[i + 1]], prefix_length(n[i], percent), 0)
                    second[i] = at[level[at] > 0]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, len(n)), pa.array(n, pa.int64()), pa.array(node, mask=n == 0),
                        _lists(tokens[order][ahead], bounds),
                        _lists(tokens[np.concatenate([np.zeros(0, np.int64), *second])], np.cumsum([0, *map(len, second)])),
                        batch.column("text").take(pa.array(np.arange(row, row + len(n)), mask=~open_)),
                    ],
                    ["id", "n", "node", "ahead", "second", "text"],
                )

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(run, f"id {kind}, n long, node long, ahead array<long>, second array<long>, text string")


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def similar_pairs(sets: list[np.ndarray], groups: list[int], percent: int) -> Iterator[tuple[int, int]]:
    """Similar pairs that connect all sets connected by any similar pair; equal ``groups`` are connected already."""
    n = np.array([len(s) for s in sets], np.int32)
    candidate = np.triu(100 * np.minimum.outer(n, n) >= percent * np.maximum.outer(n, n), 1)
    # Tokens flip bits: two sets differ in no fewer tokens than their bits do, and similar sets in few.
    flipped = np.stack([1 - 2 * (np.bincount((s % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1).astype(np.float32) for s in sets])
    candidate &= (PARITY_BITS - flipped @ flipped.T) / 2 * (100 + percent) <= np.add.outer(n, n) * (100 - percent)
    ahead = prefix_length(n, percent)
    for order in range(ORDERS):
        parts = [s[first_under(s, k, order)] for s, k in zip(sets, ahead)]
        _, column = np.unique(np.concatenate(parts), return_inverse=True)
        row = np.repeat(np.arange(len(sets)), [len(p) for p in parts])
        common = np.zeros((len(sets), len(sets)), bool)
        sort = np.argsort(column, kind="stable")
        row, column = row[sort], column[sort]
        for start in range(0, int(column[-1]) + 1, 8192):
            a, b = np.searchsorted(column, (start, start + 8192))
            has = np.zeros((len(sets), 8192), np.float32)
            has[row[a:b], column[a:b] - start] = 1
            common |= has @ has.T > 0
        candidate &= common
    parent = {g: g for g in groups}

    def find(g: int) -> int:
        while parent[g] != g:
            parent[g] = g = parent[parent[g]]
        return g

    for a, b in np.argwhere(candidate).tolist():
        x, y = find(groups[a]), find(groups[b])
        if x != y:
            both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            if 100 * both >= percent * (n[a] + n[b] - both):
                parent[x] = y
                yield a, b


def _sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The set of each text, some texts at a time."""
    for _, data, offsets in byte_slices(texts):
        tokens, first = token_sets(data, offsets, width)
        for a, b in zip(first[:-1], first[1:]):
            yield tokens[a:b]


def _links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the members (cluster, block, visits, node, root, text) of each block.

    Visitors from other blocks meet the block's own members, some at a time.
    """

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, sets, roots, own = None, {}, {}, 0

        def linked() -> pa.RecordBatch:
            nodes = list(sets)
            pairs = list(similar_pairs(list(sets.values()), [roots[x] for x in nodes], percent)) if len(nodes) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([nodes[p[k]] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            clusters, blocks, visits, nodes, root = (batch.column(c).to_pylist() for c in ("cluster", "block", "visits", "node", "root"))
            for i, tokens in enumerate(_sets(batch.column("text"), width)):
                if (clusters[i], blocks[i]) != key:
                    if len(sets) > 1:
                        yield linked()
                    key, sets, roots, own = (clusters[i], blocks[i]), {}, {}, 0
                if len(sets) - own >= VISITORS:
                    yield linked()
                    for node in list(sets)[own:]:
                        del sets[node]
                if nodes[i] not in sets:
                    sets[nodes[i]], roots[nodes[i]] = tokens.copy(), root[i]
                    own += not visits[i]
        if len(sets) > 1:
            yield linked()

    spread = members.select("cluster", "block", "visits", "node", "root", "text").repartition("cluster", "block").sortWithinPartitions("cluster", "block", "visits")
    return spread.mapInArrow(run, "a long, b long")


def _beside(table: DataFrame) -> DataFrame:
    """A stored table to join with wide rows, which then stay where they are unless the table is large."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _drawn(tokens: DataFrame) -> DataFrame:
    """Clusters (``root``) of the members of ``tokens`` (member, token) that tokens tie together."""
    least = tokens.groupBy("token").agg(F.min("member").alias("least"), F.max("member").alias("most")).where("least <> most").select("token", "least")
    return connected_components(tokens.join(least, "token").select(F.col("member").alias("a"), F.col("least").alias("b")))


def _clusters(signatures: DataFrame, percent: int) -> DataFrame:
    """Clusters that hold both sets of every similar pair: node, a row with its set, cluster, whether the node is its pivot.

    Sizes are cut into bands so wide that similar sets are in the same or in
    neighbouring ones.  A set joins clusters of its own band and of the next;
    a cluster whose sets are all from the band below repeats one of that band.
    """
    spark = signatures.sparkSession
    first = _drawn(signatures.select(F.col("node").alias("member"), F.explode("ahead").alias("token")))
    holders = signatures.where("size(ahead) > 0").groupBy("node").agg(F.min("row").alias("row"))
    first = checkpoint_table(spark, first.join(holders, "node"), "candidates")
    own = F.floor(F.log("n") / F.lit(math.log(100 / percent) + 1e-9))
    drawn = signatures.select("row", "n", "second").join(_beside(first), "row")
    drawn = drawn.select("row", "node", "second", "root", own.alias("own"), F.explode(F.array(own, own + 1)).alias("band"))
    member = F.xxhash64("node", "band").alias("member")
    tied = drawn.select(member, "root", "band", F.explode("second").alias("token")).select("member", F.xxhash64("root", "band", "token").alias("token"))
    members = drawn.select(member, "node", "row", (F.col("own") == F.col("band")).alias("own"))
    clusters = members.join(_drawn(tied).select(F.col("node").alias("member"), F.col("root").alias("cluster")), "member")
    clusters = checkpoint_table(spark, clusters, "clusters")
    needed = clusters.where("own").select("cluster").distinct()
    return clusters.join(needed, "cluster").select("node", "row", "cluster", (F.col("member") == F.col("cluster")).alias("pivot"))


def similar_groups(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of each document under links of at least ``percent`` percent Jaccard similarity.

    Sets are the distinct runs of ``width`` words, ASCII letters in lower
    case; a text of fewer words is one run.  Returns one row per input row:
    the id, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to.  A null text or one without words has no shingles and is alone.
    Other columns are left out.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signatures = _signatures(rows, width, percent).withColumn("row", F.monotonically_increasing_id())
    signatures = checkpoint_table(spark, signatures, "signatures")

    clusters = _clusters(signatures, percent)
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    # Which sets meet where is settled before their texts are moved.
    texts = signatures.where("text is not null").select("row", "text")
    all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    home = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    visits = F.col("block") != home
    placed = clusters.join(blocks, "cluster").select("cluster", "blocks", "node", "row", F.col("node").alias("root"), F.explode(F.when(F.col("pivot"), all_blocks).otherwise(F.array(home))).alias("block"))
    placed = checkpoint_table(spark, placed.withColumn("visits", visits), "placed")
    links = checkpoint_table(spark, _links(texts.join(_beside(placed), "row"), width, percent), "links")
    groups = connected_components(links)

    large = blocks.where("blocks > 1")
    if not large.isEmpty():
        # In clusters of several blocks, all that is not connected to the pivot meets every block.
        roots = clusters.join(large, "cluster").join(groups, "node", "left").select("cluster", "blocks", "node", "row", "pivot", F.coalesce("root", "node").alias("root"))
        pivots = roots.where("pivot").select("cluster", F.col("root").alias("pivot_root"))
        roots = checkpoint_table(spark, roots.join(pivots, "cluster").withColumn("apart", F.col("root") != F.col("pivot_root")), "roots")
        open_ = roots.where("apart").select("cluster").distinct()
        if not open_.isEmpty():
            again = roots.join(open_, "cluster").withColumn("block", F.explode(F.when(F.col("apart"), all_blocks).otherwise(F.array(home)))).withColumn("visits", visits)
            again = checkpoint_table(spark, again, "visits")
            groups = connected_components(links.unionByName(_links(texts.join(_beside(again), "row"), width, percent)))

    known = signatures.select("id", "n", "node").join(groups, "node", "left").select("id", "n", F.coalesce("root", "node").alias("root"))
    smallest = known.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return known.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
