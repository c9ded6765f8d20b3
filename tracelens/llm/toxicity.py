"""Score texts for toxicity with class-conditional Kneser-Ney models.

Two models of word pairs, one of toxic and one of ordinary texts, give each
word a chance that depends on the word before it.  Counts lose a discount of
one; the mass that this frees goes to the next model: from pairs to how many
different words a word follows, and from there to both classes together.  So
a pair or word met once is judged by what is known without it, and an
expression that is rare in one class by how common it is at all.  The end of a
text is a word never seen after any other.

A text's score sums the difference of its log-likelihoods under both models
over all its words.  In long texts chance differences of many rare words
outweigh a few insults, so the sum of what single words have beyond
``evidence`` is a second measure.  Both are normalised by length and mapped
to a chance on labelled rows that the models have not seen.

The difference is a sum of weights of the words and pairs in a text.  The
weights are a table that grows with the corpus.  Its most frequent entries go
to every task; texts meet the others in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.text import Words, byte_slices
from tracelens.session import checkpoint_table

EVIDENCE = 2.0
CALIBRATION_ROWS = 50_000
# Entries of the weights (16 bytes each), and labels, that go to every task; others are joined by shuffle.
BROADCAST_ROWS = 1_500_000
FILTER_BITS = 1 << 24
# The filter of the entries that texts are joined to has this many bits for each, up to 32 MB.
BITS_PER_ENTRY = 64
LARGEST_FILTER = 1 << 28
# Words are hashed to 48 bits, so that a pair is sent in one long and one int.
WORD_BITS = 48
COUNTED_WORDS = 1 << 20
CLASSES = ("toxic", "ordinary")

# Words are runs of ASCII letters and of all characters beyond ASCII.
SEPARATORS = np.ones(256, bool)
SEPARATORS[97:123] = SEPARATORS[128:] = False


def _expressions(column: pa.Array) -> Iterator[tuple[int, np.ndarray, list[tuple[np.ndarray, ...]]]]:
    """Of some texts at a time: the first row, how many words each has, and all words and all pairs.

    Both are the word before (0 for single words), the word, a key and the number of the text.
    """
    for row, data, offsets in byte_slices(pc.utf8_lower(pc.fill_null(column, ""))):
        words = Words(data, offsets, SEPARATORS)
        term, text = words.hashes() >> np.uint64(64 - WORD_BITS), words.rows()
        at = np.flatnonzero(text[1:] == text[:-1])
        before, after = term[at], term[at + 1]
        pair = (before << np.uint64(15)) ^ (before >> np.uint64(33)) ^ after
        yield row, np.diff(words.first), [(np.zeros_like(term), term, term, text), (before, after, pair, text[at])]


def expression_counts(labelled: DataFrame) -> DataFrame:
    """For each hashed word, alone (``before`` is 0) and after each other word, the toxic and the ordinary texts that hold it.

    Takes columns ``text`` and ``toxic``.
    """

    def counted(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        before, term, key, toxic = (np.concatenate(x) for x in zip(*found))
        _, first, at = np.unique(key, return_index=True, return_inverse=True)
        both, toxic = np.bincount(at), np.bincount(at, toxic).astype(np.int64)
        before, term = before[first], term[first]
        start, rest = (before | term << np.uint64(WORD_BITS)).view(np.int64), (term >> np.uint64(64 - WORD_BITS)).astype(np.uint32).view(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (start, rest, toxic, both - toxic)], ["start", "rest", *CLASSES])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for row, _, expressions in _expressions(batch.column("text")):
                for before, term, key, text in expressions:
                    order = np.lexsort((key, text))
                    new = np.ones(len(order), bool)
                    new[1:] = (key[order[1:]] != key[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
                    order = order[new]
                    found.append((before[order], term[order], key[order], toxic[text[order] + row]))
                    size += len(order)
                if size >= COUNTED_WORDS:
                    yield counted(found)
                    found, size = [], 0
        if found:
            yield counted(found)

    counts = labelled.select("text", "toxic").mapInArrow(run, "start long, rest int, toxic long, ordinary long")
    before = F.col("start").bitwiseAND(F.lit((1 << WORD_BITS) - 1))
    term = F.shiftleft(F.col("rest").cast("long").bitwiseAND(F.lit((1 << 32) - 1)), 64 - WORD_BITS).bitwiseOR(F.shiftrightunsigned("start", WORD_BITS))
    return counts.groupBy("start", "rest").agg(*(F.sum(c).alias(c) for c in CLASSES)).select(before.alias("before"), term.alias("term"), *CLASSES)


def _less_one(count: Column | str) -> Column:
    return F.greatest((F.col(count) if isinstance(count, str) else count) - 1, F.lit(0))


def expression_weights(counts: DataFrame, evidence: float = EVIDENCE) -> tuple[DataFrame, float]:
    """What each word and pair adds to a text's difference of log-likelihoods, and what any word adds.

    The weights have a ``key``, the ``texts`` that hold it, its ``weight``
    and, for words, the ``excess`` of their own log-ratio over ``evidence``.
    Words and pairs that change nothing are left out.
    """
    spark = counts.sparkSession
    pairs, words = counts.where("before <> 0"), counts.where("before = 0")
    parts = [
        pairs.select(F.col("before").alias("term"), *(F.col(c).alias(f"{c}_after") for c in CLASSES), *(_less_one(c).alias(f"{c}_kept") for c in CLASSES)),
        pairs.select("term", *((F.col(c) > 0).cast("long").alias(f"{c}_contexts") for c in CLASSES)),
        words.select("term", *(F.col(c).alias(f"{c}_texts") for c in CLASSES)),
    ]
    names = [f"{c}_{k}" for c in CLASSES for k in ("after", "kept", "contexts", "texts")]
    terms = parts[0].unionByName(parts[1], True).unionByName(parts[2], True).groupBy("term").agg(*(F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in names))
    terms = checkpoint_table(spark, terms, "terms")
    total = terms.agg(*(f(f"{c}_{k}").alias(f"{c}_{k}_{n}") for c in CLASSES for k in ("contexts", "texts") for n, f in (("sum", F.sum), ("some", lambda x: F.count_if(F.col(x) > 0))))).first()
    if not all(total[f"{c}_texts_sum"] for c in CLASSES):
        return counts.limit(0).select(F.col("term").alias("key"), F.lit(0).cast("long").alias("texts"), *(F.lit(0.0).cast("float").alias(x) for x in ("weight", "excess"))), 0.0

    # A word that only begins texts follows none; like a class without pairs it counts as one.
    total = {k: max(1, n) for k, n in total.asDict().items()}

    def chance(c: str, kind: str) -> Column:
        shared = F.greatest(sum(F.col(f"{x}_{kind}") for x in CLASSES), F.lit(1)) / sum(total[f"{x}_{kind}_sum"] for x in CLASSES)
        return (_less_one(f"{c}_{kind}") + total[f"{c}_{kind}_some"] * shared) / total[f"{c}_{kind}_sum"]

    unseen = float(np.log(np.divide(*(total[f"{c}_contexts_some"] / total[f"{c}_contexts_sum"] for c in CLASSES))))
    freed = lambda c: F.when(F.col(f"{c}_after") > 0, 1 - F.col(f"{c}_kept") / F.col(f"{c}_after")).otherwise(1.0)
    ratio = lambda f: F.log(f("toxic") / f("ordinary"))
    excess = F.when(F.col("toxic_texts") > 1, F.greatest(ratio(lambda c: chance(c, "texts")) - evidence, F.lit(0.0))).otherwise(0.0)
    single = terms.select(F.col("term").alias("key"), (F.col("toxic_texts") + F.col("ordinary_texts")).alias("texts"), (ratio(freed) + ratio(lambda c: chance(c, "contexts")) - unseen).alias("weight"), excess.alias("excess"))

    # Pairs meet the counts of both words, which are sent in fewer bytes than what is computed from them.
    before = terms.select(F.col("term").alias("before"), *(f"{c}_{k}" for c in CLASSES for k in ("after", "kept")))
    after = terms.select("term", *(f"{c}_contexts" for c in CLASSES))
    backoff = lambda c: freed(c) * chance(c, "contexts")
    key = F.shiftleft("before", 15).bitwiseXOR(F.shiftrightunsigned("before", 33)).bitwiseXOR(F.col("term"))
    double = pairs.where("toxic > 1 or ordinary > 1").join(before, "before").join(after, "term").select(
        key.alias("key"), (F.col("toxic") + F.col("ordinary")).alias("texts"), (ratio(lambda c: _less_one(c) / F.greatest(f"{c}_after", F.lit(1)) + backoff(c)) - ratio(backoff)).alias("weight"), F.lit(0.0).alias("excess")
    )
    weights = single.unionByName(double).where("abs(weight) > 1e-9 or excess > 0")
    return weights.select("key", "texts", *(F.col(x).cast("float").alias(x) for x in ("weight", "excess"))), unseen


def _frequent(weights: DataFrame) -> Column:
    """Which weights go to every task: those in the most texts, about :data:`BROADCAST_ROWS`.

    Of those in about as many texts as the last that find room, a part goes, by a hash of the key.
    """
    power, room = F.floor(F.log2("texts")), BROADCAST_ROWS
    for size in weights.groupBy(power.alias("power")).count().orderBy(F.desc("power")).collect():
        if size["count"] > room:
            part = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(room / size["count"] * (1 << 20))
            return (power > size["power"]) | ((power == size["power"]) & part)
        room -= size["count"]
    return F.lit(True)


def evidence_of(documents: DataFrame, weights: DataFrame, unseen: float) -> DataFrame:
    """``documents`` (id, text) as id, ``n_words``, ``likelihood``, the difference of the log-likelihoods, and ``excess``, that of its words."""
    spark = documents.sparkSession
    frequent = _frequent(weights)
    near = weights.where(frequent).select("key", "weight", "excess").toArrow().sort_by("key")
    far = weights.where(~frequent).select("key", "weight", "excess")
    size = min(LARGEST_FILTER, 1 << max(5, (BITS_PER_ENTRY * far.count()).bit_length()))
    bit = F.col("key").bitwiseAND(F.lit(size - 1))
    bits = far.groupBy(F.shiftright(bit, 5).cast("int").alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(key & 31 as int))")).alias("bits")).toArrow()
    rare = np.zeros(size // 32, np.uint32)
    rare[bits["at"].to_numpy()] = bits["bits"].to_numpy().astype(np.uint32)
    shared = spark.sparkContext.broadcast((*(near[c].to_numpy() for c in ("key", "weight", "excess")), rare))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weight, excess, rare = shared.value
        maybe = np.zeros(FILTER_BITS, bool)
        maybe[known & (FILTER_BITS - 1)] = True
        for batch in batches:
            for row, n, expressions in _expressions(batch.column("text")):
                sums = [unseen * n, np.zeros(len(n))]
                open_ = []
                for _, _, keys, text in expressions:
                    keys = keys.view(np.int64)
                    low = keys & (FILTER_BITS - 1)
                    at = np.flatnonzero(maybe[low])
                    place = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
                    hit = known[place] == keys[at] if len(known) else np.zeros(0, bool)
                    for k, values in enumerate((weight, excess)):
                        sums[k] += np.bincount(text[at[hit]], values[place[hit]], minlength=len(n))
                    left = (rare[(keys & (len(rare) * 32 - 1)) >> 5] >> (keys & 31).astype(np.uint32)) & 1 > 0
                    left[at[hit]] = False
                    open_.append((text[left], keys[left]))
                of, keys = (np.concatenate(x) for x in zip(*open_))
                order = np.lexsort((keys, of))
                of, keys = of[order], keys[order]
                new = np.flatnonzero(np.concatenate(([True], (of[1:] != of[:-1]) | (keys[1:] != keys[:-1])))[: len(of)])
                bounds = pa.array(np.searchsorted(of[new], np.arange(len(n) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int64())) for x in (keys[new], np.diff(np.append(new, len(of))))]
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(n)), pa.array(n, pa.int64()), *map(pa.array, sums), *lists], ["id", "n_words", "likelihood", "excess", "keys", "times"])

    kind = documents.schema["id"].dataType.simpleString()
    found = documents.select("id", "text").mapInArrow(run, f"id {kind}, n_words long, likelihood double, excess double, keys array<long>, times array<long>")
    if not rare.any():
        return found.drop("keys", "times")
    found = checkpoint_table(spark, found.withColumn("row", F.monotonically_increasing_id()), "frequent-evidence")
    asked = found.select("row", F.explode(F.arrays_zip("keys", "times")).alias("x")).select("row", F.col("x.keys").alias("key"), F.col("x.times").alias("times"))
    more = asked.join(far, "key").groupBy("row").agg(F.sum(F.col("weight") * F.col("times")).alias("more_likelihood"), F.sum(F.col("excess") * F.col("times")).alias("more_excess"))
    return found.join(more, "row", "left").select("id", "n_words", *((F.col(c) + F.coalesce(f"more_{c}", F.lit(0.0))).alias(c) for c in ("likelihood", "excess")))


def _features(n_words: np.ndarray, *measures: np.ndarray) -> np.ndarray:
    n = np.maximum(n_words, 1)
    return np.stack([*(x / d for x in measures for d in (n, np.sqrt(n))), np.log1p(n_words), np.ones(len(n))], 1)


def fit_chance(n_words: np.ndarray, likelihood: np.ndarray, excess: np.ndarray, toxic: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression of the label on the length-normalised measures."""
    x = _features(n_words, likelihood, excess)
    scale = np.abs(x).max(0, initial=1e-9) + 1e-9
    x, w = x / scale, np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - toxic) + ridge * w)
    return w / scale


def toxicity(
    documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", threshold: float = 0.7,
) -> DataFrame:
    """The chance that each text is toxic, learnt from ``labels`` (id, label 0 or 1).

    ``learn_from`` is a condition on the column ``id``: labels of other rows
    are not looked at.  A quarter of the rows to learn from, by a hash of
    their ids, fits the chance, on at most about :data:`CALIBRATION_ROWS`
    rows; the others build the models.  An id with several labels counts as
    toxic if any is.  Texts without words get the lowest chance, 0; without
    toxic labels every chance is 0.  Returns one row
    per input row; other columns are left out.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    learnt = F.lit(True) if learn_from is None else learn_from
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna().where(learnt).groupBy("id").agg(F.max("toxic").alias("toxic"))
    aside = F.pmod(F.xxhash64("id", F.lit("calibrate")), F.lit(4)) == 0
    taught = known.where(~aside)
    taught = F.broadcast(taught) if taught.count() <= BROADCAST_ROWS else taught
    counts = checkpoint_table(spark, expression_counts(rows.where(learnt & ~aside).join(taught, "id")), "expression-counts")
    weights, unseen = expression_weights(counts)
    weights = checkpoint_table(spark, weights, "expression-weights")
    found = checkpoint_table(spark, evidence_of(rows, weights, unseen), "toxic-evidence")
    labelled = found.join(known.where(aside), "id")
    share = min(1.0, CALIBRATION_ROWS / max(1, labelled.count()))
    sample = labelled.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20)).select("n_words", "likelihood", "excess", "toxic").toPandas()
    if sample["toxic"].any():
        w = fit_chance(*(sample[c].to_numpy(float) for c in ("n_words", "likelihood", "excess", "toxic"))).tolist()
        n = F.greatest("n_words", F.lit(1))
        features = [*(F.col(c) / d for c in ("likelihood", "excess") for d in (n, F.sqrt(n))), F.log1p("n_words"), F.lit(1.0)]
        score = F.when(F.col("n_words") > 0, 1 / (1 + F.exp(-sum(x * k for x, k in zip(features, w))))).otherwise(0.0)
    else:
        score = F.lit(0.0)
    return found.select(F.col("id").alias(id_col), score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
