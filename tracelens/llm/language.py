"""Identify the language of texts from their letters.

A sparse multinomial logistic regression over TF-IDF weighted character
n-grams, trained with the follow-the-regularised-leader update and an
elastic-net penalty; a temperature fitted on rows set aside makes its
scores match how often it is right.

Document frequencies come from every row to learn from.  The weights are
fitted on about ``sample_per_language`` rows of each language, in the driver;
this bound, not the corpus, sets the time and memory of that step.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelens.llm.text import frees_memory

LONGEST = 3
BUCKETS = 1 << 15
SAMPLE_PER_LANGUAGE = 1_000
UNKNOWN = "und"
# TF-IDF weights are shares of a text; this brings them near 1, where the learning rate suits.
SCALE = 100.0


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a blank."""
    table = np.full(0x110000, 32, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def ngrams(text: str | None) -> np.ndarray:
    """How often each bucket of hashed character n-grams occurs in a text; all 0 if it has no letter."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le"), "<u4")]
    blank = codes == 32
    found = np.zeros(BUCKETS, np.int64)
    if blank.all():
        return found
    codes = np.concatenate(([32], codes[~blank | np.concatenate(([False], ~blank[:-1]))], [32])).astype(np.uint32)
    key = np.zeros(len(codes), np.uint32)
    for n in range(1, LONGEST + 1):
        key = (key[: len(codes) - n + 1] + codes[n - 1 :]) * np.uint32(0x9E3779B1)
        key ^= key >> np.uint32(15)
        found += np.bincount(key % np.uint32(BUCKETS), minlength=BUCKETS)
    return found


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """How many rows of the column ``text`` there are, and how many hold each n-gram bucket."""

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                found[:BUCKETS] += ngrams(text.as_py()) > 0
                rows += 1
        found[BUCKETS] = rows
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(found[at])], ["bucket", "n"])

    out = np.zeros(BUCKETS + 1, np.int64)
    for r in texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return int(out[BUCKETS]), out[:BUCKETS]


class LanguageModel:
    def __init__(self, languages: list[str], weights: np.ndarray, bias: np.ndarray, temperature: float):
        self.languages, self.weights, self.bias, self.temperature = languages, weights, bias, temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        found = ngrams(text)
        total = found.sum()
        if not total or not self.languages:
            return UNKNOWN, 0.0
        at = np.flatnonzero(found)
        logits = (found[at] @ self.weights[at] / total + self.bias) / self.temperature
        chance = np.exp(logits - logits.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def _softmax(logits: np.ndarray) -> np.ndarray:
    out = np.exp(logits - logits.max(-1, keepdims=True))
    return out / out.sum(-1, keepdims=True)


def fit_weights(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, n_classes: int, *, passes: int = 4,
    alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02, seed: int = 0,
) -> np.ndarray:
    """Follow the regularised leader over sparse rows (places, values); small weights end as exact zeros."""
    z, n = np.zeros((BUCKETS + 1, n_classes)), np.zeros((BUCKETS + 1, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    rng = np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            w, own = weights(z[at], n[at]), n[at]
            slope = _softmax(x @ w)
            slope[labels[i]] -= 1
            step = x[:, None] * slope
            z[at] += step - (np.sqrt(own + step**2) - np.sqrt(own)) / alpha * w
            n[at] = own + step**2
    return weights(z, n)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the true labels are likeliest."""
    if not len(labels):
        return 1.0
    choices = np.exp(np.linspace(np.log(0.05), np.log(20), 121))
    loss = [-np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(loss))])


def train(rows: DataFrame, *, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns ``text`` and ``lang``; rows without a language are not used."""
    rows = rows.select("text", "lang").where("lang is not null")
    n_rows, frequency = document_frequencies(rows)
    idf = np.log((1 + n_rows) / (1 + frequency)) + 1
    counts = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    # A hash of the text picks the sample, so that it is the same on every run.
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, sample_per_language / counts[k]))]), F.col("lang"))

    @frees_memory
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, x = [], []
            for text in batch.column("text"):
                found = ngrams(text.as_py())
                at.append(np.flatnonzero(found).astype(np.int32))
                x.append((found[at[-1]] / max(1, found.sum())).astype(np.float32))
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(at, pa.list_(pa.int32())), pa.array(x, pa.list_(pa.float32()))], ["lang", "at", "x"])

    # A text that stands in many rows is picked with all of them, but learnt from once.
    picked = rows.where(F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    sample = picked.orderBy(F.xxhash64("text", "lang")).mapInArrow(vectors, "lang string, at array<int>, x array<float>").toArrow()
    number = {k: i for i, k in enumerate(languages)}
    vectors_of, labels = [], []
    for lang, at, x in zip(sample["lang"].to_pylist(), sample["at"], sample["x"]):
        if len(at):
            at = np.asarray(at.values)
            vectors_of.append((np.append(at, BUCKETS), np.append(np.asarray(x.values) * idf[at] * SCALE, 1.0)))
            labels.append(number[lang])
    labels = np.array(labels, np.int64)
    aside = np.random.default_rng(1).random(len(labels)) < 0.2
    some = np.flatnonzero(~aside if len(labels) >= 50 else np.ones(len(labels), bool))
    weights = fit_weights([vectors_of[i] for i in some], labels[some], len(languages))
    logits = np.array([x @ weights[at] for (at, x), out in zip(vectors_of, aside) if out]).reshape(-1, len(languages))
    temperature = fit_temperature(logits, labels[aside]) if len(labels) >= 50 else 1.0
    return LanguageModel(languages, (weights[:BUCKETS] * idf[:, None] * SCALE).astype(np.float32), weights[BUCKETS], temperature)


def identify(documents: DataFrame, model: LanguageModel, *, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``documents`` with the predicted language and its calibrated score in two columns at the end.

    A null text or one without letters is ``und`` with score 0.  Columns of
    the same names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop(lang_col, score_col)
    at = kept.columns.index(text_col)

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column(at)]
            lang, score = pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, lang, score], [*batch.schema.names, lang_col, score_col])

    return kept.mapInArrow(run, kept.withColumn(lang_col, F.lit("")).withColumn(score_col, F.lit(0.0)).schema)


def fold(id_col: str | Column, folds: int) -> Column:
    """A lasting fold number for each id: the CRC-32 of its decimal form modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string") if isinstance(id_col, str) else id_col.cast("string")) % folds
