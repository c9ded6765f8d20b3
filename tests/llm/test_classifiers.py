"""Held-out accuracy of language identification and toxicity scores."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracelens.llm import jobs
from tracelens.llm import toxicity as toxicity_module
from tracelens.llm.language import UNKNOWN, identify, train
from tracelens.llm.toxicity import toxicity


def test_language_accuracy_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = got.where("held_out and lang_pred <> 'und' and lang is not null").collect()
    assert len(rows) > 150
    right = [r.lang_pred == r.lang for r in rows]
    assert sum(right) / len(rows) > 0.97
    assert sum(r.score for r in rows) / len(rows) == pytest.approx(sum(right) / len(rows), abs=0.05)


def test_language_of_odd_texts(spark):
    # Made-up words for the test.
    rows = [(i, t, g) for i in range(40) for t, g in ((f"the thing with that {i}", "en"), (f"der und nicht über {i}", "de"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "12 -- $$", 5), (4, "THE THING", 5), (4, "nicht über", 5)], "doc_id long, text string, score long")
    got = identify(odd, train(docs)).collect()
    assert [r.lang_pred for r in got] == [UNKNOWN] * 3 + ["en", "de"]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in identify(odd, train(docs.limit(0))).collect()} == {UNKNOWN}


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = jobs.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic]
    assert len(caught) > 100 and sum(caught) / len(caught) > 0.8
    assert sum(r.predicted for r in rows if not r.toxic) / len(rows) < 0.01


def test_toxicity_of_odd_rows(spark):
    # Made-up texts: one invented word marks the toxic ones.
    rows = [(i, f"some words here {'grumf' if i % 3 == 0 else 'fine'} and more {i}") for i in range(300)] + [(900, None), (901, ""), (None, "x"), (3, "grumf grumf")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(3, 0), (None, 1), (7, None)], "doc_id long, toxic int")
    got = toxicity(docs, labels).collect()
    assert len(got) == len(rows)
    assert all(r.predicted == int(r.doc_id is not None and r.doc_id < 300 and r.doc_id % 3 == 0) for r in got)
    assert {r.score for r in toxicity(docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity(docs.limit(0), labels).count() == 0


def test_toxicity_of_a_phrase_of_common_words(spark):
    # Made-up texts of the same ten words: only "kilo lima" marks the toxic ones, others have "lima kilo".
    rng = random.Random(1)
    text = lambda toxic: " ".join(rng.sample(["alfa", "bravo", "delta", "echo", "golf", "hotel", "india", "papa"], 4) + (["kilo", "lima"] if toxic else ["lima", "kilo"]) + ["end"])
    docs = spark.createDataFrame([(i, text(i % 3 == 0)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, toxic int")
    assert all(r.predicted == int(r.doc_id % 3 == 0) for r in toxicity(docs, labels).collect())


def test_rare_words_count_as_without_a_limit(spark, monkeypatch):
    # Made-up texts: an invented insult in 3 of 30,000 toxic texts still has weight, in the table that texts are joined to.
    rows = [(f"bad words {'grumf' if i < 3 else 'here'} x{chr(97 + i % 26)}", 1) for i in range(30_000)] + [(f"good words here x{chr(97 + i % 26)}", 0) for i in range(30_000)]
    counts = toxicity_module.expression_counts(spark.createDataFrame(rows, "text string, toxic int")).cache()
    weights, unseen = toxicity_module.expression_weights(counts)
    asked = spark.createDataFrame([(1, "grumf grumf"), (2, "good here"), (3, None), (1, "bad grumf words")], "id long, text string")
    found = lambda: sorted((r.id, r.n_words, round(r.likelihood, 6), round(r.excess, 6)) for r in toxicity_module.evidence_of(asked, weights, unseen).collect())
    whole = found()
    assert [r[3] > 0 for r in whole] == [True, True, False, False]
    monkeypatch.setattr(toxicity_module, "BROADCAST_ROWS", 8)
    assert found() == whole


def _difference(texts, asked):
    """The difference of the log-likelihoods by their plain definition, with the end of the text: word pairs backed off to contexts of the word, and those to both classes together."""
    pairs, after, follows = ({c: Counter() for c in texts} for _ in range(3))
    for c, rows in texts.items():
        for words in rows:
            pairs[c].update(set(zip(words, words[1:])))
        for (before, word), n in pairs[c].items():
            after[c][before] += n
            follows[c][word] += 1
    everywhere = sum(sum(follows[c].values()) for c in texts)

    def chance(c, before, word):
        contexts = sum(follows[c].values())
        shared = max(1, sum(follows[x][word] for x in texts)) / everywhere
        single = (max(0, follows[c][word] - 1) + len(follows[c]) * shared) / contexts
        if not after[c][before]:
            return single
        kept = sum(n - 1 for (b, _), n in pairs[c].items() if b == before)
        return (max(0, pairs[c][before, word] - 1) + (after[c][before] - kept) * single) / after[c][before]

    return sum(math.log(chance("toxic", *pair) / chance("ordinary", *pair)) for pair in zip([None, *asked], [*asked, None]))


@pytest.mark.parametrize("room", [0, 25, 1_000_000])
def test_likelihoods_equal_the_plain_definition(spark, monkeypatch, room):
    # Made-up texts: letters as words, drawn unevenly for the two classes.
    rng = random.Random(5)
    draw = lambda letters: [rng.choice(letters) for _ in range(rng.randint(1, 12))]
    texts = {"toxic": [draw("aaabbcdefx") for _ in range(40)], "ordinary": [draw("abcddeefgh") for _ in range(60)]}
    asked = [draw("abcdefghxyz") for _ in range(30)] + [["a"], ["z"], ["a", "b"] * 20]
    rows = [(" ".join(words), int(c == "toxic")) for c in texts for words in texts[c]]
    weights, unseen = toxicity_module.expression_weights(toxicity_module.expression_counts(spark.createDataFrame(rows, "text string, toxic int")))
    monkeypatch.setattr(toxicity_module, "BROADCAST_ROWS", room)
    found = toxicity_module.evidence_of(spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(asked)], "id long, text string"), weights, unseen)
    got = {r.id: r.likelihood for r in found.collect()}
    for i, words in enumerate(asked):
        assert got[i] == pytest.approx(_difference(texts, words) - _difference(texts, []), abs=1e-4)
