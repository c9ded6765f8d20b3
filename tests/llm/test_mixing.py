"""Shares, means and repeatability of Poisson replication, on made-up documents."""

from __future__ import annotations

from collections import Counter
from math import exp

import pytest
from pyspark.sql import functions as F

from tracelens.llm.mixing import mix_sources


def documents(spark, counts):
    rows = [(i, f"text {i}" if i % 50 else None, s, "x", i) for s, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, mean string, n long")


def weights(spark, **w):
    return spark.createDataFrame(list(w.items()), "source string, weight double")


def test_shares_follow_weights(spark):
    docs = documents(spark, {"a": 8000, "b": 1000, None: 500, "gone": 200})
    mixed = mix_sources(docs, weights(spark, a=1.0, b=3.0, absent=5.0))
    assert mixed.columns == docs.columns
    size = lambda df: {r.source: r.n for r in df.groupBy("source").agg(F.sum(F.length("text")).alias("n")).collect()}
    got = size(mixed)
    assert set(got) == {"a", "b"}
    assert got["b"] / got["a"] == pytest.approx(3, rel=0.1)
    assert sum(got.values()) == pytest.approx(sum(size(docs).values()), rel=0.1)


def test_counts_are_poisson_and_repeatable(spark):
    docs = documents(spark, {"a": 20000})
    first = mix_sources(docs, epochs=1.5).collect()
    assert sorted(r.doc_id for r in first) == sorted(r.doc_id for r in mix_sources(docs.repartition(3), epochs=1.5).collect())
    copies = Counter(Counter(r.doc_id for r in first).values())
    chance = exp(-1.5)
    assert 20000 - sum(copies.values()) == pytest.approx(20000 * chance, rel=0.05)
    for k in range(1, 5):
        chance *= 1.5 / k
        assert copies[k] == pytest.approx(20000 * chance, rel=0.1)
    assert sum(a.doc_id > b.doc_id for a, b in zip(first, first[1:])) == pytest.approx(len(first) / 2, rel=0.05)


def test_large_mean(spark):
    got = mix_sources(documents(spark, {"a": 60}), epochs=100)
    assert got.count() == pytest.approx(6000, rel=0.06)


def test_empty_and_no_weight(spark):
    docs = documents(spark, {"a": 10})
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs, weights(spark, a=0.0)).count() == 0
