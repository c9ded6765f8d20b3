"""Ranked search against scoring every document in plain Python, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tracelens.llm import ranked_search
from tracelens.llm.ranked_search import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def scored(documents, queries, top=10):
    counts = {i: Counter(WORD.findall((t or "").translate(LOWER))) for i, t in documents}
    counts = {i: c for i, c in counts.items() if c}
    n, words = len(counts), sum(sum(c.values()) for c in counts.values())
    having = Counter(w for c in counts.values() for w in c)
    out = []
    for q, text in queries:
        terms = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * having[w] + 1))) for w in WORD.findall((text or "").translate(LOWER))}
        found = []
        for i, c in counts.items():
            m = 10 + 90 * sum(c.values()) * n // words
            score = sum(v * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w, v in terms.items() if c[w])
            if score > 0:
                found.append((-score, i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("cells", [1 << 24, 2000])
def test_equals_scoring_every_document(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "SHARD_CELLS", cells)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(150)] + ["É", "É9", "Straße", "STRASSE", "日本", "x" * 40, "x" * 39 + "y"]
    text = lambda n: " ".join(words[int(len(words) * rng.random() ** 2)] + rng.choice(["", ",", "\t-"]) for _ in range(n))
    documents = [(i, text(rng.randrange(80))) for i in range(900)]
    documents += [(900 + i, documents[i % 7][1].upper()) for i in range(60)] + [(2000, None), (2001, ""), (2002, "?!"), (2003, text(30_000))]
    queries = [(i, text(rng.randrange(1, 40))) for i in range(25)] + [(25, documents[3][1]), (26, None), (27, "..."), (28, "unheard"), (29, "É")]
    docs = spark.createDataFrame([(*d, "q") for d in documents], "doc_id long, text string, query string").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id int, text string, score int")
    for block in (1 << 18, 500):
        got = [tuple(r) for r in rank_documents(docs, asked, block_bytes=block).collect()]
        assert sorted(got) == scored(documents, queries)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(4, "a b"), (4, "a b"), (None, "a"), (2, "b"), (5, "c d e")], "doc_id long, text string")
    asked = spark.createDataFrame([("p", "A"), ("p", "A"), (None, "b")], "item_id string, text string")
    got = [(r.item_id, r["rank"], r.doc_id) for r in rank_documents(docs, asked).collect()]
    assert sorted(got, key=str) == sorted([("p", 1, 4), ("p", 2, 4)] * 2 + [(None, 1, 2), (None, 2, 4), (None, 3, 4)], key=str)
    assert rank_documents(docs.where("false"), asked).count() == 0
    assert rank_documents(docs, asked.where("false")).count() == 0
