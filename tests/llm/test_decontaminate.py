"""Benchmark matches against a word-by-word search, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tracelens.llm.decontaminate import benchmark_matches, contamination_report, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        k = min(window, len(w))
        for i in range(len(w) - k + 1 if w else 0):
            for p in range(len(own) - k + 1):
                if own[p : p + k] == w[i : i + k]:
                    hit.update(range(p, p + k))
                    found.add(str(item_id))
    ids = ",".join(sorted(found))
    return len(own), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit)


@pytest.fixture(scope="module")
def case():
    rng = random.Random(4)
    vocabulary = ["a", "b", "Ça", "ça", "d1", "e"]
    some = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(1, some(14)), (2, some(25)), (10, "zeta Eta"), (3, ""), (4, None), (5, some(10)), (6, "a " * 30)]
    docs = [(i, some(rng.randrange(0, 60))) for i in range(60)]
    docs += [(100 + k, f"{some(3)}, {t.upper() if k % 2 else t}!{some(4)}") for k, (_, t) in enumerate(items) if t]
    docs += [(200, None), (201, ""), (202, "... --"), (203, "a " * 3000), (204, "x zeta-ETA"), (204, "x zeta-ETA"), (None, items[0][1])]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_report_equals_search(spark, case, block_bytes):
    docs, items = case
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id long, text string")
    got = contamination_report(benchmark_matches(d, b, block_bytes=block_bytes)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, got), key=key) == sorted(((i, *brute(t, items)) for i, t in docs), key=key)
    kept = remove_contaminated(d, b, block_bytes=block_bytes).collect()
    assert sorted(map(tuple, kept), key=lambda r: r[0]) == sorted(((i, t) for i, t in docs if not brute(t, items)[-1]), key=lambda r: r[0])


def test_longest_match_and_place(spark):
    item = " ".join(f"w{i}" for i in range(30))
    doc = "start here " + " ".join(f"w{i}" for i in range(5, 25)) + " end"
    d = spark.createDataFrame([(1, doc)], "doc_id long, text string")
    b = spark.createDataFrame([(7, item)], "item_id long, text string")
    (row,) = benchmark_matches(d, b).collect()
    assert [tuple(m) for m in row.matches] == [("7", 5, 2, 20)]


def test_empty_tables(spark):
    d = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    b = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert contamination_report(benchmark_matches(d, b.limit(0))).first().n_hit == 0
    assert benchmark_matches(d.limit(0), b).count() == 0
