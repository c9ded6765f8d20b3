"""Removal of repeated passages against direct search, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import zstandard

from tracelens.llm import repeated_bytes
from tracelens.llm.repeated_bytes import common_prefix_intervals
from tracelens.llm.repeated_bytes import remove_repeats as cut_all
from tracelens.llm.repeated_words import remove_repeats
from tracelens.llm.sketch import sketch_repeats


def cut_words(rows, width):
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in texts:
        if i is not None:
            for k in range(len(w) - width + 1):
                key = tuple(w[k : k + width])
                first[key] = min(i, first.get(key, i))
    for i, w in texts:
        gone = {k + j for k in range(len(w) - width + 1) if i is not None and first[tuple(w[k : k + width])] < i for j in range(width)}
        yield i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    vocabulary = [*"abcdefgh", "É🙂", "the", "of\xa0x"]
    some = lambda n: [rng.choice(vocabulary) + rng.choice(["", "1", "2"]) for _ in range(n)]
    passages = [some(rng.randrange(11, 40)) for _ in range(12)]
    out = []
    for i in range(150):
        words = some(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            words += rng.choice(passages)[rng.randrange(4) :] + some(rng.randrange(9))
        out.append((i * 3 % 151, rng.choice([" ", "\n", " \t"]).join(words)))
    out += [(500 + k, out[k][1]) for k in range(20)] + [(700, None), (701, ""), (702, "z " * 4000), (703, "z " * 4000), (None, out[1][1]), (501, out[1][1]), (501, out[2][1])]
    rng.shuffle(out)
    return out


@pytest.mark.parametrize("width", [13, 5])
def test_words_equal_search(spark, rows, width):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, key string").repartition(5)
    got = [tuple(r) for r in remove_repeats(docs, width=width).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(cut_words(rows, width), key=order)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_sketch_never_misses_a_repeat(spark):
    texts = spark.createDataFrame([(str(i % 700),) for i in range(1000)], "text string").repartition(7)
    keys = lambda column: [np.array([int(x.as_py()) for x in column], np.uint64)]
    sketch = sketch_repeats(texts, keys, 1000, (2, 3))
    found = sketch.may_repeat(np.arange(1000, dtype=np.uint64))
    assert found[:300].all() and found[300:].mean() < 0.05
    assert (sketch.level(np.arange(300, dtype=np.uint64)) == 1).mean() > 0.95


def test_sketch_with_as_many_keys_as_cells_stays_small_and_tells_them_apart(spark):
    texts = spark.createDataFrame([(str(i),) for i in [*range(1000), *[3] * 400]], "text string").repartition(7)
    keys = lambda column: [np.arange(1000, dtype=np.uint64) + np.uint64(1000 * int(x.as_py())) for x in column]
    sketch = sketch_repeats(texts, keys, 1 << 20, (2, 16, 256), depth=1)
    assert sum(level.nbytes for row in sketch.marks for level in row) * 8 <= 1.25 * (1 << 20)
    assert (sketch.level(np.arange(3000, 4000, dtype=np.uint64)) == 3).all()
    assert (sketch.level(np.arange(10_000, 900_000, dtype=np.uint64)) == 0).mean() > 0.3


def cut_bytes(rows, width):
    texts = [(i, (t or "").encode()) for i, t in rows]
    first = {}
    for i, b in texts:
        if i is not None:
            for k in range(len(b) - width + 1):
                first[b[k : k + width]] = min(i, first.get(b[k : k + width], i))
    for i, b in texts:
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - width + 1):
            if i is not None and first[b[k : k + width]] < i:
                gone[k : k + width] = True
        yield i, len(b), int(gone.sum()), int((gone[:-1] & ~gone[1:]).sum()), bytes(x for x, g in zip(b, gone) if not g)


@pytest.mark.parametrize("width", [50, 24])
def test_bytes_equal_search(spark, rows, width):
    more = [(i, t and t.replace("a1", "\x00\x00")) for i, t in rows] + [(800, "ab" * 2000), (801, "x" + "ab" * 2000 + "y")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in more], "doc_id long, text string, key string").repartition(5)
    got = [tuple(r) for r in cut_all(docs, width=width).collect()]
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(got, key=order) == sorted(cut_bytes(more, width), key=order)
    assert cut_all(docs.limit(0)).count() == 0


def test_line_in_most_documents_fills_no_bucket(spark, monkeypatch):
    # Made-up texts around one shared line.
    monkeypatch.setattr(repeated_bytes, "COMMON_TEXTS", 100)
    monkeypatch.setattr(repeated_bytes, "SAMPLED", 1)
    rng = random.Random(8)
    some = lambda: "".join(rng.choices("abcdefghijklmnop ", k=70))
    line = "".join(rng.choices("abcdefghijklmnop ", k=90))
    texts = [(i, some() + line + some()) for i in range(600)] + [(600 + i, some()) for i in range(20)] + [(700, None)]
    texts += [(800 + i, texts[i][1][20:]) for i in range(30)]
    rng.shuffle(texts)
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(6)
    assert sorted(tuple(r) for r in cut_all(docs).collect()) == sorted(cut_bytes(texts, 50))
    rows = docs.where("text is not null").selectExpr("doc_id as id", "xxhash64(doc_id, text) as key", "text")

    def fullest_bucket():
        strings = Counter()
        for row in repeated_bytes.sent_pieces(rows, 50).where("packed is not null").collect():
            strings[row.bucket] += int(np.frombuffer(zstandard.ZstdDecompressor().decompress(row.packed[4]), np.int32).sum())
        return max(strings.values()) - sum(strings.values()) / 64

    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        # Beyond its even share, a bucket holds little more than one anchor of 50 texts with 31 strings each.
        assert fullest_bucket() < 50 * 31
        monkeypatch.setattr(repeated_bytes, "COMMON_TEXTS", 10**9)
        assert fullest_bucket() > 2 * 50 * 31
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)


def test_common_prefix_intervals():
    # Suffixes of "banana": a, ana, anana, banana, na, nana.
    assert sorted(common_prefix_intervals([1, 3, 0, 0, 2], 1)) == [(1, 0, 2), (2, 4, 5), (3, 1, 2)]
