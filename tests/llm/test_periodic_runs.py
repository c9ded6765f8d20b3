"""Periodic runs against trying every period at every place, on made-up texts."""

from __future__ import annotations

import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from tracelens.llm.periodic_runs import find_periodic_runs, find_runs, most_repeated

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def every_run(w, least_words=6, least_repeats=4):
    found = {}
    for q in range(1, len(w) // least_repeats + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j + q - i >= max(least_words, least_repeats * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((i, n, q) for (i, n), q in found.items())


def collapsed(w, runs):
    gone = {k for i, n, q in runs for k in range(i + q, i + n)}
    return " ".join(x for k, x in enumerate(w) if k not in gone)


def texts(rng):
    for _ in range(400):
        out = []
        for _ in range(rng.randrange(6)):
            phrase = [rng.choice("abcdé") for _ in range(rng.randrange(1, 7))]
            n = rng.randrange(40)
            out += (phrase * n)[:n] if rng.random() < 0.6 else [rng.choice("ab") for _ in range(n)]
        yield "".join(x + rng.choice([" ", "\t", "\n ", "\x0b"]) for x in out)


def test_runs_equal_trying_every_period(spark):
    rows = [(i, t, 1) for i, t in enumerate(texts(random.Random(5)))]
    rows += [(1000, None, 1), (1001, "", 1), (1002, " \n", 1), (1003, "a " * 5, 1), (1004, "a " * 6, 1), (1005, "x " + "a\xa0b c " * 9000, 1), (3, rows[3][1], 1)]
    got = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).withColumn("most", most_repeated(F.col("runs"))).collect()
    assert len(got) == len(rows)
    wanted = {i: WORD.findall(t or "") for i, t, _ in rows}
    for r in got:
        w = wanted[r.doc_id]
        runs = [(1, 18000, 2)] if r.doc_id == 1005 else every_run(w)
        assert [tuple(x) for x in r.runs] == runs, w
        assert r.n_words == len(w)
        assert r.collapsed == collapsed(w, runs)
        most = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        assert (tuple(r.most) if r.most else None) == most


def test_squares_of_binary_words():
    rng = random.Random(6)
    pieces = [[rng.randrange(2) for _ in range(rng.randrange(1, 40))] for _ in range(200)]
    got = list(zip(*(x.tolist() for x in find_runs(pieces, 2, 2))))
    assert got == [(k, *run) for k, piece in enumerate(pieces) for run in every_run(piece, 2, 2)]


def test_no_rows(spark):
    assert find_periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
