"""Groups of similar documents against comparing every pair, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tracelens.llm import near_duplicates
from tracelens.llm.components import connected_components
from tracelens.llm.near_duplicates import similar_groups


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()


def brute(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 85 * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {}
    for g, (i, _) in zip(group, sets):
        smallest[g] = min(i, smallest.get(g, i))
    return sorted((i, len(s), smallest[g]) for g, (i, s) in zip(group, sets))


@pytest.mark.parametrize("block_nodes", [128, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, block_nodes):
    monkeypatch.setattr(near_duplicates, "BLOCK_NODES", block_nodes)
    monkeypatch.setattr(near_duplicates, "VISITORS", 2 * block_nodes)
    rng = random.Random(block_nodes)
    some = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = some(60), []
    for size in (1, 2, 3, 5, 8, 60):
        base = some(rng.randrange(5, 160))
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(["X", "new", str(rng.random())])
            texts.append(" ".join(copy))
    # A chain: each differs a little from the one before.
    chain = some(120)
    for k in range(25):
        chain[k * 4] = f"changed{k}"
        texts.append(" ".join(chain))
    texts += [" ".join(some(rng.randrange(90)) + passage) for _ in range(40)]
    texts += [texts[3].upper(), texts[3], None, "", " \n", "a b", "A  b", "a b c", "a b c d", "q " * 3000]
    rows = list(enumerate(texts)) + [(3, texts[3]), (3, "a b")]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, node string").repartition(4)
    assert sorted(map(tuple, similar_groups(docs).collect())) == brute(rows)
    assert similar_groups(docs.limit(0)).count() == 0


def test_components_of_chain_and_star(spark):
    rng = random.Random(5)
    name = rng.sample(range(10**9), 400)
    pairs = [(name[i], name[i + 1]) for i in range(149)] + [(name[200], name[i]) for i in range(201, 400)] + [(name[160], name[160])]
    got = dict(map(tuple, connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert got == {x: min(name[:150]) for x in name[:150]} | {x: min(name[200:]) for x in name[200:]}


def test_stored_candidates_hold_texts_not_sets(spark, monkeypatch):
    kept = {}
    store = near_duplicates.checkpoint_table
    monkeypatch.setattr(near_duplicates, "checkpoint_table", lambda s, df, name: kept.setdefault(name, store(s, df, name)))
    rows = [(i, " ".join(f"w{k}x{i // 2}" for k in range(200))) for i in range(40)] + [(99, "all alone here today"), (100, None)]
    assert similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).where("component_id <> doc_id").count() == 20
    stored = {r.id: r.text for r in kept["signatures"].select("id", "text").collect()}
    assert stored == {i: t if i < 40 else None for i, t in rows}
