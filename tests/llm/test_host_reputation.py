"""Address rules and host reputation against plain Python, on made-up pages."""

from __future__ import annotations

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tracelens.llm.host_reputation import LEAST_WEIGHT, MOST_WEIGHT, bad_share_bound, host_reputation, judge_pages, registered_domain

RULES = [("org/", "allow"), ("a.org/es/", "block"), ("a.org/en/1", "block"), ("com/fr/", "allow")]


def test_rules_and_parts(spark):
    cases = {
        "http://WWW.a.org/es/x?y=http://b.com/fr/": ("www.a.org", "/es/x", "a.org/es/", "block"),
        "https://a.org/en/17": ("a.org", "/en/17", "a.org/en/1", "block"),
        "https://ba.org/en/17": ("ba.org", "/en/17", "org/", "allow"),
        "https://a.org": ("a.org", "", None, "allow"),
        "x\ny://É.com/fr/#/": ("É.com", "/fr/", "com/fr/", "allow"),
        "http://com/fr/": ("com", "/fr/", "com/fr/", "allow"),
        "http://a.com#/fr/": ("a.com", "", None, "allow"),
        "a.org/es/": ("", "", None, "allow"),
        "http:///es/": ("", "/es/", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, url, "x") for i, url in enumerate(cases)] + [(0, next(iter(cases)), "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    none = spark.createDataFrame([], "page_id long, bad boolean")
    got = judge_pages(pages, none, RULES).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:] == list(cases.values())[r.page_id]
    assert judge_pages(pages.where("false"), none, RULES).count() == 0


def test_registered_domain(spark):
    hosts = {"a.b.example.org": ("org", "example.org"), "b.co.uk:80": ("co.uk", "b.co.uk"), "10.0.0.1": ("10.0.0.1", "10.0.0.1"), "com": ("com", "com"), "": ("", "")}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    for r in rows.select("host", *registered_domain(F.col("host"))).collect():
        assert (r[1], r[2]) == hosts[r.host]


def posteriors(hosts):
    """Beta weights of each host from its (labelled, bad), level by level."""
    n, k = (sum(x) for x in zip(*hosts.values()))
    above = {(): (k + 1) / (n + 2)}
    parts = lambda h: (h.split(".")[-1], ".".join(h.split(".")[-2:]), h)
    for depth in (1, 2, 3):
        groups = defaultdict(lambda: [0, 0])
        for h, (n, k) in hosts.items():
            groups[parts(h)[:depth]][0] += n
            groups[parts(h)[:depth]][1] += k
        prior = {g: above[g[:-1]] for g in groups}
        excess = sum((k - n * prior[g]) ** 2 / (prior[g] * (1 - prior[g])) - n for g, (n, k) in groups.items())
        correlation = max(excess / sum(n * (n - 1) for n, _ in groups.values()), 1 / (MOST_WEIGHT + 1))
        weight = max(1 / correlation - 1, LEAST_WEIGHT)
        beta = {g: (k + weight * prior[g], n - k + weight * (1 - prior[g])) for g, (n, k) in groups.items()}
        above = {g: a / (a + b) for g, (a, b) in beta.items()}
    return {g[-1]: x for g, x in beta.items()}


def test_posteriors_and_verdicts(spark):
    rng = random.Random(8)
    shares = {f"h{i}.{d}": s for d, s in (("a.net", 0.9), ("b.net", 0.1), ("c.com", 0.3)) for i in range(12)}
    pages, labels, counts = [], [], {}
    for host, share in shares.items():
        n = rng.randrange(2, 60)
        bad = [rng.random() < share for _ in range(n)]
        counts[host] = n, sum(bad)
        for b in bad:
            labels.append((len(pages), b))
            pages.append((len(pages), f"http://{host}/"))
    pages += [(len(pages) + i, "http://new.a.net/") for i in range(3)] + [(len(pages) + 3, "http://new.b.net/")]
    counts |= {"new.a.net": (0, 0), "new.b.net": (0, 0)}
    labels += [labels[0], (10**6, True), (None, True), (1, None)]
    own = spark.createDataFrame([(i, u[7:-1]) for i, u in pages], "page long, host string")
    known = host_reputation(own, spark.createDataFrame(labels, "page long, bad boolean")).withColumn("bound", bad_share_bound()).collect()
    want = posteriors(counts)
    assert len(known) == len(want)
    blocked = set()
    for r in known:
        a, b = want[r.host]
        assert math.isclose(r.bad, a) and math.isclose(r.good, b) and (r.n_labelled, r.n_bad) == counts[r.host]
        sd = math.sqrt(a * b / (a + b + 1)) / (a + b)
        assert math.isclose(r.bound, a / (a + b) - 1.645 * sd)
        if r.bound > 0.5:
            blocked.add(r.host)
    assert blocked and all(h.endswith("a.net") for h in blocked)
    got = judge_pages(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, bad boolean")).collect()
    assert len(got) == len(pages)
    assert all((r.verdict == "block") == (r.host in blocked) for r in got)
