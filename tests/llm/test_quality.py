"""Quality measures against plain counting, and boilerplate lines by hand, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tracelens.llm.quality import quality_report


def measures(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    n = Counter(windows)
    repeated = {i + k for i, x in enumerate(windows) if n[x] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\x0c\r")]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_counting(spark):
    rng = random.Random(1)
    pieces = ["a", "b", "É🙂", "c#", "$|", " ", "\n", "\t ", "\x0b", "\xa0", "\n\n", " "]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(250))) for _ in range(300)]
    texts += [None, "", " ", "a", "a b", "a b c", "a a a a", "w " * 5000, " ".join(map(str, range(60)))]
    rows = [(i, t, None if i % 3 else "h", "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key string")
    got = {r.doc_id: r for r in quality_report(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        r, want = got[i], measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(text)
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)
    assert got[len(texts) - 1].kept


def test_boilerplate_lines_deplete_documents(spark):
    letters = str.maketrans("0123456789", "abcdefghij")
    own = lambda i, n: " ".join(f"w{i}x{k}".translate(letters) for k in range(n))
    menu = "Home  Page 12 " + own("m", 70)
    rows = [(i, f"{menu.upper() if i % 2 else menu}\n{own(i, 55 if i < 30 else 200)}", "a") for i in range(40)]
    rows += [(100 + i, f"{menu}\n{own(i, 55)}", "b") for i in range(10)] + [(5, rows[5][1], "a")]
    got = quality_report(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.n_boilerplate_words == (73 if r.doc_id < 100 else 0)
        assert r.kept == (r.doc_id >= 30)
    assert quality_report(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
