"""Token counts and the token store against the tokenizers library, on made-up texts."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tracelens.llm.token_counts import count_tokens
from tracelens.llm.token_store import BLOCK_IDS, from_planes, read_token_store, to_planes, token_checksums, write_token_store


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)
    letters = "etaoin shrdlu  ,.'\n\tÉßñ0189İΣςḴ́語🙂\x1c\x85 #&"
    out = ["".join(rng.choices(letters, k=rng.randrange(90))) for _ in range(400)]
    out += [None, "", " ", "\n\n  a", "a<|endoftext|>b <|endoftext|>", "<|startoftext|> x", "I'll it's 'tis WE'VE", "Hello, world. The H̱,", "x" * 30_000, "ab " * 20_000]
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, "again", "x"), (3, "again", "x")]
    return spark.createDataFrame(rows[::-1], "doc_id long, text string, n_tokens string")


def test_counts_equal_library(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = count_tokens(documents, path).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id != 3:
            text = texts[r.doc_id] or ""
            n = len(library.encode(text, add_special_tokens=False).ids)
            assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(text.encode()), n, n > 512), text[:50]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_store_round_trip(spark, documents, texts, scratch_dir, plane_bits):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_store(documents, f"{scratch_dir}/store", path, end_id=1, plane_bits=plane_bits)
    tokens = read_token_store(spark, f"{scratch_dir}/store")
    library, start = Tokenizer.from_file(path), 0
    checks = {(r.start): r for r in token_checksums(tokens).collect()}
    rows = sorted(tokens.collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted([*range(len(texts)), 3, 3])
    for r in rows:
        assert r.start == start
        if r.doc_id != 3:
            assert r.ids == [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1], texts[r.doc_id]
        c = checks[r.start]
        assert (c.doc_id, c.n_tokens, c.ids_crc32) == (r.doc_id, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        start += len(r.ids)


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("n", [0, 1, 7, BLOCK_IDS, 2 * BLOCK_IDS + 3])
def test_planes_round_trip(n, plane_bits):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint32)
    assert (from_planes(to_planes(ids, plane_bits), n, plane_bits) == ids).all()


def test_empty_table(spark, documents, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_store(documents.limit(0), f"{scratch_dir}/store", path, end_id=1)
    assert token_checksums(read_token_store(spark, f"{scratch_dir}/store")).count() == 0


def test_checksums_need_no_second_pass_through_python(spark, documents, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_store(documents, f"{scratch_dir}/store", path, end_id=1)
    checked = token_checksums(read_token_store(spark, f"{scratch_dir}/store"))
    assert checked._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
