from __future__ import annotations

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from encore.llm import token_codes as tc

TEXTS = ["Hello, world! It's 42.", None, "", " \t\n", "<|endoftext|> x<|startoftext|>y", "É é ß İ ΑΣ Σ a b c　d",
         "e ́x don't DON'T", "\x1c a\x1fb \x85", "word " * 60_000, "a" * 5000, "中文 текст 😀😀"]


@pytest.mark.parametrize("top", [1, 200, 70_000, 2**32])
def test_any_token_reads_back_from_its_codes(top):
    rng = np.random.default_rng(top)
    for n in (0, 1, 63, 512, 513, 5000):
        ids = rng.integers(0, top, n, dtype=np.uint64).astype(np.uint32)
        levels = tc.pack(ids)
        at = rng.permutation(n)[: n // 2 + 1]
        assert (tc.take(levels, at) == ids[at]).all() and (tc.take(levels, np.arange(n)) == ids).all()


def test_stored_documents_equal_the_tokenizer_in_document_order(spark, folder, monkeypatch):
    path = tc.corpus_tokenizer()
    rows = [(7 * i % 23, t, "clash") for i, t in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id long, text string, segment string").repartition(3)
    tc.write_tokens(df, folder, path)
    got = tc.describe_tokens(spark, folder).orderBy("start").collect()
    start, tokenizer = 0, Tokenizer.from_file(path)
    assert [r["doc_id"] for r in got] == sorted(r[0] for r in rows)
    for r, (_, text, _) in zip(got, sorted(rows)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)


def test_repeated_ids_and_an_empty_table(spark, folder):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (1, None)], "doc_id long, text string")
    tc.write_tokens(df, folder + "/twice", tc.corpus_tokenizer())
    assert sorted(r["start"] for r in tc.describe_tokens(spark, folder + "/twice").collect()) in ([0, 1, 4], [0, 3, 6])
    tc.write_tokens(df.limit(0), folder + "/none", tc.corpus_tokenizer())
    assert tc.describe_tokens(spark, folder + "/none").count() == 0


def test_sample_of_real_documents(spark, folder, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    tc.write_tokens(docs, folder, tc.corpus_tokenizer())
    tokenizer = Tokenizer.from_file(tc.corpus_tokenizer())
    got = {r["doc_id"]: r["ids_crc32"] for r in tc.describe_tokens(spark, folder).collect()}
    for r in docs.collect():
        ids = np.array([*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1], "<u4")
        assert got[r["doc_id"]] == zlib.crc32(ids.tobytes())


def test_single_tokens_are_read_from_the_stored_corpus(spark, folder, monkeypatch):
    df = spark.createDataFrame([(7 * i % 23, t) for i, t in enumerate(TEXTS)] + [(None, "no id")], "doc_id long, text string")
    tc.write_tokens(df.repartition(3), folder, tc.corpus_tokenizer())
    tokenizer, rng = Tokenizer.from_file(tc.corpus_tokenizer()), np.random.default_rng(1)
    want = []
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want += [(7 * i % 23, int(p), ids[p]) for p in set(rng.integers(0, len(ids), 5).tolist())]
    asked = spark.createDataFrame([w[:2] for w in want] + [(0, 10**9), (99, 0), (0, -1)], "doc_id long, position long")
    assert sorted(map(tuple, tc.read_tokens(spark, folder, asked).collect())) == sorted(want)
    assert tc.describe_tokens(spark, folder).orderBy(tc.F.desc("start")).first()["doc_id"] is None


def test_a_tokenizer_that_joins_words_is_refused():
    import os

    with pytest.raises(ValueError, match="on their own"):
        tc.TextEncoder(os.path.join(os.path.dirname(tc.corpus_tokenizer()), "byte_bpe_50k.json"))
