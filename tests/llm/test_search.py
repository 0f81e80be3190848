"""Ranked search against plain scoring of every document."""

from __future__ import annotations

import math
import random
import re

import pytest

from encore.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, score string", "item_id long, text string, rank string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def brute_force(docs, items, top):
    split = [(d, terms(t)) for d, t, *_ in docs]
    n_docs, total = sum(bool(t) for _, t in split), sum(len(t) for _, t in split)
    out = []
    for item, text, *_ in items:
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in w for _, w in split) + 1)))
                   for t in set(terms(text))}
        found = []
        for doc, words in split:
            m = 10 + 90 * len(words) * n_docs // max(total, 1)
            score = sum(w * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * m)) for t, w in weights.items())
            if score > 0:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("seed,bucket", [(1, 4096), (2, 7)])
def test_same_ranking_as_scoring_everything(spark, monkeypatch, seed, bucket):
    monkeypatch.setattr(search, "VECTORS_PER_BUCKET", bucket)
    rng = random.Random(seed)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["Été", "été", "A-b", "naïve", "x_y"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    docs = [(i, text(int(rng.paretovariate(0.6)) % 400), "x") for i in range(300)]
    docs += [(1000 + i, docs[i][1], "x") for i in range(30)] + [(2000, None, "x"), (2001, "", "x"), (2002, " .,\t", "x")]
    items = [(i, text(rng.randint(1, 25)), "x") for i in range(20)] + [(50, None, "x"), (51, "nowhere", "x")]
    got = search.search_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), top=5)
    assert sorted(map(tuple, got.collect())) == brute_force(docs, items, 5)
    parts = search.search_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 5, chars_per_pass=300)
    assert sorted(map(tuple, parts.collect())) == brute_force(docs, items, 5)


def test_empty_tables_and_repeated_items(spark):
    docs, items = [(1, "red fox"), (1, "red fox"), (2, "fox")], [(None, "red"), (None, "fox"), (3, "")]
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    got = search.search_documents(frame(docs, "doc_id"), frame(items, "item_id")).orderBy("rank").collect()
    assert [(r["item_id"], r["doc_id"]) for r in got] == [(None, 1), (None, 1), (None, 2)]
    unnamed = search.search_documents(frame([(None, "fox"), (2**60 + 1, "fox")], "doc_id"), frame([(1, "fox")], "item_id"))
    assert [r["doc_id"] for r in unnamed.orderBy("rank").collect()] == [None, 2**60 + 1]
    assert search.search_documents(frame([], "doc_id"), frame(items, "item_id")).count() == 0
    assert search.search_documents(frame(docs, "doc_id"), frame([], "item_id")).count() == 0


def test_long_vectors_spare_work():
    import numpy as np

    # Two documents, the second far below the bar: only the first is looked at.
    bucket = search.Bucket(np.array([1, 2]), np.array([0, 1, 2]), np.array([0, 0]), np.array([100, 3]), 2)
    assert bucket.candidates(np.array([0]), 101).tolist() == []
    assert bucket.candidates(np.array([0]), 100).tolist() == [0]
    assert bucket.candidates(np.array([1]), 0).tolist() == []
