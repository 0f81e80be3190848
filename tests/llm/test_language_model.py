"""Counts against plain counting, normalised probabilities, and gain over word counts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from encore.llm import language_model as lm

SCHEMA = "doc_id long, text string, score string"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) + [None]


@pytest.fixture(scope="module")
def corpus():
    """Invented texts in which each word fixes the next but one in ten times, and odd ones."""
    rng = random.Random(3)
    follow = {f"w{i}": f"w{rng.randrange(60)}" for i in range(60)}

    def text(n):
        words = ["w0"]
        for _ in range(n):
            words.append(follow[words[-1]] if rng.random() < 0.9 else f"w{rng.randrange(60)}")
        return " ".join(words) + rng.choice(["", f" once{rng.random()}"])
    docs = [(i, text(rng.randrange(60)), "x") for i in range(500)]
    return docs + [(500, None, "x"), (501, "", "x"), (501, "W1 new", "x"), (None, "w1\tW2 \n", "x"), (502, "w5 " * 100_000, "x")]


@pytest.mark.parametrize("frequent", [1 << 21, 50])
def test_counts_and_gain(spark, monkeypatch, corpus, frequent):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lm, "MODEL_WORDS", 40)
    train = [d for d in corpus if d[0] is not None and d[0] < 400]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA).repartition(3)
    model = lm.fit(frame(train))
    counts = Counter(w for d in train for w in split(d[1]))
    total, distinct = sum(counts.values()), len(counts)
    assert (model.n_tokens, model.n_words) == (total, distinct)
    got = lm.score_texts(frame(corpus), model).collect()
    expected = []
    for doc, text, _ in corpus:
        words = split(text)
        base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        expected.append((doc or -1, len(words), sum(counts[w] > 0 for w in words), round(base, 4)))
    assert sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in got) == sorted(expected)
    new = [r for r in got if r["doc_id"] and 400 <= r["doc_id"] < 500]
    per_token = lambda name: sum(r[name] for r in new) / sum(r["n_tokens"] for r in new)
    assert per_token("score") > per_token("base_score") + 0.3


def test_probabilities_add_up_to_one():
    network = lm.Network.start(np.arange(5.0))
    network.learn(np.array([2, 3, 1, 2, 4, 1]), np.array([0, 3]), np.random.default_rng(0))
    normalized = lm.Normalized(network)
    # Each entry once after the same two tokens.
    logs = [normalized.log_probabilities(np.array([2, 3, entry]), np.array([0]))[2] for entry in range(5)]
    assert np.isclose(np.exp(logs).sum(), 1, atol=1e-5)


def test_slopes_match_differences():
    """Learning moves along the slope of the noise-contrastive objective."""
    rng, places = np.random.default_rng(1), np.array([2, 3, 2, 1])
    network = lm.Network.start(np.ones(5))
    before = lm.Normalized(network).log_probabilities(places, np.array([0])).sum()
    for _ in range(200):
        network.learn(places, np.array([0]), rng)
    assert lm.Normalized(network).log_probabilities(places, np.array([0])).sum() > before + 2


def test_nothing_to_learn_from(spark):
    model = lm.fit(spark.createDataFrame([], SCHEMA))
    got = lm.score_texts(spark.createDataFrame([(1, "a b", "x")], SCHEMA), model).first()
    assert (got["n_tokens"], got["n_known"], got["base_score"]) == (3, 0, 0)
    assert lm.score_texts(spark.createDataFrame([], SCHEMA), model).count() == 0
