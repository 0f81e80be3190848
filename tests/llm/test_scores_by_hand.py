"""Scores of the classifiers recomputed one number at a time."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import quality, toxicity


def plain_score(weights, text):
    """One pass of every filter over every chunk of 16 bytes, half a chunk apart."""
    data = list((text or "").encode())
    data += [0] * (max(16, -(-len(data) // 8) * 8) - len(data))
    best = []
    for f in range(weights["filters"].shape[1]):
        responses = []
        for at in range(0, len(data) - 15, 8):
            chunk = [x for byte in data[at:at + 16] for x in weights["bytes"][byte]]
            responses.append(sum(float(x) * float(w) for x, w in zip(chunk, weights["filters"][:, f])))
        best.append(max(0.0, max(responses) + float(weights["bias"][f])))
    hidden = [math.tanh(sum(b * float(w) for b, w in zip(best, column)) + float(bias)) for column, bias in zip(weights["mix"].T, weights["mix_bias"])]
    return 1 / (1 + math.exp(-sum(h * float(w) for h, w in zip(hidden, weights["out"])) - float(weights["out_bias"][0])))


def test_network_equals_a_plain_convolution():
    rng = np.random.default_rng(8)
    net = quality.Network.start(rng)
    net.weights["bias"] += rng.standard_normal(len(net.weights["bias"])).astype(np.float32)
    texts = [None, "", "a", "sixteen letters.", "seventeen letters", "é" * 21, "Some words.\n" * 9]
    assert net.score(pa.array(texts)) == pytest.approx([plain_score(net.weights, t) for t in texts], abs=1e-5)


def test_chain_feeds_earlier_probabilities_to_later_models():
    weights = np.zeros(1 << toxicity.BUCKET_BITS)
    weights[[3, 5]] = 1.5, -0.5
    chain = toxicity.Chain(("first", "second"), [toxicity.Linear(weights, np.zeros(0), 0.25),
                                                 toxicity.Linear(weights * 2, np.array([4.0]), -1.0)])
    sigmoid = lambda x: 1 / (1 + math.exp(-x))
    want = []
    for total in (1.0, 1.5, 0.0):
        first = sigmoid(total + 0.25)
        want.append([first, sigmoid(2 * total + 4 * first - 1)])
    got = chain.predict([np.array([3, 5]), np.array([3, 7]), np.array([], int)])
    assert np.allclose(got, want)


def test_later_models_learn_from_predictions_on_unseen_texts():
    # Made-up texts, each with a word of its own: only a model that saw a text could know its label.
    rng = np.random.default_rng(4)
    names = ["".join(rng.choice(list("bdfgklmnprst"), 8)) for _ in range(300)]
    labels = rng.integers(0, 2, 300).astype(float)
    chain = toxicity.fit_chain(pa.array(names), {"one": labels, "two": labels})
    assert abs(chain.models[1].dense[0]) < 2
