from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import lines, quality, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
WORDS = [a + b for a in ("ba", "do", "ke", "lu", "mi", "no") for b in ("ran", "sel", "tip", "von", "", "r")]


def corpus(n, seed=1):
    """Invented texts: prose (good), shouting with marks (bad), and every tenth with an abusive word."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        good, toxic = i % 3 > 0, i % 10 == 0
        sentences = [" ".join(rng.choice(WORDS) for _ in range(12)) + "." for _ in range(8)]
        if toxic:
            sentences[rng.randrange(8)] += " Grumbler, " + rng.choice(WORDS)
        text = "\n".join(sentences) if good else "\n".join(s.upper().replace(" ", "!! ") + "$$" for s in sentences)
        rows.append((i, text, "en", int(good), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = corpus(600)
    docs = spark.createDataFrame([(*r[:3], "clash") for r in rows], "doc_id long, text string, lang string, score string")
    return docs.cache(), spark.createDataFrame([(r[0], r[3], r[4]) for r in rows], "doc_id long, quality int, toxic int").cache()


ODD = [(-1, None), (-2, ""), (-3, "x"), (-4, "é" * 700_000), (-5, "word " * 200_000), (-5, "word " * 200_000), (None, "\n \n")]


def odd(spark):
    return spark.createDataFrame([(d, t, "c", None) for d, t in ODD], "doc_id long, text string, score string, lang string")


def test_quality_network_learns_and_scores_every_text(spark, tables):
    docs, labels = tables
    net = quality.fit_on_labels(docs, labels)
    scores = quality.score_texts(docs, net).join(labels, "doc_id").filter(quality.held_out(F.col("doc_id"))).collect()
    assert len(scores) > 80 and np.mean([(r["score"] >= 0.5) == (r["quality"] == 1) for r in scores]) > 0.97
    got = quality.score_texts(odd(spark), net).collect()
    assert len(got) == len(ODD) and all(0 <= r["score"] <= 1 for r in got)
    kept = quality.keep_good(docs, net)
    assert kept.columns == docs.columns and 380 <= kept.count() <= 420
    assert quality.score_texts(docs.limit(0), net).count() == 0


def test_pieces_of_a_long_text_score_as_the_whole():
    net = quality.Network.start(np.random.default_rng(5))
    text = "".join(random.Random(2).choice("abc dé,.\n") for _ in range(900_000))
    best, _ = net.strongest(*quality.padded(np.frombuffer(text.encode(), np.uint8), None))
    assert net.score(pa.array([text]))[0] == pytest.approx(net.combine(best)[2][0], abs=1e-5)


def test_toxicity_chain_finds_abuse_and_leaves_clean_texts(spark, tables):
    docs, labels = tables
    toxic = F.col("toxic") == 1
    chain = toxicity.fit_on_labels(docs, labels, {"shouted": toxic & (F.col("quality") == 0), "toxic": toxic})
    assert [len(m.dense) for m in chain.models] == [0, 1]
    fresh = corpus(400, seed=9)
    df = spark.createDataFrame([r[:2] for r in fresh], "doc_id long, text string")
    got = {r["doc_id"]: r["toxic"] for r in toxicity.score_toxicity(df, chain).collect()}
    assert np.mean([got[r[0]] == r[4] for r in fresh]) > 0.98
    assert {r["toxic"] for r in toxicity.score_toxicity(odd(spark), chain).collect()} == {0}
    assert toxicity.score_toxicity(df.limit(0), chain).count() == 0


def test_words_begin_at_their_first_letter():
    plain, *marked = toxicity.features(pa.array([
        "grumbler", '"grumbler"', "(Grumbler)", "**grumbler**", "«grumbler»", "¡grumbler!", "“grumbler”", "1.grumbler"]))
    assert all(f.tolist() == plain.tolist() for f in marked)
    empty, short, signs, accent, other = toxicity.features(pa.array([None, "été", '"" “”', "élan", "lan"]))
    assert not len(empty) and len(short) and len(signs) and accent.tolist() != other.tolist()


def brute_counts(text):
    text = text or ""
    words = WORD.findall(text)
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times, covered = Counter(grams), set()
    for i, g in enumerate(grams):
        if times[g] > 1:
            covered |= {i, i + 1, i + 2}
    seen, repeated = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            repeated += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)]


def test_counts_equal_brute_force():
    rng = random.Random(4)
    texts = [None, "", "a b c a b c", "a a a a", "x\n\nx\n x\nx", "\x1c\x85 é#|<", " \r\n\t"] + [
        "".join(rng.choice("ab é\n#") for _ in range(rng.randrange(300))) for _ in range(200)]
    assert lines.count_text(pa.array(texts)).tolist() == [brute_counts(t) for t in texts]


def test_viterbi_path_is_the_best_of_all():
    rng = np.random.default_rng(3)
    for n in range(1, 9):
        field = lines.LineField(rng.standard_normal((10, 2)), rng.standard_normal((2, 2)))
        x = rng.random((n, 10))
        value = lambda s: sum((x[i] @ field.emit)[s[i]] for i in range(n)) + sum(field.step[a, b] for a, b in zip(s, s[1:]))
        best = max(([int(c) for c in f"{k:0{n}b}"] for k in range(2**n)), key=value)
        assert field.mark(x).astype(int).tolist() == best


def test_line_rules_keep_prose(spark, tables):
    docs, labels = tables
    field = lines.fit_on_labels(docs, labels)
    got = lines.apply_line_rules(docs, field).join(labels, "doc_id").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in got]) > 0.97
    result = lines.apply_line_rules(odd(spark), field).collect()
    assert len(result) == len(ODD) and all(r["base_failed"] and not r["kept"] for r in result)
    assert lines.apply_line_rules(docs.limit(0), field).count() == 0
