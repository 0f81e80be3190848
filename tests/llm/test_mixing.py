from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from encore.llm import mixing

SCHEMA = "doc_id long, text string, domain string, lang string, source string, budget int"


def corpus(spark, sizes, words=10):
    rows, n = [], 0
    for (domain, lang, source), docs in sizes.items():
        for _ in range(docs):
            rows.append((n, "w " * words, domain, lang, source, 0))
            n += 1
    return spark.createDataFrame(rows, SCHEMA)


def shares(mix):
    out = Counter()
    for r in mix.groupBy("domain", "lang", "source").agg(F.sum("epochs").alias("n")).collect():
        out[tuple(r)[:3]] = r["n"]
    return out


def test_shortage_goes_to_siblings_before_ancestors(spark):
    docs = corpus(spark, {("a", "en", "s1"): 10, ("a", "en", "s2"): 400, ("a", "de", "s3"): 400, ("b", "en", "s4"): 800})
    got = shares(mixing.mix_sources(docs, {"domain": {"a": 1, "b": 1}}, share=0.5, max_epochs=1))
    # Of 8,050 words, each domain gets half and each language of `a` a quarter; s1 has only 100
    # words to give, and s2 alone makes up for it.
    assert got[("a", "en", "s1")] == 10
    assert got[("b", "en", "s4")] == pytest.approx(403, abs=1)
    assert got[("a", "de", "s3")] == pytest.approx(201, abs=1)
    assert got[("a", "en", "s2")] == pytest.approx(191, abs=1)


def test_short_leaves_repeat_in_epochs_up_to_the_limit(spark):
    docs = corpus(spark, {("a", "en", "s1"): 20, ("b", "en", "s2"): 980})
    mix = mixing.mix_sources(docs, {}, share=0.1, max_epochs=4)
    got = shares(mix)
    assert got[("a", "en", "s1")] == pytest.approx(50, abs=1) and got[("b", "en", "s2")] == pytest.approx(50, abs=1)
    assert {r["epochs"] for r in mix.filter("source = 's1'").collect()} == {2, 3}
    assert shares(mixing.mix_sources(docs, {}, share=0.5, max_epochs=4))[("a", "en", "s1")] == 80


def test_seed_and_partitioning(spark):
    docs = corpus(spark, {("a", "en", "s1"): 300, (None, None, None): 300})
    pick = lambda d, seed: {r["doc_id"] for r in mixing.mix_sources(d, {}, 0.3, seed=seed).collect()}
    assert pick(docs, 1) == pick(docs.repartition(7), 1) != pick(docs, 2)
    assert len(pick(docs, 1)) == pytest.approx(180, abs=2)


def test_many_slices_fill_the_same_budget(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DOCS_PER_SLICE", 7)
    docs = corpus(spark, {("a", "en", "s1"): 500, ("a", "en", "s2"): 5})
    got = shares(mixing.mix_sources(docs, {}, 0.4, max_epochs=1))
    assert got[("a", "en", "s2")] == 5 and got[("a", "en", "s1")] == pytest.approx(197, abs=1)


def test_odd_rows(spark):
    docs = corpus(spark, {("a", "en", "s1"): 5}).union(spark.createDataFrame(
        [(1, None, "a", "en", "s1", 0), (1, "", "a", "en", "s1", 0), (None, "x " * 50_000, None, "en", "s", 1)], SCHEMA))
    assert set(mixing.mix_sources(docs, {}, 1.0, max_epochs=1).columns) == {*docs.columns, "epochs"}
    assert mixing.mix_sources(docs, {}, 1.0, max_epochs=1).count() >= 6
    assert mixing.mix_sources(docs.limit(0), {}).count() == 0
    assert mixing.mix_sources(docs.withColumn("text", F.lit("")), {}).count() == 0
