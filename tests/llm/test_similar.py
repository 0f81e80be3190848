from __future__ import annotations

import random
import re

import numpy as np
import pytest

from encore.llm import components, similar, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    w = [re.sub("[A-Z]+", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
    return {tuple(w)} if 0 < len(w) < size else {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}


def brute_groups(rows, size, percent):
    """Smallest id reachable by links, all pairs compared."""
    sets = {d: shingles(t, size) for d, t in rows}
    label = {d: d for d in sets}
    todo = sorted(sets)
    for first in todo:
        if label[first] != first:
            continue
        queue = [first]
        while queue:
            a = queue.pop()
            for b in todo:
                if label[b] == b != first and b > first and sets[a] and sets[b]:
                    both = len(sets[a] & sets[b])
                    if 100 * both >= percent * len(sets[a] | sets[b]):
                        label[b] = first
                        queue.append(b)
    return {d: (len(sets[d]), label[d]) for d in sets}


def corpus(seed, n_bases=12, copies=12):
    """Invented texts: bases, copies with a few changed words, a shared passage, odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["the", "of", "and"] * 60
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, texts = text(60), []
    for _ in range(n_bases):
        base = text(rng.choice([5, 40, 150, 300]))
        if rng.random() < 0.5:
            base = base + passage
        for _ in range(rng.randint(1, copies)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(base) // 60)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += ["", None, " \n", "one", "One", "one two", "one  two", "one two three", "é É", "x " * 3000, texts[0].upper()]
    rng.shuffle(texts)
    return [(i + 3, t) for i, t in enumerate(texts)]


def groups_of(spark, rows, **kw):
    df = spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, digest string")
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar.similar_groups(df.repartition(3), **kw).collect()}


@pytest.mark.parametrize("size,percent,block", [(3, 90, None), (5, 80, 3000)])
def test_groups_equal_brute_force(spark, monkeypatch, size, percent, block):
    rows = corpus(size)
    if block:  # large groups then go through their first document and split blocks
        monkeypatch.setattr(similar, "BLOCK_SHINGLES", block)
    assert groups_of(spark, rows, words=size, percent=percent) == brute_groups(rows, size, percent)


@pytest.mark.parametrize("few,many,percent", [(2979, 3310, 90), (2446, 3057, 80)])
def test_large_groups_link_sets_whose_sizes_differ_most(spark, monkeypatch, few, many, percent):
    monkeypatch.setattr(similar, "BLOCK_SHINGLES", 1000)
    text = [f"w{i}" for i in range(many + 2)]
    rows = [(1, " ".join(text)), (2, " ".join(text[:few + 2]))]
    assert groups_of(spark, rows, words=3, percent=percent) == {1: (many, 1), 2: (few, 1)}


@pytest.mark.parametrize("seed", range(6))
def test_tree_links_what_all_pairs_link(seed):
    rows = [(d, t) for d, t in corpus(seed, 40, 30) if shingles(t, 3)]
    sets = next(iter([list(similar.shingle_sets(words.pa.array([t for _, t in rows]), 3))]))
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    links = list(similar.CountTree(sets, 85).forest())
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    want = brute_groups(rows, 3, 85)
    assert {rows[i][0]: rows[root(i)][0] for i in range(len(rows))} == {d: c for d, (_, c) in want.items()}
    assert len(links) < len(rows)


def test_words_and_windows_follow_their_definition():
    texts = [t for _, t in corpus(1)] + ["a b \x1c c", "  lead", "trail \t", "x" * (words.BLOCK_BYTES + 5) + " y"]
    for lo, hi in words.text_slices(words.pa.array(texts), 500):
        found = words.find_words(words.pa.array(texts).slice(lo, hi - lo))
        got = [found.data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)]
        assert got == [w for t in texts[lo:hi] for w in WORD.findall(t or "")]
        assert len(np.unique(found.hashes)) == len(set(got))


def test_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(9, 8), (8, 7), (7, 9), (4, 4)]
    rng.shuffle(edges)
    df = spark.createDataFrame([e if rng.random() < 0.5 else e[::-1] for e in edges], components.EDGES).repartition(7)
    got = {r["node"]: r["component"] for r in components.connected_components(df).collect()}
    want = {i: 100 for i in range(100, 161)} | {i: 5 for i in [5, *range(200, 260)]} | {9: 7, 8: 7, 7: 7}
    assert got == want


def test_repeated_rows_and_an_empty_table(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (0, "A b c d e f"), (2, "")]
    assert groups_of(spark, rows) == {0: (2, 0), 1: (2, 0), 2: (0, 2)}
    assert groups_of(spark, []) == {}
