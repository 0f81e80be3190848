"""Budgets of source trees and verdicts on urls against plain loops over every node and every rule."""

from __future__ import annotations

import json
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from encore.llm import mixing, urls
from encore.tables import read_table


def plain_budgets(leaves, weights, total, passes, levels, path=()):
    """Share a budget among children by weight; what a full child leaves is shared again among the others."""
    if len(path) == len(levels):
        return {path: total}
    supply = {}
    for leaf, tokens in leaves.items():
        if leaf[:len(path)] == path:
            supply[leaf[len(path)]] = supply.get(leaf[len(path)], 0) + tokens * passes
    weight = {c: weights.get(levels[len(path)], {}).get(c, 1.0) for c in supply}
    given, open_, left = dict.fromkeys(supply, 0.0), {c for c in supply if weight[c] > 0}, min(total, sum(supply.values()))
    while open_ and left > 1e-9:
        unit = left / sum(weight[c] for c in open_)
        full = {c for c in open_ if given[c] + unit * weight[c] >= supply[c]}
        for c in full or open_:
            part = supply[c] - given[c] if full else unit * weight[c]
            given[c], left = given[c] + part, left - part
        open_ -= full or open_
    return {leaf: b for c, budget in given.items() for leaf, b in plain_budgets(leaves, weights, budget, passes, levels, (*path, c)).items()}


@pytest.mark.parametrize("seed", range(3))
def test_budgets_of_a_small_tree(spark, seed):
    draw, levels = random.Random(seed), ("domain", "lang", "source")
    leaves = {(d, lang, f"{d}{lang}{s}"): draw.choice([1, 20, 300, 4000]) for d in "ab" for lang in ("en", "de", "fr") for s in range(draw.randrange(1, 4))}
    weights = {"domain": {"a": 3.0}, "lang": {"en": 2.5, "fr": 0.5}}
    total = 0.4 * sum(leaves.values())
    df = spark.createDataFrame([(*leaf, n) for leaf, n in leaves.items()], "domain string, lang string, source string, tokens long")
    got = {tuple(json.loads(r["leaf"]).values()): r["budget"] for r in mixing.leaf_budgets(df, F.lit(total), weights, levels, 2).collect()}
    assert got == pytest.approx(plain_budgets(leaves, weights, total, 2, levels)) and sum(got.values()) == pytest.approx(total)


def test_index_finds_what_running_every_rule_finds(spark, data_root):
    pages = read_table(spark, os.path.join(data_root, "sf0.01"), "pages").select("page_id", "url")
    # Addresses made up for the test, to meet rules that the given ones do not.
    more = [(-i, f"http://{a}.{b}/{c}") for i, (a, b, c) in enumerate(
        [(a, b, c) for a in ("casino", "www.poker-bets", "news", "Online-Pharmacy") for b in ("example.com", "x.net", "org") for c in ("en/a", "es/b", "free-casino?x", "")], 1)]
    pages = pages.unionByName(spark.createDataFrame([*more, (-99, None), (-98, "no address")], pages.schema))
    compiled = [(r, re.compile(r.pattern)) for r in urls.DEFAULT_RULES]
    verdicts = set()
    for r in urls.judge_urls(pages).collect():
        fits = [rule for rule, pattern in compiled if pattern.search(r["host"] + r["path"])]
        best = max(fits, key=lambda x: (bool(x.name), len(x.name), x.name, x.verdict), default=None)
        assert (r["rule"], r["verdict"]) == ((best.name or None, best.verdict) if best else (None, "allow")), r
        verdicts.add((r["rule"] is None, r["verdict"]))
    assert verdicts == {(True, "allow"), (True, "block"), (False, "allow"), (False, "block")}
