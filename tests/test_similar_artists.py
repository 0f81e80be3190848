"""Artists by shared listeners, against comparing every pair."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import pytest
from builders import play, plays_df

from encore.plans import similar
from encore.plans.plays import ARTIST
from encore.session import fresh_work_dir
from encore.tables import read_table


def check(spark, plays, error, **options):
    """Every list has the best artists and right scores, both within `error`; returns the largest error of a score."""
    listeners = defaultdict(set)
    for user, artist in plays.filter(f"{ARTIST} is not null and ms_played > 0").select("username", ARTIST).distinct().collect():
        listeners[artist].add(user)
    listed = defaultdict(list)
    for r in similar.similar_artists(plays, fresh_work_dir(spark, "test"), **options).orderBy("artist", "rank").collect():
        listed[r["artist"]].append(r)
    worst = 0
    for artist, own in listeners.items():
        exact = {b: len(own & s) / len(own | s) for b, s in listeners.items() if b != artist and own & s}
        rows = listed[artist]
        names = [r["similar_artist"] for r in rows]
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(set(names)) == len(names) <= 10 and set(names) <= set(exact)
        assert [r["score"] for r in rows] == sorted((r["score"] for r in rows), reverse=True)
        worst = max([worst] + [abs(r["score"] - exact[r["similar_artist"]]) for r in rows])
        best_left_out = max((s for b, s in exact.items() if b not in names), default=0)
        assert best_left_out <= (min(exact[b] for b in names) if len(names) == 10 else 0) + error
    assert worst <= error
    return worst


@pytest.mark.parametrize("heavy", [1, 10])
def test_small_audiences_with_listeners_of_everything(spark, heavy):
    draw = random.Random(heavy)
    rows = [play("x", artist=f"a{a}", username=f"heavy{u}") for u in range(heavy) for a in range(150) if draw.random() < 0.8]
    rows += [play("x", artist=f"a{draw.randrange(150)}", username=f"u{u}") for u in range(40) for _ in range(draw.randrange(1, 6))]
    rows += [play("x", artist="alone", username="u-alone"), play("x", artist=None), play("x", artist="mute", ms=0)]
    check(spark, plays_df(spark, rows), 0.02 if heavy > 1 else 1e-9)


def test_large_audiences_are_judged_by_samples(spark):
    draw = random.Random(3)
    rows = [play("x", artist=f"a{a}", username=f"u{u}") for a in range(12) for u in range(4000) if draw.random() < (a % 4 + 1) / 5 and u % 3 != a % 2]
    # At least 256 listeners a sample: five standard deviations.
    assert 0 < check(spark, plays_df(spark, rows), 5 * 0.5 / 256 ** 0.5, sample=512)


def test_given_plays(spark, data_root):
    check(spark, read_table(spark, os.path.join(data_root, "sf0.1"), "plays_raw"), 1e-9)
    check(spark, read_table(spark, os.path.join(data_root, "odd"), "plays_raw"), 1e-9)


def test_only_the_best_pairs_are_shuffled(spark):
    plays = plays_df(spark, [play("2024-01-01T00:00:00Z", artist=a, username=u) for a in "ABC" for u in ("u1", "u2")])
    found = similar.similar_artists(plays, fresh_work_dir(spark, "test-best-pairs"))
    assert found.count() == 6
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(a#\w+, b#\w+", plan)
