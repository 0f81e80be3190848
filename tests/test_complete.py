"""Plays told in both kinds of export, against matching one by one."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from builders import play, plays_df

from encore.plans import complete

START = dt.datetime(2024, 1, 1)
BASIC = "username string, endTime string, artistName string, trackName string, msPlayed long"


def one_by_one(extended, basic):
    """(key, time, source) of every play; both inputs are distinct (key, time) pairs."""
    free, out = sorted(extended, key=str), []
    free.sort(key=lambda p: p[1])
    for key, at in sorted(basic, key=lambda p: p[1]):
        fits = [p for p in free if p[0] == key and abs(p[1] - at) <= dt.timedelta(seconds=60)]
        if fits:
            free.remove(fits[0])
            out.append((key, fits[0][1], "both"))
        else:
            out.append((key, at, "basic"))
    return Counter(out + [(*p, "extended") for p in free])


def test_each_play_is_matched_once(spark):
    rng = random.Random(4)
    keys = [("u1", "A", "t", 5), ("u1", None, "t", 5), ("u2", "A", None, None)]
    extended = {(rng.choice(keys), START + dt.timedelta(seconds=rng.randrange(4000))) for _ in range(150)}
    basic = {(rng.choice(keys), START + dt.timedelta(minutes=rng.randrange(70))) for _ in range(80)}
    raw = [play(f"{t.isoformat()}Z", artist=a, title=n, ms=ms, username=u) for (u, a, n, ms), t in extended]
    rows = [(u, t.strftime("%Y-%m-%d %H:%M"), a, n, ms) for (u, a, n, ms), t in basic]
    odd = [("u1", None, "A", "t", 5), ("u1", "2024-02-30 10:00", "A", "t", 5)]
    got = complete.complete_history(plays_df(spark, raw + raw[:5] + [play("never")]), spark.createDataFrame(rows * 2 + odd, BASIC))
    found = Counter(((r["username"], r["artist"], r["track"], r["ms_played"]), r["ended_at"], r["source"]) for r in got.collect())
    assert found == one_by_one(extended, basic)
    assert {s for _, _, s in found} == {"both", "basic", "extended"}


def test_spoken_plays_use_their_own_names(spark):
    raw = plays_df(spark, [play("2024-01-01T10:00:40Z", artist=None, title=None, episode_show_name="Show", episode_name="One")])
    basic = spark.createDataFrame([("u1", "2024-01-01 10:01", "Show", "One", 1000)], BASIC)
    assert [r["source"] for r in complete.complete_history(raw, basic).collect()] == ["both"]
