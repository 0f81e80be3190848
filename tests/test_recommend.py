"""Recommendations: the search against scoring every pair, and foresight of hidden plays."""

from __future__ import annotations

import os

import numpy as np
from builders import play, plays_df

from encore.plans import recommend
from encore.session import fresh_work_dir
from encore.tables import read_table


def test_search_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(recommend, "ARTISTS_PER_ROUND", 20)
    rng = np.random.default_rng(2)
    artists = [(i, (rng.standard_normal(4) * 2.0 ** -(i / 8)).astype(float).tolist()) for i in range(1, 91)]
    artists.append((91, artists[0][1]))
    listeners = [(u, rng.standard_normal(4).tolist(), rng.choice(range(1, 92), rng.integers(0, 40), replace=False).tolist())
                 for u in range(30)] + [(30, [0.0] * 4, []), (31, [1.0] * 4, list(range(1, 89)))]
    frame = spark.createDataFrame(artists, "number int, vector array<float>")
    folder = fresh_work_dir(spark, "test")
    found = recommend.best_artists(spark.createDataFrame(listeners, "listener int, vector array<float>, played array<int>"),
                                   frame, folder, top=5)
    got = {r["listener"]: list(zip(r["best"], r["scores"])) for r in found.collect()}
    assert len(got) == found.count() == len(listeners)
    vectors = {n: np.float32(v).astype(float) for n, v in artists}
    for u, v, played in listeners:
        scores = {n: float(np.float32(v).astype(float) @ a) for n, a in vectors.items() if n not in played}
        assert np.allclose([s for _, s in got[u]], sorted(scores.values(), reverse=True)[:5])
        assert all(np.isclose(scores[n], s) for n, s in got[u]) and len({n for n, _ in got[u]}) == len(got[u])
    # Some listeners were done before the last, shortest artists.
    assert spark.read.parquet(f"{folder}/found").filter("done and step < 4").count() > 0


def test_unplayed_artists_only(spark):
    # Two invented groups of listeners, each with its own artists.
    rows = [play("2024-01-01T00:00:00Z", artist=f"{g}{a}", username=f"{g}{u}") for g in "ab" for u in range(6) for a in range(6) if a != u]
    rows += [play("x", artist="a0", username="late"), play("x", artist=None, username="none"), play("x", artist="a1", username="mute", ms=0)]
    got = recommend.recommend_artists(plays_df(spark, rows), fresh_work_dir(spark, "test")).collect()
    first = {r["username"]: r["artist"] for r in got if r["rank"] == 1}
    assert all(first[f"{g}{u}"] == f"{g}{u}" for g in "ab" for u in range(6))
    listed = {u: [r["artist"] for r in sorted(got, key=lambda r: r["rank"]) if r["username"] == u] for u in first}
    assert set(first) == {f"{g}{u}" for g in "ab" for u in range(6)} | {"late"}
    assert len(set(listed["a0"])) == len(listed["a0"]) == 7 and len(listed["late"]) == 10 and "a0" not in listed["late"]


def test_hidden_artists_come_early(spark, data_root):
    plays = read_table(spark, os.path.join(data_root, "sf0.1"), "plays_raw")
    n, position = recommend.hidden_position(plays, fresh_work_dir(spark, "test"))
    assert n >= 5000 and position < 0.37
