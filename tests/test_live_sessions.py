"""Streamed sessions equal those of all plays at once, for any order of arrival."""

from __future__ import annotations

import datetime as dt
import random

from builders import play, plays_df, sorted_rows
from pyspark.sql import functions as F

from encore import schemas
from encore.plans.sessions import listening_sessions
from encore.session import fresh_work_dir
from encore.sources.store import Store
from encore.streaming import ingest, sessions

COLUMNS = ["username", "session_start", "session_end", "n_plays"]


def run(spark, work, files_per_batch):
    stream = ingest.file_stream(spark, f"{work}/landing", schemas.RAW_PLAYS, max_files_per_trigger=files_per_batch)
    sessions.start_live_sessions(stream, Store(spark, f"{work}/store"), f"{work}/checkpoint", f"{work}/result").awaitTermination()
    return sessions.read_live_sessions(spark, f"{work}/result")


def drop(spark, work, rows):
    plays_df(spark, rows).coalesce(1).write.mode("append").json(f"{work}/landing")


def at(minute):
    return (dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%SZ")


def test_a_late_play_joins_two_sessions(spark):
    work = fresh_work_dir(spark, "test-sessions")
    drop(spark, work, [play(at(0), ms=60_000), play(at(60), ms=60_000), play(at(91), ms=0), play(at(10), username="u2"), play("unknown")])
    first = sorted_rows(run(spark, work, 1), "username", "n_plays", "minutes_played")
    assert first == [("u1", 1, 0.0), ("u1", 1, 1.0), ("u1", 1, 1.0), ("u2", 1, 1 / 60)]
    # Exactly 30 minutes after one session and before the next; the play at 91 stays apart.
    drop(spark, work, [play(at(30), ms=-5), play(at(0), ms=60_000)])
    got = [tuple(r) for r in run(spark, work, 1).filter("username = 'u1'").orderBy("session_start").collect()]
    day = dt.datetime(2024, 5, 1)
    assert got == [("u1", day, day + dt.timedelta(minutes=60), 3, 2.0),
                   ("u1", day + dt.timedelta(minutes=91), day + dt.timedelta(minutes=91), 1, 0.0)]


def test_any_order_of_arrival_gives_the_sessions_of_all_plays(spark):
    draw = random.Random(5)
    rows = [play(at(draw.randrange(0, 6000)), username=draw.choice(["u1", "u1", "u1", "u2", "u3"]), ms=draw.choice([None, 0, 30_000, 61_000]))
            for _ in range(400)]
    want = listening_sessions(plays_df(spark, rows).distinct()).withColumnRenamed("minutes", "minutes_played")
    want = sorted_rows(want, *COLUMNS, "minutes_played")
    work = fresh_work_dir(spark, "test-sessions")
    for i in range(0, 400, 80):
        drop(spark, work, rows[i:i + 80])
    drop(spark, work, rows[:50])
    assert sorted_rows(run(spark, work, 2), *COLUMNS, "minutes_played") == want
    assert sorted_rows(run(spark, work, 2), *COLUMNS, "minutes_played") == want


def test_a_batch_run_again_changes_nothing(spark):
    new = sessions.play_spans(plays_df(spark, [play(at(m)) for m in (0, 20, 55, 120)]))
    stored = sessions.changed_sessions(new, new.limit(0))
    assert sorted(r["n_plays"] for r in stored.collect()) == [1, 1, 2]
    joined = sessions.changed_sessions(sessions.play_spans(plays_df(spark, [play(at(40))])), stored)
    assert sorted_rows(joined, "n_plays", F.minute("session_end").alias("m")) == [(0, 55), (4, 55)]


def test_a_batch_compares_only_sessions_that_its_plays_can_reach(spark):
    day = 24 * 60
    stored = sessions.changed_sessions(
        sessions.play_spans(plays_df(spark, [play(at(m)) for m in (600, day - 10, day + 10, 2 * day + 5, 5 * day)] + [play(at(600), username="u2")])),
        sessions.play_spans(plays_df(spark, [])))
    new = sessions.play_spans(plays_df(spark, [play(at(2 * day - 20))]))
    got = sessions.reachable(stored, new).orderBy("session_start").collect()
    # The first runs past midnight; the second begins 25 minutes after the new play, on the next day.
    assert [(r["session_start"].day, r["n_plays"]) for r in got] == [(1, 2), (3, 1)]
    assert {r["username"] for r in sessions.reachable(stored, new, most_spans=0).collect()} == {"u1"}
    assert sessions.reachable(stored, new, most_spans=0).count() == 4
