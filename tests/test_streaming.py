"""Streams over files dropped by the tests: exact results for any batch split and after restarts."""

from __future__ import annotations

import os

from builders import play, plays_df, sorted_rows
from pyspark.sql import functions as F

from encore import schemas
from encore.plans import history, skips
from encore.session import fresh_work_dir
from encore.sources.store import Store
from encore.streaming import aggregates, ingest


def _drop(df, landing, n_files):
    df.repartition(n_files).write.mode("append").json(landing)


def _rows():
    rows = [play(f"2024-0{m}-0{d}T10:00:00Z", artist=a, title=t, skipped=s, username=u)
            for m in (1, 2, 3) for d in (1, 2) for a, t, s, u in
            (("A", "x", True, "u1"), ("B", "y", False, "u2"), (None, None, None, "u3"))]
    rows += [play(None, artist="A", ms=None), play("2013-06-01T00:00:00Z", artist="Late")]
    return rows


def test_incremental_ingest_is_exact_across_batches_and_restarts(spark):
    work = fresh_work_dir(spark, "test-stream")
    landing, store = f"{work}/landing", Store(spark, f"{work}/store")
    rows = _rows()
    first, second = plays_df(spark, rows[:10] + rows[:3]), plays_df(spark, rows[5:])
    _drop(first, landing, 3)

    def run():
        stream = ingest.file_stream(spark, landing, schemas.RAW_PLAYS, max_files_per_trigger=1,
                                    archive_dir=f"{work}/archive")
        ingest.consume_landing(spark, landing, lambda: ingest.start_incremental_ingest(stream, store, f"{work}/checkpoint"))
        left = [f for f in os.listdir(landing) if f.endswith(".json")]
        assert len(left) == 1 and os.path.getsize(os.path.join(landing, left[0])) == 0

    run()
    assert store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS).count() == 10
    _drop(second, landing, 2)
    run()  # a restart from the same checkpoint consumes only the new files
    stored = store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS)
    expected = plays_df(spark, rows).distinct()
    assert stored.count() == expected.count()
    assert stored.exceptAll(expected).count() == 0
    # All consumed files lie in the archive, and each batch left an audit event.
    archived = [f for _, _, files in os.walk(f"{work}/archive") for f in files if f.startswith("part-") and f.endswith(".json")]
    assert len(archived) == store.history().count() == 5
    run()  # nothing new: nothing changes
    assert store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS).count() == expected.count()


def test_stream_stores_fields_that_files_name_differently(spark):
    work = fresh_work_dir(spark, "test-stream-fields")
    store = Store(spark, f"{work}/store")
    rows = plays_df(spark, _rows()).withColumn("track_uri", F.lit("t:1")).withColumn("episode_uri", F.lit("e:1"))
    _drop(rows.withColumnsRenamed({"track_uri": "service_track_uri", "episode_uri": "service_episode_uri"}),
          f"{work}/landing", 2)
    stream = ingest.file_stream(spark, f"{work}/landing", schemas.RAW_PLAYS, fields={
        "track_uri": "service_track_uri", "episode_uri": "service_episode_uri"})
    ingest.start_incremental_ingest(stream, store, f"{work}/checkpoint").awaitTermination()
    stored = store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS)
    assert stored.exceptAll(rows).isEmpty() and rows.distinct().exceptAll(stored).isEmpty()


def test_replayed_batch_rewrites_its_own_rows(spark):
    store = Store(spark, fresh_work_dir(spark, "test-replay"))
    rows = plays_df(spark, _rows())
    store.merge_raw(schemas.EXTENDED_TABLE, rows, schemas.RAW_PLAYS, "load-b1")
    again_state, again = store.merge_raw(schemas.EXTENDED_TABLE, rows, schemas.RAW_PLAYS, "load-b1")
    assert again.count() == rows.distinct().count()
    assert store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS).count() == rows.distinct().count()
    _, other = store.merge_raw(schemas.EXTENDED_TABLE, rows, schemas.RAW_PLAYS, "load-b2")
    assert other.count() == 0


def test_streaming_counts_equal_batch_counts(spark):
    work = fresh_work_dir(spark, "test-stream-counts")
    landing = f"{work}/landing"
    rows = _rows()
    _drop(plays_df(spark, rows), landing, 4)
    _drop(plays_df(spark, rows[:6]), landing, 2)
    stream = ingest.file_stream(spark, landing, schemas.RAW_PLAYS, max_files_per_trigger=2)
    aggregates.start_skip_rate(stream, Store(spark, f"{work}/store"), f"{work}/ckpt", f"{work}/skip").awaitTermination()
    got = aggregates.read_skip_rate(spark, f"{work}/skip")
    want = skips.skip_rate(plays_df(spark, rows).distinct())
    cols = got.columns
    assert sorted_rows(got, *cols) == sorted_rows(want, *cols)

    stream2 = ingest.file_stream(spark, landing, schemas.RAW_PLAYS, max_files_per_trigger=3)
    aggregates.start_play_counts(stream2, Store(spark, f"{work}/store2"), f"{work}/ckpt2",
                                 f"{work}/counts").awaitTermination()
    counts = aggregates.read_play_counts(spark, f"{work}/counts")
    assert counts.agg(F.sum("n_plays")).first()[0] == 13


def test_streaming_freshness_keeps_newest_update(spark):
    work = fresh_work_dir(spark, "test-stream-fresh")
    landing = f"{work}/landing"

    # Load-history runs made up for the test: one newer and one older success of one table.
    def run_doc(run_id, ts, n):
        ev = [(ts, schemas.EVENT_TRANSFORMATION, "artist_table", "success", "update existing table",
               f'{{"n_row": {n}, "n_col": 2}}')]
        return (run_id, "u1", ts[:10], ev)

    newer = spark.createDataFrame([run_doc(1, "2024-05-01T10:00:00.5", 50)], schemas.LOAD_HISTORY)
    older = spark.createDataFrame([run_doc(2, "2024-01-01T10:00:00", 10)], schemas.LOAD_HISTORY)
    newer.write.mode("append").json(landing)
    q = aggregates.start_table_freshness(ingest.file_stream(spark, landing, schemas.LOAD_HISTORY),
                                         f"{work}/ckpt", f"{work}/out")
    q.awaitTermination()
    older.write.mode("append").json(landing)
    aggregates.start_table_freshness(ingest.file_stream(spark, landing, schemas.LOAD_HISTORY),
                                     f"{work}/ckpt", f"{work}/out").awaitTermination()
    got = aggregates.read_table_freshness(spark, f"{work}/out").collect()
    assert [(r["n_row"], r["n_updates"]) for r in got] == [(50, 2)]
    batch = history.table_freshness(history.transformation_history(newer.unionByName(older))).collect()
    assert [(r["n_row"], r["n_updates"]) for r in batch] == [(50, 2)]


def test_library_stream_ignores_reoffered_documents(spark):
    work = fresh_work_dir(spark, "test-stream-library")
    landing, store = f"{work}/landing", Store(spark, f"{work}/store")
    # Library documents made up for the test, one repeated entry and one NULL uri.
    docs = spark.createDataFrame([
        (1, "u1", None, [("A", "al", "t1", "lib:track:1"), ("A", "al", "t1", "lib:track:1")],
         [("A", "al", "lib:album:1")], [("A", "lib:artist:1"), ("B", None)]),
        (2, "u2", None, [], None, [("A", "lib:artist:2")]),
    ], schemas.LIBRARY_EXPORT)

    def run():
        stream = ingest.file_stream(spark, landing, schemas.LIBRARY_EXPORT, max_files_per_trigger=1)
        ingest.start_library_ingest(stream, store, f"{work}/ckpt").awaitTermination()

    docs.repartition(2).write.mode("append").json(landing)
    run()
    docs.write.mode("append").json(landing)  # the same documents dropped again as new files
    run()
    artists = sorted_rows(store.read_raw(schemas.ARTISTS_TABLE, schemas.ARTIST_ENTRY), "name", "uri")
    assert artists == [("A", "lib:artist:1"), ("A", "lib:artist:2"), ("B", None)]
    assert store.read_raw(schemas.TRACKS_TABLE, schemas.TRACK_ENTRY).count() == 1
    assert store.read_raw(schemas.ALBUMS_TABLE, schemas.ALBUM_ENTRY).count() == 1
