from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import types as T

from encore import schemas
from encore.operators.streaks import shared_title_streaks
from encore.plans import ingest, skips
from encore.session import fresh_work_dir
from encore.sources.store import Store


def drop(**fields):
    """A folder with one made-up export file of one play."""
    folder = tempfile.mkdtemp(prefix="encore-export-")
    with open(os.path.join(folder, "Streaming_History_Audio_0.json"), "w") as f:
        json.dump([{"ts": "2024-01-31T17:30:00Z", "username": "u"} | fields], f)
    return folder


def test_renamed_ids_and_further_fields_of_an_export_are_stored(spark):
    store = Store(spark, fresh_work_dir(spark, "test-exports"))
    names = {"track_uri": "service_track_uri"}
    ingest.ingest_export_folder(store, spark, drop(service_track_uri="t:1"), names)
    wide = T.StructType([*schemas.RAW_PLAYS.fields, T.StructField("mood", T.StringType())])
    ingest.ingest_export_folder(store, spark, drop(service_track_uri="t:2", mood="calm"), names, wide)
    rows = store.read_raw(schemas.EXTENDED_TABLE, wide).select("track_uri", "mood").collect()
    assert sorted(map(tuple, rows)) == [("t:1", None), ("t:2", "calm")]


def test_recording_a_load_again_replaces_its_event(spark):
    store = Store(spark, fresh_work_dir(spark, "test-events"))
    for n in (1, 2):
        store.record("load", schemas.EXTENDED_TABLE, schemas.STATUS_SUCCESS, schemas.STATE_CREATE, n, 3)
    store.record("load", schemas.BASIC_TABLE, schemas.STATUS_SUCCESS, schemas.STATE_CREATE, 9, 3)
    assert sorted(r["n_row"] for r in store.history().collect()) == [2, 9]


def test_library_matches_multiply_skip_counts(spark):
    names = "master_metadata_track_name string, master_metadata_album_artist_name string, master_metadata_album_album_name string"
    plays = spark.createDataFrame([("t", "a", "x", True), ("t", "a", "x", False), ("t", "b", None, None)], names + ", skipped boolean")
    artists = spark.createDataFrame([("a", "1"), ("a", "2")], "name string, uri string")
    albums = spark.createDataFrame([("a", "x", "1")], "artist string, album string, uri string")
    got = {r[1]: tuple(r)[3:] for r in skips.skip_rate_enriched(plays, artists, albums).collect()}
    assert got == {"a": (2, 2, 4, 0.5), "b": (0, 0, 1, 0.0)}


def test_title_shared_by_hundreds_of_artists_is_ranked_as_one_group(spark):
    pairs = spark.createDataFrame([("Intro", f"a{i:03}", p) for i in range(300) for p in (1, 2)], "title string, artist string, idx int")
    rows = shared_title_streaks(pairs, ["title"], "artist").orderBy("streak_rank").collect()
    assert [r["streak_rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) >= 300
    order = [(-r["cnt_streaks"], r["nth_streak"], r["artist"]) for r in rows]
    assert order == sorted(order)
