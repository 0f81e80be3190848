"""Laws the jobs must keep: order and partition independence, idempotent merges, counts."""

from __future__ import annotations

from builders import play, plays_df, sorted_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from encore import schemas
from encore.plans import approx, churn, history, ingest, streaks
from encore.session import fresh_work_dir
from encore.sources import exports
from encore.sources.store import Store
from encore.tables import read_table


def _raw(spark, root):
    return read_table(spark, root, "plays_raw")


def test_results_ignore_partitioning(spark, odd_root):
    raw = _raw(spark, odd_root)
    cols = ["period", "year_month", "track_name", "artist_name", "final_status"]
    one = sorted_rows(churn.churn_tracks(raw.coalesce(1)), *cols)
    many = sorted_rows(churn.churn_tracks(raw.repartition(13).orderBy(F.rand(7))), *cols)
    assert one == many


def test_one_first_stream_per_key_and_grain(spark, odd_root):
    out = churn.churn_tracks(_raw(spark, odd_root))
    firsts = out.filter("final_status = 'FIRST STREAM'").groupBy("period", "track_name", "artist_name").count()
    assert firsts.filter("count <> 1").count() == 0
    keys = out.select("period", "track_name", "artist_name").distinct().count()
    assert firsts.count() == keys


def test_streak_counts_sum_to_periods_minus_runs(spark, odd_root):
    raw = _raw(spark, odd_root)
    out = streaks.streaks_tracks_agg(raw).filter("period = 'Monthly'")
    total = out.agg(F.sum("cnt_streaks")).first()[0]
    isl = streaks.P.runs(
        streaks.P.period_counts(streaks.timed_plays(raw, streaks.TITLE).withColumnRenamed(streaks.TITLE, "track")
                                .withColumnRenamed(streaks.ARTIST, "artist"), ["track", "artist"], "Monthly"),
        ["track", "artist"])
    agg = isl.agg(F.sum("length"), F.count(F.lit(1))).first()
    assert total == agg[0] - agg[1]


def test_snapshot_rows_per_key_cover_first_month_to_latest(spark, odd_root):
    snap = churn.churn_monthly_snapshot(_raw(spark, odd_root))
    per_key = snap.groupBy("artist_name").agg(F.count(F.lit(1)).alias("n"), F.min("year_month").alias("first"),
                                              F.max("year_month").alias("last"))
    last = per_key.agg(F.max("last")).first()[0]
    assert per_key.filter(F.col("last") != last).count() == 0
    months = per_key.withColumn(
        "expected", (F.lit(int(last[:4])) * 12 + F.lit(int(last[5:7])))
        - (F.substring("first", 1, 4).cast("int") * 12 + F.substring("first", 6, 2).cast("int")) + 1)
    assert months.filter(F.col("n") != F.col("expected")).count() == 0
    prev = F.lag("status").over(Window.partitionBy("artist_name").orderBy("year_month"))
    after = snap.withColumn("prev", prev).filter("status = 'CHURN'")
    assert after.filter(~F.col("prev").isin("FIRST STREAM", "ACTIVE", "REACTIVATED")).count() == 0


def test_merge_twice_equals_merge_once(spark, odd_root):
    store = Store(spark, fresh_work_dir(spark, "test-merge"))
    raw, update = _raw(spark, odd_root), read_table(spark, odd_root, "plays_update")
    e1 = ingest.ingest_extended_history(store, raw).first()
    assert e1["state"] == schemas.STATE_CREATE
    ingest.ingest_extended_history(store, update)
    once = store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS).count()
    e3 = ingest.ingest_extended_history(store, update).first()
    assert e3["state"] == schemas.STATE_UPDATE and e3["n_row"] == once
    assert store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS).count() == once
    assert once == raw.unionByName(update).distinct().count()


def test_merge_keeps_rows_with_nulls_once(spark):
    store = Store(spark, fresh_work_dir(spark, "test-merge-nulls"))
    r1 = play(None, artist=None, ms=None)
    r2 = play("2024-01-01T00:00:00Z", title=None)
    r3 = play("2024-01-02T00:00:00Z", album=None, skipped=True)
    ingest.ingest_extended_history(store, plays_df(spark, [r1, r1, r2]))
    assert store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS).count() == 2
    for _ in range(2):
        ev = ingest.ingest_extended_history(store, plays_df(spark, [r2, r3])).first()
        assert ev["state"] == schemas.STATE_UPDATE
        assert store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS).count() == 3


def test_missing_input_records_a_failed_event(spark):
    store = Store(spark, fresh_work_dir(spark, "test-missing"))
    ev = ingest.ingest_extended_history(store, None).first()
    assert (ev["status"], ev["state"]) == (schemas.STATUS_FAILED, schemas.STATE_NO_SOURCE)
    assert store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS) is None


def test_export_folder_reads_matching_files_and_fails_on_truncated_json(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    (folder / "Streaming_History_Audio_2024.json").write_text(
        '[{"ts": "2024-01-01T00:00:00Z", "username": "u", "ms_played": 5, '
        '"master_metadata_album_artist_name": "NA", "master_metadata_track_name": "a, \\"b\\"\\nc"}]')
    (folder / "Streaming_History_Video_2024.json").write_text('[{"ts": "2024-01-02T00:00:00Z", "username": "u"}]')
    (folder / "Other.json").write_text('[{"ts": "2024-01-03T00:00:00Z", "username": "u"}]')
    store = Store(spark, fresh_work_dir(spark, "test-folder"))
    events = {r["table_name"]: r for r in ingest.ingest_export_folder(store, spark, str(folder)).collect()}
    assert events[schemas.EXTENDED_TABLE]["n_row"] == 2
    assert events[schemas.BASIC_TABLE]["status"] == schemas.STATUS_FAILED
    stored = store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS)
    assert stored.filter("master_metadata_track_name = 'a, \"b\"\nc'").count() == 1
    # A truncated export, made up for the test: the load fails and the table keeps its rows.
    (folder / "Streaming_History_Audio_2025.json").write_text('[{"ts": "2025-01-01T00:00:00Z", "usern')
    try:
        ingest.ingest_extended_history(store, exports.read_extended_history(spark, str(folder)))
        raised = False
    except Exception:
        raised = True
    assert raised
    assert store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS).count() == 2


def test_approximations_within_bounds(spark, odd_root):
    raw = _raw(spark, odd_root)
    timed = streaks.timed_plays(raw, streaks.ARTIST)
    exact = (timed.groupBy(F.date_format("utc", "yyyy-MM").alias("year_month"), F.col(streaks.ARTIST).alias("artist"))
             .agg(F.countDistinct("username").alias("exact")))
    est = approx.approx_monthly_listeners(raw).join(exact, ["year_month", "artist"], "full")
    assert est.filter(F.col("exact").isNull() | F.col("n_listeners_approx").isNull()).count() == 0
    assert est.filter(F.abs(F.col("n_listeners_approx") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    q = approx.approx_play_duration_quantiles(raw).collect()
    assert all(r["p25_ms"] <= r["p50_ms"] <= r["p75_ms"] <= r["p95_ms"] for r in q)
    top = approx.approx_top_tracks(raw)
    assert top.count() == 100


def test_audit_documents_group_events_per_run(spark):
    store = Store(spark, fresh_work_dir(spark, "test-audit-docs"))
    ingest.ingest_extended_history(store, plays_df(spark, [play("2024-01-01T00:00:00Z")]), "run-1")
    ingest.ingest_basic_history(store, None, "run-1")
    docs = history.audit_documents(store.history()).collect()
    assert len(docs) == 1 and [e["table_name"] for e in docs[0]["table_history"]] == [
        schemas.EXTENDED_TABLE, schemas.BASIC_TABLE]


def test_period_offset_moves_month_boundaries(spark):
    df = plays_df(spark, [play("2024-01-31T17:30:00Z")])
    assert sorted_rows(churn.churn_artist(df, offset_hours=7), "period", "year_month") == [
        ("Daily", "2024-02-01"), ("Monthly", "2024-02")]


def test_first_load_can_keep_repeats(spark):
    store = Store(spark, fresh_work_dir(spark, "test-first-load"))
    r = play("2024-01-01T00:00:00Z")
    ingest.ingest_extended_history(store, plays_df(spark, [r, r]), dedupe_first_load=False)
    assert store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS).count() == 2


def test_sliced_windows_equal_plain_windows(spark):
    import random

    from encore.operators.ranking import grouped_lag_and_running_sum, grouped_row_number

    rng = random.Random(3)
    # One hot group holding most rows, several small ones, and repeated order values.
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randrange(9)}", rng.randrange(400)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g string, t int").withColumn("u", F.monotonically_increasing_id())
    w = Window.partitionBy("g").orderBy("t", "u")
    plain = df.withColumn("rn", F.row_number().over(w)).select("g", "t", "u", "rn")
    sliced = grouped_row_number(df, ["g"], [F.col("t"), F.col("u")], out="rn", slices=7).select("g", "t", "u", "rn")
    assert sliced.exceptAll(plain).count() == 0 and plain.exceptAll(sliced).count() == 0

    start = F.col("prev").isNull() | (F.col("t") - F.col("prev") > 3)
    got = grouped_lag_and_running_sum(df, ["g"], ["t", "u"], "t", start, "prev", "run", slices=5)
    want = (df.withColumn("prev", F.lag("t").over(w))
            .withColumn("run", F.sum(start.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    cols = ["g", "t", "u", "prev", "run"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.count() == df.count()


def test_sliced_lag_equals_plain_lag(spark):
    from encore.operators.ranking import grouped_lag

    rows = [("hot" if i % 3 else f"g{i % 5}", i // 7, f"p{i % 4}") for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, t int, p string")
    w = Window.partitionBy("g").orderBy("t", "p")
    want = df.withColumn("prev", F.lag("p").over(w))
    got = grouped_lag(df, ["g"], ["t", "p"], "p", "prev", slices=6)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_missing_export_folder_records_failed_events(spark, tmp_path):
    store = Store(spark, fresh_work_dir(spark, "test-missing-folder"))
    events = ingest.ingest_export_folder(store, spark, str(tmp_path / "never-created")).collect()
    assert len(events) == 5
    assert {(e["status"], e["state"]) for e in events} == {(schemas.STATUS_FAILED, schemas.STATE_NO_SOURCE)}
