"""Hand-derived cases for the period, churn, streak, chart, normalisation and skip rules."""

from __future__ import annotations

import datetime as dt

from builders import play, plays_df, sorted_rows

from encore.plans import churn, skips, streaks
from encore.plans.plays import ARTIST


def monthly_gap_plays(spark):
    # One play on the 15th of each listed month, artist A, title t.
    months = ["2023-11", "2023-12", "2024-01", "2024-03", "2024-04", "2024-05", "2024-08"]
    return plays_df(spark, [play(f"{m}-15T12:00:00Z") for m in months])


def test_monthly_churn_labels_resumed_period(spark):
    out = churn.churn_artist(monthly_gap_plays(spark))
    monthly = sorted_rows(out.filter("period = 'Monthly'"), "year_month", "final_status")
    assert monthly == [
        ("2023-11", "FIRST STREAM"), ("2023-12", "ACTIVE"), ("2024-01", "ACTIVE"), ("2024-03", "CHURN"),
        ("2024-04", "REACTIVATED"), ("2024-05", "ACTIVE"), ("2024-08", "CHURN")]
    daily = [r[1] for r in sorted_rows(out.filter("period = 'Daily'"), "year_month", "final_status")]
    assert daily == ["FIRST STREAM"] + ["CHURN"] * 6


def test_monthly_snapshot_fills_idle_months(spark):
    out = churn.churn_monthly_snapshot(monthly_gap_plays(spark))
    got = sorted_rows(out, "year_month", "status")
    assert got == [
        ("2023-11", "FIRST STREAM"), ("2023-12", "ACTIVE"), ("2024-01", "ACTIVE"), ("2024-02", "CHURN"),
        ("2024-03", "REACTIVATED"), ("2024-04", "ACTIVE"), ("2024-05", "ACTIVE"), ("2024-06", "CHURN"),
        ("2024-07", "INACTIVE"), ("2024-08", "REACTIVATED")]


def test_snapshot_runs_to_latest_month_of_all_artists(spark):
    df = plays_df(spark, [play("2024-01-10T00:00:00Z", artist="X"), play("2024-04-10T00:00:00Z", artist="Y")])
    got = sorted_rows(churn.churn_monthly_snapshot(df).filter("artist_name = 'X'"), "year_month", "status")
    assert got == [("2024-01", "FIRST STREAM"), ("2024-02", "CHURN"), ("2024-03", "INACTIVE"), ("2024-04", "INACTIVE")]


def test_chart_and_listening_streaks_on_monthly_gaps(spark):
    df = monthly_gap_plays(spark)
    assert [r[1] for r in sorted_rows(streaks.streaks_artist(df), "year_month", "streak_status")] == [
        "FIRST STREAM", "STREAKS", "STREAKS", "NO STREAKS", "STREAKS", "STREAKS", "NO STREAKS"]
    assert sorted_rows(streaks.streaks_track(df), "track", "cnt_month_streaks", "streak_date_start",
                       "streak_date_end") == [("t", 2, "2023-11", "2024-05")]
    got = sorted_rows(streaks.streaks_tracks_agg(df).filter("period = 'Monthly'"),
                      "track", "artist", "nth_streak", "cnt_streaks", "streak_start_date", "streak_end_date",
                      "streak_rank")
    assert got == [("t", "A", 1, 2, "2023-12", "2024-01", 1), ("t", "A", 2, 2, "2024-04", "2024-05", 2)]


def test_daily_gaps_across_leap_day(spark):
    days = ["2024-02-28", "2024-02-28", "2024-02-29", "2024-03-01", "2024-03-03", "2024-03-04"]
    df = plays_df(spark, [play(f"{d}T08:00:00Z", artist="B", title="u") for d in days])
    daily = [r[1] for r in sorted_rows(churn.churn_artist(df).filter("period = 'Daily'"), "year_month", "final_status")]
    assert daily == ["FIRST STREAM", "ACTIVE", "ACTIVE", "CHURN", "REACTIVATED"]
    got = sorted_rows(streaks.streaks_tracks_agg(df), "period", "nth_streak", "cnt_streaks",
                      "streak_start_date", "streak_end_date", "streak_rank")
    assert got == [("Daily", 1, 2, "2024-02-29", "2024-03-01", 1), ("Daily", 2, 1, "2024-03-04", "2024-03-04", 2),
                   ("Monthly", 1, 1, "2024-03", "2024-03", 1)]


def test_shared_title_runs_across_artists(spark):
    df = plays_df(spark, [play("2024-01-10T00:00:00Z", artist="X", title="Intro"),
                          play("2024-01-20T00:00:00Z", artist="Y", title="Intro"),
                          play("2024-02-10T00:00:00Z", artist="Y", title="Intro")])
    assert sorted_rows(streaks.streaks_track(df), "track", "cnt_month_streaks", "streak_date_start",
                       "streak_date_end") == [("Intro", 1, "2024-01", "2024-02")]
    per_pair = sorted_rows(streaks.streaks_tracks_agg(df).filter("period = 'Monthly'"),
                           "track", "artist", "nth_streak", "cnt_streaks", "streak_start_date", "streak_end_date")
    assert per_pair == [("Intro", "Y", 1, 1, "2024-02", "2024-02")]
    per_title = sorted_rows(streaks.streaks_artist_agg(df).filter("period = 'Monthly'"),
                            "track", "artist", "nth_streak", "cnt_streaks", "streak_start_date", "streak_end_date",
                            "streak_rank")
    assert per_title == [("Intro", "Y", 1, 2, "2024-01", "2024-02", 1)]


def test_shared_title_equals_per_pair_when_titles_are_unique(spark):
    months = ["2023-01", "2023-02", "2023-04", "2023-05", "2023-06"]
    rows = [play(f"{m}-03T00:00:00Z", artist="P", title="only-p") for m in months]
    rows += [play(f"{m}-09T00:00:00Z", artist=None, title="no-artist") for m in months[1:]]
    df = plays_df(spark, rows)
    cols = ["period", "track", "artist", "nth_streak", "cnt_streaks", "streak_start_date", "streak_end_date",
            "streak_rank"]
    assert sorted_rows(streaks.streaks_artist_agg(df), *cols) == sorted_rows(streaks.streaks_tracks_agg(df), *cols)


def test_top_ten_cut_and_first_chart_entry(spark):
    rows = [play("2024-01-05T00:00:00Z", artist=f"a{i:02d}") for i in range(1, 12)]
    rows.append(play("2024-02-05T00:00:00Z", artist="a11"))
    out = streaks.streaks_artist(plays_df(spark, rows))
    jan = [r[0] for r in sorted_rows(out.filter("year_month = '2024-01'"), "artist")]
    assert jan == [f"a{i:02d}" for i in range(1, 11)]
    assert sorted_rows(out.filter("year_month = '2024-02'"), "artist", "streak_status") == [("a11", "FIRST STREAM")]


def test_churn_uses_utc_months(spark):
    # 17:30 UTC on the 31st is already the next local day, but the month stays January.
    out = churn.churn_artist(plays_df(spark, [play("2024-01-31T17:30:00Z")]))
    assert sorted_rows(out, "period", "year_month") == [("Daily", "2024-01-31"), ("Monthly", "2024-01")]


def test_names_compare_exactly(spark):
    rows = [play("2024-01-01T00:00:00Z", title="Intro"), play("2024-01-01T00:00:00Z", title="intro"),
            play("2024-01-01T00:00:00Z", artist=" A"), play("2024-01-01T00:00:00Z", artist="NA"),
            play("2024-01-01T00:00:00Z", artist="null")]
    out = skips.skip_rate(plays_df(spark, rows))
    assert out.count() == 5
    assert out.filter(f"`{ARTIST}` IS NULL").count() == 0


def test_result_order(spark):
    from encore.plans.ordering import in_result_order

    df = plays_df(spark, [play("2024-01-01T00:00:00Z", artist="A"), play("2024-01-02T00:00:00Z", artist="A"),
                          play("2024-01-03T00:00:00Z", artist="B")])
    out = in_result_order("skip_rate", skips.skip_rate(df)).collect()
    assert [r["count_total"] for r in out] == [2, 1]
    tracks = in_result_order("churn_tracks", churn.churn_tracks(df)).collect()
    assert tracks[0]["period"] == "Monthly"


def test_listening_sessions_split_on_gaps(spark):
    from encore.plans import sessions

    rows = [play("2024-01-01T10:00:00Z", ms=60000), play("2024-01-01T10:20:00Z", ms=0),
            play("2024-01-01T10:50:00Z", ms=120000), play("2024-01-01T11:20:01Z", ms=30000),
            play("2024-01-01T11:20:01Z", ms=30000), play("bad", ms=5),
            play("2024-01-01T10:05:00Z", username="u2", ms=-60000)]
    out = sorted_rows(sessions.listening_sessions(plays_df(spark, rows)),
                      "username", "session_start", "session_end", "n_plays", "minutes")
    assert out == [
        ("u1", dt.datetime(2024, 1, 1, 10, 0), dt.datetime(2024, 1, 1, 10, 50), 3, 3.0),
        ("u1", dt.datetime(2024, 1, 1, 11, 20, 1), dt.datetime(2024, 1, 1, 11, 20, 1), 2, 1.0),
        ("u2", dt.datetime(2024, 1, 1, 10, 5), dt.datetime(2024, 1, 1, 10, 5), 1, 0.0)]


def test_snapshot_to_a_chosen_month(spark):
    out = churn.churn_monthly_snapshot(monthly_gap_plays(spark), as_of="2024-07")
    got = sorted_rows(out, "year_month", "status")
    assert got[-3:] == [("2024-05", "ACTIVE"), ("2024-06", "CHURN"), ("2024-07", "INACTIVE")]
    assert len(got) == 9
