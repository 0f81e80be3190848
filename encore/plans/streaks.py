"""Listening and chart streaks: runs of consecutive active or charting periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import periods as P
from encore.operators.streaks import shared_title_streaks
from encore.plans.plays import ARTIST, TITLE, timed_plays, utc_sql
from encore.tables import read_table

CHART_SIZE = 10


def monthly_chart(plays: DataFrame, key: str, k: int = CHART_SIZE) -> DataFrame:
    """Top-k keys per UTC month by plays, ties by key ascending: (idx, key, n, rank)."""
    counts = P.period_counts(plays, [key], P.MONTHLY)
    return P.top_k(counts, ["idx"], [F.desc("n"), F.asc(key)], k)


def streaks_artist(raw: DataFrame, k: int = CHART_SIZE, offset_hours: int = 0) -> DataFrame:
    """Chart status of each monthly top-k artist: first entry, consecutive month, or after a gap."""
    plays = timed_plays(raw, ARTIST, offset_hours=offset_hours).withColumnRenamed(ARTIST, "artist")
    chart = monthly_chart(plays, "artist", k).select("artist", "idx")
    return (P.chart_status(chart, ["artist"])
            .select(P.period_label("idx", P.MONTHLY).alias("year_month"), "artist",
                    F.col("status").alias("streak_status")))


def chart_runs(raw: DataFrame, k: int = CHART_SIZE, offset_hours: int = 0) -> DataFrame:
    """Runs of two or more consecutive chart months per title (artists together)."""
    plays = timed_plays(raw, TITLE, offset_hours=offset_hours).withColumnRenamed(TITLE, "track")
    chart = monthly_chart(plays, "track", k).select("track", "idx")
    return (P.runs(chart, ["track"]).filter(F.col("length") >= 2)
            .select("track", (F.col("length") - 1).cast("bigint").alias("cnt_month_streaks"),
                    "run_start", "run_end"))


def streaks_track(raw: DataFrame, k: int = CHART_SIZE, merge_equal_lengths: bool = True,
                  offset_hours: int = 0) -> DataFrame:
    """Length and span of each title's chart runs; runs of equal length merge into one row."""
    r = chart_runs(raw, k, offset_hours)
    if merge_equal_lengths:
        r = r.groupBy("track", "cnt_month_streaks").agg(F.min("run_start").alias("run_start"),
                                                          F.max("run_end").alias("run_end"))
    return r.select("track", "cnt_month_streaks",
                    P.period_label("run_start", P.MONTHLY).alias("streak_date_start"),
                    P.period_label("run_end", P.MONTHLY).alias("streak_date_end"))


def listening_streaks(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ranked monthly and daily runs of consecutive active periods per key."""
    s = P.ranked_streaks(P.active_periods(plays, keys), [*keys, "period"])
    return s.select("period", *keys, "nth_streak", "cnt_streaks",
                    P.grain_label("start_idx").alias("streak_start_date"),
                    P.grain_label("end_idx").alias("streak_end_date"), "streak_rank")


def streaks_tracks_agg(raw: DataFrame, offset_hours: int = 0) -> DataFrame:
    """Ranked monthly and daily streaks per (title, artist); a NULL artist is a key of its own."""
    plays = timed_plays(raw, TITLE, offset_hours=offset_hours).withColumnRenamed(TITLE, "track").withColumnRenamed(ARTIST, "artist")
    return listening_streaks(plays, ["track", "artist"])


def streaks_by_artist(raw: DataFrame) -> DataFrame:
    """Ranked monthly and daily streaks per artist, all titles and listeners together."""
    plays = timed_plays(raw, ARTIST).withColumnRenamed(ARTIST, "artist")
    return listening_streaks(plays, ["artist"])


def streaks_tracks_agg_by_listener(raw: DataFrame) -> DataFrame:
    """Ranked streaks per (username, title, artist)."""
    plays = timed_plays(raw, TITLE).withColumnRenamed(TITLE, "track").withColumnRenamed(ARTIST, "artist")
    return listening_streaks(plays, ["username", "track", "artist"])




def streaks_artist_agg(raw: DataFrame, offset_hours: int = 0) -> DataFrame:
    """Streaks whose sequences run per title across all its artists (equal to
    streaks_tracks_agg when every title has one artist)."""
    plays = timed_plays(raw, TITLE, offset_hours=offset_hours).withColumnRenamed(TITLE, "track").withColumnRenamed(ARTIST, "artist")
    s = shared_title_streaks(P.active_periods(plays, ["track", "artist"]), ["track", "period"], "artist")
    return s.select("period", "track", "artist", "nth_streak", "cnt_streaks",
                    P.grain_label("start_idx").alias("streak_start_date"),
                    P.grain_label("end_idx").alias("streak_end_date"), "streak_rank")


def listening_islands(raw: DataFrame) -> DataFrame:
    """Every maximal run of consecutive active months per (username, artist), with plays."""
    plays = timed_plays(raw, ARTIST).withColumnRenamed(ARTIST, "artist")
    monthly = P.period_counts(plays, ["username", "artist"], P.MONTHLY)
    r = P.runs(monthly, ["username", "artist"], weight="n")
    return r.select("username", "artist",
                    P.period_label("run_start", P.MONTHLY).alias("run_start"),
                    P.period_label("run_end", P.MONTHLY).alias("run_end"),
                    F.col("length").cast("bigint").alias("n_months"),
                    F.col("n").cast("bigint").alias("n_plays"))


def listener_daily_streaks(raw: DataFrame) -> DataFrame:
    """Per listener: active days, the longest run of consecutive days (earliest on ties) and the
    run ending on the latest day with listening in the whole table."""
    plays = timed_plays(raw).filter(F.col("ms_played") > 0)
    days = plays.select("username", P.period_index("utc", P.DAILY).alias("idx")).distinct()
    as_of = days.select(F.max("idx")).scalar()
    r = P.runs(days, ["username"])
    best = F.max_by(F.struct("run_start", "run_end", "length"),
                    F.struct(F.col("length"), -F.col("run_start")))
    return (r.groupBy("username")
            .agg(F.sum("length").cast("bigint").alias("active_days"),
                 best.alias("_best"),
                 F.max(F.when(F.col("run_end") == as_of, F.col("length"))).alias("_current"))
            .select("username", "active_days",
                    F.col("_best.length").cast("bigint").alias("longest_streak"),
                    F.date_from_unix_date("_best.run_start").alias("longest_start"),
                    F.date_from_unix_date("_best.run_end").alias("longest_end"),
                    F.coalesce(F.col("_current"), F.lit(0)).cast("bigint").alias("current_streak")))


def streaks_artist_job(spark: SparkSession, tables: str) -> DataFrame:
    return streaks_artist(read_table(spark, tables, "plays_raw"))


def streaks_track_job(spark: SparkSession, tables: str) -> DataFrame:
    return streaks_track(read_table(spark, tables, "plays_raw"))


def streaks_track_unmerged_job(spark: SparkSession, tables: str) -> DataFrame:
    return streaks_track(read_table(spark, tables, "plays_raw"), merge_equal_lengths=False)


def streaks_tracks_agg_job(spark: SparkSession, tables: str) -> DataFrame:
    return streaks_tracks_agg(read_table(spark, tables, "plays_raw"))


def streaks_artist_agg_job(spark: SparkSession, tables: str) -> DataFrame:
    return streaks_artist_agg(read_table(spark, tables, "plays_raw"))


def streaks_by_artist_job(spark: SparkSession, tables: str) -> DataFrame:
    return streaks_by_artist(read_table(spark, tables, "plays_raw"))


def streaks_tracks_agg_by_listener_job(spark: SparkSession, tables: str) -> DataFrame:
    return streaks_tracks_agg_by_listener(read_table(spark, tables, "plays_raw"))


def listening_islands_job(spark: SparkSession, tables: str) -> DataFrame:
    return listening_islands(read_table(spark, tables, "plays_raw"))


def listener_daily_streaks_job(spark: SparkSession, tables: str) -> DataFrame:
    return listener_daily_streaks(read_table(spark, tables, "plays_raw"))


# ---- SQL statements stating the same results over the input tables (DuckDB dialect) ----

_MONTH_IDX = "year(utc) * 12 + month(utc) - 1"
_DAY_IDX = "date_diff('day', DATE '1970-01-01', CAST(utc AS DATE))"
_MONTH_LABEL = "printf('%04d-%02d', {i} // 12, {i} % 12 + 1)"
_DAY_LABEL = "strftime(DATE '1970-01-01' + CAST({i} AS INTEGER), '%Y-%m-%d')"


def _timed(select: str, where: str) -> str:
    return f"(SELECT * FROM (SELECT {select}, {utc_sql('ts')} AS utc FROM plays_raw WHERE {where}) WHERE utc IS NOT NULL)"


def _chart_sql(key: str, key_col: str) -> str:
    return f"""
  SELECT {key}, idx, n, row_number() OVER (PARTITION BY idx ORDER BY n DESC, {key} ASC) AS rnk
  FROM (SELECT {key}, {_MONTH_IDX} AS idx, count(*) AS n
        FROM {_timed(f'{key_col} AS {key}', f'{key_col} IS NOT NULL')} GROUP BY ALL)
"""


STREAKS_ARTIST_SQL = f"""
WITH c AS ({_chart_sql('artist', 'master_metadata_album_artist_name')}),
t AS (SELECT artist, idx, lag(idx) OVER (PARTITION BY artist ORDER BY idx) AS prev FROM c WHERE rnk <= 10)
SELECT {_MONTH_LABEL.format(i='idx')} AS year_month, artist,
       CASE WHEN prev IS NULL THEN 'FIRST STREAM' WHEN idx - prev = 1 THEN 'STREAKS' ELSE 'NO STREAKS' END
       AS streak_status
FROM t
"""

_CHART_RUNS_SQL = f"""
WITH c AS ({_chart_sql('track', 'master_metadata_track_name')}),
t AS (SELECT track, idx, idx - row_number() OVER (PARTITION BY track ORDER BY idx) AS isl FROM c WHERE rnk <= 10),
r AS (SELECT track, isl, min(idx) AS s, max(idx) AS e, count(*) AS l FROM t GROUP BY track, isl)
"""

STREAKS_TRACK_SQL = _CHART_RUNS_SQL + f"""
SELECT track, CAST(l - 1 AS BIGINT) AS cnt_month_streaks,
       {_MONTH_LABEL.format(i='min(s)')} AS streak_date_start, {_MONTH_LABEL.format(i='max(e)')} AS streak_date_end
FROM r WHERE l >= 2 GROUP BY track, l
"""

STREAKS_TRACK_UNMERGED_SQL = _CHART_RUNS_SQL + f"""
SELECT track, CAST(l - 1 AS BIGINT) AS cnt_month_streaks,
       {_MONTH_LABEL.format(i='s')} AS streak_date_start, {_MONTH_LABEL.format(i='e')} AS streak_date_end
FROM r WHERE l >= 2
"""


def _ranked_sql(keys: str, select: str, where: str, key_out: str) -> str:
    def grain(name: str, idx: str, label: str) -> str:
        return f"""
  SELECT '{name}' AS period, {keys}, nth_streak, cnt_streaks,
         {label.format(i='(s + 1)')} AS streak_start_date, {label.format(i='e')} AS streak_end_date,
         CAST(row_number() OVER (PARTITION BY {keys} ORDER BY cnt_streaks DESC, nth_streak) AS BIGINT) AS streak_rank
  FROM (
    SELECT {keys}, s, e, CAST(l - 1 AS BIGINT) AS cnt_streaks,
           CAST(row_number() OVER (PARTITION BY {keys} ORDER BY s) AS BIGINT) AS nth_streak
    FROM (SELECT {keys}, isl, min(idx) AS s, max(idx) AS e, count(*) AS l
          FROM (SELECT {keys}, idx, idx - row_number() OVER (PARTITION BY {keys} ORDER BY idx) AS isl
                FROM (SELECT DISTINCT {keys}, {idx} AS idx FROM v))
          GROUP BY ALL HAVING count(*) >= 2))"""
    return f"""
WITH v AS {_timed(select, where)}
SELECT period, {key_out}, nth_streak, cnt_streaks, streak_start_date, streak_end_date, streak_rank FROM (
{grain('Monthly', _MONTH_IDX, _MONTH_LABEL)}
  UNION ALL
{grain('Daily', _DAY_IDX, _DAY_LABEL)}
)
"""


STREAKS_TRACKS_AGG_SQL = _ranked_sql(
    "track, artist", "master_metadata_track_name AS track, master_metadata_album_artist_name AS artist",
    "master_metadata_track_name IS NOT NULL", "track, artist")
STREAKS_BY_ARTIST_SQL = _ranked_sql(
    "artist", "master_metadata_album_artist_name AS artist", "master_metadata_album_artist_name IS NOT NULL", "artist")
STREAKS_TRACKS_AGG_BY_LISTENER_SQL = _ranked_sql(
    "username, track, artist",
    "username, master_metadata_track_name AS track, master_metadata_album_artist_name AS artist",
    "master_metadata_track_name IS NOT NULL", "username, track, artist")


def _shared_sql_grain(name: str, idx: str, label: str) -> str:
    # Written row by row, as defined: order pairs per title, then number the runs.
    return f"""
  SELECT '{name}' AS period, track, artist, nth_streak, cnt_streaks, streak_start_date, streak_end_date,
         CAST(row_number() OVER (PARTITION BY track ORDER BY cnt_streaks DESC, nth_streak, artist ASC NULLS FIRST)
              AS BIGINT) AS streak_rank
  FROM (
    SELECT track, artist, CAST(nth AS BIGINT) AS nth_streak, CAST(count(*) AS BIGINT) AS cnt_streaks,
           {label.format(i='min(idx)')} AS streak_start_date, {label.format(i='max(idx)')} AS streak_end_date
    FROM (
      SELECT *, dense_rank() OVER (PARTITION BY track ORDER BY grp) AS nth FROM (
        SELECT *, sum(CASE WHEN status <> 'STREAKS' THEN 1 ELSE 0 END)
                    OVER (PARTITION BY track ORDER BY idx, artist ASC NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
        FROM (
          SELECT *, CASE WHEN prev IS NULL THEN 'FIRST STREAM' WHEN idx - prev <= 1 THEN 'STREAKS'
                         ELSE 'NO STREAKS' END AS status
          FROM (SELECT track, artist, idx,
                       lag(idx) OVER (PARTITION BY track ORDER BY idx, artist ASC NULLS FIRST) AS prev
                FROM (SELECT DISTINCT track, artist, {idx} AS idx FROM v))))
      WHERE status = 'STREAKS')
    GROUP BY track, artist, nth)"""


STREAKS_ARTIST_AGG_SQL = f"""
WITH v AS {_timed('master_metadata_track_name AS track, master_metadata_album_artist_name AS artist',
                  'master_metadata_track_name IS NOT NULL')}
{_shared_sql_grain('Monthly', _MONTH_IDX, _MONTH_LABEL)}
UNION ALL
{_shared_sql_grain('Daily', _DAY_IDX, _DAY_LABEL)}
"""

LISTENING_ISLANDS_SQL = f"""
WITH v AS {_timed('username, master_metadata_album_artist_name AS artist', 'master_metadata_album_artist_name IS NOT NULL')},
m AS (SELECT username, artist, {_MONTH_IDX} AS idx, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT *, idx - row_number() OVER (PARTITION BY username, artist ORDER BY idx) AS isl FROM m)
SELECT username, artist, {_MONTH_LABEL.format(i='min(idx)')} AS run_start, {_MONTH_LABEL.format(i='max(idx)')} AS run_end,
       CAST(count(*) AS BIGINT) AS n_months, CAST(sum(n) AS BIGINT) AS n_plays
FROM t GROUP BY username, artist, isl
"""

LISTENER_DAILY_STREAKS_SQL = f"""
WITH v AS {_timed('username', 'ms_played > 0')},
d AS (SELECT DISTINCT username, {_DAY_IDX} AS idx FROM v),
last_m AS (SELECT max(idx) AS m FROM d),
t AS (SELECT *, idx - row_number() OVER (PARTITION BY username ORDER BY idx) AS isl FROM d),
r AS (SELECT username, min(idx) AS s, max(idx) AS e, count(*) AS l FROM t GROUP BY username, isl),
b AS (SELECT *, row_number() OVER (PARTITION BY username ORDER BY l DESC, s ASC) AS rk FROM r)
SELECT username, CAST(sum(l) AS BIGINT) AS active_days,
       CAST(max(l) FILTER (WHERE rk = 1) AS BIGINT) AS longest_streak,
       DATE '1970-01-01' + CAST(max(s) FILTER (WHERE rk = 1) AS INTEGER) AS longest_start,
       DATE '1970-01-01' + CAST(max(e) FILTER (WHERE rk = 1) AS INTEGER) AS longest_end,
       CAST(coalesce(max(l) FILTER (WHERE e = (SELECT m FROM last_m)), 0) AS BIGINT) AS current_streak
FROM b GROUP BY username
"""
