"""Per-listener sequences of plays: sessions separated by pauses, and platform switches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import times
from encore.operators.ranking import grouped_lag, grouped_lag_and_running_sum
from encore.plans.plays import timed_plays, utc_sql
from encore.tables import read_table

SESSION_GAP_MINUTES = 30


def listening_sessions(raw: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per listener, sessions of plays whose timestamps are at most `gap_minutes` apart.

    Plays need a parseable ts; every kind counts, repeated rows too. A listener's plays can be a
    large share of all plays, so the previous play and the running session number are computed
    across range slices of (username, time) rather than in one task per listener. Output:
    username, session_start and session_end (UTC), n_plays and minutes (ms_played above 0).
    """
    plays = timed_plays(raw).select("username", "utc", "ms_played")
    gap = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    starts = F.col("prev_utc").isNull() | (F.col("utc") > F.col("prev_utc") + gap)
    numbered = grouped_lag_and_running_sum(plays, ["username"], ["utc"], "utc", starts, "prev_utc", "session")
    return (numbered.groupBy("username", "session")
            .agg(F.min("utc").alias("session_start"), F.max("utc").alias("session_end"),
                 F.count(F.lit(1)).alias("n_plays"),
                 (F.coalesce(F.sum(F.when(F.col("ms_played") > 0, F.col("ms_played"))), F.lit(0)) / 60000.0)
                 .alias("minutes"))
            .drop("session"))


def platform_switches(raw: DataFrame) -> DataFrame:
    """Per listener and UTC month: plays, and plays made on another platform than the
    listener's previous play. NULL is a platform of its own, plays at one instant are taken in
    platform order, and a listener's first play is no switch. The previous play is found across
    range slices of (username, time), as for sessions."""
    plays = (timed_plays(raw).select("username", "utc", "platform")
             .withColumn("_p", F.struct(F.col("platform").alias("platform"))))
    prev = grouped_lag(plays, ["username"], ["utc", "platform"], "_p", "_prev")
    switch = F.col("_prev").isNotNull() & ~F.col("platform").eqNullSafe(F.col("_prev.platform"))
    return (prev.groupBy("username", times.month_label("utc").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("n_plays"), F.count_if(switch).alias("n_switches")))


def platform_switches_job(spark: SparkSession, tables: str) -> DataFrame:
    return platform_switches(read_table(spark, tables, "plays_raw"))


def listening_sessions_job(spark: SparkSession, tables: str) -> DataFrame:
    return listening_sessions(read_table(spark, tables, "plays_raw"))


LISTENING_SESSIONS_SQL = f"""
WITH p AS (SELECT username, utc, ms_played FROM (SELECT *, {utc_sql('ts')} AS utc FROM plays_raw) WHERE utc IS NOT NULL),
l AS (SELECT *, lag(utc) OVER (PARTITION BY username ORDER BY utc) AS prev FROM p),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(utc) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY username ORDER BY utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
      FROM l)
SELECT username, min(utc) AS session_start, max(utc) AS session_end, CAST(count(*) AS BIGINT) AS n_plays,
       coalesce(sum(ms_played) FILTER (WHERE ms_played > 0), 0) / 60000.0 AS minutes
FROM s GROUP BY username, session
"""

PLATFORM_SWITCHES_SQL = f"""
WITH p AS (SELECT username, utc, platform FROM (SELECT *, {utc_sql('ts')} AS utc FROM plays_raw) WHERE utc IS NOT NULL),
l AS (SELECT *, row_number() OVER w > 1 AS has_prev, lag(platform) OVER w AS prev FROM p
      WINDOW w AS (PARTITION BY username ORDER BY utc, platform NULLS FIRST))
SELECT username, strftime(utc, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(*) FILTER (WHERE has_prev AND platform IS DISTINCT FROM prev) AS BIGINT) AS n_switches
FROM l GROUP BY 1, 2
"""
