"""Lifecycle of artists, tracks and listeners: first stream, active, churn and reactivation.

Two views of the same plays. The period view (`churn_*`) has one row per key and active
period, so CHURN marks the period in which listening resumed after a gap. The snapshot view
(`*_snapshot`) has one row per key and month from the key's first month to the latest month
in the data, so idle months appear as CHURN, then INACTIVE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators import periods as P
from encore.plans.plays import ARTIST, TITLE, timed_plays, utc_sql
from encore.tables import read_table


def period_churn(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Status per key and active month and day, both grains in one table."""
    return (P.lifecycle_status(P.active_periods(plays, keys), [*keys, "period"])
            .select("period", P.grain_label("idx").alias("year_month"), *keys,
                    F.col("status").alias("final_status")))


def churn_artist(raw: DataFrame, offset_hours: int = 0) -> DataFrame:
    """Lifecycle status of each artist in every UTC month and day it was played."""
    plays = timed_plays(raw, ARTIST, offset_hours=offset_hours).withColumnRenamed(ARTIST, "artist_name")
    return period_churn(plays, ["artist_name"])


def churn_tracks(raw: DataFrame, offset_hours: int = 0) -> DataFrame:
    """Lifecycle status per (title, artist); a NULL title is a key value of its own."""
    plays = (timed_plays(raw, ARTIST, offset_hours=offset_hours)
             .withColumnRenamed(TITLE, "track_name").withColumnRenamed(ARTIST, "artist_name"))
    return period_churn(plays, ["track_name", "artist_name"])


def churn_artist_by_listener(raw: DataFrame, offset_hours: int = 0) -> DataFrame:
    """churn_artist per listener: key (username, artist)."""
    plays = timed_plays(raw, ARTIST, offset_hours=offset_hours).withColumnRenamed(ARTIST, "artist_name")
    return period_churn(plays, ["username", "artist_name"])


def latest_month(plays: DataFrame, as_of: str | None = None) -> Column:
    """The month the snapshot runs to: `as_of` ('yyyy-MM') when given, else the latest UTC month
    of `plays` (which carry `utc`) as a scalar subquery."""
    if as_of:
        return F.lit(int(as_of[:4]) * 12 + int(as_of[5:7]) - 1)
    return plays.select(F.max(P.period_index("utc", P.MONTHLY))).scalar()


def month_snapshot(plays: DataFrame, keys: Sequence[str], as_of: Column) -> DataFrame:
    """One status per key and month from its first active month to `as_of`; n_plays per month."""
    monthly = P.period_counts(plays, keys, P.MONTHLY)
    snap = P.monthly_snapshot(monthly, keys, as_of, n="n")
    return snap.select(P.period_label("idx", P.MONTHLY).alias("year_month"), *keys, "status", "n_plays")


def churn_monthly_snapshot(raw: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per artist, a status for every month from its first play to the latest month in the data
    (or to `as_of`; plays after it are left out)."""
    plays = timed_plays(raw, ARTIST).withColumnRenamed(ARTIST, "artist_name")
    if as_of:
        plays = plays.filter(P.period_index("utc", P.MONTHLY) <= latest_month(plays, as_of))
    return month_snapshot(plays, ["artist_name"], latest_month(plays, as_of)).drop("n_plays")


def churn_track_snapshot(raw: DataFrame) -> DataFrame:
    """Per (title, artist), a status for every month; as_of counts plays of any title."""
    valid = timed_plays(raw, ARTIST)
    plays = (valid.filter(F.col(TITLE).isNotNull())
             .withColumnRenamed(TITLE, "track_name").withColumnRenamed(ARTIST, "artist_name"))
    return month_snapshot(plays, ["track_name", "artist_name"], latest_month(valid)).drop("n_plays")


def churn_snapshot_by_listener(raw: DataFrame) -> DataFrame:
    """Per (username, artist), a status for every month up to the latest month of all plays."""
    plays = timed_plays(raw, ARTIST).withColumnRenamed(ARTIST, "artist_name")
    return month_snapshot(plays, ["username", "artist_name"], latest_month(plays)).drop("n_plays")


def listener_churn_snapshot(raw: DataFrame, as_of: str | None = None) -> DataFrame:
    """Per listener, a monthly activity status and play count; plays of any kind count."""
    plays = timed_plays(raw)
    if as_of:
        plays = plays.filter(P.period_index("utc", P.MONTHLY) <= latest_month(plays, as_of))
    return month_snapshot(plays, ["username"], latest_month(plays, as_of))


def churn_status_summary(snapshot: DataFrame) -> DataFrame:
    """Per month, the number of artists in each status of the monthly snapshot."""
    def n(status: str) -> Column:
        return F.count_if(F.col("status") == status).alias("n_" + status.lower().replace(" ", "_"))
    return (snapshot.groupBy("year_month")
            .agg(n(P.FIRST_STREAM), n(P.ACTIVE), n(P.REACTIVATED), n(P.CHURN), n(P.INACTIVE),
                 F.count(F.lit(1)).alias("n_artists")))


def monthly_retention_cohorts(raw: DataFrame) -> DataFrame:
    """Per cohort (the UTC month of a listener's first play) and months since: listeners active.

    Plays of any kind with a parseable ts count. retention is the active share of the cohort;
    only (cohort, month) pairs with an active listener have rows. One row per listener and
    month feeds a window over that listener's months, so no window sees raw plays.
    """
    months = timed_plays(raw).select("username", P.period_index("utc", P.MONTHLY).alias("idx")).distinct()
    first = F.min("idx").over(Window.partitionBy("username"))
    tagged = months.withColumn("cohort", first).withColumn("months_since", (F.col("idx") - F.col("cohort")).cast("int"))
    active = tagged.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("n_active"))
    size = Window.partitionBy("cohort")
    return (active
            .withColumn("cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("n_active"))).over(size))
            .select(P.period_label("cohort", P.MONTHLY).alias("cohort_month"), "months_since", "n_active",
                    "cohort_size", (F.col("n_active") / F.col("cohort_size")).alias("retention")))


def churn_artist_job(spark: SparkSession, tables: str) -> DataFrame:
    return churn_artist(read_table(spark, tables, "plays_raw"))


def churn_tracks_job(spark: SparkSession, tables: str) -> DataFrame:
    return churn_tracks(read_table(spark, tables, "plays_raw"))


def churn_artist_by_listener_job(spark: SparkSession, tables: str) -> DataFrame:
    return churn_artist_by_listener(read_table(spark, tables, "plays_raw"))


def churn_monthly_snapshot_job(spark: SparkSession, tables: str) -> DataFrame:
    return churn_monthly_snapshot(read_table(spark, tables, "plays_raw"))


def churn_track_snapshot_job(spark: SparkSession, tables: str) -> DataFrame:
    return churn_track_snapshot(read_table(spark, tables, "plays_raw"))


def churn_snapshot_by_listener_job(spark: SparkSession, tables: str) -> DataFrame:
    return churn_snapshot_by_listener(read_table(spark, tables, "plays_raw"))


def listener_churn_snapshot_job(spark: SparkSession, tables: str) -> DataFrame:
    return listener_churn_snapshot(read_table(spark, tables, "plays_raw"))


def monthly_retention_cohorts_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_retention_cohorts(read_table(spark, tables, "plays_raw"))


def churn_status_summary_job(spark: SparkSession, tables: str) -> DataFrame:
    return churn_status_summary(churn_monthly_snapshot(read_table(spark, tables, "plays_raw")))


# ---- SQL statements stating the same results over the input tables (DuckDB dialect) ----

_STATUS_CASE = ("CASE WHEN prev IS NULL THEN 'FIRST STREAM' WHEN idx - prev > 1 THEN 'CHURN' "
                "WHEN prev - prev2 > 1 THEN 'REACTIVATED' ELSE 'ACTIVE' END")


def _period_churn_sql(keys: str, select_keys: str, where: str) -> str:
    return f"""
WITH p AS (
  SELECT {select_keys}, {utc_sql('ts')} AS utc FROM plays_raw WHERE {where}
), v AS (SELECT * FROM p WHERE utc IS NOT NULL),
m AS (SELECT DISTINCT {keys}, year(utc) * 12 + month(utc) - 1 AS idx, strftime(utc, '%Y-%m') AS label FROM v),
d AS (SELECT DISTINCT {keys}, date_diff('day', DATE '1970-01-01', CAST(utc AS DATE)) AS idx,
             strftime(utc, '%Y-%m-%d') AS label FROM v),
g AS (
  SELECT 'Monthly' AS period, *, lag(idx) OVER w AS prev, lag(idx, 2) OVER w AS prev2 FROM m
  WINDOW w AS (PARTITION BY {keys} ORDER BY idx)
  UNION ALL
  SELECT 'Daily' AS period, *, lag(idx) OVER w AS prev, lag(idx, 2) OVER w AS prev2 FROM d
  WINDOW w AS (PARTITION BY {keys} ORDER BY idx)
)
SELECT period, label AS year_month, {keys}, {_STATUS_CASE} AS final_status FROM g
"""


CHURN_ARTIST_SQL = _period_churn_sql(
    "artist_name", "master_metadata_album_artist_name AS artist_name",
    "master_metadata_album_artist_name IS NOT NULL")
CHURN_TRACKS_SQL = _period_churn_sql(
    "track_name, artist_name",
    "master_metadata_track_name AS track_name, master_metadata_album_artist_name AS artist_name",
    "master_metadata_album_artist_name IS NOT NULL")
CHURN_ARTIST_BY_LISTENER_SQL = _period_churn_sql(
    "username, artist_name", "username, master_metadata_album_artist_name AS artist_name",
    "master_metadata_album_artist_name IS NOT NULL")


def _snapshot_sql(keys: str, select_keys: str, where: str, key_filter: str = "TRUE", with_n: bool = False) -> str:
    n_col = ", CAST(coalesce(a.n, 0) AS BIGINT) AS n_plays" if with_n else ""
    return f"""
WITH p AS (
  SELECT {select_keys}, {utc_sql('ts')} AS utc FROM plays_raw WHERE {where}
), v AS (SELECT * FROM p WHERE utc IS NOT NULL),
k AS (SELECT * FROM v WHERE {key_filter}),
act AS (SELECT {keys}, year(utc) * 12 + month(utc) - 1 AS idx, count(*) AS n FROM k GROUP BY ALL),
last_m AS (SELECT max(year(utc) * 12 + month(utc) - 1) AS m FROM v),
firsts AS (SELECT {keys}, min(idx) AS f FROM act GROUP BY ALL),
cal AS (SELECT firsts.*, unnest(range(f, (SELECT m FROM last_m) + 1)) AS idx FROM firsts),
j AS (
  SELECT cal.*, a.n IS NOT NULL AS active, a.n AS n FROM cal
  LEFT JOIN act a USING ({keys}, idx)
),
s AS (SELECT *, lag(active) OVER (PARTITION BY {keys} ORDER BY idx) AS prev_active FROM j)
SELECT printf('%04d-%02d', idx // 12, idx % 12 + 1) AS year_month, {keys},
       CASE WHEN active AND prev_active IS NULL THEN 'FIRST STREAM'
            WHEN active AND prev_active THEN 'ACTIVE'
            WHEN active THEN 'REACTIVATED'
            WHEN prev_active THEN 'CHURN' ELSE 'INACTIVE' END AS status{n_col.replace('a.n', 'n')}
FROM s
"""


CHURN_MONTHLY_SNAPSHOT_SQL = _snapshot_sql(
    "artist_name", "master_metadata_album_artist_name AS artist_name",
    "master_metadata_album_artist_name IS NOT NULL")
CHURN_TRACK_SNAPSHOT_SQL = _snapshot_sql(
    "track_name, artist_name",
    "master_metadata_track_name AS track_name, master_metadata_album_artist_name AS artist_name",
    "master_metadata_album_artist_name IS NOT NULL", key_filter="track_name IS NOT NULL")
CHURN_SNAPSHOT_BY_LISTENER_SQL = _snapshot_sql(
    "username, artist_name", "username, master_metadata_album_artist_name AS artist_name",
    "master_metadata_album_artist_name IS NOT NULL")
LISTENER_CHURN_SNAPSHOT_SQL = _snapshot_sql("username", "username", "TRUE", with_n=True)

CHURN_STATUS_SUMMARY_SQL = f"""
WITH snap AS ({CHURN_MONTHLY_SNAPSHOT_SQL})
SELECT year_month,
       CAST(count(*) FILTER (WHERE status = 'FIRST STREAM') AS BIGINT) AS n_first_stream,
       CAST(count(*) FILTER (WHERE status = 'ACTIVE') AS BIGINT) AS n_active,
       CAST(count(*) FILTER (WHERE status = 'REACTIVATED') AS BIGINT) AS n_reactivated,
       CAST(count(*) FILTER (WHERE status = 'CHURN') AS BIGINT) AS n_churn,
       CAST(count(*) FILTER (WHERE status = 'INACTIVE') AS BIGINT) AS n_inactive,
       CAST(count(*) AS BIGINT) AS n_artists
FROM snap GROUP BY year_month
"""

MONTHLY_RETENTION_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT username, year(utc) * 12 + month(utc) - 1 AS idx
           FROM (SELECT username, {utc_sql('ts')} AS utc FROM plays_raw) WHERE utc IS NOT NULL),
c AS (SELECT username, idx, min(idx) OVER (PARTITION BY username) AS cohort FROM m),
a AS (SELECT cohort, CAST(idx - cohort AS INTEGER) AS months_since, CAST(count(*) AS BIGINT) AS n_active
      FROM c GROUP BY ALL)
SELECT printf('%04d-%02d', cohort // 12, cohort % 12 + 1) AS cohort_month, months_since, n_active,
       max(n_active) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS cohort_size,
       n_active / max(n_active) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort) AS retention
FROM a
"""
