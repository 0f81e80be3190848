"""Charts: monthly and yearly top-k artists and tracks, and daily ranks within a month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import periods as P
from encore.operators.ranking import grouped_row_number
from encore.plans.plays import ARTIST, TITLE, timed_plays, utc_sql
from encore.tables import read_table

CHART_SIZE = 10


def _monthly_top(plays: DataFrame, part: Sequence[str], keys: Sequence[str], k: int) -> DataFrame:
    counts = (plays.groupBy(*part, P.period_index("utc", P.MONTHLY).alias("idx"), *keys)
              .agg(F.count(F.lit(1)).alias("n_plays")))
    ranked = P.top_k(counts, [*part, "idx"], [F.desc("n_plays"), *[F.asc(c) for c in keys]], k)
    return ranked.select(*part, P.period_label("idx", P.MONTHLY).alias("year_month"),
                         F.col("rank").cast("int").alias("rank"), *keys, "n_plays")


def monthly_top_artists(raw: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Top-k artists per UTC month by plays, ties by artist."""
    plays = timed_plays(raw, ARTIST).withColumnRenamed(ARTIST, "artist")
    return _monthly_top(plays, [], ["artist"], k)


def monthly_top_tracks(raw: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Top-k (title, artist) pairs per UTC month by plays, ties by title then artist."""
    plays = (timed_plays(raw, TITLE, ARTIST)
             .withColumnRenamed(TITLE, "track").withColumnRenamed(ARTIST, "artist"))
    return _monthly_top(plays, [], ["track", "artist"], k)


def monthly_top_artists_by_listener(raw: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Each listener's top-k artists per UTC month."""
    plays = timed_plays(raw, ARTIST).withColumnRenamed(ARTIST, "artist")
    out = _monthly_top(plays, ["username"], ["artist"], k)
    return out.select("username", "year_month", "rank", "artist", "n_plays")


def monthly_top_tracks_by_country(raw: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Top-k (title, artist) pairs per UTC month and connection country (NULL a country of its own)."""
    plays = (timed_plays(raw, TITLE, ARTIST)
             .withColumnRenamed(TITLE, "track").withColumnRenamed(ARTIST, "artist"))
    out = _monthly_top(plays, ["conn_country"], ["track", "artist"], k)
    return out.select("conn_country", "year_month", "rank", "track", "artist", "n_plays")


def _yearly_top(plays: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    sums = (plays.groupBy("username", F.year("utc").alias("year"), *keys)
            .agg((F.sum("ms_played") / 60000.0).alias("minutes"), F.count(F.lit(1)).alias("n_plays")))
    ranked = P.top_k(sums, ["username", "year"], [F.desc("minutes"), *[F.asc(c) for c in keys]], k)
    return ranked.select("username", "year", F.col("rank").cast("int").alias("rank"), *keys, "minutes", "n_plays")


def yearly_top_artists(raw: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Per listener and UTC calendar year to date, the top-k artists by minutes played."""
    plays = (timed_plays(raw, ARTIST).filter(F.col("ms_played") > 0).withColumnRenamed(ARTIST, "artist"))
    return _yearly_top(plays, ["artist"], k)


def yearly_top_tracks(raw: DataFrame, k: int = CHART_SIZE) -> DataFrame:
    """Per listener and UTC calendar year, the top-k (title, artist) pairs by minutes."""
    plays = (timed_plays(raw, TITLE, ARTIST).filter(F.col("ms_played") > 0)
             .withColumnRenamed(TITLE, "track").withColumnRenamed(ARTIST, "artist"))
    return _yearly_top(plays, ["track", "artist"], k)


def daily_rank_in_month(raw: DataFrame) -> DataFrame:
    """Rank of each day's play count of a (title, artist) among all daily counts of its month.

    A month holds a row per day and pair, so its rows are numbered in bounded slices rather
    than in one task per month.
    """
    plays = timed_plays(raw, TITLE).withColumnRenamed(TITLE, "track").withColumnRenamed(ARTIST, "artist")
    counts = (plays.groupBy(P.period_index("utc", P.DAILY).alias("idx"), "track", "artist")
              .agg(F.count(F.lit(1)).alias("cnt_stream"))
              .withColumn("month", F.year(F.date_from_unix_date("idx")) * 12 + F.month(F.date_from_unix_date("idx"))))
    ranked = grouped_row_number(counts, ["month"],
                                [F.desc("cnt_stream"), F.asc("idx"), F.asc_nulls_first("track"),
                                 F.asc_nulls_first("artist")],
                                out="rank_in_month")
    return ranked.select(P.period_label("idx", P.DAILY).alias("day"), "track", "artist", "cnt_stream",
                         "rank_in_month")


def monthly_top_artists_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_top_artists(read_table(spark, tables, "plays_raw"))


def monthly_top_tracks_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_top_tracks(read_table(spark, tables, "plays_raw"))


def monthly_top_artists_by_listener_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_top_artists_by_listener(read_table(spark, tables, "plays_raw"))


def monthly_top_tracks_by_country_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_top_tracks_by_country(read_table(spark, tables, "plays_raw"))


def yearly_top_artists_job(spark: SparkSession, tables: str) -> DataFrame:
    return yearly_top_artists(read_table(spark, tables, "plays_raw"))


def yearly_top_tracks_job(spark: SparkSession, tables: str) -> DataFrame:
    return yearly_top_tracks(read_table(spark, tables, "plays_raw"))


def daily_rank_in_month_job(spark: SparkSession, tables: str) -> DataFrame:
    return daily_rank_in_month(read_table(spark, tables, "plays_raw"))


# ---- SQL statements stating the same results over the input tables (DuckDB dialect) ----

def _timed(select: str, where: str) -> str:
    return f"(SELECT * FROM (SELECT {select}, {utc_sql('ts')} AS utc FROM plays_raw WHERE {where}) WHERE utc IS NOT NULL)"


def _monthly_top_sql(part: str, keys: str, select: str, where: str) -> str:
    part_by = f"{part}, " if part else ""
    return f"""
SELECT {part_by}strftime(utc_m, '%Y-%m') AS year_month, CAST(rnk AS INTEGER) AS rank, {keys}, n_plays FROM (
  SELECT *, row_number() OVER (PARTITION BY {part_by}utc_m ORDER BY n_plays DESC, {keys.replace(',', ' ASC,')} ASC) AS rnk
  FROM (SELECT {part_by}date_trunc('month', utc) AS utc_m, {keys}, CAST(count(*) AS BIGINT) AS n_plays
        FROM {_timed(select, where)} GROUP BY ALL))
WHERE rnk <= 10
"""


MONTHLY_TOP_ARTISTS_SQL = _monthly_top_sql(
    "", "artist", "master_metadata_album_artist_name AS artist", "master_metadata_album_artist_name IS NOT NULL")
MONTHLY_TOP_TRACKS_SQL = _monthly_top_sql(
    "", "track, artist", "master_metadata_track_name AS track, master_metadata_album_artist_name AS artist",
    "master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL")
MONTHLY_TOP_TRACKS_BY_COUNTRY_SQL = _monthly_top_sql(
    "conn_country", "track, artist",
    "conn_country, master_metadata_track_name AS track, master_metadata_album_artist_name AS artist",
    "master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL")
MONTHLY_TOP_ARTISTS_BY_LISTENER_SQL = _monthly_top_sql(
    "username", "artist", "username, master_metadata_album_artist_name AS artist",
    "master_metadata_album_artist_name IS NOT NULL")


def _yearly_top_sql(keys: str, select: str, where: str) -> str:
    return f"""
SELECT username, year, CAST(rnk AS INTEGER) AS rank, {keys}, minutes, n_plays FROM (
  SELECT *, row_number() OVER (PARTITION BY username, year ORDER BY minutes DESC, {keys.replace(',', ' ASC,')} ASC) AS rnk
  FROM (SELECT username, CAST(year(utc) AS INTEGER) AS year, {keys}, sum(ms_played) / 60000.0 AS minutes,
               CAST(count(*) AS BIGINT) AS n_plays
        FROM {_timed('username, ms_played, ' + select, where + ' AND ms_played > 0')} GROUP BY ALL))
WHERE rnk <= 10
"""


YEARLY_TOP_ARTISTS_SQL = _yearly_top_sql(
    "artist", "master_metadata_album_artist_name AS artist", "master_metadata_album_artist_name IS NOT NULL")
YEARLY_TOP_TRACKS_SQL = _yearly_top_sql(
    "track, artist", "master_metadata_track_name AS track, master_metadata_album_artist_name AS artist",
    "master_metadata_track_name IS NOT NULL AND master_metadata_album_artist_name IS NOT NULL")

DAILY_RANK_IN_MONTH_SQL = f"""
SELECT strftime(d, '%Y-%m-%d') AS day, track, artist, cnt_stream,
       CAST(row_number() OVER (PARTITION BY date_trunc('month', d)
            ORDER BY cnt_stream DESC, d ASC, track ASC NULLS FIRST, artist ASC NULLS FIRST) AS BIGINT) AS rank_in_month
FROM (SELECT CAST(utc AS DATE) AS d, track, artist, CAST(count(*) AS BIGINT) AS cnt_stream
      FROM {_timed('master_metadata_track_name AS track, master_metadata_album_artist_name AS artist',
                   'master_metadata_track_name IS NOT NULL')} GROUP BY ALL)
"""
