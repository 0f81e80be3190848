"""Listening totals: plays, listeners and minutes per period, artist, show, platform and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import times
from encore.operators import periods as P
from encore.plans import normalize
from encore.plans.plays import ALBUM, ARTIST, TITLE, timed_plays, utc_sql
from encore.sources import library
from encore.tables import read_table


def _positive_minutes() -> F.Column:
    """Minutes over plays with ms_played above 0; 0.0 when there are none."""
    return (F.coalesce(F.sum(F.when(F.col("ms_played") > 0, F.col("ms_played"))), F.lit(0)) / 60000.0)


def monthly_play_counts(raw: DataFrame) -> DataFrame:
    """Plays, distinct listeners and milliseconds per UTC month and artist."""
    plays = timed_plays(raw, ARTIST).withColumnRenamed(ARTIST, "artist")
    return (plays.groupBy(times.month_label("utc").alias("year_month"), "artist")
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 F.countDistinct("username").alias("n_listeners"),
                 F.sum("ms_played").cast("bigint").alias("ms_played")))


def daily_listening_totals(raw: DataFrame) -> DataFrame:
    """Per listener and UTC day: plays, music plays, minutes and distinct tracks."""
    plays = timed_plays(raw)
    return (plays.groupBy("username", F.to_date("utc").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 F.count("track_uri").alias("n_music"),
                 _positive_minutes().alias("minutes"),
                 F.countDistinct("track_uri").alias("n_tracks")))


def monthly_active_listeners(raw: DataFrame) -> DataFrame:
    """Per UTC month: listeners, listeners whose first play falls in it, and plays."""
    plays = timed_plays(raw).select("username", P.period_index("utc", P.MONTHLY).alias("idx"))
    per_user_month = plays.groupBy("username", "idx").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy("username")
    tagged = per_user_month.withColumn("is_new", F.col("idx") == F.min("idx").over(first))
    return (tagged.groupBy("idx")
            .agg(F.count(F.lit(1)).alias("n_listeners"),
                 F.count_if("is_new").alias("n_new_listeners"),
                 F.sum("n").cast("bigint").alias("n_plays"))
            .select(P.period_label("idx", P.MONTHLY).alias("year_month"), "n_listeners", "n_new_listeners", "n_plays"))


def hourly_listening_profile(raw: DataFrame, offset_hours: int = times.LOCAL_OFFSET_HOURS) -> DataFrame:
    """Per listener, local weekday (1 Monday to 7 Sunday) and hour: plays and minutes."""
    plays = timed_plays(raw).filter(F.col("ms_played") != 0)
    local = times.shift_hours("utc", offset_hours)
    return (plays.groupBy("username", (F.weekday(local) + 1).alias("weekday"), F.hour(local).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_plays"), (F.sum("ms_played") / 60000.0).alias("minutes")))


def show_listening_time(raw: DataFrame) -> DataFrame:
    """Per podcast show and UTC month: plays, listeners, minutes and distinct episodes."""
    plays = timed_plays(raw, "episode_show_name")
    return (plays.groupBy("episode_show_name", times.month_label("utc").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("n_plays"),
                 F.countDistinct("username").alias("n_listeners"),
                 _positive_minutes().alias("minutes"),
                 F.countDistinct("episode_uri").alias("n_episodes")))


def platform_monthly_usage(raw: DataFrame) -> DataFrame:
    """Per UTC month and platform: plays, listeners and the platform's share of the month."""
    plays = timed_plays(raw)
    per = (plays.groupBy(times.month_label("utc").alias("year_month"), "platform")
           .agg(F.count(F.lit(1)).alias("n_plays"), F.countDistinct("username").alias("n_listeners")))
    month = Window.partitionBy("year_month")
    return per.withColumn("share", F.col("n_plays") / F.sum("n_plays").over(month))


def monthly_new_artists(raw: DataFrame) -> DataFrame:
    """Per listener and month: artists played for the first time, and distinct artists played."""
    plays = timed_plays(raw, ARTIST)
    ua = plays.select("username", F.col(ARTIST).alias("artist"),
                      P.period_index("utc", P.MONTHLY).alias("idx")).distinct()
    first = Window.partitionBy("username", "artist")
    return (ua.withColumn("is_new", F.col("idx") == F.min("idx").over(first))
            .groupBy("username", "idx")
            .agg(F.count_if("is_new").alias("n_new_artists"), F.count(F.lit(1)).alias("n_artists"))
            .select("username", P.period_label("idx", P.MONTHLY).alias("year_month"), "n_new_artists", "n_artists"))


def library_match_rate(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Per listener: music plays whose artist, album and track are saved in their own library.

    Plays are first reduced to counts per (username, artist, album, title), so the three
    lookups join distinct name combinations rather than individual plays.
    """
    combos = (raw.filter(F.col(ARTIST).isNotNull())
              .groupBy("username", F.col(ARTIST).alias("artist"), F.col(ALBUM).alias("album"),
                       F.col(TITLE).alias("track"))
              .agg(F.count(F.lit(1)).alias("n")))
    artists = (library.owned_entries(exports, "artists", ["name"])
               .select("username", F.col("name").alias("artist"), F.lit(True).alias("artist_saved")))
    albums = (library.owned_entries(exports, "albums", ["artist", "album"])
              .withColumn("album_saved", F.lit(True)))
    tracks = (library.owned_entries(exports, "tracks", ["artist", "album", "track"])
              .withColumn("track_saved", F.lit(True)))
    joined = (combos.join(artists, ["username", "artist"], "left")
              .join(albums, ["username", "artist", "album"], "left")
              .join(tracks, ["username", "artist", "album", "track"], "left"))

    def n_if(flag: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(flag), F.col("n"))), F.lit(0)).cast("bigint")
    return (joined.groupBy("username")
            .agg(F.sum("n").cast("bigint").alias("n_plays"),
                 n_if("artist_saved").alias("n_artist_saved"),
                 n_if("album_saved").alias("n_album_saved"),
                 n_if("track_saved").alias("n_track_saved"))
            .withColumn("share_track_saved", F.col("n_track_saved") / F.col("n_plays")))


def monthly_attribute_profile(raw: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per listener and month: play-weighted mean energy, danceability, valence and tempo.

    Plays are reduced to counts per (username, month, track) before the attribute join.
    """
    plays = timed_plays(raw, "track_uri").filter(F.col("ms_played") > 0)
    counts = (plays.groupBy("username", P.period_index("utc", P.MONTHLY).alias("idx"), "track_uri")
              .agg(F.count(F.lit(1)).alias("n")))
    latest = normalize.latest_attributes(attributes).select("track_uri", "energy", "danceability", "valence", "tempo")
    joined = counts.join(latest, "track_uri", "inner")

    def wavg(value: F.Column) -> F.Column:
        return (F.sum(value * F.col("n")) / F.sum(F.when(value.isNotNull(), F.col("n"))))
    tempo = F.when(F.col("tempo") > 0, F.col("tempo"))
    return (joined.groupBy("username", "idx")
            .agg(F.sum("n").cast("bigint").alias("n_plays"),
                 wavg(F.col("energy")).alias("avg_energy"),
                 wavg(F.col("danceability")).alias("avg_danceability"),
                 wavg(F.col("valence")).alias("avg_valence"),
                 wavg(tempo).alias("avg_tempo"))
            .select("username", P.period_label("idx", P.MONTHLY).alias("year_month"), "n_plays",
                    "avg_energy", "avg_danceability", "avg_valence", "avg_tempo"))


def offline_share(raw: DataFrame) -> DataFrame:
    """Per listener and UTC month: plays, plays made offline, their share, and the mean hours
    from an offline play (offline_timestamp, epoch seconds) to its report (ts). Offline times
    outside the epoch-second range, such as milliseconds, are left out of the mean."""
    plays = timed_plays(raw)
    off = F.col("offline_timestamp")
    valid_off = F.col("offline") & off.between(0, times.MAX_EPOCH_SECOND)
    delay = F.when(valid_off, (times.epoch_seconds("utc") - off) / 3600.0)
    return (plays.groupBy("username", times.month_label("utc").alias("year_month"))
            .agg(F.count(F.lit(1)).alias("n_plays"), F.count_if(F.col("offline")).alias("n_offline"),
                 F.avg(delay).alias("avg_report_delay_hours"))
            .withColumn("offline_share", F.col("n_offline") / F.col("n_plays")))


def offline_share_job(spark: SparkSession, tables: str) -> DataFrame:
    return offline_share(read_table(spark, tables, "plays_raw"))


def monthly_play_counts_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_play_counts(read_table(spark, tables, "plays_raw"))


def daily_listening_totals_job(spark: SparkSession, tables: str) -> DataFrame:
    return daily_listening_totals(read_table(spark, tables, "plays_raw"))


def monthly_active_listeners_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_active_listeners(read_table(spark, tables, "plays_raw"))


def hourly_listening_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    return hourly_listening_profile(read_table(spark, tables, "plays_raw"))


def show_listening_time_job(spark: SparkSession, tables: str) -> DataFrame:
    return show_listening_time(read_table(spark, tables, "plays_raw"))


def platform_monthly_usage_job(spark: SparkSession, tables: str) -> DataFrame:
    return platform_monthly_usage(read_table(spark, tables, "plays_raw"))


def monthly_new_artists_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_new_artists(read_table(spark, tables, "plays_raw"))


def library_match_rate_job(spark: SparkSession, tables: str) -> DataFrame:
    return library_match_rate(read_table(spark, tables, "plays_raw"), read_table(spark, tables, "library_exports"))


def monthly_attribute_profile_job(spark: SparkSession, tables: str) -> DataFrame:
    return monthly_attribute_profile(read_table(spark, tables, "plays_raw"),
                                     read_table(spark, tables, "track_attributes"))


# ---- SQL statements stating the same results over the input tables (DuckDB dialect) ----

_V = f"(SELECT * FROM (SELECT *, {utc_sql('ts')} AS utc FROM plays_raw) WHERE utc IS NOT NULL)"

MONTHLY_PLAY_COUNTS_SQL = f"""
SELECT strftime(utc, '%Y-%m') AS year_month, master_metadata_album_artist_name AS artist,
       CAST(count(*) AS BIGINT) AS n_plays, CAST(count(DISTINCT username) AS BIGINT) AS n_listeners,
       CAST(sum(ms_played) AS BIGINT) AS ms_played
FROM {_V} WHERE master_metadata_album_artist_name IS NOT NULL GROUP BY 1, 2
"""

DAILY_LISTENING_TOTALS_SQL = f"""
SELECT username, CAST(utc AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(track_uri) AS BIGINT) AS n_music,
       coalesce(sum(ms_played) FILTER (WHERE ms_played > 0), 0) / 60000.0 AS minutes,
       CAST(count(DISTINCT track_uri) AS BIGINT) AS n_tracks
FROM {_V} GROUP BY 1, 2
"""

MONTHLY_ACTIVE_LISTENERS_SQL = f"""
WITH v AS (SELECT username, strftime(utc, '%Y-%m') AS ym FROM {_V}),
f AS (SELECT username, min(ym) AS first_ym FROM v GROUP BY 1)
SELECT ym AS year_month, CAST(count(DISTINCT username) AS BIGINT) AS n_listeners,
       CAST((SELECT count(*) FROM f WHERE f.first_ym = v.ym) AS BIGINT) AS n_new_listeners,
       CAST(count(*) AS BIGINT) AS n_plays
FROM v GROUP BY ym
"""

HOURLY_LISTENING_PROFILE_SQL = f"""
SELECT username, CAST(isodow(utc + INTERVAL 7 HOUR) AS INTEGER) AS weekday,
       CAST(hour(utc + INTERVAL 7 HOUR) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_plays, sum(ms_played) / 60000.0 AS minutes
FROM {_V} WHERE ms_played <> 0 GROUP BY 1, 2, 3
"""

SHOW_LISTENING_TIME_SQL = f"""
SELECT episode_show_name, strftime(utc, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(DISTINCT username) AS BIGINT) AS n_listeners,
       coalesce(sum(ms_played) FILTER (WHERE ms_played > 0), 0) / 60000.0 AS minutes,
       CAST(count(DISTINCT episode_uri) AS BIGINT) AS n_episodes
FROM {_V} WHERE episode_show_name IS NOT NULL GROUP BY 1, 2
"""

PLATFORM_MONTHLY_USAGE_SQL = f"""
SELECT year_month, platform, n_plays, n_listeners, n_plays / sum(n_plays) OVER (PARTITION BY year_month) AS share
FROM (SELECT strftime(utc, '%Y-%m') AS year_month, platform, CAST(count(*) AS BIGINT) AS n_plays,
             CAST(count(DISTINCT username) AS BIGINT) AS n_listeners FROM {_V} GROUP BY 1, 2)
"""

MONTHLY_NEW_ARTISTS_SQL = f"""
WITH ua AS (SELECT DISTINCT username, master_metadata_album_artist_name AS artist, strftime(utc, '%Y-%m') AS ym
            FROM {_V} WHERE master_metadata_album_artist_name IS NOT NULL),
f AS (SELECT *, min(ym) OVER (PARTITION BY username, artist) AS first_ym FROM ua)
SELECT username, ym AS year_month, CAST(count(*) FILTER (WHERE ym = first_ym) AS BIGINT) AS n_new_artists,
       CAST(count(*) AS BIGINT) AS n_artists
FROM f GROUP BY 1, 2
"""

LIBRARY_MATCH_RATE_SQL = """
WITH ar AS (SELECT DISTINCT username, a.name AS artist FROM (SELECT username, unnest(artists) AS a FROM library_exports)),
al AS (SELECT DISTINCT username, a.artist, a.album FROM (SELECT username, unnest(albums) AS a FROM library_exports)),
tr AS (SELECT DISTINCT username, a.artist, a.album, a.track FROM (SELECT username, unnest(tracks) AS a FROM library_exports)),
p AS (SELECT username, master_metadata_album_artist_name AS artist, master_metadata_album_album_name AS album,
             master_metadata_track_name AS track FROM plays_raw WHERE master_metadata_album_artist_name IS NOT NULL)
SELECT username, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM ar WHERE ar.username = p.username AND ar.artist = p.artist)) AS BIGINT)
         AS n_artist_saved,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM al WHERE al.username = p.username AND al.artist = p.artist
                                             AND al.album = p.album)) AS BIGINT) AS n_album_saved,
       CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tr WHERE tr.username = p.username AND tr.artist = p.artist
                                             AND tr.album = p.album AND tr.track = p.track)) AS BIGINT) AS n_track_saved,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM tr WHERE tr.username = p.username AND tr.artist = p.artist
                                        AND tr.album = p.album AND tr.track = p.track)) / count(*) AS share_track_saved
FROM p GROUP BY username
"""

MONTHLY_ATTRIBUTE_PROFILE_SQL = f"""
WITH a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY track_uri ORDER BY fetched_at DESC) AS rn
                          FROM track_attributes) WHERE rn = 1),
p AS (SELECT username, strftime(utc, '%Y-%m') AS year_month, track_uri, count(*) AS n FROM {_V}
      WHERE track_uri IS NOT NULL AND ms_played > 0 GROUP BY ALL)
SELECT username, year_month, CAST(sum(n) AS BIGINT) AS n_plays,
       sum(energy * n) / sum(n) FILTER (WHERE energy IS NOT NULL) AS avg_energy,
       sum(danceability * n) / sum(n) FILTER (WHERE danceability IS NOT NULL) AS avg_danceability,
       sum(valence * n) / sum(n) FILTER (WHERE valence IS NOT NULL) AS avg_valence,
       sum(tempo * n) FILTER (WHERE tempo > 0) / sum(n) FILTER (WHERE tempo > 0) AS avg_tempo
FROM p JOIN a USING (track_uri) GROUP BY 1, 2
"""

OFFLINE_SHARE_SQL = f"""
SELECT username, strftime(utc, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS n_plays,
       CAST(count(*) FILTER (WHERE offline) AS BIGINT) AS n_offline,
       avg((epoch(utc) - offline_timestamp) / 3600.0)
         FILTER (WHERE offline AND offline_timestamp BETWEEN 0 AND 253402300799) AS avg_report_delay_hours,
       count(*) FILTER (WHERE offline) / count(*) AS offline_share
FROM {_V} GROUP BY 1, 2
"""
