"""Skip rates: the share of plays skipped per track, artist and album, or per listener."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans import normalize
from encore.plans.plays import ALBUM, ARTIST, NAME_COLUMNS
from encore.sources import library
from encore.tables import read_table


def skip_counts(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Skipped, unskipped and total plays per key, and their ratio.

    A NULL `skipped` counts in the total only. One aggregate: partial counts are combined per
    task before the shuffle, so a key with a large share of plays stays cheap.
    """
    return (plays.groupBy(*keys)
            .agg(F.count_if(F.col("skipped")).alias("count_skipped"),
                 F.count_if(~F.col("skipped")).alias("count_unskipped"),
                 F.count(F.lit(1)).alias("count_total"))
            .withColumn("skip_rate", F.col("count_skipped").cast("double") / F.col("count_total")))


def skip_rate(plays: DataFrame) -> DataFrame:
    """Skip rate per (title, artist, album) over plays with an artist; every such play counts."""
    return skip_counts(plays.filter(F.col(ARTIST).isNotNull()), NAME_COLUMNS)


def skip_rate_by_listener(raw: DataFrame) -> DataFrame:
    """Skip rate per (username, artist) over plays with an artist."""
    return (skip_counts(raw.filter(F.col(ARTIST).isNotNull()), ["username", ARTIST])
            .withColumnRenamed(ARTIST, "artist"))


def skip_share_by_reason(raw: DataFrame) -> DataFrame:
    """Skip counts and rate per (reason_start, reason_end), NULL a value of its own, with the
    mean length of plays above 0 ms. Every raw play counts."""
    return (raw.groupBy("reason_start", "reason_end")
            .agg(F.count_if(F.col("skipped")).alias("count_skipped"),
                 F.count_if(~F.col("skipped")).alias("count_unskipped"),
                 F.count(F.lit(1)).alias("count_total"),
                 F.avg(F.when(F.col("ms_played") > 0, F.col("ms_played"))).alias("avg_ms_played"))
            .withColumn("skip_rate", F.col("count_skipped").cast("double") / F.col("count_total")))


def skip_rate_job(spark: SparkSession, tables: str) -> DataFrame:
    return skip_rate(read_table(spark, tables, "plays_raw"))


def skip_rate_enriched(plays: DataFrame, artists: DataFrame, albums: DataFrame) -> DataFrame:
    """Skip rate over plays enriched with every matching library entry.

    Each play counts once per matching artist entry and album entry, at least once each. Plays
    are counted per name first and the counts multiplied, so a hot album is one row in the joins.
    """
    by_artist = artists.filter("name IS NOT NULL").groupBy(F.col("name").alias(ARTIST)).agg(F.count("*").alias("_artists"))
    by_album = (albums.filter("artist IS NOT NULL AND album IS NOT NULL")
                .groupBy(F.col("artist").alias(ARTIST), F.col("album").alias(ALBUM)).agg(F.count("*").alias("_albums")))
    times = F.coalesce("_artists", F.lit(1)) * F.coalesce("_albums", F.lit(1))
    return (skip_rate(plays).join(by_artist, ARTIST, "left").join(by_album, [ARTIST, ALBUM], "left")
            .select(*NAME_COLUMNS, *[(F.col(c) * times).alias(c) for c in ("count_skipped", "count_unskipped", "count_total")],
                    "skip_rate"))


def skip_rate_enriched_job(spark: SparkSession, tables: str) -> DataFrame:
    exports = read_table(spark, tables, "library_exports")
    return skip_rate_enriched(normalize.extended_stream_table(read_table(spark, tables, "plays_raw")),
                              library.saved_artists(exports), library.saved_albums(exports))


def skip_share_by_reason_job(spark: SparkSession, tables: str) -> DataFrame:
    return skip_share_by_reason(read_table(spark, tables, "plays_raw"))


def skip_rate_by_listener_job(spark: SparkSession, tables: str) -> DataFrame:
    return skip_rate_by_listener(read_table(spark, tables, "plays_raw"))


SKIP_RATE_SQL = """
SELECT master_metadata_track_name, master_metadata_album_artist_name, master_metadata_album_album_name,
       CAST(count(*) FILTER (WHERE skipped) AS BIGINT) AS count_skipped,
       CAST(count(*) FILTER (WHERE NOT skipped) AS BIGINT) AS count_unskipped,
       CAST(count(*) AS BIGINT) AS count_total,
       count(*) FILTER (WHERE skipped) / count(*) AS skip_rate
FROM plays_raw
WHERE master_metadata_album_artist_name IS NOT NULL
GROUP BY ALL
"""

SKIP_RATE_BY_LISTENER_SQL = """
SELECT username, master_metadata_album_artist_name AS artist,
       CAST(count(*) FILTER (WHERE skipped) AS BIGINT) AS count_skipped,
       CAST(count(*) FILTER (WHERE NOT skipped) AS BIGINT) AS count_unskipped,
       CAST(count(*) AS BIGINT) AS count_total,
       count(*) FILTER (WHERE skipped) / count(*) AS skip_rate
FROM plays_raw
WHERE master_metadata_album_artist_name IS NOT NULL
GROUP BY ALL
"""

SKIP_RATE_ENRICHED_SQL = """
WITH artists AS (SELECT DISTINCT a.name, a.uri FROM (SELECT unnest(artists) AS a FROM library_exports)),
albums AS (SELECT DISTINCT a.artist, a.album, a.uri FROM (SELECT unnest(albums) AS a FROM library_exports)),
plays AS (
  SELECT p.master_metadata_track_name, p.master_metadata_album_artist_name, p.master_metadata_album_album_name, p.skipped
  FROM plays_raw p
  LEFT JOIN artists ar ON p.master_metadata_album_artist_name = ar.name
  LEFT JOIN albums al ON p.master_metadata_album_artist_name = al.artist AND p.master_metadata_album_album_name = al.album
  WHERE p.ms_played <> 0 AND p.master_metadata_album_artist_name IS NOT NULL
)
SELECT master_metadata_track_name, master_metadata_album_artist_name, master_metadata_album_album_name,
       CAST(count(*) FILTER (WHERE skipped) AS BIGINT) AS count_skipped,
       CAST(count(*) FILTER (WHERE NOT skipped) AS BIGINT) AS count_unskipped,
       CAST(count(*) AS BIGINT) AS count_total,
       count(*) FILTER (WHERE skipped) / count(*) AS skip_rate
FROM plays GROUP BY ALL
"""

SKIP_SHARE_BY_REASON_SQL = """
SELECT reason_start, reason_end,
       CAST(count(*) FILTER (WHERE skipped) AS BIGINT) AS count_skipped,
       CAST(count(*) FILTER (WHERE NOT skipped) AS BIGINT) AS count_unskipped,
       CAST(count(*) AS BIGINT) AS count_total,
       avg(ms_played) FILTER (WHERE ms_played > 0) AS avg_ms_played,
       count(*) FILTER (WHERE skipped) / count(*) AS skip_rate
FROM plays_raw GROUP BY ALL
"""
