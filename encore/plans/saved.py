"""What listeners save in their libraries over time, and how it relates to what they play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.plans.plays import ARTIST, TITLE, timed_plays, utc_sql
from encore.tables import read_table


def artist_discovery_lag(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Per listener and saved artist, days from the first export that holds it to the first play.

    Exports without a time are left out. The lag is negative where the play came first and NULL
    where the listener never played the artist.
    """
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("exported_at")))
    saved = (exports.filter("exported_at is not null").select("username", day.alias("day"), F.explode("artists.name").alias("artist"))
             .filter("artist is not null").groupBy("username", "artist").agg(F.min("day").alias("saved_date")))
    played = (timed_plays(raw, ARTIST).groupBy("username", F.col(ARTIST).alias("artist"))
              .agg(F.to_date(F.min("utc")).alias("first_play_date")))
    return (saved.join(played, ["username", "artist"], "left")
            .withColumn("lag_days", F.date_diff("first_play_date", "saved_date")))


def library_changes(exports: DataFrame) -> DataFrame:
    """Tracks that each listener added or removed between one library export and the next.

    Every track counts as held by its own export and as held before the listener's next one, so
    one aggregate over both finds the differences without comparing whole libraries.
    """
    # Structs compare NULL fields as equal, so exports without a username form a sequence too.
    export = F.struct("username", "exported_at", "export_id").alias("export")
    exports = exports.filter("exported_at is not null").select(export, "tracks")
    order = Window.partitionBy("export.username").orderBy("export.exported_at", "export.export_id")
    sequence = (exports.select("export").distinct()
                .select("export", F.lead("export").over(order).alias("next"), (F.row_number().over(order) > 1).alias("has_previous")))
    tracks = (exports.select("export", F.explode("tracks").alias("t")).select("export", "t.artist", "t.track")
              .filter("artist is not null and track is not null"))
    held = F.array(F.struct(F.when(F.col("has_previous"), F.col("export")).alias("export"), F.lit(True).alias("now")),
                   F.struct(F.col("next").alias("export"), F.lit(False).alias("now")))
    return (tracks.join(sequence, "export").select("artist", "track", F.explode(held).alias("held"))
            .select("held.*", "artist", "track").filter("export is not null")
            .groupBy("export", "artist", "track").agg(F.bool_or("now").alias("now"), F.bool_and("now").alias("only_now"))
            .filter("only_now or not now")
            .select("export.username", "export.export_id", "export.exported_at", "artist", "track",
                    F.when(F.col("now"), F.lit("added")).otherwise(F.lit("removed")).alias("change")))


def saved_when_played(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Per music play, whether its track was in the listener's library at that time.

    The library at a play is the latest export that is not later than the play; of exports made at
    one time, the one with the largest id counts. Before the first export `export_id` and `saved`
    are NULL. A listener's exports are few and short without their tracks, so each play picks its
    own from their list; the tracks are then matched by export, artist and title.
    """
    at = F.convert_timezone(None, F.lit("UTC"), F.col("exported_at"))
    timed = exports.filter("exported_at is not null")
    known = timed.groupBy("username").agg(F.array_sort(F.collect_list(F.struct(at.alias("at"), "export_id"))).alias("exports"))
    plays = timed_plays(raw, ARTIST, TITLE).select("username", F.col("utc").alias("played_at"), F.col(ARTIST).alias("artist"),
                                                   F.col(TITLE).alias("track"), "ms_played")
    latest = F.try_element_at(F.filter("exports", lambda e: e["at"] <= F.col("played_at")), F.lit(-1))["export_id"]
    entries = (timed.select("export_id", F.explode("tracks").alias("t")).select("export_id", "t.artist", "t.track")
               .distinct().withColumn("found", F.lit(True)))
    return (plays.join(known, "username", "left").withColumn("export_id", latest).drop("exports")
            .join(entries, ["export_id", "artist", "track"], "left")
            .select("username", "played_at", "artist", "track", "ms_played", "export_id",
                    F.when(F.col("export_id").isNotNull(), F.coalesce("found", F.lit(False))).alias("saved")))


def saved_when_played_job(spark: SparkSession, tables: str) -> DataFrame:
    return saved_when_played(read_table(spark, tables, "plays_raw"), read_table(spark, tables, "library_exports"))


def artist_discovery_lag_job(spark: SparkSession, tables: str) -> DataFrame:
    return artist_discovery_lag(read_table(spark, tables, "plays_raw"), read_table(spark, tables, "library_exports"))


def library_changes_job(spark: SparkSession, tables: str) -> DataFrame:
    return library_changes(read_table(spark, tables, "library_exports"))


# ---- SQL statements stating the same results over the input tables (DuckDB dialect) ----

ARTIST_DISCOVERY_LAG_SQL = f"""
WITH s AS (SELECT username, a.name AS artist, CAST(min(timezone('UTC', exported_at)) AS DATE) AS saved_date
           FROM (SELECT username, exported_at, unnest(artists) AS a FROM library_exports WHERE exported_at IS NOT NULL)
           WHERE a.name IS NOT NULL GROUP BY 1, 2),
p AS (SELECT username, {ARTIST} AS artist, CAST(min({utc_sql('ts')}) AS DATE) AS first_play_date
      FROM plays_raw WHERE {utc_sql('ts')} IS NOT NULL GROUP BY 1, 2)
SELECT username, artist, saved_date, first_play_date, CAST(first_play_date - saved_date AS INTEGER) AS lag_days
FROM s LEFT JOIN p USING (username, artist)
"""

LIBRARY_CHANGES_SQL = """
WITH e AS (SELECT DISTINCT username, export_id, exported_at FROM library_exports WHERE exported_at IS NOT NULL),
o AS (SELECT *, lag(export_id) OVER (PARTITION BY username ORDER BY exported_at, export_id) AS prev FROM e),
t AS (SELECT DISTINCT export_id, t.artist, t.track FROM (SELECT export_id, unnest(tracks) AS t FROM library_exports)
      WHERE t.artist IS NOT NULL AND t.track IS NOT NULL)
SELECT username, o.export_id, exported_at, t.artist, t.track, 'added' AS change
FROM o JOIN t ON t.export_id = o.export_id
WHERE prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t b WHERE b.export_id = o.prev AND b.artist = t.artist AND b.track = t.track)
UNION ALL
SELECT username, o.export_id, exported_at, t.artist, t.track, 'removed' AS change
FROM o JOIN t ON t.export_id = o.prev
WHERE NOT EXISTS (SELECT 1 FROM t b WHERE b.export_id = o.export_id AND b.artist = t.artist AND b.track = t.track)
"""

SAVED_WHEN_PLAYED_SQL = f"""
WITH p AS (SELECT username, {utc_sql('ts')} AS played_at, {ARTIST} AS artist, {TITLE} AS track, ms_played FROM plays_raw
           WHERE {ARTIST} IS NOT NULL AND {TITLE} IS NOT NULL AND {utc_sql('ts')} IS NOT NULL),
e AS (SELECT username, timezone('UTC', exported_at) AS at, max(export_id) AS export_id FROM library_exports
      WHERE exported_at IS NOT NULL GROUP BY 1, 2),
t AS (SELECT DISTINCT export_id, t.artist, t.track FROM (SELECT export_id, unnest(tracks) AS t FROM library_exports))
SELECT p.username, played_at, p.artist, p.track, ms_played, e.export_id,
       CASE WHEN e.export_id IS NOT NULL THEN t.export_id IS NOT NULL END AS saved
FROM p ASOF LEFT JOIN e ON p.username = e.username AND p.played_at >= e.at
LEFT JOIN t ON t.export_id = e.export_id AND t.artist = p.artist AND t.track = p.track
"""
