"""Each listener's year in review, and listening time that overlaps itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions import times
from encore.operators import periods as P
from encore.plans import charts
from encore.plans.plays import ARTIST, TITLE, timed_plays, utc_sql
from encore.session import fresh_work_dir
from encore.tables import read_table

DAY_MICROS = 86_400_000_000


def yearly_recap(raw: DataFrame) -> DataFrame:
    """Per listener and UTC year with a play: time, days, streak, new artists and favourites.

    Plays are read once and summed by day and by name; these sums are stored, and all parts come
    from them. The parts then meet as rows of one aggregate, so no part is joined to another.
    """
    year = F.year("utc").alias("year")
    plays = (timed_plays(raw).filter("ms_played > 0")
             .select("username", year, times.day_index("utc").alias("day"), F.col(ARTIST).alias("artist"),
                     F.col(TITLE).alias("track"), F.col("episode_show_name").alias("show"), "ms_played"))
    by_day, by_name = ["username", "year", "day"], ["username", "year", "artist", "track", "show"]
    folder = fresh_work_dir(raw.sparkSession, "recap")
    (plays.groupingSets([by_day, by_name], *by_day, *by_name[2:])
     .agg(F.count("*").alias("n"), F.sum("ms_played").alias("ms"), F.grouping("day").alias("named"))
     .write.partitionBy("named").parquet(folder))
    sums = raw.sparkSession.read.schema("username string, year int, day int, artist string, track string, show string, "
                                        "n long, ms long, named int").parquet(folder)
    days, names = sums.filter("named = 0").select(*by_day, "n", "ms"), sums.filter("named = 1").select(*by_name, "ms")
    streaks = P.runs(days, ["username", "year"], "day").select("username", "year", F.col("length").alias("longest_streak"))
    artists = names.filter("artist is not null").groupBy("username", "year", "artist").agg(F.sum("ms").alias("ms"))
    new = (artists.groupBy("username", "artist").agg(F.min("year").alias("year"))
           .groupBy("username", "year").agg(F.count("*").alias("n_new_artists")))

    def top(sums: DataFrame, *keys: str) -> DataFrame:
        """The keys with the most time, ties in the order of their names."""
        return (sums.groupBy("username", "year")
                .agg(F.min(F.struct((-F.col("ms")).alias("rank"), *keys)).alias(f"top_{keys[0]}"), F.count("*").alias(f"n_{keys[0]}")))

    by_track = names.filter("artist is not null and track is not null").groupBy("username", "year", "track", "artist")
    by_show = names.filter("show is not null").groupBy("username", "year", "show")
    parts = [streaks, new, top(artists, "artist"), top(by_track.agg(F.sum("ms").alias("ms")), "track", "artist"),
             top(by_show.agg(F.sum("ms").alias("ms")), "show")]
    rows = days.groupBy("username", "year").agg(F.sum("n").alias("n_plays"), F.sum("ms").alias("ms"),
                                                F.count("*").alias("active_days"))
    for part in parts:
        rows = rows.unionByName(part, allowMissingColumns=True)
    merged = rows.groupBy("username", "year").agg(*[F.max(c).alias(c) for c in rows.columns if c not in ("username", "year")])
    none = F.lit(0).cast("long")
    return merged.select("username", "year", "n_plays", (F.col("ms") / 60000.0).alias("minutes"), "active_days", "longest_streak",
                         F.coalesce("n_artist", none).alias("n_artists"), F.coalesce("n_new_artists", none).alias("n_new_artists"),
                         F.col("top_artist.artist").alias("top_artist"), F.col("top_track.track").alias("top_track"),
                         F.col("top_track.artist").alias("top_track_artist"), F.col("top_show.show").alias("top_show"))


def simultaneous_listening(raw: DataFrame) -> DataFrame:
    """Per listener and UTC month: minutes played and minutes covered by at least one play.

    A play ends at its ts and belongs to that month. Plays are cut at midnight and each day is
    covered on its own, so a listener with very many plays fills no single task.
    """
    micros = F.extract(F.lit("SECOND"), F.col("utc")) % 1 * 1_000_000
    end = times.epoch_seconds("utc") * 1_000_000 + micros.cast("long")
    plays = (timed_plays(raw.distinct()).filter("ms_played > 0")
             .select("username", times.month_label("utc").alias("year_month"), end.alias("end"), (end - F.col("ms_played") * 1000).alias("start"))
             .withColumn("last_day", F.floor((F.col("end") - 1) / DAY_MICROS)))
    pieces = (plays.withColumn("day", F.explode(F.sequence(F.floor(F.col("start") / DAY_MICROS), "last_day")))
              .select("username", "year_month", "day", (F.col("day") == F.col("last_day")).alias("is_last"),
                      F.greatest("start", F.col("day") * DAY_MICROS).alias("start"),
                      F.least("end", (F.col("day") + 1) * DAY_MICROS).alias("end")))
    earlier = (Window.partitionBy("username", "year_month", "day").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    added = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(earlier)))
    return (pieces.withColumn("added", added).groupBy("username", "year_month")
            .agg(F.count_if("is_last").alias("n_plays"), (F.sum(F.col("end") - F.col("start")) / 6e7).alias("minutes_played"),
                 (F.sum("added") / 6e7).alias("minutes_covered")))


def yearly_recap_job(spark: SparkSession, tables: str) -> DataFrame:
    return yearly_recap(read_table(spark, tables, "plays_raw"))


def simultaneous_listening_job(spark: SparkSession, tables: str) -> DataFrame:
    return simultaneous_listening(read_table(spark, tables, "plays_raw"))


# ---- SQL statements stating the same results over the input tables (DuckDB dialect) ----

YEARLY_RECAP_SQL = f"""
WITH p AS (SELECT username, year(utc) AS year, CAST(utc AS DATE) AS day, {ARTIST} AS artist, episode_show_name AS podcast, ms_played
           FROM (SELECT *, {utc_sql('ts')} AS utc FROM plays_raw) WHERE utc IS NOT NULL AND ms_played > 0),
t AS (SELECT username, year, count(*) AS n_plays, sum(ms_played) / 60000.0 AS minutes, count(DISTINCT day) AS active_days,
             count(DISTINCT artist) AS n_artists FROM p GROUP BY 1, 2),
d AS (SELECT username, year, day - CAST(row_number() OVER (PARTITION BY username, year ORDER BY day) AS INTEGER) AS island
      FROM (SELECT DISTINCT username, year, day FROM p)),
s AS (SELECT username, year, max(n) AS longest_streak
      FROM (SELECT username, year, count(*) AS n FROM d GROUP BY username, year, island) GROUP BY 1, 2),
f AS (SELECT username, year, count(*) AS n_new FROM (SELECT username, artist, min(year) AS year FROM p
      WHERE artist IS NOT NULL GROUP BY 1, 2) GROUP BY 1, 2),
w AS (SELECT username, year, podcast, row_number() OVER (PARTITION BY username, year ORDER BY sum(ms_played) DESC, podcast) AS r
      FROM p WHERE podcast IS NOT NULL GROUP BY 1, 2, 3),
a AS ({charts.YEARLY_TOP_ARTISTS_SQL}),
k AS ({charts.YEARLY_TOP_TRACKS_SQL})
SELECT t.username, CAST(t.year AS INTEGER) AS year, t.n_plays, t.minutes, t.active_days, s.longest_streak, t.n_artists,
       coalesce(f.n_new, 0) AS n_new_artists, a.artist AS top_artist, k.track AS top_track, k.artist AS top_track_artist,
       w.podcast AS top_show
FROM t JOIN s ON s.username IS NOT DISTINCT FROM t.username AND s.year = t.year
LEFT JOIN f ON f.username IS NOT DISTINCT FROM t.username AND f.year = t.year
LEFT JOIN a ON a.username IS NOT DISTINCT FROM t.username AND a.year = t.year AND a.rank = 1
LEFT JOIN k ON k.username IS NOT DISTINCT FROM t.username AND k.year = t.year AND k.rank = 1
LEFT JOIN w ON w.username IS NOT DISTINCT FROM t.username AND w.year = t.year AND w.r = 1
"""

SIMULTANEOUS_LISTENING_SQL = f"""
WITH p AS (SELECT username, strftime(utc, '%Y-%m') AS year_month, epoch_us(utc) AS e, epoch_us(utc) - ms_played * 1000 AS s
           FROM (SELECT *, {utc_sql('ts')} AS utc FROM (SELECT DISTINCT * FROM plays_raw)) WHERE utc IS NOT NULL AND ms_played > 0),
c AS (SELECT *, max(e) OVER (PARTITION BY username, year_month ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM p)
SELECT username, year_month, count(*) AS n_plays, sum(e - s) / 6e7 AS minutes_played,
       sum(greatest(0, e - greatest(s, coalesce(m, s)))) / 6e7 AS minutes_covered
FROM c GROUP BY 1, 2
"""
