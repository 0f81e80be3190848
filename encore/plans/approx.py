"""Approximate aggregates: distinct listeners by sketch, quantiles by summary, top tracks.

Sketches are built per task and merged in the shuffle, so their cost per group is a few
kilobytes whatever the number of plays behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions import times
from encore.plans.plays import ARTIST, timed_plays
from encore.tables import read_table

# HLL sketch size: 2^14 buckets, a relative standard error of about 0.8%.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
TOP_TRACKS = 100


def approx_distinct(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K)).cast("double")


def approx_monthly_listeners(raw: DataFrame) -> DataFrame:
    """Estimated distinct listeners per UTC month and artist."""
    plays = timed_plays(raw, ARTIST)
    return (plays.groupBy(times.month_label("utc").alias("year_month"), F.col(ARTIST).alias("artist"))
            .agg(approx_distinct("username").alias("n_listeners_approx")))


def approx_daily_active_listeners(raw: DataFrame) -> DataFrame:
    """Estimated distinct listeners per UTC day."""
    plays = timed_plays(raw)
    return (plays.groupBy(F.to_date("utc").alias("day"))
            .agg(approx_distinct("username").alias("n_listeners_approx")))


def approx_play_duration_quantiles(raw: DataFrame) -> DataFrame:
    """Per artist: exact play count and approximate quartiles and 95th percentile of ms_played."""
    plays = raw.filter(F.col(ARTIST).isNotNull() & (F.col("ms_played") > 0))
    q = F.percentile_approx("ms_played", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    return (plays.groupBy(F.col(ARTIST).alias("artist"))
            .agg(F.count(F.lit(1)).alias("n_plays"), q.alias("_q"))
            .select("artist", "n_plays", *[F.col("_q")[i].cast("double").alias(name)
                                            for i, name in enumerate(["p25_ms", "p50_ms", "p75_ms", "p95_ms"])]))


def approx_top_tracks(raw: DataFrame, k: int = TOP_TRACKS) -> DataFrame:
    """All-time top-k track uris by plays.

    Counting is exact: the per-uri aggregate combines map-side, so the shuffle carries at most
    one row per uri and task, and the top-k is taken per task before the final merge. The
    estimate column therefore carries the exact count.
    """
    counts = (raw.filter(F.col("track_uri").isNotNull())
              .groupBy("track_uri").agg(F.count(F.lit(1)).alias("n")))
    return (counts.orderBy(F.desc("n"), F.asc("track_uri")).limit(k)
            .select("track_uri", F.col("n").cast("double").alias("n_plays_approx")))


def approx_monthly_listeners_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_monthly_listeners(read_table(spark, tables, "plays_raw"))


def approx_daily_active_listeners_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_daily_active_listeners(read_table(spark, tables, "plays_raw"))


def approx_play_duration_quantiles_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_play_duration_quantiles(read_table(spark, tables, "plays_raw"))


def approx_top_tracks_job(spark: SparkSession, tables: str) -> DataFrame:
    return approx_top_tracks(read_table(spark, tables, "plays_raw"))
