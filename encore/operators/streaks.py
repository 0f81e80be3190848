"""Streaks whose sequence runs per title across all of its artists.

Rows are (title, artist, period) pairs, but order, gaps and run numbers are defined per title:
pairs are ordered by period, then artist (NULL first), and a pair that shares its period with
an earlier pair of the same title has gap 0. Everything that depends on that order is decided
per (title, period), so the window sees one row per period of a title, never one per artist;
the per-artist pairs are joined back on (title, period) afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.periods import FIRST_STREAM, NO_STREAKS, STREAKS
from encore.operators.ranking import grouped_row_number


def shared_title_streaks(pairs: DataFrame, title: Sequence[str], artist: str, idx: str = "idx") -> DataFrame:
    """Streak rows per (title, artist, nth_streak) for distinct (title, artist, idx) pairs.

    Status of a pair: the title's first pair FIRST STREAM; gap 0 or 1 STREAKS; else NO STREAKS.
    group: number of FIRST STREAM and NO STREAKS pairs up to and including the pair; among
    STREAKS pairs nth_streak is the dense rank of group within the title. Output: title,
    artist, nth_streak, cnt_streaks, start_idx, end_idx, streak_rank (per title by
    cnt_streaks descending, nth_streak, then artist ascending).
    """
    title = list(title)
    per_period = (pairs.groupBy(*title, idx)
                  .agg(F.count(F.lit(1)).alias("n_pairs"),
                       F.max(F.col(artist).isNull()).alias("has_null"),
                       F.min(artist).alias("min_artist")))
    w = Window.partitionBy(*title).orderBy(idx)
    prev = F.lag(idx, 1).over(w)
    first_status = (F.when(prev.isNull(), F.lit(FIRST_STREAM))
                    .when(F.col(idx) - prev <= 1, F.lit(STREAKS))
                    .otherwise(F.lit(NO_STREAKS)))
    starts = F.when(F.col("first_status") != STREAKS, 1).otherwise(0)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_period = (per_period
                  .withColumn("first_status", first_status)
                  .withColumn("grp", F.sum(starts).over(running))
                  .withColumn("has_streaks", (F.col("first_status") == STREAKS) | (F.col("n_pairs") > 1)))
    ranked = (per_period.filter("has_streaks")
              .withColumn("nth_streak", F.dense_rank().over(Window.partitionBy(*title).orderBy("grp")))
              .select(*title, idx, "first_status", "nth_streak",
                      F.when(F.col("has_null"), F.lit(None).cast("string"))
                      .otherwise(F.col("min_artist")).alias("first_artist")))
    streak_pairs = (pairs.join(ranked, on=[*title, idx], how="inner")
                    .filter(~F.col(artist).eqNullSafe(F.col("first_artist")) | (F.col("first_status") == STREAKS)))
    rows = (streak_pairs.groupBy(*title, artist, "nth_streak")
            .agg(F.count(F.lit(1)).alias("cnt_streaks"), F.min(idx).alias("start_idx"), F.max(idx).alias("end_idx")))
    # A common title has streaks of more artists than one task should sort.
    rows = (rows.withColumn("nth_streak", F.col("nth_streak").cast("bigint"))
            .withColumn("cnt_streaks", F.col("cnt_streaks").cast("bigint")))
    by_length = [F.desc("cnt_streaks"), F.asc("nth_streak"), F.asc_nulls_first(artist)]
    return grouped_row_number(rows, title, by_length, out="streak_rank")
