"""Period operators: reduce plays to one row per key and period, then reason about gaps.

Every churn, streak and chart job follows the same plan. Plays are first aggregated to
(key, period) rows; the aggregate is partial on the map side, so a key that holds a large
share of all plays costs one small row per task before the shuffle. Only then do windows run,
partitioned by the key, so a window partition holds at most one row per period of the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import times

MONTHLY = "Monthly"
DAILY = "Daily"

FIRST_STREAM = "FIRST STREAM"
ACTIVE = "ACTIVE"
CHURN = "CHURN"
REACTIVATED = "REACTIVATED"
INACTIVE = "INACTIVE"
STREAKS = "STREAKS"
NO_STREAKS = "NO STREAKS"


def period_index(ts: Column | str, grain: str) -> Column:
    return times.month_index(ts) if grain == MONTHLY else times.day_index(ts)


def period_label(idx: Column | str, grain: str) -> Column:
    return times.month_index_label(idx) if grain == MONTHLY else times.day_index_label(idx)


def active_periods(plays: DataFrame, keys: Sequence[str], ts: str = "utc") -> DataFrame:
    """The distinct months and days in which each key was played: keys, period ('Monthly', 'Daily') and idx.

    A key's days are gathered in one row before the shuffle, so its names are moved once for each
    task and not for each day. All rows of a key then lie together, and windows over the keys and
    `period` need no further shuffle. A key has at most one entry for each day of the calendar.
    """
    days = plays.groupBy(*keys).agg(F.collect_set(times.day_index(ts)).alias("_days"))
    months = F.array_distinct(F.transform("_days", lambda d: times.month_index(F.date_from_unix_date(d))))

    def rows(idx: Column | str, grain: str) -> Column:
        return F.transform(idx, lambda i: F.struct(F.lit(grain).alias("period"), i.alias("idx")))
    return days.select(*keys, F.inline(F.concat(rows(months, MONTHLY), rows("_days", DAILY))))


def grain_label(idx: Column | str, period: Column | str = "period") -> Column:
    """Label of a period index of either grain: 'yyyy-MM' for months, 'yyyy-MM-dd' for days."""
    p = F.col(period) if isinstance(period, str) else period
    return F.when(p == MONTHLY, times.month_index_label(idx)).otherwise(times.day_index_label(idx))


def period_counts(plays: DataFrame, keys: Sequence[str], grain: str, ts: str = "utc") -> DataFrame:
    """Play counts per key and period index of one grain."""
    return (plays.groupBy(*keys, period_index(ts, grain).alias("idx"))
            .agg(F.count(F.lit(1)).alias("n")))


def lifecycle_status(periods: DataFrame, keys: Sequence[str], idx: str = "idx", out: str = "status") -> DataFrame:
    """Status of each active period from the gaps to the key's two previous active periods.

    No previous period: FIRST STREAM; a gap above one: CHURN (listening resumed); a gap of
    one right after a gap above one: REACTIVATED; any other gap of one: ACTIVE.
    """
    w = Window.partitionBy(*keys).orderBy(idx)
    p1 = F.lag(idx, 1).over(w)
    p2 = F.lag(idx, 2).over(w)
    gap = F.col(idx) - p1
    prev_gap = p1 - p2
    status = (F.when(p1.isNull(), F.lit(FIRST_STREAM))
              .when(gap > 1, F.lit(CHURN))
              .when(prev_gap > 1, F.lit(REACTIVATED))
              .otherwise(F.lit(ACTIVE)))
    return periods.withColumn(out, status)


def chart_status(periods: DataFrame, keys: Sequence[str], idx: str = "idx", out: str = "status") -> DataFrame:
    """FIRST STREAM for a key's first period, STREAKS right after the previous one, else NO STREAKS."""
    w = Window.partitionBy(*keys).orderBy(idx)
    prev = F.lag(idx, 1).over(w)
    status = (F.when(prev.isNull(), F.lit(FIRST_STREAM))
              .when(F.col(idx) - prev == 1, F.lit(STREAKS))
              .otherwise(F.lit(NO_STREAKS)))
    return periods.withColumn(out, status)


def runs(periods: DataFrame, keys: Sequence[str], idx: str = "idx", weight: str | None = None) -> DataFrame:
    """Maximal runs of consecutive periods per key (gaps and islands).

    Output: keys, run_start, run_end (period indexes), length and, with `weight`, its sum.
    Periods must be distinct per key. The aggregate reuses the window's key partitioning.
    """
    w = Window.partitionBy(*keys).orderBy(idx)
    aggs = [F.min(idx).alias("run_start"), F.max(idx).alias("run_end"), F.count(F.lit(1)).alias("length")]
    if weight:
        aggs.append(F.sum(weight).alias(weight))
    return (periods
            .withColumn("_island", F.col(idx) - F.row_number().over(w))
            .groupBy(*keys, "_island")
            .agg(*aggs)
            .drop("_island"))


def ranked_streaks(periods: DataFrame, keys: Sequence[str], idx: str = "idx") -> DataFrame:
    """Runs of two or more consecutive periods, numbered and ranked per key.

    nth_streak numbers the runs in time order; cnt_streaks is the length minus one;
    start is the run's second period and end its last; streak_rank orders a key's runs by
    cnt_streaks descending, then nth_streak.
    """
    long_runs = runs(periods, keys, idx).filter(F.col("length") >= 2)
    by_time = Window.partitionBy(*keys).orderBy("run_start")
    by_length = Window.partitionBy(*keys).orderBy(F.desc("cnt_streaks"), F.asc("nth_streak"))
    return (long_runs
            .withColumn("nth_streak", F.row_number().over(by_time).cast("bigint"))
            .withColumn("cnt_streaks", (F.col("length") - 1).cast("bigint"))
            .withColumn("start_idx", F.col("run_start") + 1)
            .withColumn("end_idx", F.col("run_end"))
            .withColumn("streak_rank", F.row_number().over(by_length).cast("bigint"))
            .drop("run_start", "run_end", "length"))


def top_k(counts: DataFrame, partition: Sequence[str], order: Sequence[Column], k: int = 10,
          rank_col: str = "rank") -> DataFrame:
    """Ranks 1 to k per partition by `order` (row_number, so every rank is unique).

    The filter on the rank lets the optimizer add a partial per-task limit before the shuffle,
    so a partition's rows reach one task only after being cut to k per map task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def monthly_snapshot(active: DataFrame, keys: Sequence[str], as_of: Column, idx: str = "idx",
                     n: str | None = None) -> DataFrame:
    """One row per key and month from the key's first active month to `as_of`, idle months included.

    Active months: FIRST STREAM, ACTIVE (previous month active) or REACTIVATED (previous idle).
    Idle months: CHURN straight after an active month, INACTIVE after that. Each active row
    generates the idle months up to the key's next active month (or `as_of`), so no calendar
    is joined: the window sees one row per active month and the explode emits the rest.
    """
    w = Window.partitionBy(*keys).orderBy(idx)
    prev = F.lag(idx, 1).over(w)
    nxt = F.lag(idx, -1).over(w)
    status = (F.when(prev.isNull(), F.lit(FIRST_STREAM))
              .when(F.col(idx) - prev == 1, F.lit(ACTIVE))
              .otherwise(F.lit(REACTIVATED)))
    n_value = F.col(n).cast("bigint") if n else F.lit(None).cast("bigint")
    first_idle = F.col(idx) + 1
    idle_end = F.coalesce(nxt - 1, as_of)
    idle = F.when(idle_end >= first_idle, F.sequence(first_idle, idle_end)).otherwise(F.array().cast("array<int>"))
    months = F.concat(F.array(F.col(idx).cast("int")), idle.cast("array<int>"))
    pos = F.col("_pos")
    return (active
            .select(*keys, status.alias("_status"), n_value.alias("_n"), months.alias("_months"))
            .select(*keys, "_status", "_n", F.posexplode("_months").alias("_pos", idx))
            .select(*keys, idx,
                    F.when(pos == 0, F.col("_status")).when(pos == 1, F.lit(CHURN))
                    .otherwise(F.lit(INACTIVE)).alias("status"),
                    F.when(pos == 0, F.col("_n")).otherwise(F.lit(0).cast("bigint")).alias("n_plays")))
