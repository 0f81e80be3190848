"""Presentation order of job results.

Jobs return unordered DataFrames, since a global sort is a range-partitioning shuffle that only
a reader of the final file needs. `in_result_order` applies the order a report is read in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _orders() -> dict[str, list[Column]]:
    monthly_first = [F.desc("period")]  # 'Monthly' sorts after 'Daily'
    return {
        "skip_rate": [F.desc("count_total")],
        "skip_rate_enriched": [F.desc("count_total")],
        "churn_tracks": monthly_first + [F.asc("year_month")],
        "streaks_track": [F.desc("cnt_month_streaks"), F.asc("track")],
        "streaks_tracks_agg": monthly_first + [F.asc("track")],
        "streaks_artist_agg": monthly_first + [F.asc("track")],
    }


def in_result_order(name: str, df: DataFrame) -> DataFrame:
    """`df` sorted as the report `name` is presented; unchanged for reports without an order."""
    order = _orders().get(name)
    return df.orderBy(*order) if order else df
