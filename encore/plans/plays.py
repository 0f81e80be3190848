"""Column names of plays and the common selections the jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions import times

TITLE = "master_metadata_track_name"
ARTIST = "master_metadata_album_artist_name"
ALBUM = "master_metadata_album_album_name"
NAME_COLUMNS = [TITLE, ARTIST, ALBUM]


def timed_plays(raw: DataFrame, *required: str, ts: str = "ts", offset_hours: int = 0) -> DataFrame:
    """Raw plays placed in time: `utc` is the parsed UTC instant, rows without one are dropped.

    `required` names columns that must be non-NULL as well. With `offset_hours`, `utc` is moved
    to that fixed offset, so periods are local months and days instead of UTC ones.
    """
    df = raw.withColumn("utc", times.shift_hours(times.parse_utc_instant(ts), offset_hours))
    cond = F.col("utc").isNotNull()
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


# DuckDB expression for the same parse, used by the SQL statements that check the jobs.
UTC_SQL = (
    "(CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[T ]\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?(Z|[+-]\\d{{2}}:\\d{{2}})?') "
    "THEN timezone('UTC', try_cast(CASE WHEN {c} LIKE '%Z' OR substr({c}, -6, 1) IN ('+', '-') THEN {c} ELSE {c} || 'Z' END "
    "AS TIMESTAMPTZ)) END)"
)


def utc_sql(column: str) -> str:
    return UTC_SQL.format(c=column)


# Valid plays in SQL: raw columns plus utc, placed in time.
TIMED_PLAYS_SQL = f"(SELECT *, {utc_sql('ts')} AS utc FROM plays_raw) AS timed"
