"""Small tables built row by row for the tests; every unnamed column is NULL."""

from __future__ import annotations

from encore import schemas
from encore.plans.plays import ALBUM, ARTIST, TITLE


def play(ts, artist="A", title="t", album="al", ms=1000, skipped=None, username="u1", **extra) -> dict:
    row = {"ts": ts, "username": username, "ms_played": ms, ARTIST: artist, TITLE: title, ALBUM: album,
           "skipped": skipped}
    row.update(extra)
    return row


def plays_df(spark, rows: list[dict]):
    cols = schemas.RAW_PLAY_COLUMNS
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schemas.RAW_PLAYS)


def sorted_rows(df, *cols):
    return [tuple(r) for r in df.select(*cols).orderBy(*cols).collect()]
