"""Declared schemas of the inputs and stored tables.

Every reader is given one of these, so no load depends on type inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
BOOL = T.BooleanType()
INT = T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Extended play history: one row per play of a track, episode or audiobook chapter.
RAW_PLAYS = _struct(
    ("ts", STR),
    ("username", STR),
    ("platform", STR),
    ("ms_played", LONG),
    ("conn_country", STR),
    ("master_metadata_track_name", STR),
    ("master_metadata_album_artist_name", STR),
    ("master_metadata_album_album_name", STR),
    ("track_uri", STR),
    ("episode_name", STR),
    ("episode_show_name", STR),
    ("episode_uri", STR),
    ("audiobook_title", STR),
    ("audiobook_uri", STR),
    ("audiobook_chapter_uri", STR),
    ("audiobook_chapter_title", STR),
    ("reason_start", STR),
    ("reason_end", STR),
    ("shuffle", BOOL),
    ("skipped", BOOL),
    ("offline", BOOL),
    ("offline_timestamp", LONG),
    ("incognito_mode", BOOL),
)
RAW_PLAY_COLUMNS = RAW_PLAYS.fieldNames()

# The 18 columns copied unchanged from raw to normalised plays, platform to offline.
PASS_THROUGH_COLUMNS = RAW_PLAY_COLUMNS[RAW_PLAY_COLUMNS.index("platform"):RAW_PLAY_COLUMNS.index("offline") + 1]
PASS_THROUGH_COLUMNS.remove("ms_played")

# Basic play history: end time, artist, title and duration only.
BASIC_PLAYS = _struct(("endTime", STR), ("artistName", STR), ("trackName", STR), ("msPlayed", LONG))

TRACK_ENTRY = _struct(("artist", STR), ("album", STR), ("track", STR), ("uri", STR))
ALBUM_ENTRY = _struct(("artist", STR), ("album", STR), ("uri", STR))
ARTIST_ENTRY = _struct(("name", STR), ("uri", STR))

# One saved-library document per export.
LIBRARY_EXPORT = T.StructType([
    T.StructField("export_id", LONG, True),
    T.StructField("username", STR, True),
    T.StructField("exported_at", T.TimestampType(), True),
    T.StructField("tracks", T.ArrayType(TRACK_ENTRY, True), True),
    T.StructField("albums", T.ArrayType(ALBUM_ENTRY, True), True),
    T.StructField("artists", T.ArrayType(ARTIST_ENTRY, True), True),
])

LOAD_EVENT = _struct(
    ("update_timestamp", STR),
    ("event", STR),
    ("table_name", STR),
    ("status", STR),
    ("state", STR),
    ("message", STR),
)

# One loader run with its list of table events.
LOAD_HISTORY = T.StructType([
    T.StructField("run_id", LONG, True),
    T.StructField("username", STR, True),
    T.StructField("job_run_date", STR, True),
    T.StructField("table_history", T.ArrayType(LOAD_EVENT, True), True),
])

# Flat load events as the ingest jobs append them.
AUDIT_EVENT = _struct(
    ("update_timestamp", STR),
    ("event", STR),
    ("table_name", STR),
    ("status", STR),
    ("state", STR),
    ("n_row", LONG),
    ("n_col", LONG),
    ("message", STR),
)

TRACK_ATTRIBUTES = _struct(
    ("track_uri", STR),
    ("danceability", DOUBLE),
    ("energy", DOUBLE),
    ("valence", DOUBLE),
    ("acousticness", DOUBLE),
    ("instrumentalness", DOUBLE),
    ("loudness", DOUBLE),
    ("tempo", DOUBLE),
    ("duration_ms", LONG),
    ("musical_key", INT),
    ("mode", INT),
    ("time_signature", INT),
    ("explicit", BOOL),
    ("fetched_at", T.TimestampType()),
)
ATTRIBUTE_COLUMNS = TRACK_ATTRIBUTES.fieldNames()[1:-1]

COLUMN_CONTRACTS = _struct(
    ("table_name", STR),
    ("position", INT),
    ("column_name", STR),
    ("data_type", STR),
    ("format", STR),
)

# Table names used in the load history, one per stored table.
EXTENDED_TABLE = "extended_stream_table"
BASIC_TABLE = "stream_table"
TRACKS_TABLE = "tracks_table"
ALBUMS_TABLE = "albums_table"
ARTISTS_TABLE = "artist_table"

# Load-history vocabulary.
EVENT_TRANSFORMATION = "pipeline_table_transformation"
STATUS_SUCCESS = "success"
STATUS_FAILED = "failed"
STATE_CREATE = "create new table"
STATE_UPDATE = "update existing table"
STATE_NO_SOURCE = "nonexistent source table"
STATE_NOT_FOUND = "table not found"
