"""Ingest loads into the store: typed, de-duplicated raw tables with one audit event per table.

A load takes a DataFrame of export rows (from `sources.exports` or any typed source) and
merges it into a raw table. The audit event is appended only after the table write has
succeeded, with the stored table's row and column counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from encore import schemas
from encore.sources import exports, library
from encore.sources.store import Store, new_load_id
from encore.session import fresh_work_dir
from encore.tables import read_table

LIBRARY_TABLES = {
    schemas.TRACKS_TABLE: (library.track_entries, schemas.TRACK_ENTRY),
    schemas.ALBUMS_TABLE: (library.album_entries, schemas.ALBUM_ENTRY),
    schemas.ARTISTS_TABLE: (library.artist_entries, schemas.ARTIST_ENTRY),
}


def load_table(store: Store, table: str, rows: DataFrame | None, schema: T.StructType,
               load_id: str | None = None, dedupe_first_load: bool = True) -> DataFrame:
    """Merge `rows` into raw table `table` and record the load; returns the audit event.

    `rows` None (no input files) records a failed event and stores nothing. Any error while
    reading or writing records a failed event and is raised again; the table is unchanged.
    """
    load_id = load_id or new_load_id()
    if rows is None:
        return store.record(load_id, table, schemas.STATUS_FAILED, schemas.STATE_NO_SOURCE,
                            message="no input files")
    try:
        state, _ = store.merge_raw(table, rows, schema, load_id, dedupe_first_load=dedupe_first_load)
    except Exception as e:
        state = schemas.STATE_UPDATE if store.log(table) else schemas.STATE_CREATE
        store.record(load_id, table, schemas.STATUS_FAILED, state, message=str(e))
        raise
    n_row, n_col = store.shape(table, schema)
    return store.record(load_id, table, schemas.STATUS_SUCCESS, state, n_row=n_row, n_col=n_col)


def ingest_extended_history(store: Store, plays: DataFrame | None, load_id: str | None = None,
                            dedupe_first_load: bool = True, schema: T.StructType = schemas.RAW_PLAYS) -> DataFrame:
    """Load extended play history into the raw plays table.

    A `schema` with more columns than the table had so far widens it: rows stored earlier have
    NULL in the new ones.
    """
    return load_table(store, schemas.EXTENDED_TABLE, plays, schema, load_id, dedupe_first_load)


def ingest_basic_history(store: Store, plays: DataFrame | None, load_id: str | None = None) -> DataFrame:
    return load_table(store, schemas.BASIC_TABLE, plays, schemas.BASIC_PLAYS, load_id)


def ingest_library(store: Store, documents: DataFrame | None, load_id: str | None = None) -> DataFrame:
    """Flatten library documents into the tracks, albums and artists tables; one event per table."""
    load_id = load_id or new_load_id()
    events = []
    for table, (entries, schema) in LIBRARY_TABLES.items():
        rows = None if documents is None else entries(documents)
        events.append(load_table(store, table, rows, schema, load_id))
    out = events[0]
    for e in events[1:]:
        out = out.unionByName(e)
    return out


def _files_or_none(read, spark: SparkSession, folder: str) -> DataFrame | None:
    """The export rows of `folder`, or None when the folder or its matching files are missing."""
    try:
        df = read(spark, folder)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise
    return df if exports.has_input(df) else None


def ingest_export_folder(store: Store, spark: SparkSession, folder: str, fields: Mapping[str, str] | None = None,
                         plays_schema: T.StructType = schemas.RAW_PLAYS) -> DataFrame:
    """One ingest run over a folder of dropped export files: extended, basic and library.

    `fields` and `plays_schema` describe the extended files as in `exports.read_extended_history`.

    A missing folder, or one without files of a kind, records a failed event for those tables.
    """
    load_id = new_load_id()
    read_plays = partial(exports.read_extended_history, schema=plays_schema, fields=fields)
    e1 = ingest_extended_history(store, _files_or_none(read_plays, spark, folder), load_id, schema=plays_schema)
    e2 = ingest_basic_history(store, _files_or_none(exports.read_basic_history, spark, folder), load_id)
    e3 = ingest_library(store, _files_or_none(exports.read_library, spark, folder), load_id)
    return e1.unionByName(e2).unionByName(e3)


# ---- jobs over a folder of input tables, each into a fresh store ----

def _store(spark: SparkSession, purpose: str) -> Store:
    return Store(spark, fresh_work_dir(spark, purpose))


def ingest_extended_history_job(spark: SparkSession, tables: str) -> DataFrame:
    store = _store(spark, "ingest-extended")
    ingest_extended_history(store, read_table(spark, tables, "plays_raw"))
    return store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS)


def merge_history_job(spark: SparkSession, tables: str) -> DataFrame:
    store = _store(spark, "merge-history")
    ingest_extended_history(store, read_table(spark, tables, "plays_raw"))
    ingest_extended_history(store, read_table(spark, tables, "plays_update"))
    return store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS)


def ingest_basic_history_job(spark: SparkSession, tables: str) -> DataFrame:
    store = _store(spark, "ingest-basic")
    ingest_basic_history(store, read_table(spark, tables, "basic_plays"))
    return store.read_raw(schemas.BASIC_TABLE, schemas.BASIC_PLAYS)


def _library_job(spark: SparkSession, tables: str, table: str) -> DataFrame:
    store = _store(spark, "ingest-library")
    entries, schema = LIBRARY_TABLES[table]
    load_table(store, table, entries(read_table(spark, tables, "library_exports")), schema)
    return store.read_raw(table, schema)


def ingest_library_tracks_job(spark: SparkSession, tables: str) -> DataFrame:
    return _library_job(spark, tables, schemas.TRACKS_TABLE)


def ingest_library_albums_job(spark: SparkSession, tables: str) -> DataFrame:
    return _library_job(spark, tables, schemas.ALBUMS_TABLE)


def ingest_library_artists_job(spark: SparkSession, tables: str) -> DataFrame:
    return _library_job(spark, tables, schemas.ARTISTS_TABLE)


def load_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """One run loading extended, basic and library history into an empty store: its events."""
    store = _store(spark, "load-audit")
    load_id = new_load_id()
    ingest_extended_history(store, read_table(spark, tables, "plays_raw"), load_id)
    ingest_basic_history(store, read_table(spark, tables, "basic_plays"), load_id)
    ingest_library(store, read_table(spark, tables, "library_exports"), load_id)
    return store.history().select("update_timestamp", "event", "table_name", "status", "state", "n_row", "n_col")


# ---- SQL statements stating the same results over the input tables (DuckDB dialect) ----

INGEST_EXTENDED_HISTORY_SQL = "SELECT DISTINCT * FROM plays_raw"
MERGE_HISTORY_SQL = "SELECT * FROM plays_raw UNION SELECT * FROM plays_update"
INGEST_BASIC_HISTORY_SQL = "SELECT DISTINCT endTime, artistName, trackName, msPlayed FROM basic_plays"
INGEST_LIBRARY_TRACKS_SQL = ("SELECT DISTINCT t.artist, t.album, t.track, t.uri "
                             "FROM (SELECT unnest(tracks) AS t FROM library_exports)")
INGEST_LIBRARY_ALBUMS_SQL = ("SELECT DISTINCT t.artist, t.album, t.uri "
                             "FROM (SELECT unnest(albums) AS t FROM library_exports)")
INGEST_LIBRARY_ARTISTS_SQL = ("SELECT DISTINCT t.name, t.uri "
                              "FROM (SELECT unnest(artists) AS t FROM library_exports)")
