"""Every derived table of the play history, recomputed, checked and stored in one run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.operators import contracts as C
from encore.plans import churn, ingest, normalize, quality, skips, streaks
from encore.session import fresh_work_dir
from encore.sources.store import Store, new_load_id
from encore.tables import read_table

DERIVED: dict[str, Callable[[DataFrame], DataFrame]] = {
    schemas.EXTENDED_TABLE: normalize.extended_stream_table,
    "skip_rate": skips.skip_rate,
    "churn_artist": churn.churn_artist,
    "churn_tracks": churn.churn_tracks,
    "churn_monthly_snapshot": churn.churn_monthly_snapshot,
    "streaks_artist": streaks.streaks_artist,
    "streaks_track": streaks.streaks_track,
    "streaks_tracks_agg": streaks.streaks_tracks_agg,
    "streaks_artist_agg": streaks.streaks_artist_agg,
}


def changed_types(df: DataFrame, expected: dict[str, str]) -> list[str]:
    """Columns whose type, or presence, differs from what is expected."""
    return sorted({name for name, _ in set(df.dtypes) ^ set(expected.items())})


def refresh_table(store: Store, table: str, plays: DataFrame, contracts: DataFrame, load_id: str) -> None:
    """Compute one derived table and publish it, unless its columns fail a check.

    Columns must be as declared, where the table has a contract, and of the same types as in the
    stored version. A table that fails keeps its stored version. Either way one event is recorded.
    """
    stored = store.current_path(table)
    state = schemas.STATE_CREATE if stored is None else schemas.STATE_UPDATE
    df = DERIVED[table](plays)
    if table == schemas.EXTENDED_TABLE:
        try:
            df = quality.conform_to_contract(df, contracts)
        except ValueError as e:
            store.record(load_id, table, schemas.STATUS_FAILED, state, message=str(e))
            return
    declared = {d.name: d.spark_type for d in C.declared_columns(contracts, table)}
    wrong = changed_types(df, declared) if declared else []
    if stored is not None:
        wrong = wrong or changed_types(df, dict(store.read_published(table).dtypes))
    if wrong:
        store.record(load_id, table, schemas.STATUS_FAILED, state, message=f"columns differ: {', '.join(wrong)}")
        return
    published = store.spark.read.parquet(store.publish(table, df))
    store.record(load_id, table, schemas.STATUS_SUCCESS, state, n_row=published.count(), n_col=len(published.columns))


def refresh_job_tables(store: Store, plays: DataFrame, contracts: DataFrame) -> DataFrame:
    """Refresh all derived tables from merged raw plays; returns the run's event for each."""
    load_id = new_load_id("refresh")
    for table in DERIVED:
        refresh_table(store, table, plays, contracts, load_id)
    return (store.history().filter(F.col("run_id") == load_id)
            .select("table_name", "status", "state", "n_row", "n_col"))


def refresh_job_tables_job(spark: SparkSession, tables: str) -> DataFrame:
    store = Store(spark, fresh_work_dir(spark, "refresh"))
    for name in ("plays_raw", "plays_update"):
        ingest.ingest_extended_history(store, read_table(spark, tables, name))
    return refresh_job_tables(store, store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS),
                              read_table(spark, tables, "column_contracts"))
