"""Derived tables kept up to date after each load by computing again only what the load affects.

A derived table is stored in buckets of the names that its rows are about. A load affects the
buckets of the names that it plays; those are computed again from all plays and replace the old
ones, and all others stay as they are on storage. The log of a table names the version that is
current for each bucket, so readers switch only after a whole update was written. It also tells how
far into the log of the plays the table is, so an update that was missed is made up for by the next.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.operators import contracts as C
from encore.operators import periods as P
from encore.plans import churn, ingest, quality
from encore.plans.plays import ARTIST, NAME_COLUMNS, TITLE, timed_plays
from encore.plans.refresh import DERIVED, changed_types
from encore.session import fresh_work_dir
from encore.sources.store import LOAD_ID, Store, local_now_iso, new_load_id, read_if_exists
from encore.tables import read_table

# The column of plays by whose values a table's rows can be computed apart, and its name in the
# table. Charts rank all names of a month, so they are one bucket.
KEYS = {"skip_rate": (ARTIST, ARTIST), "churn_artist": (ARTIST, "artist_name"), "churn_tracks": (ARTIST, "artist_name"),
        "churn_monthly_snapshot": (ARTIST, "artist_name"), "streaks_tracks_agg": (TITLE, "track"), "streaks_artist_agg": (TITLE, "track")}
# Columns that name what a row is about, in any derived table.
NAMES = {"artist_name", "track_name", "artist", "track", *NAME_COLUMNS}
PLAYS_PER_BUCKET, LEAST_BUCKETS = 5_000_000, 16
LOG = "version string, at string, buckets array<int>, n_bucket int, columns string, plays_at string"
CHANGES = "table_name string, n_added long, n_removed long, n_row long"


def signed_rows(new: DataFrame, old: DataFrame) -> DataFrame:
    """Each distinct row with how often more it is in `new` than in `old`, as `_sign`.

    Rows of the same names stay together on their way, so that repeated names compress well.
    """
    both = new.withColumn("_sign", F.lit(1)).unionByName(old.withColumn("_sign", F.lit(-1)))
    names = [c for c in new.columns if c in NAMES]
    return (both.repartition(*names) if names else both).groupBy(*new.columns).agg(F.sum("_sign").alias("_sign"))


@dataclass
class Bucketed:
    """A derived table as its log tells it: the current version of each bucket."""

    store: Store
    table: str

    def __post_init__(self) -> None:
        self.root = f"{self.store.root}/derived/{self.table}"
        log = read_if_exists(self.store.spark, f"{self.root}/log", T.StructType.fromDDL(LOG))
        steps = [] if log is None else log.orderBy("at").collect()
        self.current = {bucket: step["version"] for step in steps for bucket in step["buckets"]}
        self.n_bucket = steps[-1]["n_bucket"] if steps else None
        self.plays_at = steps[-1]["plays_at"] if steps else ""
        self.columns = T.StructType.fromJson(json.loads(steps[-1]["columns"])) if steps else None

    def _read(self, columns: T.StructType, current: dict[int, str]) -> DataFrame:
        parts = T.StructType([*columns.fields, T.StructField("version", T.StringType()), T.StructField("bucket", T.IntegerType())])
        rows = self.store.spark.read.schema(parts).parquet(f"{self.root}/rows")
        return rows.filter(F.concat_ws(" ", "bucket", "version").isin([f"{b} {v}" for b, v in current.items()])).select(*columns.names)

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The table's current rows, or those of some buckets."""
        return self._read(self.columns, {b: v for b, v in self.current.items() if buckets is None or b in buckets})

    def replace(self, rows: DataFrame, bucket: Column, buckets: list[int], n_bucket: int, plays_at: str) -> tuple[int, int]:
        """Write `rows` as the new content of `buckets`; returns how many rows were added and removed.

        `plays_at` is the time of the last step in the log of the plays that the rows come from.
        """
        spark, version = self.store.spark, new_load_id("v")
        columns = T.StructType([T.StructField(f.name, f.dataType, True) for f in rows.schema.fields])
        placed = rows.withColumns({"version": F.lit(version), "bucket": bucket.cast("int")})
        if len(buckets) > 1:  # rows of one bucket are written where they are
            placed = placed.hint("rebalance", "bucket")
        placed.write.mode("append").partitionBy("version", "bucket").parquet(f"{self.root}/rows")
        new = self._read(columns, dict.fromkeys(buckets, version))
        old = [b for b in buckets if b in self.current]
        new = signed_rows(new, self.read(old)) if old else new.withColumn("_sign", F.lit(1))
        added, removed = new.agg(F.sum(F.greatest("_sign", F.lit(0))), F.sum(F.greatest(-F.col("_sign"), F.lit(0)))).first()
        step = (version, local_now_iso(), buckets, n_bucket, columns.json(), plays_at)
        spark.createDataFrame([step], LOG).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self.current |= dict.fromkeys(buckets, version)
        self.n_bucket, self.columns, self.plays_at = n_bucket, columns, plays_at
        return added or 0, removed or 0


def latest_month(plays: DataFrame) -> str | None:
    month = timed_plays(plays, ARTIST).agg(F.max(P.period_index("utc", P.MONTHLY)).alias("m"))
    return month.select(P.period_label("m", P.MONTHLY)).first()[0]


def bucket_of(column: str, n_bucket: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_bucket)).cast("int")


def affected(stored: Bucketed, added: DataFrame, n_bucket: int, as_of: str | None) -> list[int]:
    """Buckets of a table that a load can change; for the plays themselves, one for the load."""
    if added.isEmpty():
        return []
    if stored.table == schemas.EXTENDED_TABLE:
        return [len(stored.current)]
    if stored.table not in KEYS:
        return [0]
    ends_earlier = stored.table == "churn_monthly_snapshot" and stored.current and stored.read().agg(F.max("year_month")).first()[0] != as_of
    if not stored.current or ends_earlier:
        return list(range(n_bucket))
    key = KEYS[stored.table][0]
    return sorted(r[0] for r in added.filter(F.col(key).isNotNull()).select(bucket_of(key, n_bucket)).distinct().collect())


def compute(table: str, plays: DataFrame, contracts: DataFrame, as_of: str | None, stored: Bucketed) -> DataFrame:
    """A derived table's rows from `plays`; raises ValueError where its columns fail a check."""
    rows = churn.churn_monthly_snapshot(plays, as_of) if table == "churn_monthly_snapshot" else DERIVED[table](plays)
    if table == schemas.EXTENDED_TABLE:
        rows = quality.conform_to_contract(rows, contracts)
    declared = {d.name: d.spark_type for d in C.declared_columns(contracts, table)}
    wrong = changed_types(rows, declared) if declared else []
    if stored.current:
        wrong = wrong or changed_types(rows, {f.name: f.dataType.simpleString() for f in stored.columns.fields})
    if wrong:
        raise ValueError(f"columns differ: {', '.join(wrong)}")
    return rows


def update_table(store: Store, table: str, contracts: DataFrame, load_id: str, as_of: str | None) -> tuple[int, int]:
    """Update one derived table with all loads that it lacks; returns the rows added and removed."""
    stored, log = Bucketed(store, table), store.log(schemas.EXTENDED_TABLE)
    loads = [step.load_id for step in log if step.at > stored.plays_at]
    plays = store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS, with_load_id=True)
    added = plays.filter(F.col(LOAD_ID).isin(loads)).drop(LOAD_ID)
    plays = plays.drop(LOAD_ID)
    n_bucket = stored.n_bucket or max(LEAST_BUCKETS, -(-sum(step.n_row for step in log) // PLAYS_PER_BUCKET))
    buckets = affected(stored, added, n_bucket, as_of)
    if not buckets:
        return 0, 0
    state = schemas.STATE_UPDATE if stored.current else schemas.STATE_CREATE
    bucket = F.lit(buckets[0])
    if table == schemas.EXTENDED_TABLE:
        plays = added
    elif table in KEYS:
        key, column = KEYS[table]
        plays, bucket = plays.filter(bucket_of(key, n_bucket).isin(buckets)), bucket_of(column, n_bucket)
    try:
        rows = compute(table, plays, contracts, as_of, stored)
    except ValueError as e:
        store.record(load_id, table, schemas.STATUS_FAILED, state, message=str(e))
        return 0, 0
    changed = stored.replace(rows, bucket, buckets, n_bucket, log[-1].at)
    store.record(load_id, table, schemas.STATUS_SUCCESS, state, n_row=stored.read().count(), n_col=len(rows.columns))
    return changed


def update_tables(store: Store, contracts: DataFrame) -> DataFrame:
    """Bring all derived tables up to date with the stored plays, and tell how far each changed.

    A table whose columns fail a check keeps its stored version. Each table that was updated, or
    failed, gets an event in the load history. Returns table_name, n_added and n_removed (rows,
    repeats included) and n_row.
    """
    load_id, changes = new_load_id("update"), []
    as_of = latest_month(store.read_raw(schemas.EXTENDED_TABLE, schemas.RAW_PLAYS))
    for table in DERIVED:
        changed = update_table(store, table, contracts, load_id, as_of)
        stored = Bucketed(store, table)
        changes.append((table, *changed, stored.read().count() if stored.current else 0))
    return store.spark.createDataFrame(changes, CHANGES)


def refresh_after_load(store: Store, new: DataFrame, contracts: DataFrame) -> DataFrame:
    """Merge a load of raw plays into the store and update all derived tables; returns the changes."""
    ingest.ingest_extended_history(store, new)
    return update_tables(store, contracts)


def refresh_after_load_job(spark: SparkSession, tables: str) -> DataFrame:
    """All tables from the first export, then what the later export changes in them."""
    store, contracts = Store(spark, fresh_work_dir(spark, "refresh-after-load")), read_table(spark, tables, "column_contracts")
    refresh_after_load(store, read_table(spark, tables, "plays_raw"), contracts)
    return refresh_after_load(store, read_table(spark, tables, "plays_update"), contracts)
