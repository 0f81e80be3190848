"""Stored tables under one root folder, changed only by whole steps.

A raw table holds distinct rows in parts. Every load writes the rows that the table lacks as a part
of its own, and a compaction writes many small parts again as one. A part counts once the table's
log names it, and the log grows by one small file at a time, so readers see the table before or
after a step, never in between, and a failed step leaves it as it was. One job at a time may change
a table; any number may read it.

Beside each part lie the keys of its load: a digest of all values of a row, and a hash of its
listener, its place. Keys are in order of their places, so a load reads only those near its own
listeners. A load compares keys, and shuffles whole rows only where keys repeat; all other rows go
from the source to the table as they come. A load that is run again, after a lost executor or a
restarted stream, finds itself in the log and changes nothing.

Published tables are written whole into a new version folder; a version log names the
current one, so readers switch only after the new version was written completely.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore import schemas
from encore.session import fresh_work_dir

LOAD_ID, ROW_KEY, PLACE, MARK = "load_id", "row_key", "place", "mark"
OWNER = "username"
STORED_COLUMNS = [T.StructField(PLACE, T.LongType(), True), T.StructField(LOAD_ID, T.StringType(), True)]
KEY_COLUMNS = [T.StructField(ROW_KEY, T.BinaryType(), True), T.StructField(PLACE, T.LongType(), True)]
LOAD_KEY_COLUMNS = KEY_COLUMNS + [T.StructField(MARK, T.LongType(), True), T.StructField("repeats", T.BooleanType(), True)]
# A load's listeners are looked up by stretches of places, of which there are 2 to the power of this.
STRETCH_BITS = 10
# Bytes of a row's digest that are kept; 128 bits never agree by chance.
KEY_BYTES = 16
# Up to so many keys are broadcast, so that what they are compared with needs no shuffle.
FEW_KEYS = 2_000_000
# A mark is a plain number, so this many times as many marks are broadcast.
MARKS_PER_KEY = 3
# A compaction writes about so many rows to a file.
ROWS_PER_FILE = 500_000
COMPRESSION = "zstd"
# Times are written to the full microsecond, and NULL values left out.
KEY_OPTIONS = {"ignoreNullFields": "true", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# One row per load or compaction: the part it wrote, the parts this one replaces, and the columns
# that no earlier step had.
TABLE_LOG = "load_id string, at string, path string, n_row long, replaces array<string>, new_columns string"
VERSION_LOG = T.StructType([T.StructField(n, T.StringType(), True)
                            for n in ("table_name", "version", "path", "published_at")])


def new_load_id(prefix: str = "load") -> str:
    return f"{prefix}-{dt.datetime.now().strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"


def local_now_iso() -> str:
    """Local ISO time with microseconds, as load events record it."""
    return dt.datetime.now().isoformat(timespec="microseconds")


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame | None:
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def row_key(columns: Sequence[str]) -> F.Column:
    """Digest of a row's named values. NULL differs from empty text, and a column that is
    NULL does not count, so rows keep their key when the table gets a further column."""
    return F.substring(F.unhex(F.sha2(F.to_json(F.struct(*sorted(columns)), KEY_OPTIONS), 256)), 1, KEY_BYTES)


def _has_maps(rows: DataFrame) -> bool:
    """Whether `rows` have values that Spark neither compares nor hashes."""
    return any(kind in rows.schema.simpleString() for kind in ("map<", "variant"))


def row_mark(rows: DataFrame) -> F.Column:
    """A short hash of a whole row, quick to compute: equal rows have equal marks, and few others have."""
    return F.xxhash64(row_key(rows.columns)) if _has_maps(rows) else F.xxhash64(*[f"`{c}`" for c in rows.columns])


def keys_path(part: str) -> str:
    return f"{part}-keys"


def few(keys: DataFrame) -> DataFrame:
    """`keys` as the side of a join that is broadcast, if there are few."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Each distinct row once.

    Whole rows are shuffled once, and without a key. A listener's rows seldom repeat, so they are
    dealt out as they come: combined before, each task would hold all rows that it reads. Other
    tables have entries that many listeners share, which are combined first.
    """
    names = [f"`{c}`" for c in rows.columns]
    if _has_maps(rows):
        return rows.withColumn(ROW_KEY, row_key(rows.columns)).dropDuplicates([ROW_KEY]).drop(ROW_KEY)
    return (rows.repartition(*names) if OWNER in rows.columns else rows).dropDuplicates()


@dataclass(frozen=True)
class Step:
    """One entry of a raw table's log."""

    load_id: str
    at: str
    path: str
    n_row: int
    replaces: list[str]
    new_columns: str

    @property
    def fields(self) -> list[T.StructField]:
        return T.StructType.fromJson(json.loads(self.new_columns)).fields


def current_parts(log: Sequence[Step]) -> list[Step]:
    replaced = {path for step in log for path in step.replaces}
    return [step for step in log if step.path not in replaced]


def stored_fields(log: Sequence[Step]) -> list[T.StructField]:
    return [field for step in log for field in step.fields]


def columns_to_store(new: DataFrame, schema: T.StructType, known: Sequence[T.StructField]) -> list[T.StructField]:
    """The columns of `schema`, then those that only `new` has.

    An undeclared column that is stored as text is text again. Any other change of a stored type
    fails, as values could be lost.
    """
    types = {f.name: f.dataType for f in known}
    extra = [f for f in new.schema.fields if f.name not in schema.names]
    extra = [T.StructField(f.name, T.StringType() if types.get(f.name) == T.StringType() else f.dataType) for f in extra]
    for field in schema.fields + extra:
        if types.get(field.name, field.dataType) != field.dataType or field.name in (LOAD_ID, ROW_KEY, PLACE, MARK):
            raise ValueError(f"column {field.name} cannot be stored as {field.dataType.simpleString()}")
    return schema.fields + extra


class Store:
    """Raw tables, master tables and the load history under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made: set[str] = set()

    # ---- paths ----
    def raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def history_path(self) -> str:
        return f"{self.root}/history/load_history"

    def versions_path(self) -> str:
        return f"{self.root}/master/_versions"

    # ---- raw tables ----
    def log(self, table: str) -> list[Step]:
        """All loads and compactions of a raw table, oldest first; empty if there is no such table."""
        log = read_if_exists(self.spark, f"{self.raw_path(table)}/log", T.StructType.fromDDL(TABLE_LOG))
        return [] if log is None else [Step(**r.asDict()) for r in log.orderBy("at").collect()]

    def _read_parts(self, parts: Sequence[Step], columns: Sequence[T.StructField]) -> DataFrame:
        schema = T.StructType(list(columns) + STORED_COLUMNS)
        return self.spark.read.schema(schema).parquet(*[p.path for p in parts]) if parts else self.spark.createDataFrame([], schema)

    def read_raw(self, table: str, schema: T.StructType | None = None, with_load_id: bool = False) -> DataFrame | None:
        """Rows of a raw table: the columns of `schema`, or all that any load brought."""
        log = self.log(table)
        if not log:
            return None
        fields = schema.fields if schema else stored_fields(log)
        return self._read_parts(current_parts(log), fields).select(*[f.name for f in fields], *([LOAD_ID] if with_load_id else []))

    def stored_keys(self, log: Sequence[Step], rows: DataFrame) -> DataFrame:
        """Keys of stored rows whose places are near those of `rows`."""
        near = [r[0] for r in rows.select(F.expr(f"shiftright({PLACE}, {64 - STRETCH_BITS})").alias("s")).distinct().orderBy("s").collect()]
        runs: list[list[int]] = []
        for stretch in near:
            if runs and runs[-1][1] == stretch - 1:
                runs[-1][1] = stretch
            else:
                runs.append([stretch, stretch])
        wanted = F.lit(False)
        for first, last in runs:
            wanted |= F.col(PLACE).between(first << 64 - STRETCH_BITS, (last + 1 << 64 - STRETCH_BITS) - 1)
        return self._read_keys(current_parts(log)).filter(wanted).select(ROW_KEY)

    def _read_keys(self, parts: Sequence[Step]) -> DataFrame:
        return self.spark.read.schema(T.StructType(KEY_COLUMNS)).parquet(*[keys_path(p.path) for p in parts])

    def _commit(self, table: str, load_id: str, path: str, replaces: Sequence[str], new_columns: Sequence[T.StructField]) -> None:
        n_row = self.spark.read.schema(T.StructType(STORED_COLUMNS)).parquet(path).count()
        step = (load_id, local_now_iso(), path, n_row, list(replaces), T.StructType(list(new_columns)).json())
        self.spark.createDataFrame([step], TABLE_LOG).coalesce(1).write.mode("append").parquet(f"{self.raw_path(table)}/log")

    def _new_part(self, table: str) -> str:
        path = f"{self.raw_path(table)}/parts/{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def _write_keys(self, rows: DataFrame, place: F.Column, path: str) -> DataFrame:
        """Write each key of a load once, with its row's mark and whether it repeats within the load."""
        keys = rows.select(row_key(rows.columns).alias(ROW_KEY), place.alias(PLACE), row_mark(rows).alias(MARK))
        (keys.repartition(ROW_KEY).groupBy(ROW_KEY)
         .agg(F.min(PLACE).alias(PLACE), F.min(MARK).alias(MARK), (F.count(F.lit(1)) > 1).alias("repeats"))
         .sortWithinPartitions(PLACE).write.option("compression", COMPRESSION).parquet(path))
        return self.spark.read.schema(T.StructType(LOAD_KEY_COLUMNS)).parquet(path)

    def _unseen_rows(self, rows: DataFrame, keys: DataFrame, log: Sequence[Step]) -> DataFrame:
        """Each distinct row of a load that no part holds; `keys` are those of the load.

        Rows whose marks are not among those of repeated or stored keys are new for certain. Only the
        others are shuffled and compared by key.
        """
        found = keys.filter("repeats").select(ROW_KEY, MARK, F.lit(False).alias("stored"))
        if log:
            stored = self.stored_keys(log, keys).join(few(keys.select(ROW_KEY, MARK)), ROW_KEY)
            found = found.unionByName(stored.withColumn("stored", F.lit(True)))
        folder = fresh_work_dir(self.spark, "load")
        found.write.option("compression", COMPRESSION).parquet(folder)
        found = self.spark.read.schema(found.schema).parquet(folder)
        n_found = found.count()
        if not n_found:
            return rows
        unsure, certain = rows, None
        if n_found <= MARKS_PER_KEY * FEW_KEYS:
            marked, marks = rows.withColumn(MARK, row_mark(rows)), F.broadcast(found.select(MARK))
            unsure, certain = (marked.join(marks, MARK, how).select(rows.columns) for how in ("left_semi", "left_anti"))
        unsure = (unsure.withColumn(ROW_KEY, row_key(rows.columns)).repartition(ROW_KEY).dropDuplicates([ROW_KEY])
                  .join(found.filter("stored").select(ROW_KEY), ROW_KEY, "left_anti").select(rows.columns))
        return unsure if certain is None else certain.unionByName(unsure)

    def merge_raw(self, table: str, new: DataFrame, schema: T.StructType, load_id: str,
                  dedupe_first_load: bool = True) -> tuple[str, DataFrame]:
        """Add the distinct rows of `new` that the table lacks; returns (state, added rows).

        `new` is matched to the schema by column name; a missing column is NULL. Columns beyond the
        schema are stored too, and rows without them have NULL there. With
        `dedupe_first_load=False` the load that creates the table stores its rows as they come,
        repeats included; later loads add distinct unseen rows only.
        """
        log = self.log(table)
        if load_id not in {s.load_id for s in log}:
            known = stored_fields(log)
            fields = columns_to_store(new, schema, known)
            rows = new.select(*[(F.col(f"`{f.name}`") if f.name in new.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                                for f in fields])
            distinct = bool(log) or dedupe_first_load
            if distinct and OWNER not in rows.columns:  # entries that many listeners share are combined first
                loaded = fresh_work_dir(self.spark, "load")
                distinct_rows(rows).write.option("compression", COMPRESSION).parquet(loaded)
                rows = self.spark.read.schema(rows.schema).parquet(loaded)
            place = F.xxhash64(F.col(OWNER) if OWNER in schema.names else row_key(rows.columns))
            path = self._new_part(table)
            keys = self._write_keys(rows, place, keys_path(path))
            if distinct:
                rows = self._unseen_rows(rows, keys, log)
            (rows.withColumns({PLACE: place, LOAD_ID: F.lit(load_id)})
             .write.option("compression", COMPRESSION).parquet(path))
            self._commit(table, load_id, path, [], [f for f in fields if f.name not in {k.name for k in known}])
        added = self.read_raw(table, None, with_load_id=True).filter(F.col(LOAD_ID) == load_id).drop(LOAD_ID)
        return schemas.STATE_UPDATE if log else schemas.STATE_CREATE, added

    def compact(self, table: str) -> bool:
        """Write small parts of a raw table again as one; returns whether there was anything to do.

        Parts are merged from the smallest on while the next is at most twice as large as all
        before it. So large parts are rewritten rarely, and the number of parts grows with the
        logarithm of the table's size, whatever the number of loads. No row changes.
        """
        log = self.log(table)
        merged, n_row = [], 0
        for part in sorted(current_parts(log), key=lambda p: p.n_row):
            if merged and part.n_row > 2 * n_row:
                break
            merged.append(part)
            n_row += part.n_row
        if len(merged) < 2:
            return False
        path = self._new_part(table)
        (self._read_keys(merged).repartition(ROW_KEY).dropDuplicates([ROW_KEY]).sortWithinPartitions(PLACE)
         .write.option("compression", COMPRESSION).parquet(keys_path(path)))
        (self._read_parts(merged, stored_fields(log)).coalesce(-(-n_row // ROWS_PER_FILE) or 1)
         .write.option("compression", COMPRESSION).parquet(path))
        self._commit(table, new_load_id("compaction"), path, [p.path for p in merged], [])
        return True

    def remove_replaced(self, table: str) -> list[str]:
        """Delete parts that a compaction replaced, as far as this store object wrote them itself.

        Call it when no reader is still at work on the table as it was. Returns the replaced parts
        that other runs wrote; they are left for the storage's own expiry rules.
        """
        replaced = {path for step in self.log(table) for path in step.replaces}
        for path in replaced & self._made:
            for folder in (path, keys_path(path)):
                place = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
                place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
        left = replaced - self._made
        self._made -= replaced
        return sorted(left)

    def undeclared_fields(self, table: str, schema: T.StructType) -> DataFrame:
        """Columns of a raw table that `schema` does not declare: column_name, data_type, and the load that brought each."""
        rows = [(f.name, f.dataType.simpleString(), s.load_id) for s in self.log(table) for f in s.fields if f.name not in schema.names]
        return self.spark.createDataFrame(rows, "column_name string, data_type string, load_id string")

    def shape(self, table: str, schema: T.StructType) -> tuple[int, int]:
        """Rows and columns of a raw table."""
        log = self.log(table)
        return sum(p.n_row for p in current_parts(log)), len(stored_fields(log) or schema.fields)

    # ---- load history ----
    def record(self, load_id: str, table: str, status: str, state: str, n_row: int | None = None,
               n_col: int | None = None, message: str | None = None) -> DataFrame:
        """Store one load event; called only after the write it describes has finished.

        A load has one event per table: recording it again replaces the first.
        """
        if message is None and n_row is not None:
            message = f'{{"n_row": {n_row}, "n_col": {n_col}}}'
        event = [(load_id, local_now_iso(), schemas.EVENT_TRANSFORMATION, table, status, state, n_row, n_col, message)]
        schema = T.StructType([T.StructField("run_id", T.StringType(), True)] + schemas.AUDIT_EVENT.fields)
        df = self.spark.createDataFrame(event, schema)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "table_name")
         .parquet(self.history_path()))
        return df

    def history(self) -> DataFrame:
        schema = T.StructType([T.StructField("run_id", T.StringType(), True)] + schemas.AUDIT_EVENT.fields)
        df = read_if_exists(self.spark, self.history_path(), schema)
        return df.select(*schema.fieldNames()) if df is not None else self.spark.createDataFrame([], schema)

    # ---- published tables ----
    def publish(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write `df` whole into a new version of `table`, then make that version current."""
        version = new_load_id("v")
        path = f"{self.root}/master/{table}/{version}"
        if partition_by:  # rows of a partition meet in few tasks, and large partitions still split
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        log = self.spark.createDataFrame([(table, version, path, local_now_iso())], VERSION_LOG)
        log.write.mode("append").parquet(self.versions_path())
        return path

    def current_path(self, table: str) -> str | None:
        log = read_if_exists(self.spark, self.versions_path(), VERSION_LOG)
        if log is None:
            return None
        row = (log.filter(F.col("table_name") == table)
               .agg(F.max_by("path", F.struct("published_at", "version")).alias("p")).first())
        return row["p"] if row else None

    def read_published(self, table: str) -> DataFrame:
        path = self.current_path(table)
        if path is None:
            raise FileNotFoundError(f"table {table} has not been published under {self.root}")
        return self.spark.read.parquet(path)
