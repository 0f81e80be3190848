"""Results kept current while plays and load runs arrive as streams.

Play counts and skip rates are additive. Each micro-batch aggregates only the rows it added to
the raw store and writes that delta under its own load id; the result is the sum of all
deltas. A re-run batch overwrites its own delta, so counts are exact after restarts, and the
dedupe state is the stored raw table itself rather than an in-memory state store.

Table freshness uses Structured Streaming's own state store: one running aggregate row per
(username, table_name), emitted in update mode and kept per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore import schemas
from encore.functions import times
from encore.plans.history import transformation_history
from encore.plans.plays import ARTIST, NAME_COLUMNS, timed_plays
from encore.sources.store import LOAD_ID, Store, read_if_exists
from encore.streaming.ingest import batch_load_id, start_incremental_ingest

def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L = T.StringType(), T.LongType()
PLAY_COUNT_DELTA = _schema(("year_month", S), ("artist", S), ("n_plays", L))
SKIP_DELTA = _schema(*[(c, S) for c in NAME_COLUMNS],
                     ("count_skipped", L), ("count_unskipped", L), ("count_total", L))
FRESHNESS = _schema(("username", S), ("table_name", S), ("last_update", T.TimestampNTZType()), ("n_row", L),
                    ("n_updates", L))


def _write_delta(delta: DataFrame, path: str, load_id: str) -> None:
    (delta.withColumn(LOAD_ID, F.lit(load_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(LOAD_ID).parquet(path))


def play_count_delta(added: DataFrame) -> DataFrame:
    plays = timed_plays(added, ARTIST)
    return (plays.groupBy(times.month_label("utc").alias("year_month"), F.col(ARTIST).alias("artist"))
            .agg(F.count(F.lit(1)).alias("n_plays")))


def skip_delta(added: DataFrame) -> DataFrame:
    plays = added.filter(F.col(ARTIST).isNotNull())
    return (plays.groupBy(*NAME_COLUMNS)
            .agg(F.count_if(F.col("skipped")).alias("count_skipped"),
                 F.count_if(~F.col("skipped")).alias("count_unskipped"),
                 F.count(F.lit(1)).alias("count_total")))


def start_play_counts(stream: DataFrame, store: Store, checkpoint: str, result_path: str) -> StreamingQuery:
    """Merge plays into the store and keep monthly play counts per artist in `result_path`."""
    def on_batch(added: DataFrame, load_id: str) -> None:
        _write_delta(play_count_delta(added), result_path, load_id)
    return start_incremental_ingest(stream, store, checkpoint, on_batch=on_batch)


def start_skip_rate(stream: DataFrame, store: Store, checkpoint: str, result_path: str) -> StreamingQuery:
    """Merge plays into the store and keep skip counts per track, artist and album in `result_path`."""
    def on_batch(added: DataFrame, load_id: str) -> None:
        _write_delta(skip_delta(added), result_path, load_id)
    return start_incremental_ingest(stream, store, checkpoint, on_batch=on_batch)


def read_play_counts(spark: SparkSession, result_path: str) -> DataFrame:
    deltas = read_if_exists(spark, result_path, PLAY_COUNT_DELTA)
    if deltas is None:
        return spark.createDataFrame([], PLAY_COUNT_DELTA)
    return deltas.groupBy("year_month", "artist").agg(F.sum("n_plays").cast("bigint").alias("n_plays"))


def read_skip_rate(spark: SparkSession, result_path: str) -> DataFrame:
    deltas = read_if_exists(spark, result_path, SKIP_DELTA)
    if deltas is None:
        deltas = spark.createDataFrame([], SKIP_DELTA)
    return (deltas.groupBy(*NAME_COLUMNS)
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("count_skipped", "count_unskipped", "count_total")])
            .withColumn("skip_rate", F.col("count_skipped").cast("double") / F.col("count_total")))


def freshness_updates(runs: DataFrame) -> DataFrame:
    """Running latest success per (username, table_name) over a stream of load-history runs."""
    ok = (transformation_history(runs).filter(F.col("status") == schemas.STATUS_SUCCESS)
          .withColumn("t", times.parse_local_iso("update_timestamp")))
    return (ok.groupBy("username", "table_name")
            .agg(F.max(F.struct("t", "n_row")).alias("_last"), F.count(F.lit(1)).alias("n_updates"))
            .select("username", "table_name", F.col("_last.t").alias("last_update"),
                    F.col("_last.n_row").alias("n_row"), F.col("n_updates").cast("bigint").alias("n_updates")))


def start_table_freshness(runs: DataFrame, checkpoint: str, result_path: str,
                          available_now: bool = True) -> StreamingQuery:
    """Keep table freshness current; each batch writes the keys it changed under its own id."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_delta(batch, result_path, batch_load_id(checkpoint, batch_id))
    writer = (freshness_updates(runs).writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_table_freshness(spark: SparkSession, result_path: str) -> DataFrame:
    """The current row per key: the one written by the latest batch that changed it."""
    full = T.StructType(FRESHNESS.fields + [T.StructField(LOAD_ID, T.StringType(), True)])
    rows = read_if_exists(spark, result_path, full)
    if rows is None:
        return spark.createDataFrame([], FRESHNESS)
    latest = Window.partitionBy("username", "table_name").orderBy(F.desc(LOAD_ID))
    return (rows.withColumn("_rk", F.row_number().over(latest)).filter("_rk = 1")
            .select(*FRESHNESS.fieldNames()))
