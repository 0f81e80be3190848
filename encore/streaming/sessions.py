"""Listening sessions kept current while plays arrive as a stream, whatever their age.

A session is a span of time, and spans of one listener that lie at most the allowed pause apart are
one session. So a batch needs no earlier play: its own spans meet the stored sessions nearby, and
the merged ones replace those that they changed or joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from encore.functions import times
from encore.plans.plays import timed_plays
from encore.plans.sessions import SESSION_GAP_MINUTES
from encore.sources.store import FEW_KEYS, LOAD_ID, MARKS_PER_KEY, Store, few, read_if_exists
from encore.streaming.ingest import start_incremental_ingest

SPAN = "username string, session_start timestamp_ntz, session_end timestamp_ntz, n_plays long, ms long"
# Up to so many spans of a batch are broadcast, as one number each.
MOST_SPANS = MARKS_PER_KEY * FEW_KEYS


def _pause(minutes: int) -> F.Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def play_spans(plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Plays summed per listener and clock slot as long as the allowed pause.

    Plays of one slot are always in one session. So a listener has at most one row for each slot of
    the calendar, however many plays, and the sums combine before the shuffle.
    """
    slot = F.floor(times.epoch_seconds("utc") / (60 * gap_minutes))
    return (timed_plays(plays).groupBy("username", slot.alias("slot"))
            .agg(F.min("utc").alias("session_start"), F.max("utc").alias("session_end"), F.count(F.lit(1)).alias("n_plays"),
                 F.coalesce(F.sum(F.when(F.col("ms_played") > 0, F.col("ms_played"))), F.lit(0)).alias("ms"))
            .drop("slot"))


def changed_sessions(new: DataFrame, stored: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions that the spans `new` create, extend or join, and those of `stored` that are gone.

    A session that became part of an earlier one comes back with its own times and 0 plays.
    """
    spans = new.withColumn("is_new", F.lit(True)).unionByName(stored.withColumn("is_new", F.lit(False)))
    ordered = Window.partitionBy("username").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("session_start") > F.col("reached") + _pause(gap_minutes), F.lit(True))
    old = F.when(~F.col("is_new"), F.struct("session_start", "session_end", F.lit(0).cast("long").alias("n_plays"), F.lit(0).cast("long").alias("ms")))
    merged = (spans.withColumn("reached", reached)
              .withColumn("session", F.sum(starts.cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("username", "session")
              .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_plays").alias("n_plays"),
                   F.sum("ms").alias("ms"), F.bool_or("is_new").alias("changed"), F.collect_list(old).alias("old"))
              .filter("changed"))
    gone = F.filter("old", lambda s: s["session_start"] != F.col("session_start"))
    whole = F.struct("session_start", "session_end", "n_plays", "ms")
    return merged.select("username", F.explode(F.concat(F.array(whole), gone)).alias("s")).select("username", "s.*")


def _versions(spark: SparkSession, result_path: str) -> DataFrame:
    """Every row that any batch has written: a session has one for each batch that changed it."""
    schema = T.StructType.fromDDL(f"{SPAN}, {LOAD_ID} string")
    rows = read_if_exists(spark, result_path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows


def _current(versions: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct("session_end", "n_plays", "ms"), LOAD_ID).alias("s")
    return versions.groupBy("username", "session_start").agg(latest).select("username", "session_start", "s.*").filter("n_plays > 0")


def reachable(versions: DataFrame, new: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, most_spans: int = MOST_SPANS) -> DataFrame:
    """`versions` without most sessions that no span of `new` can extend or join.

    Late plays are few against the stored ones, so a listener's sessions on days without a new play
    are left out before anything is shuffled. Sessions that run past midnight all stay. More than
    `most_spans` new spans are not broadcast; then all sessions of their listeners stay.

    A session's start never changes while it exists and its end only moves on, so no version that is
    left out is newer than one that stays.
    """
    if new.count() > most_spans:
        listeners = few(new.select(F.col("username").alias("listener")).distinct())
        return versions.join(listeners, F.col("username").eqNullSafe(F.col("listener")), "left_semi")
    pause, past_midnight = _pause(gap_minutes), 0
    days = F.sequence(F.to_date(F.col("session_start") - pause), F.to_date(F.col("session_end") + pause))
    reached = (new.select("username", F.explode(days).alias("day")).select(F.xxhash64("username", "day").alias("reached"))
               .union(new.sparkSession.range(past_midnight, past_midnight + 1)))
    day = F.to_date("session_start")
    key = F.when(day == F.to_date("session_end"), F.xxhash64(F.col("username"), day)).otherwise(past_midnight)
    return versions.join(F.broadcast(reached), key == F.col("reached"), "left_semi")


def start_live_sessions(stream: DataFrame, store: Store, checkpoint: str, result_path: str,
                        gap_minutes: int = SESSION_GAP_MINUTES) -> StreamingQuery:
    """Merge plays into the store and keep each listener's sessions current in `result_path`.

    A batch compares only stored sessions of its own listeners and days, and writes only what it
    changed, under its own id; run again after a failure, it writes the same again.
    """
    spark = store.spark

    def on_batch(added: DataFrame, load_id: str) -> None:
        new = play_spans(added, gap_minutes).persist()
        try:
            first, last = new.agg(F.min("session_start") - _pause(gap_minutes), F.max("session_end") + _pause(gap_minutes)).first()
            if first is None:
                return
            earlier = _versions(spark, result_path).filter(
                (F.col(LOAD_ID) < load_id) & (F.col("session_end") >= F.lit(first)) & (F.col("session_start") <= F.lit(last)))
            stored = _current(reachable(earlier, new, gap_minutes))
            changed_sessions(new, stored, gap_minutes).write.mode("overwrite").parquet(f"{result_path}/{LOAD_ID}={load_id}")
        finally:
            new.unpersist()
    return start_incremental_ingest(stream, store, checkpoint, on_batch=on_batch)


def read_live_sessions(spark: SparkSession, result_path: str) -> DataFrame:
    """The sessions as they stand: username, session_start, session_end, n_plays, minutes_played."""
    return (_current(_versions(spark, result_path))
            .select("username", "session_start", "session_end", "n_plays", (F.col("ms") / 60000.0).alias("minutes_played")))
