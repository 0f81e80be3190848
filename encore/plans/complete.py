"""One play history from both kinds of export, with no play counted twice.

Extended exports give the second a play ended, basic ones the minute, so one play can be told in
both only by its listener, names and length, and by times that are close.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.functions import times
from encore.plans.plays import ARTIST, TITLE, timed_plays
from encore.session import fresh_work_dir

TOLERANCE_SECONDS = 60
PLAY = ["username", "artist", "track", "ms_played"]
MICROS = 1_000_000


def played_names(artist: str = ARTIST, track: str = TITLE) -> list[F.Column]:
    """What basic history calls artist and track: podcasts and audiobooks carry their own names there."""
    return [F.coalesce(artist, "episode_show_name", "audiobook_title").alias("artist"),
            F.coalesce(track, "episode_name", "audiobook_chapter_title").alias("track")]


def _take_earliest(tolerance: int):
    """Basic plays, in time order, each take the earliest free extended play within the tolerance.

    Rows come sorted by play and `seen`, when all candidates of a basic play have passed.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        play, free = None, deque()
        for batch in batches:
            taken = []
            for key, row, at, basic in zip(*(c.to_pylist() for c in batch.columns)):
                if key != play:
                    play, free = key, deque()
                if not basic:
                    free.append((at, row))
                    continue
                while free and free[0][0] < at - tolerance:
                    free.popleft()
                if free:
                    taken += [(row, "taken"), (free.popleft()[1], "both")]
            rows, sources = zip(*taken) if taken else ((), ())
            yield pa.RecordBatch.from_pydict({"row": pa.array(rows, pa.int64()), "found": pa.array(sources, pa.string())})
    return run


def complete_history(raw: DataFrame, basic: DataFrame, tolerance_seconds: int = TOLERANCE_SECONDS) -> DataFrame:
    """All extended plays, and the basic plays that none of them tells.

    `raw` is extended history; `basic` has username, endTime, artistName, trackName and msPlayed.
    Repeated rows count once, and rows without a valid time are left out. Two plays can be the same
    if listener, names and length are equal (NULL equal to NULL) and their times at most
    `tolerance_seconds` apart. Each basic play, in time order, takes the earliest extended play
    that is still free. Output: username, ended_at (UTC), artist, track, ms_played and source:
    extended, basic or both.

    Most plays have no other nearby, which a window over neighbouring times finds. Only the
    remaining ones, by number and time alone, are matched one after another.
    """
    spark, folder = raw.sparkSession, fresh_work_dir(raw.sparkSession, "complete")
    extended = timed_plays(raw.distinct()).select("username", F.col("utc").alias("ended_at"), *played_names(), "ms_played")
    ended = times.parse_basic_end_time("endTime")
    short = (basic.select("username", ended.alias("ended_at"), F.col("artistName").alias("artist"), F.col("trackName").alias("track"),
                          F.col("msPlayed").alias("ms_played")).filter("ended_at is not null").distinct())
    at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("ended_at"))
    both = extended.withColumn("basic", F.lit(False)).unionByName(short.withColumn("basic", F.lit(True)))
    reach = tolerance_seconds * MICROS
    near = Window.partitionBy(*PLAY).orderBy("at").rangeBetween(-reach, reach)
    n_basic = F.count_if("basic").over(near)
    others = F.when(F.col("basic"), F.count(F.lit(1)).over(near) - n_basic).otherwise(n_basic)
    (both.withColumn("at", at).withColumn("others", others).withColumn("row", F.monotonically_increasing_id())
     .write.parquet(f"{folder}/plays"))
    plays = spark.read.parquet(f"{folder}/plays")

    seen = F.col("at") + F.when(F.col("basic"), reach).otherwise(0)
    matched = (plays.filter("others > 0").select(F.sha2(F.to_json(F.struct(*PLAY)), 256).alias("play"), "row", "at", "basic", seen.alias("seen"))
               .repartition("play").sortWithinPartitions("play", "seen", "basic", "row").select("play", "row", "at", "basic")
               .mapInArrow(_take_earliest(reach), "row long, found string"))
    return (plays.join(matched, "row", "left").filter("found is null or found != 'taken'")
            .select("username", "ended_at", "artist", "track", "ms_played",
                    F.coalesce("found", F.when(F.col("basic"), F.lit("basic")).otherwise(F.lit("extended"))).alias("source")))
