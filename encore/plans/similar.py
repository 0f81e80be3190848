"""For each artist, the artists whose listeners overlap most with its own.

Artists meet through the listeners they share. Two things keep that bounded:

- An artist with many listeners is judged by a sample of them, drawn by a hash of the listener, so
  two artists' samples overlap as their listeners do. Similarities of at least `SAMPLE` / 2 sampled
  listeners are off by 0.02 once in millions; smaller audiences are counted in full.
- The few listeners with the most artists are never paired out. Each artist notes which of them it
  has. Among artists that share nobody else, those with the smallest audience are the most similar,
  so a short list for each combination of these listeners is enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.plans.recommend import listener_artists, numbered
from encore.session import fresh_work_dir
from encore.tables import read_table

TOP = 10
# Listeners that stand for an artist, at most; each further level halves the sample.
SAMPLE = 32_768
# Artists whose samples are more levels apart have a similarity below 0.02.
LEVELS_APART = 6
HEAVY_LISTENERS = 10


def _level(listener: Column) -> Column:
    """The highest level whose sample still holds a listener: the zero bits at the end of the hash."""
    return F.bit_count(listener.bitwiseAND(-listener) - 1)


def _audiences(rows: DataFrame, heavy: list[int], sample: int) -> DataFrame:
    """Per artist its listeners, its level, its sample's size at that level and above, and its heavy listeners as bits."""
    bits = F.lit(0)
    for i, listener in enumerate(heavy):
        bits = F.when(F.col("listener") == listener, 1 << i).otherwise(bits)
    by_level = rows.groupBy("number", _level(F.col("listener")).alias("at")).agg(F.count("*").alias("n"), F.sum(bits).alias("heavy"))
    level = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / sample))).cast("int")
    reach = lambda at: F.aggregate(F.filter("counts", lambda c: c["at"] >= at), F.lit(0).cast("long"), lambda total, c: total + c["n"])
    return (by_level.groupBy("number").agg(F.sum("n").alias("n"), F.sum("heavy").cast("int").alias("heavy"), F.collect_list(F.struct("at", "n")).alias("counts"))
            .withColumn("level", level)
            .select("number", "n", "heavy", "level", F.transform(F.sequence("level", F.col("level") + LEVELS_APART), reach).alias("sizes")))


def _shared_by_others(rows: DataFrame, audiences: DataFrame, heavy: list[int]) -> DataFrame:
    """Pairs of artists that share a listener who is not heavy, with their similarity: a, b, score."""
    sampled = (rows.filter(~F.col("listener").isin(heavy)).join(audiences.select("number", "level"), "number")
               .filter(_level(F.col("listener")) >= F.col("level")))
    one, other = (sampled.select("listener", F.col("number").alias(x), F.col("level").alias(f"level_{x}")) for x in "ab")
    shared = (one.join(other, "listener").filter((F.col("a") < F.col("b")) & (F.abs(F.col("level_a") - F.col("level_b")) <= LEVELS_APART))
              .groupBy("a", "b").agg(F.count("*").alias("shared")))
    for x in "ab":
        shared = shared.join(audiences.select(F.col("number").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("heavy", "level", "sizes")]), x)
    level = F.greatest("level_a", "level_b")
    both = F.col("heavy_a").bitwiseAND(F.col("heavy_b"))
    for i, listener in enumerate(heavy):  # a heavy listener counts where the sample holds them
        is_shared = (both.bitwiseAND(F.lit(1 << i)) != 0) & (_level(F.lit(listener)) >= level)
        shared = shared.withColumn("shared", F.col("shared") + is_shared.cast("int"))
    size = lambda x: F.get(f"sizes_{x}", level - F.col(f"level_{x}"))
    return shared.select("a", "b", (F.col("shared") / (size("a") + size("b") - F.col("shared"))).alias("score"))


def _shared_by_heavy(audiences: DataFrame, top: int) -> DataFrame:
    """For each artist the most similar ones by heavy listeners alone: a, b, score.

    More than `top` of the smallest audiences for each combination of heavy listeners, then for each
    number of them shared: whoever is left out has that many artists before them. Only audiences
    small enough for a similarity above 0.02 take part.
    """
    small = audiences.filter((F.col("heavy") > 0) & (F.col("n") < 51 * HEAVY_LISTENERS))
    first = lambda df, *keys: df.withColumn("place", F.row_number().over(Window.partitionBy(*keys).orderBy("n", "number"))).filter(F.col("place") <= top + 1)
    short = first(small, "heavy").select("heavy", "n", F.col("number"))
    shared = F.bit_count(F.col("own").bitwiseAND(F.col("heavy")))
    lists = (small.select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(HEAVY_LISTENERS - 1)), lambda i: F.struct(i.alias("bit"), F.col("heavy").alias("own")))).alias("o"))
             .select("o.*").distinct().filter("(own >> bit) & 1 = 1")
             .join(short.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(HEAVY_LISTENERS - 1)))).filter("(heavy >> bit) & 1 = 1"), "bit")
             .drop("bit").distinct().withColumn("shared", shared))
    lists = first(lists, "own", "shared").select("own", "shared", F.col("number").alias("b"), F.col("n").alias("n_b"))
    return (small.join(lists, small["heavy"] == lists["own"]).filter("number != b")
            .select(F.col("number").alias("a"), "b", (F.col("shared") / (F.col("n") + F.col("n_b") - F.col("shared"))).alias("score")))


def similar_artists(raw: DataFrame, folder: str, top: int = TOP, sample: int = SAMPLE) -> DataFrame:
    """Per artist up to `top` others by shared listeners: artist, rank (from 1), similar_artist and score.

    The score is the number of shared listeners over that of listeners to either, within 0.02. Plays
    need an artist and more than 0 ms. Only artists with a shared listener are listed. Working
    tables go under `folder`.
    """
    spark = raw.sparkSession

    def settle(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    pairs = settle(listener_artists(raw), "pairs")
    names = settle(numbered(pairs, "artist", "number"), "names")
    rows = settle(pairs.join(names, "artist").select(F.xxhash64("username").alias("listener"), "number"), "rows")
    heavy = [r[0] for r in rows.groupBy("listener").count().orderBy(F.desc("count"), "listener").limit(HEAVY_LISTENERS).collect()]
    audiences = settle(_audiences(rows, heavy, sample), "audiences")
    others = settle(_shared_by_others(rows, audiences, heavy), "others")
    scored = others.unionByName(others.select(F.col("b").alias("a"), F.col("a").alias("b"), "score")).unionByName(_shared_by_heavy(audiences, top))
    # By heavy listeners alone a pair scores no more than by all. It comes at most twice, so the best
    # pairs are among twice as many rows, and all others are dropped before the shuffle.
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "b"))
    best = scored.withColumn("place", place).filter(F.col("place") <= 2 * top).groupBy("a", "b").agg(F.max("score").alias("score"))
    ranked = best.withColumn("rank", place).filter(F.col("rank") <= top)
    return (ranked.join(names.select(F.col("number").alias("a"), "artist"), "a")
            .join(names.select(F.col("number").alias("b"), F.col("artist").alias("similar_artist")), "b")
            .select("artist", "rank", "similar_artist", "score"))


def similar_artists_job(spark: SparkSession, tables: str) -> DataFrame:
    return similar_artists(read_table(spark, tables, "plays_raw"), fresh_work_dir(spark, "similar_artists"))
