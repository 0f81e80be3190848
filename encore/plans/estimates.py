"""Estimates learned from all listeners' plays: missing skip flags, and listeners about to stop."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import times
from encore.operators.chances import foresight, learned_chance
from encore.plans.plays import timed_plays
from encore.session import fresh_work_dir
from encore.sources.store import Store, new_load_id
from encore.tables import read_table

# Plays are compared by length in steps of five seconds, up to ten minutes.
LENGTH_STEP_MS, LENGTH_STEPS = 5000, 120
SKIP_LEVELS = ["reason_end", "length", "reason_start"]
TESTED_MONTHS = 12
# A listener's own months count against so many of an average listener.
AVERAGE_MONTHS = 6


def record_quality(spark: SparkSession, table: str, quality: dict) -> None:
    """Store measured quality as an event of the load history."""
    Store(spark, fresh_work_dir(spark, table)).record(new_load_id(table), table, schemas.STATUS_SUCCESS, schemas.STATE_CREATE,
                                                     message=json.dumps(quality))


def fill_missing_skips(plays: DataFrame, known: Column | None = None) -> DataFrame:
    """Plays with `skip_chance`: 1 or 0 where the skip flag is set, else learned from plays that have it.

    Plays are alike by how they ended, how long they ran and how they began. All plays are kept as
    they are. `known` limits the flags that are used to rows where it is true; the chance of the
    other rows is learned. NULL if no flag is known.
    """
    flag = F.col("skipped") if known is None else F.when(known, F.col("skipped"))
    length = F.least(F.greatest(F.floor(F.col("ms_played") / LENGTH_STEP_MS), F.lit(-1)), F.lit(LENGTH_STEPS))
    length = F.when(F.col("ms_played").isNotNull(), length)
    described = plays.withColumns({"_flag": flag, "_length": length})
    cells = (described.groupBy("reason_end", F.col("_length").alias("length"), "reason_start")
             .agg(F.count_if("_flag").alias("n_hit"), F.count("_flag").alias("n_known"))
             .select(*[F.col(c).alias(f"_like_{c}") for c in SKIP_LEVELS], learned_chance(SKIP_LEVELS).alias("_learned")))
    alike = [F.col(c).eqNullSafe(F.col(f"_like_{own}")) for c, own in (("reason_end", "reason_end"), ("_length", "length"), ("reason_start", "reason_start"))]
    chance = F.when(F.col("_flag").isNull(), F.col("_learned")).otherwise(F.col("_flag").cast("int").cast("double"))
    return described.join(cells, alike, "left").select(*plays.columns, chance.alias("skip_chance"))


def hidden_skips(plays: DataFrame) -> dict[str, float | int | None]:
    """How well skip chances foresee flags that were hidden: those of a fifth of all plays, equal rows together."""
    hidden = F.pmod(F.xxhash64(*plays.columns, F.lit("hidden")), F.lit(5)) == 0
    estimated = fill_missing_skips(plays, ~hidden)
    return foresight(estimated.filter(hidden & F.col("skipped").isNotNull()), "skip_chance", "skipped")


def active_months(raw: DataFrame) -> DataFrame:
    """Plays per listener and UTC month: username, month (an index), n_plays."""
    return timed_plays(raw).groupBy("username", times.month_index("utc").alias("month")).agg(F.count(F.lit(1)).alias("n_plays"))


def silence_chances(months: DataFrame) -> DataFrame:
    """For each listener's active month, the chance that they play nothing in the month after it.

    A chance uses only what was known by the end of its month. Listeners are alike by how often their
    own active months were followed by silence, compared with everybody's, and by how much they
    played in the month. What became of such listeners before is the chance. Output: username,
    month, silent (NULL for the latest month of all, where it is not known yet) and churn_chance.
    """
    as_of = months.agg(F.max("month")).first()[0]
    own = Window.partitionBy("username").orderBy("month")
    silent = F.when(F.col("month") < F.lit(as_of), F.coalesce(F.lead("month").over(own) > F.col("month") + 1, F.lit(True)))
    rows = months.withColumn("silent", silent)
    counts = [F.count_if("silent").alias("n_hit"), F.count("silent").alias("n_known")]
    usual = rows.groupBy("month").agg(*counts).select("month", learned_chance([], before="month").alias("usual"))
    earlier = own.rowsBetween(Window.unboundedPreceding, -1)
    own_share = ((F.coalesce(F.sum(F.col("silent").cast("int")).over(earlier), F.lit(0)) + AVERAGE_MONTHS * F.col("usual"))
                 / (F.count("silent").over(earlier) + AVERAGE_MONTHS))
    described = (rows.join(usual, "month")
                 .withColumn("habit", F.coalesce(F.round(2 * F.log2(own_share / F.nullif("usual", F.lit(0.0)))), F.lit(0.0)).cast("int"))
                 .withColumn("activity", F.floor(F.log2("n_plays")).cast("int")))
    like = ["habit", "activity"]
    learned = described.groupBy("month", *like).agg(*counts).select("month", *like, learned_chance(like, before="month").alias("churn_chance"))
    return described.join(learned, ["month", *like]).select("username", "month", "silent", "churn_chance")


def tested_months(chances: DataFrame) -> dict[str, float | int | None]:
    """How well the chances foresaw who fell silent in the latest months, each by what was known before it."""
    known = chances.filter("silent is not null")
    last = known.agg(F.max("month")).first()[0]
    return foresight(known.filter(F.col("month") > F.lit((last or 0) - TESTED_MONTHS)), "churn_chance", "silent")


def churn_risk(chances: DataFrame) -> DataFrame:
    """Listeners active in the latest month and the chance that they stop: username, churn_chance.

    The chance is 0 where all plays lie in one month, as nobody has stopped yet.
    """
    return chances.filter("silent is null").select("username", F.coalesce("churn_chance", F.lit(0.0)).alias("churn_chance"))


def churn_risk_job(spark: SparkSession, tables: str) -> DataFrame:
    """The risk for all active listeners; its quality on the latest months goes to the load history."""
    folder = fresh_work_dir(spark, "churn_risk")
    active_months(read_table(spark, tables, "plays_raw")).write.parquet(f"{folder}/months")
    silence_chances(spark.read.parquet(f"{folder}/months")).write.parquet(f"{folder}/chances")
    chances = spark.read.parquet(f"{folder}/chances")
    record_quality(spark, "churn_risk", tested_months(chances))
    return churn_risk(chances)


def fill_missing_skips_job(spark: SparkSession, tables: str) -> DataFrame:
    """Skip chances of all plays; their quality on hidden flags goes to the load history."""
    raw = read_table(spark, tables, "plays_raw")
    record_quality(spark, "fill_missing_skips", hidden_skips(raw))
    return fill_missing_skips(raw)
