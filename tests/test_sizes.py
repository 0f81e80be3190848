"""How much a job moves: rows are shuffled once, and popular names are split over tasks."""

from __future__ import annotations

import pytest
from builders import play, plays_df
from pyspark.sql import functions as F

from encore.plans import churn, increments, streaks
from encore.sources.store import distinct_rows


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


def below_exchange(df) -> str:
    """The physical plan from its last shuffle down to the input."""
    return df._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]


@pytest.fixture
def rows(spark):
    return spark.range(60).select(F.lit("ann").alias("username"), (F.col("id") % 50).alias("ms_played"))


def test_distinct_plays_are_dealt_out_before_they_are_compared(rows):
    assert distinct_rows(rows).count() == 50
    assert "Aggregate" not in below_exchange(distinct_rows(rows))


@pytest.mark.parametrize("derive", [churn.churn_tracks, churn.churn_artist, streaks.streaks_tracks_agg, streaks.streaks_by_artist])
def test_names_are_moved_once_for_all_their_days(spark, derive):
    plays = plays_df(spark, [play(f"2024-0{m}-0{d}T00:00:00Z") for m in (1, 2) for d in (1, 2, 3)])
    table = derive(plays)
    assert table._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r["period"] for r in table.collect()} == {"Monthly", "Daily"}


def test_rows_of_the_same_names_stay_together_when_versions_are_compared(spark):
    old = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", None)], "artist string, status string")
    new = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", None), ("c", "z")], "artist string, status string")
    out = increments.signed_rows(new, old)
    assert {tuple(r) for r in out.collect()} == {("a", "x", 1), ("a", "y", -1), ("b", None, 0), ("c", "z", 1)}
    exchange = next(line for line in out._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line)
    assert "status" not in exchange.split("]")[0]


@pytest.fixture
def joins_split_early(spark):
    """Joins without broadcasts that split a name's plays from a few bytes on."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k", "spark.sql.shuffle.partitions": "8"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def plays_of_one(spark, **columns):
    """Plays of which nine in ten have the same names."""
    popular = F.col("id") % 10 > 0
    return spark.range(0, 20000, 1, 8).select("id", *[F.when(popular, F.lit(v)).otherwise(F.concat(F.lit(v), F.col("id"))).alias(k)
                                                      for k, v in columns.items()])
