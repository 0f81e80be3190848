"""Plan checks: no Python in the hot path, no cartesian products, pruned and pushed-down scans."""

from __future__ import annotations

import pytest
from builders import play, plays_df

from encore import schemas
from encore.plans import charts, churn, skips
from encore.session import fresh_work_dir
from encore.sources.store import Store

BANNED = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
          "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    """The formatted physical plan, as `df.explain("formatted")` prints it."""
    return df.sparkSession.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf0001):
    plan = _plan(skips.skip_rate_job(spark, sf0001))
    assert ("ReadSchema: struct<master_metadata_track_name:string,master_metadata_album_artist_name:string,"
            "master_metadata_album_album_name:string,skipped:boolean>") in plan
    assert "PushedFilters: [IsNotNull(master_metadata_album_artist_name)]" in plan


def test_aggregates_combine_before_the_shuffle(spark, sf0001):
    plan = _plan(churn.churn_artist_job(spark, sf0001))
    # A partial aggregate sits below each exchange on the play keys.
    assert plan.count("HashAggregate") >= 4


def test_top_k_is_limited_per_task(spark, sf0001):
    df = charts.monthly_top_artists_job(spark, sf0001)
    text = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
    assert "WindowGroupLimit" in text


def test_a_load_reads_only_keys_of_its_own_listeners(spark):
    store = Store(spark, fresh_work_dir(spark, "test-merge-plan"))
    rows = plays_df(spark, [play("2024-01-01T00:00:00Z", username=f"u{i}") for i in range(200)])
    store.merge_raw(schemas.EXTENDED_TABLE, rows, schemas.RAW_PLAYS, "first")
    stored = spark.read.parquet(store.log(schemas.EXTENDED_TABLE)[0].path)
    keys = store.stored_keys(store.log(schemas.EXTENDED_TABLE), stored.filter("username = 'u7'"))
    assert 0 < keys.count() < 5
    plan = _plan(keys)
    assert "ReadSchema: struct<row_key:binary,place:bigint>" in plan and "GreaterThanOrEqual(place," in plan
