"""Derived tables after an update equal those computed from all plays, and untouched buckets stay."""

from __future__ import annotations

import os

from builders import play, plays_df

from encore import schemas
from encore.plans import increments, refresh
from encore.session import fresh_work_dir
from encore.sources.store import Store


def only(monkeypatch, *tables):
    monkeypatch.setattr(increments, "DERIVED", {t: refresh.DERIVED[t] for t in tables})


def changes(df):
    return {r["table_name"]: tuple(r)[1:] for r in df.collect()}


def test_a_load_leaves_other_buckets_unwritten(spark, monkeypatch):
    only(monkeypatch, "churn_artist", "churn_monthly_snapshot")
    store, contracts = Store(spark, fresh_work_dir(spark, "test-update")), spark.createDataFrame([], schemas.COLUMN_CONTRACTS)
    increments.refresh_after_load(store, plays_df(spark, [play("2024-01-01T00:00:00Z", artist=f"a{i}") for i in range(40)]), contracts)
    first = increments.Bucketed(store, "churn_artist").current
    got = changes(increments.refresh_after_load(store, plays_df(spark, [play("2024-01-02T00:00:00Z", artist="a7")]), contracts))
    assert got == {"churn_artist": (1, 0, 81), "churn_monthly_snapshot": (0, 0, 40)}
    second = increments.Bucketed(store, "churn_artist").current
    assert len([b for b in second if second[b] != first[b]]) == 1
    # A later month gives every artist a further row in the snapshot.
    got = changes(increments.refresh_after_load(store, plays_df(spark, [play("2024-02-02T00:00:00Z", artist="a7")]), contracts))
    assert got["churn_monthly_snapshot"] == (40, 0, 80)


def test_a_failed_update_is_made_up_for(spark, monkeypatch):
    only(monkeypatch, "skip_rate")
    store, none = Store(spark, fresh_work_dir(spark, "test-update")), spark.createDataFrame([], schemas.COLUMN_CONTRACTS)
    wrong = spark.createDataFrame([("skip_rate", 1, "no_such_column", "STRING", None)], schemas.COLUMN_CONTRACTS)
    assert changes(increments.refresh_after_load(store, plays_df(spark, [play("x", title="t1")]), none)) == {"skip_rate": (1, 0, 1)}
    assert changes(increments.refresh_after_load(store, plays_df(spark, [play("x", title="t2")]), wrong)) == {"skip_rate": (0, 0, 1)}
    assert changes(increments.refresh_after_load(store, plays_df(spark, [play("x", title="t1", ms=5)]), none)) == {"skip_rate": (2, 1, 2)}
    events = store.history().filter("table_name = 'skip_rate'")
    assert sorted(r["status"] for r in events.collect()) == ["failed", "success", "success"]
