"""Raw tables over many loads: compaction, readers, failed steps and undeclared columns."""

from __future__ import annotations

import pytest
from builders import play, plays_df, sorted_rows
from pyspark.sql import functions as F

from encore import schemas
from encore.session import fresh_work_dir
from encore.sources import store as stores
from encore.sources.store import Store, current_parts, keys_path

TABLE, COLUMNS = schemas.EXTENDED_TABLE, ("username", "ts", "ms_played")


def loads(spark, n, size=3):
    return [plays_df(spark, [play(f"2024-01-{i % 28 + 1:02}T00:00:00Z", username=f"u{i % 5}", ms=i * size + k) for k in range(size)])
            for i in range(n)]


def merge(store, rows, load_id):
    return store.merge_raw(TABLE, rows, schemas.RAW_PLAYS, load_id)


def test_twenty_loads_and_a_compaction(spark):
    store = Store(spark, fresh_work_dir(spark, "test-compact"))
    everything = None
    for i, rows in enumerate(loads(spark, 20)):
        merge(store, rows, f"load-{i}")
        everything = rows if everything is None else everything.unionByName(rows)
    before = store.read_raw(TABLE, schemas.RAW_PLAYS)
    want = sorted_rows(everything, *COLUMNS)
    assert len(before.inputFiles()) >= 20 and sorted_rows(before, *COLUMNS) == want
    assert store.compact(TABLE) and not store.compact(TABLE)
    after = store.read_raw(TABLE, schemas.RAW_PLAYS)
    assert len(after.inputFiles()) <= 2 and sorted_rows(after, *COLUMNS) == want
    # A reader that began before the compaction still sees its table, until old parts are removed.
    assert sorted_rows(before, *COLUMNS) == want
    assert store.remove_replaced(TABLE) == []
    with pytest.raises(Exception, match="(?i)exist|not found"):
        before.collect()
    # Old rows are still known, a load of the past is not applied twice, and new rows are added.
    _, added = merge(store, loads(spark, 3)[2], "load-2")
    assert added.count() == 3
    _, added = merge(store, loads(spark, 21)[20].unionByName(loads(spark, 1)[0]), "load-20")
    assert added.count() == 3 and store.read_raw(TABLE, schemas.RAW_PLAYS).count() == 63


def test_large_parts_are_left_alone_and_other_runs_parts_kept(spark):
    root = fresh_work_dir(spark, "test-tiers")
    small = loads(spark, 4)
    merge(Store(spark, root), loads(spark, 1, 500)[0].withColumn("username", F.lit("big")), "big")
    for i, rows in enumerate(small):
        merge(Store(spark, root), rows, f"small-{i}")
    store = Store(spark, root)
    big = current_parts(store.log(TABLE))[0].path
    assert store.compact(TABLE)
    assert [p.n_row for p in current_parts(store.log(TABLE))] == [500, 12]
    assert big in {p.path for p in current_parts(store.log(TABLE))}
    assert len(store.remove_replaced(TABLE)) == 4 and store.shape(TABLE, schemas.RAW_PLAYS) == (512, 23)


def test_a_failed_step_changes_nothing(spark, monkeypatch):
    store = Store(spark, fresh_work_dir(spark, "test-failed-step"))
    first, second = loads(spark, 2)
    merge(store, first, "a")
    want = sorted_rows(store.read_raw(TABLE, schemas.RAW_PLAYS), *COLUMNS)

    def stop(*_):
        raise RuntimeError("stopped before the log was written")
    with monkeypatch.context() as m:
        m.setattr(Store, "_commit", stop)
        with pytest.raises(RuntimeError):
            merge(store, second, "b")
    assert sorted_rows(store.read_raw(TABLE, schemas.RAW_PLAYS), *COLUMNS) == want
    merge(store, second, "b")
    assert store.read_raw(TABLE, schemas.RAW_PLAYS).count() == 6
    with monkeypatch.context() as m:
        m.setattr(Store, "_commit", stop)
        with pytest.raises(RuntimeError):
            store.compact(TABLE)
    assert store.read_raw(TABLE, schemas.RAW_PLAYS).count() == 6
    assert store.compact(TABLE) and store.read_raw(TABLE, schemas.RAW_PLAYS).count() == 6


def test_undeclared_columns_are_kept_by_name(spark):
    store = Store(spark, fresh_work_dir(spark, "test-undeclared"))
    plain = loads(spark, 1)[0]
    merge(store, plain, "plain")
    rated = plain.withColumn("rating", F.when(F.col("ms_played") > 0, F.col("ms_played")).cast("int"))
    _, added = merge(store, rated, "rated")
    assert sorted(r["rating"] for r in added.collect()) == [1, 2]  # the row without a rating was known
    merge(store, plain, "plain again")
    store.compact(TABLE)
    rows = store.read_raw(TABLE).collect()
    assert sorted((r["ms_played"], r["rating"]) for r in rows if r["rating"]) == [(1, 1), (2, 2)] and len(rows) == 5
    assert [tuple(r) for r in store.undeclared_fields(TABLE, schemas.RAW_PLAYS).collect()] == [("rating", "int", "rated")]
    with pytest.raises(ValueError, match="rating"):
        merge(store, plain.withColumn("rating", F.array(F.lit(1))), "other type")


def test_new_rows_are_stored_without_a_shuffle(spark):
    store, rows = Store(spark, fresh_work_dir(spark, "test-no-shuffle")), loads(spark, 1, 50)[0]
    keys = store._write_keys(rows, F.xxhash64("username"), keys_path(store._new_part(TABLE)))
    unseen = store._unseen_rows(rows, keys, [])
    assert "Exchange" not in unseen._jdf.queryExecution().executedPlan().toString() and unseen.count() == 50


@pytest.mark.parametrize("few_keys", [0, stores.FEW_KEYS])
def test_repeated_and_stored_rows_are_kept_once(spark, monkeypatch, few_keys):
    monkeypatch.setattr(stores, "FEW_KEYS", few_keys)
    store, (first, second, third) = Store(spark, fresh_work_dir(spark, "test-once")), loads(spark, 3)
    merge(store, first.unionByName(second).unionByName(first), "a")
    _, added = merge(store, second.unionByName(third).unionByName(third), "b")
    assert sorted_rows(added, *COLUMNS) == sorted_rows(third, *COLUMNS)
    assert sorted_rows(store.read_raw(TABLE, schemas.RAW_PLAYS), *COLUMNS) == sorted_rows(first.unionByName(second).unionByName(third), *COLUMNS)


def test_rows_stay_in_place_while_their_marks_can_be_broadcast(spark, monkeypatch):
    monkeypatch.setattr(stores, "FEW_KEYS", 1)
    store, rows = Store(spark, fresh_work_dir(spark, "test-marks")), loads(spark, 1, 50)[0]
    rows = rows.unionByName(rows.filter("ms_played < 3"))  # three rows repeat
    unseen = store._unseen_rows(rows, store._write_keys(rows, F.xxhash64("username"), keys_path(store._new_part(TABLE))), [])
    assert "LeftAnti, BuildRight" in unseen._jdf.queryExecution().executedPlan().toString() and unseen.count() == 50
