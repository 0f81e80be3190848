"""Learned chances: counted by hand on small rows, and their quality on months and flags not learned from."""

from __future__ import annotations

import os

import pytest
from builders import play, plays_df

from encore.operators.chances import foresight, learned_chance
from encore.plans import estimates
from encore.tables import read_table


def test_chance_is_refined_by_each_level(spark):
    cells = spark.createDataFrame([("x", 1, 10, 10), ("x", 2, 0, 10), ("y", 1, 0, 20), (None, 1, 0, 0)], "a string, b int, n_hit long, n_known long")
    got = {(r["a"], r["b"]): r["c"] for r in cells.withColumn("c", learned_chance(["a", "b"], prior_cases=10)).collect()}
    x = (10 + 10 * 0.25) / 30
    assert got == pytest.approx({("x", 1): (10 + 10 * x) / 20, ("x", 2): 10 * x / 20, ("y", 1): (10 * 2.5 / 30) / 30, (None, 1): 0.25})


def test_chance_learns_from_earlier_times_only(spark):
    cells = spark.createDataFrame([(1, 1, 2), (3, 0, 2), (3, 0, 0), (4, 9, 9)], "t int, n_hit long, n_known long")
    got = sorted((r["t"], r["c"]) for r in cells.withColumn("c", learned_chance([], before="t")).filter("t > 1").collect())
    assert got == [(3, 0.5), (3, 0.5), (4, 0.25)] and cells.withColumn("c", learned_chance([], before="t")).filter("t = 1").first()["c"] is None


def test_ordered_pairs_count_ties_half(spark):
    cases = [(0.9, True), (0.5, True), (0.5, False), (0.1, False), (0.7, False), (None, True)]
    got = foresight(spark.createDataFrame(cases, "c double, h boolean"), "c", "h")
    assert got["ordered_pairs"] == pytest.approx((3 + 1.5) / 6) and (got["cases"], got["happened"], got["share"]) == (5, 2, 0.4)
    assert foresight(spark.createDataFrame([], "c double, h boolean"), "c", "h")["ordered_pairs"] is None


def test_skip_chances_keep_every_play(spark):
    rows = [play("x", skipped=s, ms=ms, reason_end=end) for end, ms, s, n in
            (("fwdbtn", 5000, True, 30), ("trackdone", 200_000, False, 30), ("fwdbtn", 5000, None, 2), (None, None, None, 1), ("trackdone", 200_000, None, 1))
            for _ in range(n)]
    plays = plays_df(spark, rows)
    got = estimates.fill_missing_skips(plays)
    assert got.drop("skip_chance").exceptAll(plays).isEmpty() and got.count() == len(rows)
    assert {r[0] for r in got.filter("skipped").select("skip_chance").collect()} == {1.0}
    missing = {r["reason_end"]: r["skip_chance"] for r in got.filter("skipped is null").collect()}
    assert missing["trackdone"] < 0.1 < missing[None] < 0.9 < missing["fwdbtn"]
    unknown = estimates.fill_missing_skips(plays.filter("skipped is null"))
    assert unknown.filter("skip_chance is null").count() == 4


def test_listeners_who_often_stop_are_at_risk(spark):
    # Made-up listeners: some play every month, others every second month.
    steady = [play(f"2024-{m:02d}-05T00:00:00Z", username=f"steady{u}") for m in range(1, 12) for u in range(10)]
    fickle = [play(f"2024-{m:02d}-05T00:00:00Z", username=f"fickle{u}") for m in range(1, 12, 2) for u in range(10)]
    months = estimates.active_months(plays_df(spark, steady + fickle + [play("unknown", username="never")]))
    chances = estimates.silence_chances(months)
    risk = {r["username"]: r["churn_chance"] for r in estimates.churn_risk(chances).collect()}
    assert len(risk) == 20 and all(risk[f"fickle{u}"] > 0.6 > 0.2 > risk[f"steady{u}"] for u in range(10))
    assert estimates.tested_months(chances)["ordered_pairs"] > 0.8
    one = estimates.silence_chances(months.filter("month = 24292"))
    assert {r["churn_chance"] for r in estimates.churn_risk(one).collect()} == ({0.0} if one.count() else set())
    assert estimates.silence_chances(months.limit(0)).count() == 0


def test_quality_on_what_was_not_learned_from(spark, data_root):
    plays = read_table(spark, os.path.join(data_root, "sf0.1"), "plays_raw")
    skips, months = estimates.hidden_skips(plays), estimates.tested_months(estimates.silence_chances(estimates.active_months(plays)))
    assert skips["cases"] > 5000 and skips["ordered_pairs"] >= 0.85 and abs(skips["mean_chance"] - skips["share"]) <= 0.02
    assert months["cases"] > 1000 and months["ordered_pairs"] >= 0.7 and abs(months["mean_chance"] - months["share"]) <= 0.03
