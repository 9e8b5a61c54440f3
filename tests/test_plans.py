"""Physical-plan checks: the shapes that decide whether a job holds up on a large cluster."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from rowforge.operators.ordered import with_positions
from rowforge.plans import game, hr, rides, shop, weather


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _logical(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [hr.mask_email, hr.mask_phone_keep2, hr.mask_phone_keep1, hr.collapse_name_spaces,
                                 hr.parse_hire_dates])
def test_cleaning_and_masking_stay_in_the_jvm(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_previous_day_is_a_hash_join(spark, sf001):
    plan = _plan(weather.warmer_than_yesterday(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_null_profile_scans_once(spark, sf001):
    plan = _plan(hr.null_profile(spark, sf001))
    assert plan.count("FileScan parquet") == 1


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(rides.rides_in_date_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(request_at), GreaterThanOrEqual(request_at" in plan
    pruned = _plan(game.first_login(spark, sf001))
    assert "ReadSchema: struct<player_id:bigint,event_date:date>" in pruned


def test_first_last_per_key_is_an_aggregate_not_a_window(spark, sf001):
    for df in (shop.first_and_last_order_per_shopper(spark, sf001), shop.latest_order_per_shopper(spark, sf001),
               game.first_device_per_player(spark, sf001), hr.dedup_emails_keep_lowest(spark, sf001)):
        plan = _plan(df)
        assert "Window [" not in plan
        assert "partial_min" in plan or "partial_max" in plan


def test_player_profiles_spread_over_more_tasks_as_the_feed_grows(spark, scratch, monkeypatch):
    rows = [(p, p % 3, dt.date(2024, 1, 1 + d), None if p == 5 else d) for p in range(20) for d in (p % 4, p % 4 + p % 3, 9)]
    feed = spark.createDataFrame(rows, "player_id long, device_id long, event_date date, games_played long")
    feed.write.parquet(f"{scratch}/game_activity.parquet")
    monkeypatch.setattr(game, "GROUP_ROWS", 5, raising=False)
    profile = game.player_activity_summary(spark, scratch)
    plan = re.sub(r"#\d+L?", "", _plan(profile))
    assert "hashpartitioning(player_id, event_date, 13)" in plan and "hashpartitioning(player_id, 13)" in plan
    assert "Join" not in plan
    found = {r["player_id"]: tuple(r)[1:] for r in profile.collect()}
    for p in range(20):
        days = [d for q, _, d, _ in rows if q == p]
        games = None if p == 5 else sum(g for q, _, _, g in rows if q == p)
        back = min(days) + dt.timedelta(days=1) in days
        assert found[p] == (min(days), p % 3, len(set(days)), games, back)


def test_positions_never_window_the_whole_input(spark):
    df = spark.range(0, 5000).withColumn("v", F.col("id") % 7)
    placed = with_positions(df, [F.col("v"), F.col("id")], "pos", partitions=6)
    plan = _plan(placed)
    # The only single-partition window runs over the per-partition size table (6 rows), which is broadcast.
    assert "RangePartitioning" not in plan or "SinglePartition" not in plan.split("BroadcastExchange")[0]
    assert placed.select(F.max("pos")).first()[0] == 5000


def test_top_k_does_not_sort_everything(spark, sf001):
    plan = _plan(hr.longest_tenure_employee(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_wide_null_report_matches_long_form(spark, sf001):
    from rowforge.plans import catalog

    names = ("departments", "employees", "shoppers")
    long = {(r["table_name"], r["column_name"]): r["null_count"]
            for r in catalog.null_report_catalog(spark, sf001, names=names).collect()}
    wide = catalog.null_report_wide(spark, sf001, names=names).collect()
    columns = {c for (_, c) in long}
    assert len(wide) == len(names)
    for row in wide:
        for c in columns:
            assert row[f"{c}_nulls"] == long.get((row["table_name"], c), 0)
