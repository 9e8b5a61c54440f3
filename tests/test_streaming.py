"""Streaming jobs on small hand-built feeds and folders, stopped and restarted part-way (made-up data)."""

from __future__ import annotations

import datetime as dt
import os
import random
import time

import pytest
from pyspark.sql import functions as F
from rowforge.streaming import activity
from rowforge.streaming.activity import (
    DailyActivityRollup,
    FeedDeduplicator,
    run_daily_activity,
    run_dedup_to_table,
)

SCHEMA = "player_id long, device_id long, event_date date, games_played long, ingested_at timestamp_ntz"
RECORD = ["player_id", "device_id", "event_date", "games_played"]
T0 = dt.datetime(2024, 1, 1)
D = dt.date(2024, 1, 1)


def _h(hours):
    return T0 + dt.timedelta(hours=hours)


# Arrival-ordered batches of the feed.
BATCHES = [
    [(1, 1, D, 3, _h(0)), (1, 1, D, 3, _h(0)), (2, 1, D, None, _h(1)), (3, 2, D, 5, _h(2))],
    [(1, 1, D, 3, _h(10)), (2, 1, D, None, _h(30)), (4, 1, D + dt.timedelta(days=1), 1, _h(40))],
    [(3, 2, D, 5, _h(50)), (1, 1, D, 3, _h(100)), (3, 2, D, 5, _h(110)), (2, 2, D, 2, _h(120))],
]


def _brute_force_dedup(rows, window=dt.timedelta(hours=72)):
    last, out = {}, []
    for row in sorted(rows, key=lambda r: r[4]):
        key = row[:4]
        if key not in last or row[4] - last[key] > window:
            out.append(row)
            last[key] = row[4]
    return sorted(out, key=str)


def _stage(spark, folder, batch):
    spark.createDataFrame(batch, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def _stream(spark, folder):
    return spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)


def test_dedup_feed_survives_restart(spark, scratch):
    incoming, target, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    for batch in BATCHES[:2]:
        _stage(spark, incoming, batch)
    run_dedup_to_table(_stream(spark, incoming), RECORD, "ingested_at", target, checkpoint).awaitTermination()
    _stage(spark, incoming, BATCHES[2])
    run_dedup_to_table(_stream(spark, incoming), RECORD, "ingested_at", target, checkpoint).awaitTermination()
    got = sorted((tuple(r) for r in FeedDeduplicator(target, RECORD, "ingested_at").table(spark)
                  .select(*RECORD, "ingested_at").collect()), key=str)
    assert got == _brute_force_dedup([r for b in BATCHES for r in b])


def test_batches_of_the_feed_stay_out_of_memory(spark, scratch, monkeypatch):
    held, write = [], activity.write_batch_partitions

    def frames():
        return {frame.id(): frame.memSize() for frame in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    others = frames()  # whatever else this session keeps

    def watched(df, *args):
        write(df, *args)
        held.append(sum(size for frame, size in frames().items() if frame not in others))

    monkeypatch.setattr(activity, "write_batch_partitions", watched)
    rows = [(1, 1, dt.date(2024, 1, 1), None, _h(10 * i)) for i in range(40)] + [(2, 1, dt.date(2024, 1, 1), 5, _h(i)) for i in range(9)]
    feed = spark.createDataFrame(rows, SCHEMA)
    dedup = FeedDeduplicator(f"{scratch}/out", RECORD, "ingested_at")
    dedup(feed, 0)
    got = sorted((tuple(r) for r in dedup.table(spark).select(*RECORD, "ingested_at").collect()), key=str)
    assert got == _brute_force_dedup(rows)
    DailyActivityRollup(f"{scratch}/store")(feed, 0)
    assert len(held) == 3 and not any(held)


def _dedup_batches(spark, target, batches, schema=SCHEMA):
    dedup = FeedDeduplicator(target, RECORD, "ingested_at")
    for number, batch in enumerate(batches):
        dedup(spark.createDataFrame(batch, schema), number)
    return sorted((tuple(r) for r in dedup.table(spark).select(*RECORD, "ingested_at").collect()), key=str)


def test_dedup_compares_a_batch_with_earlier_ones_without_joins(spark, scratch, monkeypatch):
    plans, write = [], activity.write_batch_partitions

    def watched(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        write(df, *args)

    monkeypatch.setattr(activity, "write_batch_partitions", watched)
    assert _dedup_batches(spark, f"{scratch}/out", BATCHES[:2]) == _brute_force_dedup([r for b in BATCHES[:2] for r in b])
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)


@pytest.mark.parametrize("batch_hours", [30, 72, 400])
def test_dedup_of_records_that_keep_arriving(spark, scratch, batch_hours):
    pick = random.Random(batch_hours)
    hours = sorted(pick.randrange(1200) for _ in range(400))
    rows = [(pick.choice([1, 1, 1, 2, None]), pick.choice([1, None]), D, pick.choice([None, 4]), _h(h)) for h in hours]
    rows += rows[::7]  # equal in record and time
    batches = [[r for r, h in zip(rows, hours + hours[::7]) if h // batch_hours == n] for n in range(1200 // batch_hours + 1)]
    batches = [b for b in batches if b][:8]
    assert _dedup_batches(spark, f"{scratch}/out", batches) == _brute_force_dedup([r for b in batches for r in b])


def test_dedup_of_rows_without_arrival_time(spark, scratch):
    """Such a row is kept once a batch, unless its record has a time in the batch or was emitted with one before."""
    timeless, known = (7, 1, D, 1, None), (8, 1, D, 1, None)
    batches = [[timeless, timeless, known, (8, 1, D, 1, _h(1))], [timeless, known, (9, 1, D, 1, _h(2))], [timeless]]
    assert _dedup_batches(spark, f"{scratch}/out", batches) == sorted(
        [timeless, timeless, (8, 1, D, 1, _h(1)), (9, 1, D, 1, _h(2))], key=str)


def test_dedup_keeps_the_other_columns_of_a_row(spark, scratch):
    schema = SCHEMA + ", source string"
    batches = [[(1, 1, D, None, _h(0), "a"), (1, 1, D, None, _h(5), "b")], [(1, 1, D, None, _h(h), f"c{h}") for h in (60, 80, 90, 160, 170)]]
    dedup = FeedDeduplicator(f"{scratch}/out", RECORD, "ingested_at")
    for number, batch in enumerate(batches):
        dedup(spark.createDataFrame(batch, schema), number)
    assert sorted(r.source for r in dedup.table(spark).collect()) == ["a", "c160", "c80"]


def test_daily_rollup_counts_once_across_restarts(spark, scratch):
    incoming, store, checkpoint = f"{scratch}/in", f"{scratch}/store", f"{scratch}/cp"
    _stage(spark, incoming, BATCHES[0])
    run_daily_activity(_stream(spark, incoming), store, checkpoint).awaitTermination()
    for batch in BATCHES[1:]:
        _stage(spark, incoming, batch)
    run_daily_activity(_stream(spark, incoming), store, checkpoint).awaitTermination()
    run_daily_activity(_stream(spark, incoming), store, checkpoint).awaitTermination()
    feed = spark.createDataFrame([r for b in BATCHES for r in b], SCHEMA)
    expected = feed.groupBy("event_date").agg(F.count_distinct("player_id").alias("active_players"),
                                              F.count(F.lit(1)).alias("records"),
                                              F.sum("games_played").alias("games"))
    got = DailyActivityRollup(store).daily(spark)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_daily_rollup_finds_the_new_players_of_a_batch_once(spark, scratch, monkeypatch):
    kept, write = [], activity.write_batch_partitions

    def frames():
        return {frame.id() for frame in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    others = frames()

    def watched(df, *args):
        kept.append(len(frames() - others))
        write(df, *args)

    rollup = DailyActivityRollup(f"{scratch}/store")
    rollup(spark.createDataFrame(BATCHES[0], SCHEMA), 0)
    monkeypatch.setattr(activity, "write_batch_partitions", watched)
    rollup(spark.createDataFrame(BATCHES[1], SCHEMA), 1)
    assert kept == [1, 2]  # the batch; then also its new players, which the second write takes as they are
    assert sorted(tuple(r) for r in rollup.daily(spark).collect()) == [(D, 3, 6, 14), (D + dt.timedelta(days=1), 1, 1, 1)]


def test_daily_rollup_of_rows_without_player_or_day(spark, scratch):
    """A missing player counts as one more player in every batch; rows without a day are left out."""
    rollup = DailyActivityRollup(f"{scratch}/store")
    for number in range(2):
        rollup(spark.createDataFrame([(None, 1, D, 2, _h(0)), (None, 1, D, None, _h(1)), (1, 1, D, 1, _h(2)), (1, 1, None, 5, _h(3))], SCHEMA), number)
    assert [tuple(r) for r in rollup.daily(spark).collect()] == [(D, 3, 6, 6)]


def _drop(root, path, lines, stamp):
    full = root + path
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w", encoding="utf-8", newline="") as handle:
        handle.write("".join(line + "\n" for line in lines))
    os.utime(full, (stamp, stamp))
