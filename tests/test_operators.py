"""Operators on small hand-built tables, checked against brute-force Python or plain windows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowforge.operators import (
    chain_depth,
    consecutive_values,
    count_distinct_both,
    keep_first,
    returned_after,
    rise_over_previous_day,
    running_total,
    surplus_rows,
    with_group_positions,
    with_positions,
    with_previous,
)
from rowforge.operators.dedup import replicate_rows


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_positions_equal_row_number_for_any_partitioning(spark):
    rng = random.Random(7)
    data = [(i, rng.choice([None, 1, 2, 2, 3, 5, 8])) for i in range(300)]
    df = spark.createDataFrame(data, "id long, v long")
    order = [F.col("v").desc_nulls_last(), F.col("id")]
    expected = _rows(df.withColumn("position", F.row_number().over(Window.orderBy(*order))), "id", "position")
    for parts in (1, 3, 7, 16):
        assert _rows(with_positions(df, order, "position", parts), "id", "position") == expected


def test_group_positions_and_sizes(spark):
    data = [(i, None if i % 5 == 0 else i % 3, (i * 7) % 11) for i in range(60)]
    df = spark.createDataFrame(data, "id long, g long, v long")
    got = with_group_positions(df, ["g"], [F.col("v"), F.col("id")], "pos", "n", partitions=5)
    w = Window.partitionBy("g").orderBy("v", "id")
    expected = df.withColumn("pos", F.row_number().over(w)).withColumn("n", F.count("*").over(Window.partitionBy("g")))
    assert _rows(got, "id", "pos", "n") == _rows(expected, "id", "pos", "n")


def test_previous_row_matches_lag(spark):
    rng = random.Random(3)
    data = [(i, i % 4, rng.choice([None, 10, 11, 12])) for i in range(120)]
    df = spark.createDataFrame(data, "id long, g long, t long")
    got = with_previous(df, ["g"], [F.col("id")], ["t"], partitions=6)
    expected = df.withColumn("prev_t", F.lag("t").over(Window.partitionBy("g").orderBy("id")))
    assert _rows(got, "id", "prev_t") == _rows(expected, "id", "prev_t")


def test_consecutive_values_against_brute_force(spark):
    rng = random.Random(11)
    data = [(i, i % 3, rng.choice([None, 1, 1, 2])) for i in range(200)]
    df = spark.createDataFrame(data, "id long, g long, v long")
    expected = set()
    for g in range(3):
        seq = [v for (i, gg, v) in data if gg == g]
        for k in range(2, len(seq)):
            if seq[k] is not None and seq[k] == seq[k - 1] == seq[k - 2]:
                expected.add((g, seq[k]))
    got = set(_rows(consecutive_values(df, ["g"], ["id"], "v", 3, partitions=4), "g", "v"))
    assert got == expected


def test_run_needs_three_and_null_breaks_it(spark):
    data = [(1, 5), (2, 5), (3, 5), (4, 5), (5, None), (6, None), (7, None), (8, 7), (9, 7), (10, None), (11, 7)]
    df = spark.createDataFrame(data, "id long, v long").withColumn("g", F.lit(1))
    assert _rows(consecutive_values(df, ["g"], ["id"], "v"), "v") == [(5,)]


def test_keep_first_and_surplus_give_back_the_input(spark):
    # Rows equal in id are copies; NULL e-mails form one group.
    data = [(1, "a"), (1, "a"), (1, "a"), (2, "a"), (3, None), (4, None), (4, None), (5, "b")]
    df = spark.createDataFrame(data, "id long, email string")
    kept = keep_first(df, ["email"], F.col("id"))
    surplus = surplus_rows(df, ["email"], F.col("id"), ["id"])
    assert _rows(kept, "id", "email") == [(1, "a"), (3, None), (5, "b")]
    together = Counter(tuple(r) for r in kept.unionByName(surplus).collect())
    assert together == Counter(data)


def test_replicate_rows_splits_large_counts(spark):
    df = spark.createDataFrame([("x", 250), ("y", 0), ("z", 3)], "k string, n long")
    got = Counter(r[0] for r in replicate_rows(df, "n", chunk=40).collect())
    assert got == {"x": 250, "z": 3}


def test_running_total_shares_same_day(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    df = spark.createDataFrame([(1, 1, d1, 1), (2, 1, d1, 2), (3, 1, d2, 4), (4, 2, d1, None)],
                               "id long, c long, d date, amount long")
    got = _rows(running_total(df, ["c"], "d", "amount", "total"), "id", "total")
    assert got == [(1, 3), (2, 3), (3, 7), (4, None)]


def test_previous_day_differs_from_previous_row(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 3, 1), 1), (2, dt.date(2024, 3, 3), 2)],
                               "id long, d date, t long").withColumn("s", F.lit(1))
    assert rise_over_previous_day(df, "d", "t", ["s"]).count() == 0
    paired = with_previous(df, ["s"], [F.col("d")], ["t"])
    assert _rows(paired.filter(F.col("t") > F.col("prev_t")), "id") == [(2,)]


def test_returned_after_needs_exactly_the_next_day(spark):
    d = dt.date(2024, 1, 1)
    rows = [(1, d), (1, d + dt.timedelta(days=1)), (2, d), (2, d + dt.timedelta(days=2)), (3, d), (3, d)]
    df = spark.createDataFrame(rows, "p long, day date")
    assert _rows(returned_after(df, ["p"], "day", 1), "p") == [(1,)]


def test_count_distinct_with_and_without_null(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "m long")
    assert count_distinct_both(df, "m").collect()[0].asDict() == {"with_null": 2, "without_null": 1}
    empty = spark.createDataFrame([], "m long")
    assert count_distinct_both(empty, "m").collect()[0].asDict() == {"with_null": 0, "without_null": 0}


def test_chain_depth_with_dangling_ids_and_cycles(spark):
    # 1 is the top; 2 -> 1; 3 -> 2; 4 -> 99 (nobody) so 4 is a top; 5 <-> 6 cycle; 7 -> 5 leads into it.
    rows = [(1, None), (2, 1), (3, 2), (4, 99), (5, 6), (6, 5), (7, 5)]
    df = spark.createDataFrame(rows, "emp_id long, manager_id long")
    got = _rows(chain_depth(df, "emp_id", "manager_id"), "emp_id", "depth", "top_id")
    assert got == [(1, 0, 1), (2, 1, 1), (3, 2, 1), (4, 0, 4), (5, None, None), (6, None, None), (7, None, None)]


def test_chain_depth_long_chain(spark):
    n = 300
    rows = [(1, None)] + [(i, i - 1) for i in range(2, n + 1)]
    df = spark.createDataFrame(rows, "emp_id long, manager_id long")
    got = dict((r[0], (r[1], r[2])) for r in chain_depth(df, "emp_id", "manager_id").collect())
    assert got[n] == (n - 1, 1) and got[1] == (0, 1) and got[150] == (149, 1)


def test_ordered_operators_accept_empty_input(spark):
    empty = spark.createDataFrame([], "id long, g long, v long")
    assert with_positions(empty, [F.col("id")], "pos").count() == 0
    assert with_group_positions(empty, ["g"], [F.col("v"), F.col("id")], "pos", "n").count() == 0
    assert with_previous(empty, ["g"], [F.col("id")], ["v"]).count() == 0
    assert consecutive_values(empty, ["g"], ["id"], "v").count() == 0


def test_ranking_and_dedup_accept_empty_input(spark):
    from rowforge.operators import dense_ranked, median_rows, nth_highest, top_per_group

    empty = spark.createDataFrame([], "id long, g long, v long")
    assert keep_first(empty, ["g"], F.col("id")).count() == 0
    assert surplus_rows(empty, ["g"], F.col("id"), ["id"]).count() == 0
    assert dense_ranked(empty, "v", ["g"]).count() == 0
    assert nth_highest(empty, "v", 2).count() == 0
    assert top_per_group(empty, ["g"], "v", 3).count() == 0
    assert median_rows(empty, ["g"], "v", "id").count() == 0
