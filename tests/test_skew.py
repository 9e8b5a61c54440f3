"""Operators on inputs where one key holds a third of all rows, checked against plain Spark answers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from rowforge.operators import (
    dense_ranked,
    keep_first,
    median_rows,
    running_total,
    top_per_group,
    with_group_count,
    with_group_positions,
)


def _skewed(spark, n=3000):
    # Made-up rows: key 0 holds a third of them, the rest spread over 200 keys.
    return spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 200 + 1).alias("k"),
        ((F.col("id") * 7919) % 97).alias("v"),
        F.date_add(F.lit("2024-01-01").cast("date"), (F.col("id") % 30).cast("int")).alias("d"),
    )


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_hot_key_dedup_and_counts(spark):
    df = _skewed(spark)
    kept = keep_first(df, ["k"], F.struct("v", "id"))
    w = Window.partitionBy("k").orderBy("v", "id")
    expected = df.withColumn("r", F.row_number().over(w)).filter("r = 1")
    assert _rows(kept, "k", "id") == _rows(expected, "k", "id")
    counted = with_group_count(df, ["k"], "n")
    assert counted.filter("k = 0").select("n").distinct().collect()[0][0] == 1000


def test_hot_key_positions_ranks_and_medians(spark):
    df = _skewed(spark)
    placed = with_group_positions(df, ["k"], [F.col("v"), F.col("id")], "pos", "n", partitions=7)
    w = Window.partitionBy("k").orderBy("v", "id")
    expected = df.withColumn("pos", F.row_number().over(w))
    assert _rows(placed, "id", "pos") == _rows(expected, "id", "pos")
    ranked = dense_ranked(df, "v", ["k"], "rank")
    plain = df.withColumn("rank", F.dense_rank().over(Window.partitionBy("k").orderBy(F.col("v").desc())))
    assert _rows(ranked, "id", "rank") == _rows(plain, "id", "rank")
    middle = median_rows(df, ["k"], "v", "id")
    n = F.count(F.lit(1)).over(Window.partitionBy("k"))
    brute = expected.withColumn("n", n).filter((F.col("pos") * 2 >= F.col("n")) & (F.col("pos") * 2 <= F.col("n") + 2))
    assert _rows(middle, "id") == _rows(brute, "id")


def test_hot_key_top_and_running_totals(spark):
    df = _skewed(spark)
    top = top_per_group(df, ["k"], "v", 3)
    plain = df.withColumn("r", F.dense_rank().over(Window.partitionBy("k").orderBy(F.col("v").desc()))).filter("r <= 3")
    assert _rows(top, "id") == _rows(plain, "id")
    totals = running_total(df, ["k"], "d", "v", "total")
    w = Window.partitionBy("k").orderBy("d").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    assert _rows(totals, "id", "total") == _rows(df.withColumn("total", F.sum("v").over(w)), "id", "total")
