"""Exact ordered positions without single-partition windows.

``row_number().over(Window.orderBy(...))`` with no partition moves every row into one task, and a window
partitioned by a hot key does the same for that key.  Here rows are range-partitioned on the full ordering
(which ends in a unique column, so ranges stay balanced even when one group holds most rows), sorted inside
each range and numbered there; a table of per-range row counts -- one row per partition, a proven size
bound -- turns local numbers into global positions.  The numbered ranges are written once as a table in
the shared folder, so every later branch sees the same cut points and numbers.

Built on positions:

* :func:`with_positions`        -- 1-based global position in a total order
* :func:`with_group_positions`  -- position inside each group plus the group's size
* :func:`with_previous`         -- columns of the preceding row of the same group (``lag``)
* :func:`consecutive_values`    -- values repeated in ``length`` adjacent rows of a group
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowforge.operators.keys import join_back
from rowforge.session import run_dir


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position",
                   partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` (a total order; end it in a unique
    column).  Positions run 1..n without gaps or repeats."""
    spark = df.sparkSession
    order = list(order)
    # The numbered ranges are written once as a table in the shared folder: later branches read the same
    # numbers, and the sort runs once (a reliable checkpoint would recompute it to save it).
    path = run_dir(spark, "positions")
    (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("__part", F.spark_partition_id())
        .withColumn("__local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .write.parquet(path)
    )
    written = T.StructType([*df.schema.fields, T.StructField("__part", T.IntegerType()),
                            T.StructField("__local", T.LongType())])
    ranged = spark.read.schema(written).parquet(path)
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    positioned = ranged.join(F.broadcast(offsets), "__part")
    return positioned.withColumn(name, (F.col("__offset") + F.col("__local") + 1).cast("long")) \
        .drop("__part", "__local", "__offset")


def with_group_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         name: str = "position", size_name: str | None = None,
                         partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position inside each ``keys`` group in ``order`` (NULL keys form one
    group and sort last); optionally ``size_name``: the group's row count."""
    key_order = []
    for k in keys:
        key_order.extend([F.col(k).isNull(), F.col(k)])
    positioned = with_positions(df, key_order + list(order), "__global", partitions)
    aggs = [F.min("__global").alias("__start")]
    if size_name:
        aggs.append(F.count(F.lit(1)).alias(size_name))
    starts = positioned.groupBy(*keys).agg(*aggs)
    joined = join_back(positioned, starts, keys)
    return joined.withColumn(name, F.col("__global") - F.col("__start") + 1).drop("__global", "__start")


def with_previous(df: DataFrame, by: Sequence[str], order: Sequence[Column], columns: Sequence[str],
                  prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Attach ``prefix + column`` from the immediately preceding row of the same ``by`` group (NULL for a
    group's first row).  The preceding row is found by an equi-join on position - 1, which spreads evenly
    however the groups are sized."""
    by = list(by)
    key_order = []
    for k in by:
        key_order.extend([F.col(k).isNull(), F.col(k)])
    positioned = with_positions(df, key_order + list(order), "__pos", partitions)
    previous = positioned.select(
        (F.col("__pos") + 1).alias("__pos"),
        *[F.col(k).alias(f"__prev_key_{i}") for i, k in enumerate(by)],
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    joined = positioned.join(previous, "__pos", "left")
    same_group = F.lit(True)
    for i, k in enumerate(by):
        same_group = same_group & F.col(k).eqNullSafe(F.col(f"__prev_key_{i}"))
    return joined.select(
        *df.columns,
        *[F.when(same_group, F.col(prefix + c)).alias(prefix + c) for c in columns],
    )


def consecutive_values(df: DataFrame, by: Sequence[str], order: Sequence[str], value: str,
                       length: int = 3, partitions: int | None = None) -> DataFrame:
    """Distinct (``by``, ``value``) pairs where ``length`` adjacent rows of a group, ordered ascending by the
    ``order`` columns, all hold that non-NULL value.  A NULL row breaks a run.

    Each row is sent to itself and the ``length - 1`` positions after it; a position whose window
    collects ``length`` rows of one group with one non-NULL value ends a run.  That is a single
    aggregation over ``length`` narrow copies of the rows, evenly spread.
    """
    by = list(by)
    key_order = []
    for k in by:
        key_order.extend([F.col(k).isNull(), F.col(k)])
    needed = list(dict.fromkeys([*by, value, *order]))
    positioned = with_positions(df.select(*needed), key_order + [F.col(c) for c in order], "__pos", partitions)
    member = F.struct(*[F.col(k) for k in by], F.col(value).alias("__v"))
    shifted = positioned.select(
        F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("__d"), "__pos", member.alias("__m"),
    ).select((F.col("__pos") + F.col("__d")).alias("__end"), "__m")
    windows = shifted.groupBy("__end").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count("__m.__v").alias("__filled"),
        F.min("__m").alias("__lo"),
        F.max("__m").alias("__hi"),
    )
    runs = windows.filter(
        (F.col("__rows") == length) & (F.col("__filled") == length) & (F.col("__lo") == F.col("__hi"))
    )
    return runs.select(*[F.col(f"__lo.{k}").alias(k) for k in by], F.col("__lo.__v").alias(value)).distinct()
