"""Running totals and per-group values attached to rows.

Totals are first collapsed to one row per (entity, day); the cumulative window then runs over that small
table, whose partitions are bounded by the number of distinct days of an entity rather than its number of
rows.  Values computed per group reach the rows through an aggregate joined back, not a window over the
raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowforge.operators.keys import join_back


def daily_running_total(df: DataFrame, by: Sequence[str], order: str, value: str,
                        name: str = "running_total") -> DataFrame:
    """One row per (``by``, ``order``) value with the sum of ``value`` over the group's rows at or before
    it.  NULL values add nothing; the total is NULL only while every counted value is NULL."""
    by = list(by)
    per_day = df.groupBy(*by, order).agg(F.sum(value).alias("__day_sum"))
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn(name, F.sum("__day_sum").over(w)).drop("__day_sum")


def running_total(df: DataFrame, by: Sequence[str], order: str, value: str,
                  name: str = "running_total") -> DataFrame:
    """Every row with the cumulative sum of ``value`` over its group up to and including its ``order``
    value; rows tied on ``order`` share one total (RANGE semantics)."""
    totals = daily_running_total(df, by, order, value, name)
    return join_back(df, totals, [*by, order])


def with_group_total(df: DataFrame, by: Sequence[str], value: str, name: str = "group_total") -> DataFrame:
    """Every row with the sum of ``value`` over its group (NULL keys form a group)."""
    totals = df.groupBy(*by).agg(F.sum(value).alias(name))
    return join_back(df, totals, by)


def with_first_seen(df: DataFrame, entity: Sequence[str], date: str, name: str = "first_seen") -> DataFrame:
    """Every row with its entity's earliest ``date``."""
    firsts = df.groupBy(*entity).agg(F.min(date).alias(name))
    return join_back(df, firsts, entity)
