"""Grouped aggregates.

Every operator here is a ``groupBy`` with partial (map-side) aggregation, so skewed keys are combined before
the shuffle.  Group keys follow SQL grouping: NULL is one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.functions.ratios import rounded_ratio
from rowforge.operators.keys import join_back


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows, every copy counted."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``; NULL counts as a value."""
    return df.select(*columns).distinct()


def count_distinct_both(df: DataFrame, column: str) -> DataFrame:
    """Distinct values counted with NULL as one value (``with_null``) and without it (``without_null``),
    in a single aggregate."""
    col = F.col(column)
    return df.agg(
        (F.count_distinct(col) + F.max(F.when(col.isNull(), 1).otherwise(0))).cast("long").alias("with_null"),
        F.count_distinct(col).cast("long").alias("without_null"),
    ).select(F.coalesce("with_null", F.lit(0)).alias("with_null"), "without_null")


def duplicate_keys(df: DataFrame, keys: Sequence[str], min_count: int = 2, name: str = "count") -> DataFrame:
    """Key values held by at least ``min_count`` rows, with their counts (HAVING count >= min_count)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name)).filter(F.col(name) >= min_count)


def group_total_above(df: DataFrame, by: Sequence[str], value: str, threshold, name: str = "total") -> DataFrame:
    """Groups whose sum of ``value`` is strictly above ``threshold``."""
    return df.groupBy(*by).agg(F.sum(value).alias(name)).filter(F.col(name) > F.lit(threshold))


def group_average(df: DataFrame, by: Sequence[str], value: str, name: str = "average") -> DataFrame:
    """Mean of the non-NULL values per group (NULL when a group has none)."""
    return df.groupBy(*by).agg(F.avg(value).alias(name))


def first_seen(df: DataFrame, entity: Sequence[str], date: str, name: str = "first_seen") -> DataFrame:
    """Earliest ``date`` per entity."""
    return df.groupBy(*entity).agg(F.min(date).alias(name))


def count_by_month(df: DataFrame, date: Column, min_count: int = 1,
                   names=("year", "month", "count")) -> DataFrame:
    """Rows per calendar year and month of a DATE expression; an unreadable or NULL date gives one
    NULL-year, NULL-month group.  ``min_count`` keeps only months holding at least that many rows."""
    year, month, count = names
    grouped = df.groupBy(F.year(date).alias(year), F.month(date).alias(month)) \
        .agg(F.count(F.lit(1)).alias(count))
    return grouped.filter(F.col(count) >= min_count) if min_count > 1 else grouped


def with_group_count(df: DataFrame, keys: Sequence[str], name: str = "group_size") -> DataFrame:
    """Every row with the number of rows of its group, via an aggregate joined back (not a window, whose
    partitions would put a hot group in one task)."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return join_back(df, counts, keys)


def conditional_ratio(df: DataFrame, by: Sequence[str], predicate: Column, scale: int = 2,
                      name: str = "ratio", count_name: str | None = None) -> DataFrame:
    """Share of rows per group that meet ``predicate`` (a NULL outcome counts as false), rounded half up."""
    hits = F.count_if(F.coalesce(predicate, F.lit(False)))
    total = F.count(F.lit(1))
    out = df.groupBy(*by).agg(hits.alias("__hits"), total.alias("__total"))
    out = out.withColumn(name, rounded_ratio("__hits", "__total", scale))
    if count_name:
        out = out.withColumnRenamed("__total", count_name)
    return out.drop("__hits", "__total")


def approx_distinct_per_group(df: DataFrame, by: Sequence[str], column: str, rsd: float = 0.01,
                              name: str = "approx_distinct") -> DataFrame:
    """HyperLogLog++ estimate of distinct ``column`` values per group; fixed-size sketches merge map-side,
    so memory does not grow with the data."""
    return df.groupBy(*by).agg(F.approx_count_distinct(column, rsd).cast("double").alias(name))


def approx_quantiles(df: DataFrame, by: Sequence[str], column: str, quantiles: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group; each result is an actual value of the group, within
    ``1 / accuracy`` of the exact rank."""
    exprs = [F.percentile_approx(column, q, accuracy).alias(name) for name, q in quantiles.items()]
    return df.filter(F.col(column).isNotNull()).groupBy(*by).agg(*exprs)
