"""Ranking, top-k and "n-th value" operators.

Ranks are computed on the distinct values (a map-side-combined aggregate) and numbered with exact ordered
positions, then joined back by value, so neither a hot group nor a hot value ends up in a single task.
Top-k without ties is a ``TakeOrderedAndProject`` that keeps k rows per partition, never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.operators.keys import join_back
from rowforge.operators.ordered import with_group_positions, with_positions


def _order(value: str, descending: bool) -> Column:
    return F.col(value).desc() if descending else F.col(value).asc()


def distinct_value_ranks(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "rank",
                         descending: bool = True) -> DataFrame:
    """``(by..., value, name)``: the dense rank of every distinct non-NULL ``value`` within its group."""
    by = list(by)
    values = df.select(*by, value).filter(F.col(value).isNotNull()).distinct()
    if by:
        return with_group_positions(values, by, [_order(value, descending)], name)
    return with_positions(values, [_order(value, descending)], name)


def dense_ranked(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "rank",
                 descending: bool = True) -> DataFrame:
    """Rows with a non-NULL ``value`` and their dense rank (ties share a rank, no gaps), highest first by
    default, per ``by`` group (NULL keys form one group)."""
    by = list(by)
    ranks = distinct_value_ranks(df, value, by, name, descending)
    return join_back(df.filter(F.col(value).isNotNull()), ranks, [*by, value])


def nth_highest(df: DataFrame, value: str, n: int = 2, by: Sequence[str] = ()) -> DataFrame:
    """Rows holding the n-th highest distinct ``value`` of their group; no rows for a group with fewer
    than ``n`` distinct values."""
    by = list(by)
    wanted = distinct_value_ranks(df, value, by, "__rank").filter(F.col("__rank") == n).drop("__rank")
    return join_back(df, wanted, [*by, value], "left_semi")


def top_per_group(df: DataFrame, by: Sequence[str], value: str, n: int = 1) -> DataFrame:
    """Rows holding one of the ``n`` highest distinct values of their group, ties all kept (so a group may
    give more than ``n`` rows).  The cut-off is the maximum for ``n = 1``, else the n-th distinct value."""
    by = list(by)
    valued = df.filter(F.col(value).isNotNull())
    if n == 1:
        cutoff = valued.groupBy(*by).agg(F.max(value).alias("__cutoff"))
    else:
        ranks = distinct_value_ranks(valued, value, by, "__rank").filter(F.col("__rank") <= n)
        cutoff = ranks.groupBy(*by).agg(F.min(value).alias("__cutoff"))
    return join_back(valued, cutoff, by).filter(F.col(value) >= F.col("__cutoff")).drop("__cutoff")


def nth_row(df: DataFrame, order: Sequence[Column], n: int = 2) -> DataFrame:
    """The row at position ``n`` of ``order`` (tied values take separate positions; end the order in a
    unique column to make the choice deterministic).  Empty when there are fewer than ``n`` rows."""
    return df.orderBy(*order).offset(n - 1).limit(1)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 1) -> DataFrame:
    """The first ``k`` rows of ``order`` (ties broken by the order itself)."""
    return df.orderBy(*order).limit(k)


def nth_largest_value(df: DataFrame, value: str, n: int = 2, name: str | None = None) -> DataFrame:
    """One row: the smallest of the ``n`` highest distinct values (the minimum when there are fewer);
    NULL without values."""
    top = df.select(value).filter(F.col(value).isNotNull()).distinct().orderBy(F.col(value).desc()).limit(n)
    return top.agg(F.min(value).alias(name or value))


def second_highest_value(df: DataFrame, value: str, name: str = "second_highest") -> DataFrame:
    """One row: the largest value strictly below the maximum; NULL when there is none.  The maximum is a
    one-row aggregate, broadcast to the filter."""
    values = df.select(value).filter(F.col(value).isNotNull())
    top = values.agg(F.max(value).alias("__max"))
    below = values.crossJoin(F.broadcast(top)).filter(F.col(value) < F.col("__max"))
    return below.agg(F.max(value).alias(name))


def median_rows(df: DataFrame, by: Sequence[str], value: str, tiebreak: str) -> DataFrame:
    """The middle row (odd count) or middle two (even count) of each group ordered by ``value`` then
    ``tiebreak``; NULL values are left out."""
    valued = df.filter(F.col(value).isNotNull())
    placed = with_group_positions(valued, list(by), [F.col(value), F.col(tiebreak)], "__pos", "__n")
    middle = (F.col("__pos") * 2 >= F.col("__n")) & (F.col("__pos") * 2 <= F.col("__n") + 2)
    return placed.filter(middle).drop("__pos", "__n")


def first_and_last(df: DataFrame, keys: Sequence[str], first_order: Column, last_order: Column) -> DataFrame:
    """Each group's smallest row by ``first_order`` and largest by ``last_order`` (one row when they are
    the same row), via ``min_by``/``max_by`` aggregates."""
    row = F.struct(*[F.col(c) for c in df.columns])
    picked = df.groupBy(*keys).agg(F.min_by(row, first_order).alias("__first"),
                                   F.max_by(row, last_order).alias("__last"))
    both = picked.select(F.explode(F.array_distinct(F.array("__first", "__last"))).alias("__r"))
    return both.select(*[F.col(f"__r.{c}").alias(c) for c in df.columns])
