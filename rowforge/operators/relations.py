"""Join-shaped operators: parents and children, group comparisons, day-over-day matches.

Each is written so Catalyst plans an equi-join: a residual comparison rides on an equality (never a
``datediff`` that would force a nested loop), one-row-per-key sides are pre-aggregated before the join, and
existence checks are semi/anti joins against de-duplicated keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.operators.keys import join_back, semi_join


def exceeds_parent(df: DataFrame, id_col: str, parent_col: str, value: str,
                   parent_value_name: str = "parent_value") -> DataFrame:
    """Rows whose ``value`` is strictly above their parent's (the row whose ``id_col`` equals
    ``parent_col``).  Roots, unknown parents and NULL values on either side drop out.  ``df`` must hold one
    row per id."""
    parents = df.select(F.col(id_col).alias("__parent_id"), F.col(value).alias(parent_value_name))
    # Null-safe equality makes both sides shuffle even when ``df`` is already partitioned by id, so adaptive
    # execution can split the reports of one huge parent.
    joined = df.filter(F.col(parent_col).isNotNull()).join(parents, F.col(parent_col).eqNullSafe(F.col("__parent_id")))
    return joined.filter(F.col(value) > F.col(parent_value_name)).drop("__parent_id")


def referenced_parents(df: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """Rows that are some row's parent.  The parent ids are de-duplicated first (a map-side combine), so a
    parent of millions never inflates the join."""
    parent_ids = df.select(F.col(parent_col).alias("__pid")).filter(F.col("__pid").isNotNull()).distinct()
    return semi_join(df, parent_ids, {id_col: "__pid"})


def above_group_average(df: DataFrame, by: Sequence[str], value: str, avg_name: str = "group_avg") -> DataFrame:
    """Rows strictly above the mean ``value`` of their group; rows with a NULL group key belong to no group
    and never qualify.  The averages are one row per group, joined back."""
    keyed = df.filter(F.col(by[0]).isNotNull()) if len(by) == 1 else df.dropna(subset=list(by))
    averages = keyed.groupBy(*by).agg(F.avg(value).alias(avg_name))
    return join_back(keyed, averages, by).filter(F.col(value) > F.col(avg_name))


def rows_at_group_min(df: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Rows whose ``order`` equals their group's minimum; ties are all kept."""
    minima = df.groupBy(*by).agg(F.min(order).alias("__min"))
    return join_back(df, minima, by).filter(F.col(order) == F.col("__min")).drop("__min")


def rise_over_previous_day(df: DataFrame, date: str, value: str, by: Sequence[str] = (),
                           id_col: str | None = None) -> DataFrame:
    """Rows whose ``value`` is above the ``value`` of some row of the same group dated exactly one day
    earlier.  Written as an equi-join on ``date == previous date + 1`` so it hashes instead of looping;
    when the earlier day holds several rows, the smallest earlier value is enough.
    """
    by = list(by)
    previous = df.filter(F.col(value).isNotNull()).groupBy(*by, date) \
        .agg(F.min(value).alias("__prev_min")) \
        .select(*[F.col(k).alias(f"__pk_{i}") for i, k in enumerate(by)],
                F.date_add(F.col(date), 1).alias("__next_day"), "__prev_min")
    condition = F.col(date) == F.col("__next_day")
    for i, k in enumerate(by):
        condition = condition & (F.col(k) == F.col(f"__pk_{i}"))
    joined = df.filter(F.col(value).isNotNull()).join(previous, condition)
    return joined.filter(F.col(value) > F.col("__prev_min")).select(*df.columns)


def returned_after(df: DataFrame, entity: Sequence[str], date: str, days: int = 1,
                   first_name: str = "first_day") -> DataFrame:
    """Entities active exactly ``days`` after their first date, with that first date.

    Activity is reduced to distinct (entity, date) pairs before the semi-join, so repeated rows and hot
    entities are combined map-side.
    """
    entity = list(entity)
    firsts = df.groupBy(*entity).agg(F.min(date).alias(first_name))
    active = df.select(*entity, F.col(date).alias("__day")).distinct()
    wanted = firsts.withColumn("__target", F.date_add(F.col(first_name), days))
    pairs = {**{k: k for k in entity}, "__target": "__day"}
    return semi_join(wanted, active.select(*entity, "__day"), pairs).drop("__target")
