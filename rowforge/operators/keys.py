"""Join helpers shared by the operators.

Grouping treats NULL as one key, but ``=`` never matches NULL.  When an aggregate is joined back to the rows it
came from, the join must use null-safe equality (``<=>``) so rows with a NULL key find their group.  The right
side's keys are renamed first so self-joins never resolve to the same attribute.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_back(df: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Attach per-group values (one row per key in ``aggregated``) to every row of ``df``.

    Keys compare null-safely.  ``aggregated`` holds one row per group, so a hot key never multiplies rows;
    adaptive execution either broadcasts it after measuring its size or splits the hot partition of ``df``.
    """
    keys = list(keys)
    renamed = aggregated.select(
        *[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)],
        *[F.col(c) for c in aggregated.columns if c not in keys],
    )
    condition = reduce(lambda a, b: a & b,
                       [F.col(k).eqNullSafe(F.col(f"__key_{i}")) for i, k in enumerate(keys)])
    joined = df.join(renamed, condition, how)
    return joined.drop(*[f"__key_{i}" for i in range(len(keys))])


def semi_join(df: DataFrame, keys_df: DataFrame, pairs: dict[str, str], anti: bool = False,
              null_safe: bool = False) -> DataFrame:
    """Rows of ``df`` with (``anti``: without) a match in ``keys_df``; ``pairs`` maps df column -> keys_df
    column.  Duplicates in ``keys_df`` never duplicate rows."""
    renamed = keys_df.select(*[F.col(r).alias(f"__sk_{i}") for i, r in enumerate(pairs.values())])
    terms = []
    for i, left in enumerate(pairs):
        right = F.col(f"__sk_{i}")
        terms.append(F.col(left).eqNullSafe(right) if null_safe else F.col(left) == right)
    condition = reduce(lambda a, b: a & b, terms)
    return df.join(renamed, condition, "left_anti" if anti else "left_semi")
