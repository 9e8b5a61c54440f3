"""Deduplication: one row per key, and the rows a deduplication removes.

Picking a survivor is written as an aggregate (``min_by`` over a struct of the row) rather than
``row_number()`` over a window.  Aggregates combine map-side, so a key holding a third of all rows is reduced
to one candidate per input partition before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowforge.operators.keys import join_back


def ascending_nulls_last(*cols) -> Column:
    """An ordering key for ``min``/``min_by``: ascending by each column, NULLs after every value."""
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.extend([col.isNull(), col])
    return F.struct(*parts)


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collapse repeated extract rows: rows equal in ``keys`` are copies, so keep one of each."""
    return df.dropDuplicates(list(keys))


def keep_first(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One whole row per key: the row with the smallest ``order`` (any orderable expression; make it end in
    a unique column for a deterministic choice).  NULL keys form one group."""
    columns = df.columns
    picked = df.groupBy(*keys).agg(F.min_by(F.struct(*columns), order).alias("__row"))
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in columns])


def keep_last(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """One whole row per key: the row with the largest ``order``."""
    columns = df.columns
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*columns), order).alias("__row"))
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in columns])


def replicate_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Emit each row ``count_col`` times (0 or less emits nothing).

    Large counts are first cut into chunks of at most ``chunk`` copies and the chunks spread over the
    cluster, so a row repeated millions of times is expanded by many tasks rather than one.
    """
    chunks = df.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col(count_col) / chunk) - 1, F.lit(-1))))
    ).filter(F.col("__chunk") >= 0)
    spread = chunks.repartition(F.col("__chunk"), *[F.col(c) for c in df.columns if c != count_col][:1])
    sized = spread.withColumn("__copies", F.least(F.lit(chunk), F.col(count_col) - F.col("__chunk") * chunk))
    expanded = sized.withColumn("__one", F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))))
    return expanded.drop("__chunk", "__copies", "__one", count_col)


def surplus_rows(df: DataFrame, keys: Sequence[str], order: Column, row_key: Sequence[str]) -> DataFrame:
    """The rows a ``keep_first`` deduplication deletes: the input multiset minus one copy of each kept row.

    ``row_key`` identifies identical copies (rows equal in it are equal everywhere).  Rows of other
    entities pass through untouched; the kept entity's extra copies are re-emitted by count, so the two
    results together give back the input row for row.
    """
    row_key = list(row_key)
    kept_keys = df.groupBy(*keys).agg(F.min_by(F.struct(*row_key), order).alias("__kept")) \
        .select(*[F.col(f"__kept.{c}").alias(c) for c in row_key])
    others = join_back(df, kept_keys.withColumn("__is_kept", F.lit(True)), row_key, "left") \
        .filter(F.col("__is_kept").isNull()).drop("__is_kept")
    kept_copies = join_back(df, kept_keys, row_key, "left_semi")
    counted = kept_copies.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("__extra"))
    return others.unionByName(replicate_rows(counted, "__extra"))
