"""A dated history of a table that arrives as full extracts: one row per version of a key.

The history lies in two folders.  ``closed`` holds ended versions, partitioned by the day they ended;
``current`` holds, for every extract, the versions that were current after it.  An extract is compared with the
``current`` rows before it, so ended versions are written once and never read again, and a repeated run of an
extract replaces its own rows by the same rows.  The ``current`` folder is written last; until then readers see the
history as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.sources.tables import read_if_exists


def _extract_days(spark: SparkSession, history: str) -> list[dt.date]:
    current = read_if_exists(spark.read, f"{history}/current")
    return [] if current is None else sorted(r[0] for r in current.select(F.col("as_of").cast("date")).distinct().collect())


def _current(spark: SparkSession, history: str, day: dt.date) -> DataFrame:
    return spark.read.parquet(f"{history}/current/as_of={day}")


def apply_extract(extract: DataFrame, history: str, key: str, tracked: Sequence[str], day: dt.date) -> None:
    """Bring the ``history`` folder up to date from a full extract of ``day``.

    A version ends when a tracked column differs (NULL equals NULL) or the key is gone from the extract.  Rows of
    the extract that are equal in ``key`` count as copies.  Extracts are applied in order of their days: a day that
    was applied before a later one is left as it is, a day that was skipped is an error.
    """
    spark, tracked = extract.sparkSession, list(tracked)
    days = _extract_days(spark, history)
    if days and day < days[-1]:
        if day in days:
            return
        raise ValueError(f"the history already holds {days[-1]}, so an extract of {day} comes too late")
    rows = extract.select(key, *tracked).dropDuplicates([key])
    fresh = F.lit(day)
    earlier = [d for d in days if d < day]
    if not earlier:
        rows.withColumn("valid_from", fresh).withColumn("as_of", fresh) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of").parquet(f"{history}/current")
        return
    before = _current(spark, history, earlier[-1])
    old = before.select(F.col(key).alias("old_key"), F.struct(*tracked, "valid_from").alias("old"))
    both = old.join(rows.select(F.col(key).alias("new_key"), F.struct(*tracked).alias("new")),
                    F.col("old_key") == F.col("new_key"), "full_outer")
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in tracked])
    kept = F.col("old_key").isNotNull() & F.col("new_key").isNotNull() & same
    ended = both.filter(F.col("old_key").isNotNull() & ~kept).select(F.col("old_key").alias(key), "old.*")
    ended.write.mode("overwrite").parquet(f"{history}/closed/valid_to={day}")
    now = both.filter(F.col("new_key").isNotNull()).select(
        F.col("new_key").alias(key), "new.*", F.when(kept, F.col("old.valid_from")).otherwise(fresh).alias("valid_from"))
    now.write.mode("overwrite").parquet(f"{history}/current/as_of={day}")


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """All versions: the key, the tracked columns, ``valid_from``, ``valid_to`` (NULL while current), ``is_current``."""
    last = _extract_days(spark, history)[-1]
    versions = _current(spark, history, last).withColumn("valid_to", F.lit(None).cast("date"))
    closed = read_if_exists(spark.read, f"{history}/closed")
    if closed is not None:
        ended = closed.withColumn("valid_to", F.col("valid_to").cast("date")).filter(F.col("valid_to") <= F.lit(last))
        versions = versions.unionByName(ended)
    return versions.withColumn("is_current", F.col("valid_to").isNull())
