"""Structured Streaming jobs over the activity feed.

Both jobs run their per-batch work as ordinary Spark joins and aggregations inside ``foreachBatch`` and key
everything they write by the micro-batch id: a batch that is replayed after a failure or restart
overwrites exactly its own output, so results never double count and nothing runs row by row in Python.

* :class:`FeedDeduplicator` drops re-delivered records.  A row is emitted unless the same record was
  emitted at most ``within`` earlier by arrival time; rows equal in record and arrival time are emitted
  once.  The emitted rows are the output table, partitioned by arrival day and batch, and double as the
  job's state: each batch reads back only the days that can still suppress its rows.
* :class:`DailyActivityRollup` keeps daily active players, records and games up to date: each batch writes
  the distinct (day, player) pairs it sees for the first time and its per-day deltas, then rewrites the
  current rows of the months it touched.  Late rows simply add to their day's deltas.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowforge.operators.keys import join_back, semi_join
from rowforge.sources.tables import read_if_exists


def read_day_partitions(spark: SparkSession, root: str, column: str, first: dt.date, last: dt.date,
                        schema) -> DataFrame | None:
    """Read only the ``<column>=<day>`` partitions of ``root`` from ``first`` to ``last`` (inclusive), so
    the listing grows with the days asked for, not with the table's history.  None when none exist."""
    days = [(first + dt.timedelta(days=d)).isoformat() for d in range((last - first).days + 1)]
    pattern = f"{root}/{column}={{{','.join(days)}}}"
    return read_if_exists(spark.read.schema(schema).option("basePath", root), pattern)


def write_batch_partitions(df: DataFrame, root: str, day_column: str, batch_id: int) -> None:
    """Write one micro-batch's rows under ``<day>/batch_id=<id>`` partitions, replacing only the partitions
    this batch writes (a large day is written by several tasks): a replayed batch overwrites its own output and nothing else."""
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).hint("rebalance", day_column).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(day_column, "batch_id").parquet(root)


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[DataFrame]:
    """``df``, computed once for all steps inside the block and dropped after it."""
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


class FeedDeduplicator:
    """``foreachBatch`` handler appending the de-duplicated feed to the Parquet table ``target``.

    ``record`` columns identify a record (NULL equals NULL); ``time_col`` is the arrival time
    (``timestamp_ntz``, compared without any time zone).
    """

    def __init__(self, target: str, record: Sequence[str], time_col: str, within_hours: float = 72.0):
        self.target = target.rstrip("/")
        self.record = list(record)
        self.time_col = time_col
        self.within = dt.timedelta(hours=within_hours)
        self.window = F.expr(f"INTERVAL {int(self.within.total_seconds())} SECONDS")

    def _emitted(self, spark: SparkSession, schema, first: dt.date, last: dt.date) -> DataFrame | None:
        full = T.StructType([*schema.fields, T.StructField("arrival_day", T.DateType()),
                             T.StructField("batch_id", T.LongType())])
        return read_day_partitions(spark, self.target, "arrival_day", first, last, full)

    def _spans(self, rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
        """Per record of ``rows`` its first and last arrival (``__first``, ``__end``) and when it was last emitted (``__last``)."""
        t, none = F.col(self.time_col), F.lit(None).cast(rows.schema[self.time_col].dataType)
        times = rows.select(*self.record, t.alias("__time"), none.alias("__emitted"))
        if earlier is not None:
            times = times.unionByName(earlier.select(*self.record, none.alias("__time"), t.alias("__emitted")))
        spans = times.groupBy(*self.record).agg(F.min("__time").alias("__first"), F.max("__time").alias("__end"),
                                                F.max("__emitted").alias("__last"))
        return spans.filter(F.col("__first").isNotNull() | F.col("__last").isNull())  # the others didn't arrive again

    def _is_new(self, time: Column) -> Column:
        return F.coalesce(F.col("__last").isNull() | (time > F.col("__last") + self.window), F.lit(False))

    def _is_open(self) -> Column:
        """Whether a record also arrived more than ``within`` after its first new arrival, or else after it was last emitted."""
        start = F.when(self._is_new(F.col("__first")), F.col("__first")).otherwise(F.col("__last"))
        return F.coalesce(F.col("__end") > start + self.window, F.lit(False))

    def _spaced(self, rows: DataFrame, spans: DataFrame) -> DataFrame:
        """Of each record in ``spans`` the first new arrival, then always the next one more than ``within`` after the last
        chosen."""
        t = F.col(self.time_col)

        def walk(kept: Column, time: Column) -> Column:
            return F.when(time > F.element_at(kept, -1) + self.window, F.concat(kept, F.array(time))).otherwise(kept)

        times = join_back(rows.select(*self.record, t), spans, self.record).filter(self._is_new(t)).groupBy(*self.record).agg(
            F.min(t).alias("__start"), F.collect_set(F.when(t > F.col("__first") + self.window, t)).alias("__later"))
        chosen = F.aggregate(F.array_sort("__later"), F.array("__start"), walk)
        return times.select(*self.record, F.explode(chosen).alias(self.time_col))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        t = F.col(self.time_col)
        with kept_on_disk(batch) as rows:
            lo, hi = rows.agg(F.min(self.time_col), F.max(self.time_col)).first()
            if lo is None:
                return
            earlier = self._emitted(spark, rows.schema, (lo - self.within).date(), hi.date())
            if earlier is not None:
                earlier = earlier.filter(F.col("batch_id") < batch_id)
            # Most records are settled by their first and last arrival.  Few are open; as their number is known, Spark can
            # look up their arrivals without a shuffle of the batch.
            with kept_on_disk(self._spans(rows, earlier)) as spans, \
                    kept_on_disk(spans.filter(self._is_open()).drop("__end")) as open_spans:
                chosen = spans.filter(self._is_new(F.col("__first")) & ~self._is_open()) \
                    .select(*self.record, F.col("__first").alias(self.time_col))
                if open_spans.count():
                    chosen = chosen.unionByName(self._spaced(rows, open_spans))
                if set(rows.columns) != {*self.record, self.time_col}:  # the rest of a row comes with one of its copies
                    pairs = {c: c for c in [*self.record, self.time_col]}
                    chosen = semi_join(rows, chosen, pairs, null_safe=True).dropDuplicates([*self.record, self.time_col])
                write_batch_partitions(chosen.select(*rows.columns, F.to_date(t).alias("arrival_day")), self.target,
                                       "arrival_day", batch_id)

    def table(self, spark: SparkSession) -> DataFrame:
        """The de-duplicated rows written so far, in the feed's columns."""
        written = spark.read.parquet(self.target)
        return written.drop("arrival_day", "batch_id")


def run_dedup_to_table(stream: DataFrame, record: Sequence[str], time_col: str, target: str, checkpoint: str,
                       within_hours: float = 72.0, available_now: bool = True):
    """Append the de-duplicated feed to ``target``; progress lives in ``checkpoint`` so a restart resumes
    without emitting a record twice."""
    handler = FeedDeduplicator(target, record, time_col, within_hours)
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _months(first: dt.date, last: dt.date) -> list[str]:
    months, current = [], first.replace(day=1)
    while current <= last:
        months.append(current.isoformat())
        current = (current + dt.timedelta(days=32)).replace(day=1)
    return months


def read_month_partitions(spark: SparkSession, root: str, first: dt.date, last: dt.date,
                          schema) -> DataFrame | None:
    """Read only the ``month=<first day of month>`` partitions of ``root`` covering ``first`` to ``last``.
    None when none exist."""
    pattern = f"{root}/month={{{','.join(_months(first, last))}}}"
    return read_if_exists(spark.read.schema(schema).option("basePath", root), pattern)


class DailyActivityRollup:
    """``foreachBatch`` handler maintaining per-day activity under ``store``.

    ``store/pairs``: distinct (day, player) pairs; ``store/deltas``: per-day counts contributed by each
    batch; both partitioned by month, then batch id.  ``store/daily``: the current row of every day,
    partitioned by month.  Each batch rewrites the daily rows of exactly the months it touched, late days
    included, from their deltas; a batch only lists the months its own rows fall in.
    """

    def __init__(self, store: str, day_col: str = "event_date", player_col: str = "player_id",
                 games_col: str = "games_played"):
        self.store = store.rstrip("/")
        self.day_col, self.player_col, self.games_col = day_col, player_col, games_col

    @property
    def pairs_path(self) -> str:
        return f"{self.store}/pairs"

    @property
    def deltas_path(self) -> str:
        return f"{self.store}/deltas"

    @property
    def daily_path(self) -> str:
        return f"{self.store}/daily"

    def _month(self, df: DataFrame) -> DataFrame:
        return df.withColumn("month", F.trunc(F.col(self.day_col), "month"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(self.day_col, self.player_col, self.games_col).persist(StorageLevel.DISK_ONLY)
        try:
            lo, hi = rows.agg(F.min(self.day_col), F.max(self.day_col)).first()
            if lo is None:
                return
            pairs = rows.select(self.day_col, self.player_col).distinct()
            schema = f"{self.day_col} date, {self.player_col} long, month date, batch_id long"
            seen = read_month_partitions(spark, self.pairs_path, lo, hi, schema)
            if seen is not None:
                seen = seen.filter(F.col("batch_id") < batch_id).select(self.day_col, self.player_col)
                pairs = pairs.join(seen, [self.day_col, self.player_col], "left_anti")
            fresh = pairs.persist(StorageLevel.DISK_ONLY)
            players = fresh.groupBy(self.day_col).agg(F.count(F.lit(1)).alias("new_players"))
            days = rows.groupBy(self.day_col).agg(F.count(F.lit(1)).alias("records"),
                                                  F.sum(self.games_col).alias("games"))
            delta = days.join(players, self.day_col, "left").select(
                self.day_col, F.coalesce("new_players", F.lit(0)).alias("new_players"), "records", "games")
            write_batch_partitions(self._month(delta), self.deltas_path, "month", batch_id)
            # Last of its uses: a write drops what Spark keeps of frames that read the same folder, as this one does.
            write_batch_partitions(self._month(fresh), self.pairs_path, "month", batch_id)
            fresh.unpersist()
            schema = f"{self.day_col} date, new_players long, records long, games long, month date, batch_id long"
            touched = read_month_partitions(spark, self.deltas_path, lo, hi, schema) \
                .filter(F.col("batch_id") <= batch_id)
            current = touched.groupBy("month", self.day_col).agg(
                F.sum("new_players").cast("long").alias("active_players"),
                F.sum("records").cast("long").alias("records"),
                F.sum("games").cast("long").alias("games"),
            )
            current.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("month").parquet(self.daily_path)
        finally:
            rows.unpersist()

    def daily(self, spark: SparkSession) -> DataFrame:
        """The current per-day rollup: ``event_date, active_players, records, games``."""
        schema = f"{self.day_col} date, active_players long, records long, games long, month date"
        return spark.read.schema(schema).parquet(self.daily_path) \
            .select(self.day_col, "active_players", "records", "games")


def run_daily_activity(stream: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Start the daily rollup over a streaming feed; returns the running query."""
    rollup = DailyActivityRollup(store)
    writer = stream.writeStream.foreachBatch(rollup).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
