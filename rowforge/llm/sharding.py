"""Cut a table into shards of near-equal bytes that never separate equal texts.

The law is a minimax contiguous partition: atomic groups stand in a fixed order, and the shards are runs of
consecutive groups whose largest size is as small as possible.  A capacity is feasible when a greedy walk
over the prefix sums needs no more than the wanted number of shards; binary search finds the smallest.

A group is everything that shares a 16-bit hash of its text, so at most 65,536 sizes reach the driver,
whatever the number of rows, and equal texts always share a group.  Places inside a shard are numbered per
cell, a slice of its rows by the hash of their id, so a text that holds a third of all rows is numbered by
many tasks.

A NULL text has no bytes and forms a group with the empty ones.  With fewer groups than shards the last
shards stay empty.  Repeated rows get places of their own.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.session import run_dir

SHARDS = 16
GROUPS = 1 << 16
CELLS = 512  # per shard


def fits(prefix_sums: list[int], capacity: int, shards: int) -> list[int] | None:
    """The first group of every further shard when each holds up to ``capacity``, or None if that needs too many.

    ``prefix_sums`` starts with 0 and has an entry after every group.
    """
    cuts, start = [], 0
    while True:
        end = bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1
        if end == len(prefix_sums) - 1:
            return cuts
        if end == start or len(cuts) == shards - 1:
            return None
        cuts.append(end)
        start = end


def smallest_cuts(sizes: list[int], shards: int) -> list[int]:
    """Where to cut the ordered ``sizes`` into at most ``shards`` runs with the smallest possible largest sum."""
    prefix_sums = [0, *accumulate(sizes)]
    low, high = max(sizes, default=0), prefix_sums[-1]
    while low < high:
        middle = (low + high) // 2
        if fits(prefix_sums, middle, shards) is None:
            low = middle + 1
        else:
            high = middle
    return fits(prefix_sums, low, shards) or []


def shard_by_bytes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   shards: int = SHARDS) -> DataFrame:
    """Per row: id, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``law``, ``shard``, ``slot`` (its place there)."""
    spark = documents.sparkSession
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = documents.select(
        F.col(id_column).alias("id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(GROUPS)).cast("int").alias("group"))
    sized = sized.withColumn("cell", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(CELLS)).cast("int"))
    path = run_dir(spark, "shard-sizes")
    sized.write.parquet(path)
    sized = spark.read.schema(sized.schema).parquet(path)

    groups = sized.groupBy("group").agg(F.sum("size").alias("size")).orderBy("group").collect()
    cuts = [groups[place]["group"] for place in smallest_cuts([row["size"] for row in groups], shards)]
    shard = sum((F.col("group") >= cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    placed = sized.withColumn("shard", shard)

    counts = placed.groupBy("shard", "cell").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "cell", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "cell").orderBy("id", "text_crc32", "size")
    return (placed.withColumn("place", F.row_number().over(order) - 1)
            .join(F.broadcast(offsets), ["shard", "cell"])  # one row per shard and cell, so at most shards * CELLS
            .select(F.col("id").alias(id_column), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("offset") + F.col("place")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    return shard_by_bytes(spark.read.parquet(f"{tables_dir}/documents.parquet"))
