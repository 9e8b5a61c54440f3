"""Relational databases over JDBC.

Whole tables are read in parallel by ranges of a numeric column; counting queries are pushed to the
database so only their results travel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               num_partitions: int = 8, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a whole table.  With ``partition_column`` the bounds come from one pushed-down ``MIN``/``MAX``
    query and the table is read by ``num_partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        bounds = read_query(spark, url, f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                        f"FROM {table}", properties).first()
        if bounds is not None and bounds["lo"] is not None:
            reader = reader.option("partitionColumn", partition_column) \
                .option("lowerBound", str(bounds["lo"])).option("upperBound", str(int(bounds["hi"]) + 1)) \
                .option("numPartitions", str(num_partitions))
    return reader.load()


def read_query(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run ``sql`` in the database and read back only its result."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def pushed_null_counts(spark: SparkSession, url: str, tables: Mapping[str, Sequence[str]],
                       properties: Mapping[str, str] | None = None) -> DataFrame:
    """Row and NULL counts computed by the database: one ``COUNT(*)``/``COUNT(col)`` query per table, read
    back as ``table_name, column_name, total_rows, null_count``."""
    frames = []
    for table, columns in tables.items():
        parts = ["COUNT(*) AS total_rows"] + [f"COUNT({c}) AS c{i}" for i, c in enumerate(columns)]
        counts = read_query(spark, url, f"SELECT {', '.join(parts)} FROM {table}", properties)
        counts = counts.toDF(*[c.lower() for c in counts.columns])
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                     (F.col("total_rows") - F.col(f"c{i}")).cast("long").alias("null_count"))
                            for i, c in enumerate(columns)])
        frames.append(counts.select(F.lit(table).alias("table_name"),
                                    F.col("total_rows").cast("long").alias("total_rows"),
                                    F.explode(entries).alias("e"))
                      .select("table_name", "e.column_name", "total_rows", "e.null_count"))
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result
