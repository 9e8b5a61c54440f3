"""Named tables stored as Parquet under one folder, and small lookup tables built from rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def quoted(name: str) -> str:
    """A table or column name for use in SQL and in ``F.col``, whatever signs it holds."""
    return "`" + name.replace("`", "``") + "`"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``.  Scans are lazy: Catalyst prunes columns and pushes
    filters into the Parquet reader."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_exists(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The Parquet data under ``path``, or None when nothing has been written there yet.  Any other error is
    raised: taking it for an empty table would repeat or lose rows."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def inline_table(spark: SparkSession, rows: Sequence, schema) -> DataFrame:
    """A small table from literal rows (tuples, dicts) and an explicit schema, e.g. a status-label lookup."""
    return spark.createDataFrame(list(rows), schema)


def register_views(spark: SparkSession, **tables: DataFrame) -> None:
    """Name DataFrames as temporary views so SQL (CTEs, derived tables) can query them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
