"""Writers: replace or append tables, CSV reports and ordered exports.

A target is either a folder (written as Parquet) or a JDBC location given as ``jdbc:<url>|<table>`` /
a mapping with ``url`` and ``dbtable``.  SQL column types chosen by a profile travel with the data: as
``createTableColumnTypes`` for JDBC, and as column metadata (``sql_type``) for Parquet.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowforge.sources.tables import read_if_exists


def _with_type_metadata(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    return df.select(*[
        F.col(f"`{c}`").alias(c, metadata={"sql_type": column_types[c]}) if c in column_types else F.col(f"`{c}`")
        for c in df.columns
    ])


def write_table(df: DataFrame, target, mode: str = "overwrite", column_types: Mapping[str, str] | None = None,
                jdbc_properties: Mapping[str, str] | None = None, partition_by=None) -> None:
    """Write ``df`` to ``target``: ``overwrite`` drops and recreates, ``append`` adds rows.

    For JDBC, bounded ``VARCHAR(n)`` types are passed as ``createTableColumnTypes``; unbounded text is left
    to the database dialect (Spark's type parser has no ``TEXT``).
    """
    column_types = dict(column_types or {})
    if isinstance(target, Mapping) or (isinstance(target, str) and target.startswith("jdbc:")):
        if isinstance(target, Mapping):
            url, table = target["url"], target["dbtable"]
        else:
            url, table = target.split("|", 1)
        writer = df.write.mode(mode).format("jdbc").option("url", url).option("dbtable", table)
        bounded = {c: t for c, t in column_types.items() if t.upper().startswith("VARCHAR")}
        if bounded and mode == "overwrite":
            writer = writer.option("createTableColumnTypes", ", ".join(f"`{c}` {t}" for c, t in bounded.items()))
        for key, value in (jdbc_properties or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    out = _with_type_metadata(df, column_types) if column_types else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def append_table(df: DataFrame, target, check_schema: bool = True) -> None:
    """Append rows to an existing table (creating it on first use).  With ``check_schema`` the batch's
    column names and types must equal the table's."""
    spark = df.sparkSession
    if check_schema and isinstance(target, str) and not target.startswith("jdbc:"):
        table = read_if_exists(spark.read, target)
        if table is not None:
            existing = table.schema
            mine = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
            theirs = [(f.name, f.dataType.simpleString()) for f in existing.fields]
            if mine != theirs:
                raise ValueError(f"batch schema {mine} does not match table schema {theirs}")
    write_table(df, target, mode="append")


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """CSV with a header, replacing earlier output.  Whitespace is kept and quotes are escaped by doubling.
    ``single_file`` is for reports, whose size is bounded by their schema, not the data."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)


def write_ordered(df: DataFrame, path: str, order_col: str) -> None:
    """Write so that reading the files in name order, rows in file order, gives ``order_col`` order.

    A global sort range-partitions the rows; part files are numbered in range order and each is sorted.
    """
    df.orderBy(order_col).write.mode("overwrite").parquet(path)
