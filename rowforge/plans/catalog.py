"""Catalog-wide jobs: row counts, NULL reports and string-width profiles over many tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.quality import profile_tables, widen_profile, width_profile
from rowforge.session import run_dir
from rowforge.sources.sinks import write_csv
from rowforge.sources.tables import quoted, read_table

log = logging.getLogger(__name__)

PROJECT_TABLES = ("departments", "employees", "shoppers", "purchases", "ride_users", "rides", "game_activity",
                  "weather_readings", "landing_lines")


def open_tables(spark: SparkSession, tables_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Open each named table, logging and leaving out any that cannot be read."""
    opened = {}
    for name in names:
        try:
            opened[name] = read_table(spark, tables_dir, name)
        except Exception as exc:
            log.warning("cannot read table %s: %s", name, exc)
    return opened


def catalog_tables(spark: SparkSession, database: str | None = None) -> dict[str, DataFrame]:
    """Every table of a Spark catalog database (the current one by default), by name."""
    found = spark.catalog.listTables(database) if database else spark.catalog.listTables()
    prefix = f"{database}." if database else ""
    return {t.name: spark.table(prefix + t.name) for t in found if not t.isTemporary}


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, row_count``, every row counted.  All counts run in one job."""
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(spark: SparkSession, tables_dir: str, names: Sequence[str] = PROJECT_TABLES) -> DataFrame:
    return row_counts(open_tables(spark, tables_dir, names))


def null_report(spark: SparkSession, tables: Mapping[str, DataFrame], report_path: str | None = None,
                wide: bool = False) -> DataFrame:
    """NULL report of a catalog: one profile row per table and column (long form), or the wide form with
    one ``<column>_nulls`` count per distinct column name.  Failing tables are logged and skipped.  With
    ``report_path`` the report is written as one CSV file with a header, replacing earlier output."""
    report = profile_tables(spark, tables)
    if wide:
        report = widen_profile(report)
    if report_path is not None:
        write_csv(report, report_path, single_file=True)
    return report


def null_report_catalog(spark: SparkSession, tables_dir: str, report_path: str | None = None,
                        names: Sequence[str] = PROJECT_TABLES, wide: bool = False) -> DataFrame:
    """Profile every table of a folder-backed catalog and write the report as CSV to ``report_path``
    (default: a new folder under the shared folder)."""
    report_path = report_path or run_dir(spark, "null-report")
    return null_report(spark, open_tables(spark, tables_dir, names), report_path, wide)


def null_report_wide(spark: SparkSession, tables_dir: str, report_path: str | None = None,
                     names: Sequence[str] = PROJECT_TABLES) -> DataFrame:
    """The catalog NULL report in wide form: ``table_name``, ``total_rows`` and one ``<column>_nulls``
    count per distinct column name of the catalog, 0 where a table lacks the column; written as CSV."""
    return null_report_catalog(spark, tables_dir, report_path, names, wide=True)


def string_width_profile(spark: SparkSession, tables_dir: str,
                         names: Sequence[str] = ("employees", "landing_lines")) -> DataFrame:
    """Longest value and the SQL type it calls for, per string column of each listed table."""
    tables = open_tables(spark, tables_dir, names)
    return reduce(DataFrame.unionByName, [width_profile(df, name) for name, df in tables.items()])


def profile_listed_tables(spark: SparkSession, database: str, parallelism: int = 8) -> DataFrame:
    """Profile every table that the catalog lists for ``database``: ``table_name, status, total_rows, column_count,
    null_cells`` (NULLs over all columns; those inside arrays or structs don't count).

    Each table is read by a job of its own, several at a time.  A table whose rows can't be read is logged with its
    error and reported as ``failed``; the others aren't touched by that.
    """
    listed = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]

    def profile(name: str) -> tuple:
        try:
            table = spark.table(f"{database}.{quoted(name)}")
            nulls = [F.count_if(F.col(quoted(c)).isNull()) for c in table.columns]
            rows, *counts = table.agg(F.count(F.lit(1)), *nulls).first()
            return name, "profiled", rows, len(counts), sum(counts)
        except Exception as error:  # whatever a broken table raises, the report goes on
            log.error("cannot profile table %s: %s", name, error)
            return name, "failed", None, None, None

    with ThreadPoolExecutor(parallelism) as pool:
        profiles = list(pool.map(profile, listed))  # one row per table
    return spark.createDataFrame(
        profiles, "table_name string, status string, total_rows bigint, column_count bigint, null_cells bigint")


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in PROJECT_TABLES)
STRING_WIDTH_PROFILE_SQL = """
SELECT 'employees' AS table_name, column_name, CAST(max_length AS INTEGER) AS max_length,
       CASE WHEN max_length < 255 THEN 'VARCHAR(255)' ELSE 'TEXT' END AS sql_type
FROM (SELECT max(length(name)) AS name, max(length(email)) AS email, max(length(mobile)) AS mobile,
             max(length(city)) AS city, max(length(hire_date)) AS hire_date FROM employees)
UNPIVOT INCLUDE NULLS (max_length FOR column_name IN (name, email, mobile, city, hire_date))
UNION ALL
SELECT 'landing_lines', column_name, CAST(max_length AS INTEGER),
       CASE WHEN max_length < 255 THEN 'VARCHAR(255)' ELSE 'TEXT' END
FROM (SELECT max(length(file_path)) AS file_path, max(length(line)) AS line FROM landing_lines)
UNPIVOT INCLUDE NULLS (max_length FOR column_name IN (file_path, line))"""
NULL_REPORT_CATALOG_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, column_name, total_rows, total_rows - filled AS null_count FROM (
  UNPIVOT (SELECT count(*) AS total_rows, count(COLUMNS(*)) FROM {t}) ON COLUMNS(* EXCLUDE (total_rows))
  INTO NAME column_name VALUE filled)""" for t in PROJECT_TABLES)
