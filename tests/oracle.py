"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every ``<name>.parquet`` of ``tables_dir`` as a view ``<name>``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalized(rows) -> list:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Order-insensitive comparison of rows and column names; returns (equal, explanation)."""
    expected_rel = con.sql(sql)
    expected_cols = list(expected_rel.columns)
    expected = normalized(expected_rel.fetchall())
    got = normalized(spark_df.collect())
    if list(spark_df.columns) != expected_cols:
        return False, f"columns differ: {spark_df.columns} vs {expected_cols}"
    if got == expected:
        return True, ""
    extra = [r for r in got if r not in set(expected)][:3]
    missing = [r for r in expected if r not in set(got)][:3]
    return False, f"{len(got)} vs {len(expected)} rows; unexpected {extra}; missing {missing}"
