"""Writers: CSV reports, ordered exports, appends with schema checks, catalog reports (made-up rows)."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest

from rowforge.plans import catalog
from rowforge.sources.sinks import append_table, write_csv, write_ordered, write_table


def test_csv_report_round_trip_keeps_padding_and_quotes(spark, scratch):
    df = spark.createDataFrame([(" padded ", 'say "hi", then', None), ("x", "", 3)], "a string, b string, n int")
    path = os.path.join(scratch, "report")
    write_csv(df, path, single_file=True)
    assert len(glob.glob(os.path.join(path, "part-*.csv"))) == 1
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    got = sorted(tuple(r) for r in back.collect())
    assert got[0][0] == " padded " and got[0][1] == 'say "hi", then'


def test_ordered_export_reads_back_in_order(spark, scratch):
    df = spark.range(0, 2000).selectExpr("(id * 7919) % 2000 AS position", "id")
    path = os.path.join(scratch, "export")
    write_ordered(df.repartition(5), path, "position")
    positions = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.parquet"))):
        positions.extend(pq.read_table(part).column("position").to_pylist())
    assert positions == sorted(positions) and len(positions) == 2000


def test_append_checks_schema_and_never_replaces(spark, scratch):
    target = os.path.join(scratch, "orders")
    first = spark.createDataFrame([(1, "a")], "id long, v string")
    append_table(first, target)
    append_table(first, target)
    assert spark.read.parquet(target).count() == 2
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([(1, 2)], "id long, v long"), target)
    write_table(first, target, "overwrite")
    assert spark.read.parquet(target).count() == 1


def test_null_report_skips_unreadable_tables_and_writes_csv(spark, sf001, scratch):
    report_path = os.path.join(scratch, "nulls")
    report = catalog.null_report_catalog(spark, sf001, report_path, names=("departments", "no_such_table"))
    rows = report.collect()
    assert {r["table_name"] for r in rows} == {"departments"}
    back = spark.read.option("header", True).csv(report_path)
    assert back.count() == len(rows) == 3
