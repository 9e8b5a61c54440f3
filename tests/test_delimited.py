"""Spark CSV reading and whole-table cleaning on small files written by the tests (made-up contents)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from rowforge.operators.cleaning import clean_columns, normalize_columns, temporal_parse_failures, type_temporal
from rowforge.sources.delimited import infer_types, list_table_files, read_delimited, read_folder, read_typed


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)
    return path


def test_read_delimited_keeps_text_and_nulls_markers(spark, scratch):
    path = _write(scratch, "a.csv", 'Id,Name,Amount\n007,"Lee, Ann",NA\n008,"say ""hi""",12\n009,x\n')
    rows = read_delimited(spark, path).orderBy("Id").collect()
    assert [tuple(r) for r in rows] == [("007", "Lee, Ann", None), ("008", 'say "hi"', "12"), ("009", "x", None)]


def test_sniffed_tab_separator_and_typing(spark, scratch):
    path = _write(scratch, "t.txt", "n\tprice\tlabel\n 1 \t2.5\tNot Available\n2\tunknown\tb\n")
    df = read_delimited(spark, path)
    assert df.columns == ["n", "price", "label"]
    assert infer_types(read_delimited(spark, path, null_tokens=["unknown", "Not Available"])) == {
        "n": "bigint", "price": "double", "label": "string"}
    typed = read_typed(spark, path)
    assert dict(typed.dtypes) == {"n": "bigint", "price": "double", "label": "string"}
    assert sorted(tuple(r) for r in typed.collect()) == [(1, 2.5, None), (2, None, "b")]


def test_folder_listing_is_case_sensitive_and_flat(spark, scratch):
    folder = os.path.join(scratch, "drop")
    _write(folder, "Q1 Sales-EU.v2.csv", "a\n1\n")
    _write(folder, "BIG.CSV", "a\n1\n")
    _write(folder, "notes.md", "x\n")
    _write(os.path.join(folder, "nested"), "deep.csv", "a\n1\n")
    listed = sorted(r["table_name"] for r in list_table_files(spark, folder).collect())
    assert listed == ["q1_saleseu"]
    assert list(read_folder(spark, folder).tables) == ["q1_saleseu"]
    assert read_folder(spark, os.path.join(scratch, "missing")) == ({}, {})


def test_files_without_a_name_of_their_own_are_failures(spark, scratch):
    folder = os.path.join(scratch, "drop")
    for name in ("a b.csv", "A  b.txt", "---.csv", "fine.csv"):
        _write(folder, name, "a\n1\n")
    assert None in [r["table_name"] for r in list_table_files(spark, folder).collect()]
    found = read_folder(spark, folder)
    assert list(found.tables) == ["fine"] and found.tables["fine"].count() == 1
    assert sorted(found.failures.values()) == ["no table name", "table name a_b shared by several files",
                                               "table name a_b shared by several files"]


def test_fields_beyond_the_header_are_never_lost_silently(spark, scratch):
    path = _write(scratch, "long.csv", 'a,b\n1,2\n3\n"x,y",4,5\n')
    for read in (lambda df: df.collect(), lambda df: df.count(), lambda df: df.select("b").collect()):
        with pytest.raises(Exception, match="more than 2 fields"):
            read(read_delimited(spark, path))
    short = _write(scratch, "short.csv", 'a,b\n1,2\n3\n"x,y",4\n')
    assert sorted(map(tuple, read_delimited(spark, short).collect())) == [("1", "2"), ("3", None), ("x,y", "4")]
    assert read_delimited(spark, short).count() == 3


def test_normalize_columns_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], ["  Unit  Price ", "E-mail"])
    assert normalize_columns(df).columns == ["unit__price", "e-mail"]
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], ["A b", "a b"]))


def test_clean_columns_with_and_without_commas(spark):
    df = spark.createDataFrame([(" T9, ", "3,400", "nan", 5)], "txn string, amount string, seg string, n int")
    assert tuple(clean_columns(df).first()) == ("T9", "3400", None, 5)
    assert tuple(clean_columns(df, comma_columns=[]).first()) == ("T9", "3,400", None, 5)


def test_type_temporal_by_name_with_override(spark):
    df = spark.createDataFrame([("2024-01-02", "Ann", "3/4/2024", "soon")],
                               "signup_date string, candidate string, other string, update_time string")
    typed = type_temporal(df)
    row = typed.first()
    assert row["signup_date"] == dt.datetime(2024, 1, 2) and row["candidate"] is None
    assert row["other"] == "3/4/2024" and row["update_time"] is None
    assert type_temporal(df, columns=["other"]).first()["other"] == dt.datetime(2024, 3, 4)
    assert temporal_parse_failures(df).first().asDict() == {"signup_date": 0, "candidate": 1, "update_time": 1}
