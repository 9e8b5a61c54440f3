"""Column expressions on hand-built edge values (all values below are made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rowforge.functions import (
    clean_cell,
    clean_table_name,
    collapse_whitespace,
    mask_email,
    mask_middle,
    normalize_header,
    parse_date,
    parse_timestamp,
    rounded_ratio,
)


def _apply(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("value,expected", [
    ("jordan@example.com", "j****n@example.com"),
    ("qz@example.com", "qz@example.com"),
    ("q@example.com", "qq@example.com"),
    ("@example.com", "@m@example.com"),
    ("kim@@example.com", "k*m@@example.com"),
    (" kim@example.com ", " **m@example.com "),
    ("kim.example.com", "kim.example.com"),
    ("", ""),
    (None, None),
    ("ñandú@correo.es", "ñ***ú@correo.es"),
])
def test_mask_email(spark, value, expected):
    assert _apply(spark, [value], mask_email) == [expected]


def test_mask_email_strict_stars_malformed(spark):
    assert _apply(spark, ["kim.example.com", None], lambda c: mask_email(c, strict=True)) == ["*" * 15, None]


@pytest.mark.parametrize("value,expected", [
    (" +1 5550100 ", "+1******00"),
    ("1234", "1234"),
    ("123", "1223"),
    ("7", "77"),
    ("  ", ""),
    (None, None),
])
def test_mask_keep_two_trimmed(spark, value, expected):
    assert _apply(spark, [value], lambda c: mask_middle(c, keep=2, strip=True)) == [expected]


@pytest.mark.parametrize("value,expected", [
    ("5550100", "5*****0"),
    (" 555 ", " *** "),
    ("7", "77"),
    ("", ""),
    (None, None),
])
def test_mask_keep_one_untrimmed(spark, value, expected):
    assert _apply(spark, [value], lambda c: mask_middle(c, keep=1, strip=False)) == [expected]


def test_collapse_whitespace_keeps_ends_and_non_ascii(spark):
    values = ["  a   b ", "x\t\ny", "a  b", "\u000bq\u000c", None]
    assert _apply(spark, values, collapse_whitespace) == [" a b ", "x y", "a  b", " q ", None]


def test_collapse_whitespace_is_idempotent(spark):
    once = _apply(spark, [" a \t b  \n"], collapse_whitespace)
    assert _apply(spark, once, collapse_whitespace) == once


@pytest.mark.parametrize("value,expected", [
    (" T9, ", "T9"), ("3,400", "3400"), ("x ,", "x "), (",", None), (" NULL ", None), ("Null", "Null"),
    ("nan", None), ("None", None), ("", None), (" padded ", "padded"), (None, None),
])
def test_clean_cell(spark, value, expected):
    assert _apply(spark, [value], clean_cell) == [expected]


def test_normalize_header(spark):
    got = _apply(spark, [" Unit  Price ", "E-mail", "Order Id"], normalize_header)
    assert got == ["unit__price", "e-mail", "order_id"]
    assert _apply(spark, [" Region "], lambda c: normalize_header(c, strip=False)) == ["_region_"]


def test_clean_table_name(spark):
    got = _apply(spark, ["Q1 Sales-EU.v2.csv", " Store  Sales b1.txt", "crm_contacts.csv", ".csv"], clean_table_name)
    assert got == ["q1_saleseu", "store_sales_b1", "crm_contacts", ""]


def test_rounded_ratio_rounds_half_up(spark):
    df = spark.createDataFrame([(29, 200), (1, 3), (2, 3), (1, 8), (0, 0), (5, 0)], "n long, d long")
    got = [r[0] for r in df.select(rounded_ratio("n", "d")).collect()]
    assert got == [0.15, 0.33, 0.67, 0.13, None, None]


def test_parse_date_formats_and_junk(spark):
    values = ["2023-01-05", "2023/01/05", "1/5/2023", "12/31/2023", "31/02/2020", "2023-02-30", "unknown", "",
              " 2023-01-05", None]
    got = _apply(spark, values, parse_date)
    d = dt.date(2023, 1, 5)
    assert got == [d, d, d, dt.date(2023, 12, 31), None, None, None, None, None, None]


def test_parse_timestamp_is_zone_free(spark):
    values = ["2024-03-10 02:30:00", "2024-03-10", "2024/03/10", "3/10/2024", "2024-03-10 25:00:00", "soon"]
    got = _apply(spark, values, parse_timestamp)
    midnight = dt.datetime(2024, 3, 10)
    assert got == [dt.datetime(2024, 3, 10, 2, 30), midnight, midnight, midnight, None, None]
