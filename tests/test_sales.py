"""Monthly reports on hand-built files (contents made up for the tests)."""

from __future__ import annotations

import datetime as dt

from rowforge.plans.sales import profit_by_month, sales_by_month


def _lines(spark, files):
    rows = [(path, n + 1, line) for path, lines in files.items() for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_sales_totals_are_confirmed_exactly(spark):
    header = "Invoice Date,Unit Price,Units Sold, Total Sales ,Channel"
    files = {"/landing/shop/a.csv": [header, "2024-01-05,0.1,3,0.3,web", "2024-01-06,$0.10,3,$0.30,web", "2024-01-07,0.1,3,0.30000000000000004,web",
                                     '1/9/2024,"1,000",2,"2,000",web', "2024-01-09,1,1,,web", "soon,2,2,4,unknown", "2024-02-01,1", "",
                                     "2024-01-31,0.1234567891,10,1.234567891,web"],
             "/landing/shop/b.MD": [header.replace(",", "\t"), "2024-02-09\t2\t2\t5\t"],
             "/landing/shop/other.csv": ["Invoice Date,Channel", "2024-01-05,web"], "/landing/crm/a.csv": [header, "2024-01-05,1,1,1,web"]}
    got = {(r["month"], r["channel"]): (r["sales"], r["total_sales"], r["unconfirmed"]) for r in sales_by_month(_lines(spark, files)).collect()}
    january = got.pop((dt.date(2024, 1, 1), "web"))
    assert january[0] == 6 and abs(january[1] - 2002.134567891) < 1e-9 and january[2] == 3
    assert got == {(None, None): (1, 4.0, 0), (dt.date(2024, 2, 1), None): (2, 5.0, 2)}


def test_revenue_is_compared_with_the_month_before(spark):
    day = lambda month: dt.datetime(2024, month, 7) if month else None
    rows = [("N", day(1), 10.0, 1.0), ("N", day(2), 5.0, None), ("N", day(2), 10.0, None), ("N", day(4), 8.0, 2.0), ("N", None, 3.0, 1.0),
            (None, day(4), 0.0, 1.0), (" NULL ", day(5), 6.0, 1.0), ("n", day(5), None, None), ("n", day(6), 2.0, 1.0)]
    frame = spark.createDataFrame(rows, "_region_ string, order_date timestamp_ntz, sale_price double, profit double")
    got = {(r["region"], r["month"] and r["month"].month): tuple(r)[2:] for r in profit_by_month(frame).collect()}
    assert got == {("N", 1): (1, 10.0, 1.0, None), ("N", 2): (2, 15.0, None, 1.5), ("N", 4): (1, 8.0, 2.0, None),
                   ("N", None): (1, 3.0, 1.0, None), (None, 4): (1, 0.0, 1.0, None), (None, 5): (1, 6.0, 1.0, None),
                   ("n", 5): (1, None, None, None), ("n", 6): (1, 2.0, 1.0, None)}
