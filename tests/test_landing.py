"""Landing-file parsing, loading and pricing on hand-built files (contents made up for the tests)."""

from __future__ import annotations

import csv
import datetime as dt
import os

from pyspark.sql import functions as F

from rowforge.plans.landing import (
    _layout_rows,
    create_typed_tables,
    differing_rows,
    file_plan,
    ingest_csv_folder,
    ingest_lines,
    load_order_files,
    price_orders,
    profile_ingested,
    sql_types,
)
from rowforge.sources.landing import body_lines, delimited_cells, landing_files, read_landing_folder, split_fields
from rowforge.sources.sinks import append_table

FILES = {
    "/in/a/Sales Q1.v2.csv": ["Order Id, Order Date ,Notes", '1,2024-01-05,"said ""hi"", then left"',
                              '2,1/6/2024,"plain,"', "3", "", "4,soon,NULL"],
    "/in/a/sales q1.txt": ["x,y", "1,2"],
    "/in/b/notes.md": ["# not a table"],
    "/in/b/BIG.CSV": ["a,b", "1,2"],
    "/in/b/empty.csv": [""],
    "/in/b/long.txt": ["a,b", "1,2,3"],
    "/in/c/tabbed.txt": ["Name\tSignup Time", 'kim\t2024-02-01 10:00:00', '"a\tb"\tbad'],
}


def _lines(spark, files=FILES):
    rows = [(path, n + 1, line) for path, lines in files.items() for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_split_fields_quotes_and_separators(spark):
    df = spark.createDataFrame([('a,"b,c","d ""q""",', ","), ('x\t"y\tz"\tw', "\t"), ("", ","), ("p,,q", ","),
                                (",a,b", ","), ("\t\ta", "\t"), (",", ","), (',"x,y",', ",")], "line string, sep string")
    got = [r[0] for r in df.select(split_fields(F.col("line"), F.col("sep"))).collect()]
    assert got == [["a", "b,c", 'd "q"', ""], ["x", "y\tz", "w"], [""], ["p", "", "q"],
                   ["", "a", "b"], ["", "", "a"], ["", ""], ["", "x,y", ""]]


def test_all_landing_lines_split_like_the_csv_module(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/landing_lines.parquet").filter("line != ''")
    sep = F.when(F.instr("line", "\t") > 0, F.lit("\t")).otherwise(F.lit(","))
    rows = lines.select("line", sep.alias("sep"), split_fields(F.col("line"), sep).alias("fields")).collect()
    assert any(r["line"].startswith(r["sep"]) for r in rows)
    for row in rows:
        assert row["fields"] == next(csv.reader([row["line"]], delimiter=row["sep"])), row["line"][:100]


def test_files_separator_and_names(spark):
    files = {r["file_path"]: r for r in landing_files(_lines(spark)).collect()}
    assert files["/in/c/tabbed.txt"]["separator"] == "\t"
    assert files["/in/b/empty.csv"]["separator"] == ","
    assert files["/in/a/Sales Q1.v2.csv"]["table_name"] == "sales_q1"
    assert not files["/in/b/BIG.CSV"]["is_candidate"] and not files["/in/b/notes.md"]["is_candidate"]


def test_cells_keep_text_and_number_fields_beyond_header(spark):
    cells = delimited_cells(_lines(spark)).filter(F.col("file_path") == "/in/b/long.txt").collect()
    assert sorted((c["field_no"], c["header"], c["value"]) for c in cells) == [(1, "a", "1"), (2, "b", "2"),
                                                                                (3, None, "3")]


def test_file_plan_statuses(spark):
    plan = {r["file_path"]: (r["status"], r["reason"]) for r in file_plan(_lines(spark)).collect()}
    assert plan["/in/a/Sales Q1.v2.csv"][0] == "failed" and "shared" in plan["/in/a/Sales Q1.v2.csv"][1]
    assert plan["/in/a/sales q1.txt"][0] == "failed"
    assert plan["/in/b/notes.md"][0] == "skipped" and plan["/in/b/BIG.CSV"][0] == "skipped"
    assert plan["/in/b/empty.csv"] == ("failed", "no non-empty line")
    assert plan["/in/b/long.txt"] == ("failed", "row longer than header")
    assert plan["/in/c/tabbed.txt"][0] == "loaded"


def test_ingest_writes_clean_typed_tables(spark, scratch):
    files = dict(FILES)
    del files["/in/a/sales q1.txt"]
    result = ingest_lines(_lines(spark, files), f"{scratch}/tables")
    status = {r["file_path"]: (r["status"], r["rows"], r["columns"]) for r in result.statuses.collect()}
    assert status["/in/a/Sales Q1.v2.csv"] == ("loaded", 4, 3)
    assert status["/in/c/tabbed.txt"] == ("loaded", 2, 2)
    sales = spark.read.parquet(result.tables["sales_q1"])
    assert sales.columns == ["order_id", "order_date", "notes"]
    assert dict(sales.dtypes)["order_date"] == "timestamp_ntz"
    rows = sorted(sales.collect(), key=lambda r: r["order_id"])
    assert [r["order_id"] for r in rows] == ["1", "2", "3", "4"]
    assert rows[0]["notes"] == 'said "hi" then left'
    assert rows[1]["order_date"] == dt.datetime(2024, 1, 6) and rows[1]["notes"] == "plain"
    assert rows[2]["order_date"] is None and rows[2]["notes"] is None
    assert rows[3]["order_date"] is None and rows[3]["notes"] is None
    assert result.temporal_failures["/in/a/Sales Q1.v2.csv"] == 1
    types = {(r["table_name"], r["column_name"]): r["sql_type"]
             for r in sql_types(spark, f"{scratch}/tables").collect()}
    assert types[("sales_q1", "notes")] == "VARCHAR(255)" and types[("sales_q1", "order_id")] == "VARCHAR(255)"
    assert ("sales_q1", "order_date") not in types
    profile = {(r["table_name"], r["column_name"]): (r["total_rows"], r["null_count"])
               for r in profile_ingested(result).collect()}
    assert profile[("sales_q1", "notes")] == (4, 2)
    assert profile[("sales_q1", "order_date")] == (4, 2)


ORDERS = {
    "/landing/orders/o1.csv": [
        "Order Id,Order Date,Ship Mode, Region ,Product Code,Quantity,List Price,Cost Price,Discount Percent,Notes",
        "1,2024-01-05,Air,North,PX-1,2,200,150,10,hello",
        ' 2 ,12/4/2023,unknown,West,PX-2,x,"2,624",10,5,',
        "3,2024-02-30,Not Available,East",
    ],
    "/landing/orders/o2.txt": ["Order Id,List Price", "9,1,2"],
    "/landing/orders/o3.csv": [""],
}


def test_price_orders_derives_and_rejects(spark):
    priced, rejected = price_orders(_lines(spark, ORDERS))
    assert sorted((r["file_path"], r["reason"]) for r in rejected.collect()) == [
        ("/landing/orders/o2.txt", "row longer than header"), ("/landing/orders/o3.csv", "no header")]
    rows = {r["order_id"]: r for r in priced.collect()}
    first = rows[1]
    assert (first["discount"], first["sale_price"], first["profit"]) == (20.0, 180.0, 30.0)
    assert first["order_date"] == dt.datetime(2024, 1, 5) and first["_region_"] == "North"
    second = rows[2]
    assert second["ship_mode"] is None and second["quantity"] is None and second["sale_price"] is None
    assert second["order_date"] == dt.datetime(2023, 12, 4) and second["notes"] is None
    third = rows[3]
    assert third["order_date"] is None and third["ship_mode"] is None and third["notes"] is None


def test_appending_twice_keeps_both_copies(spark, scratch):
    priced, _ = price_orders(_lines(spark, ORDERS))
    target = f"{scratch}/orders"
    append_table(priced, target)
    append_table(priced, target)
    assert spark.read.parquet(target).count() == 2 * priced.count()


def test_load_order_files_from_a_real_folder(spark, scratch):
    folder = os.path.join(scratch, "orders")
    for path, lines in ORDERS.items():
        name = os.path.join(folder, os.path.basename(path))
        os.makedirs(folder, exist_ok=True)
        with open(name, "w", encoding="utf-8") as handle:
            handle.write("".join(line + "\n" for line in lines))
    table, rejected = load_order_files(spark, folder, os.path.join(scratch, "priced"))
    assert sorted(reason for _, reason in rejected) == ["no header", "row longer than header"]
    assert sorted(r["order_id"] for r in table.collect()) == [1, 2, 3]
    assert {r["source_file"] for r in table.collect()} == {"/o1.csv"}


def test_read_landing_folder_round_trip(spark, scratch):
    root = os.path.join(scratch, "drop")
    for path, lines in FILES.items():
        full = root + path
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "w", encoding="utf-8", newline="") as handle:
            handle.write("\n".join(lines) + "\n")
    got = read_landing_folder(spark, os.path.join(root, "in"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in _lines(spark).collect())


def test_read_landing_folder_numbers_lines_across_splits(spark, scratch):
    root = os.path.join(scratch, "drop")
    big = [f"{i},{'x' * (i % 37)}" for i in range(3000)]
    os.makedirs(os.path.join(root, "in", "z"), exist_ok=True)
    with open(os.path.join(root, "in", "z", "big.csv"), "w", encoding="utf-8") as handle:
        handle.write("\n".join(["id,pad", *big]) + "\n")
    open(os.path.join(root, "in", "z", "zero.csv"), "w").close()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_landing_folder(spark, os.path.join(root, "in"))
        rows = {(r["file_path"], r["line_no"]): r["line"] for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows[("/in/z/zero.csv", 1)] == ""
    assert rows[("/in/z/big.csv", 1)] == "id,pad"
    assert all(rows[("/in/z/big.csv", i + 2)] == line for i, line in enumerate(big))
    assert len([k for k in rows if k[0] == "/in/z/big.csv"]) == 3001


def test_a_supplied_discount_is_used_without_a_percentage(spark):
    files = {"/landing/orders/d.csv": ["Order Id,List Price,Cost Price,Discount", "1,200,150,20", "2,100,,x"]}
    rows = {r["order_id"]: r for r in price_orders(_lines(spark, files))[0].collect()}
    assert (rows[1]["discount"], rows[1]["sale_price"], rows[1]["profit"]) == (20.0, 180.0, 30.0)
    assert rows[2]["discount"] is None and rows[2]["profit"] is None


def test_any_header_loads_and_files_without_rows_replace_their_table(spark, scratch):
    target = f"{scratch}/tables"
    first = ingest_lines(_lines(spark, {"/in/t.csv": ["table_name,file_path,Loaded Table", "a,b,c"], "/in/u.csv": ["x", "1"]}), target)
    assert [r["status"] for r in first.statuses.collect()] == ["loaded", "loaded"]
    assert [tuple(r) for r in spark.read.parquet(first.tables["t"]).collect()] == [("a", "b", "c")]
    second = ingest_lines(_lines(spark, {"/in/u.csv": ["x,Due Date"]}), target)
    table = spark.read.parquet(second.tables["u"])
    assert dict(table.dtypes) == {"x": "string", "due_date": "timestamp_ntz"} and table.count() == 0
    assert spark.read.parquet(first.tables["t"]).count() == 1


def test_typed_tables_are_declared_and_replaced(spark, scratch):
    files = {"/in/notes.csv": ["Short,Exact,Long,None,Noted Date", f"{'é' * 254},{'y' * 255},{'z' * 300},,2024-01-02"],
             "/in/bare.txt": ["a b"], "/in/bad.csv": ["a", "1,2"]}
    for _ in range(2):
        result = ingest_lines(_lines(spark, files), f"{scratch}/tables")
        rows = create_typed_tables(result, spark, "typed_test", f"{scratch}/tables").collect()
        assert sorted(map(tuple, rows)) == [
            ("bare", 1, "a_b", "string"), ("notes", 1, "short", "varchar(255)"), ("notes", 2, "exact", "string"),
            ("notes", 3, "long", "string"), ("notes", 4, "none", "string"), ("notes", 5, "noted_date", "timestamp_ntz")]
        row = spark.table("typed_test.notes").first()
        assert (len(row["short"]), row["noted_date"]) == (254, dt.datetime(2024, 1, 2))
        assert spark.table("typed_test.bare").count() == 0
    spark.sql("DROP NAMESPACE typed_test CASCADE")


def test_csv_reader_loads_the_same_tables_and_reports_corrupt_rows(spark, scratch):
    files = dict(FILES, **{"/in/d/more.csv": ["a,b,c", "1,2,3", "1,2,3", "4", " ", ",,", "5,6", '"x, ""y""",7,', "nan,,z\r"]})
    del files["/in/a/sales q1.txt"]
    for path, lines in files.items():
        os.makedirs(os.path.dirname(scratch + path), exist_ok=True)
        with open(scratch + path, "w", encoding="utf-8", newline="") as handle:
            handle.write("".join(line + "\n" for line in lines))
    from_disk, corrupt = ingest_csv_folder(spark, f"{scratch}/in", f"{scratch}/disk", scratch)
    from_table = ingest_lines(_lines(spark, files), f"{scratch}/table")
    assert sorted(map(str, from_disk.statuses.collect())) == sorted(map(str, from_table.statuses.collect()))
    assert {tuple(r) for r in corrupt.collect()} == {("/in/a/Sales Q1.v2.csv", 4, "3"), ("/in/b/long.txt", 2, "1,2,3"),
                                                     ("/in/d/more.csv", 4, "4"), ("/in/d/more.csv", 5, " "), ("/in/d/more.csv", 7, "5,6")}
    assert {r["table_name"]: r["differing_rows"] for r in differing_rows(from_disk, from_table).collect()} == {
        "sales_q1": 0, "more": 0, "tabbed": 0}
    files["/in/d/more.csv"] = ["a,b,c", "1,2,3", "4", " ", ",,", "5,6", '"x, ""y""",8,', "nan,,z\r"]
    changed = ingest_lines(_lines(spark, files), f"{scratch}/changed")
    assert {r["table_name"]: r["differing_rows"] for r in differing_rows(changed, from_table).collect()}["more"] == 3


def test_the_list_of_files_is_broadcast_and_not_their_rows(spark, scratch):
    rows = [("/in/a.csv", ["1", "x"]), ("/in/b.csv", ["2", "y"]), ("/in/a.csv", ["3", "z"])]
    spark.createDataFrame(rows, "file_path string, cells array<string>").write.partitionBy("file_path").parquet(f"{scratch}/staged")
    staged = spark.read.parquet(f"{scratch}/staged")
    loaded = _layout_rows(staged, ["n", "t"], {"a": "/in/a.csv"})
    assert sorted(map(tuple, loaded.collect())) == [("1", "x", "a"), ("3", "z", "a")]
    plan = loaded._jdf.queryExecution().executedPlan().toString()
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_lines_stay_where_they_are_when_they_get_their_header(spark):
    lines = spark.createDataFrame([("/in/a.csv", 1, "n,t"), ("/in/a.csv", 2, "1,x")], "file_path string, line_no long, line string")
    body = body_lines(lines, landing_files(lines))
    plan = body._jdf.queryExecution().sparkPlan().toString()
    assert "BuildRight" in plan and "SortMergeJoin" not in plan
    assert [(r.line, r.header_fields) for r in body.collect()] == [("1,x", ["n", "t"])]
