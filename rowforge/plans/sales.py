"""Monthly reports from landed sales and order files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.functions.dates import parse_timestamp
from rowforge.functions.text import (
    ORDER_EXTRA_MARKERS,
    STANDARD_MISSING_MARKERS,
    clean_cell,
    normalize_header,
    null_if_in,
    strip_unicode,
)
from rowforge.plans.landing import (
    _DUCK_HEADER_POSITIONS,
    _DUCK_ORDER_MARKERS,
    _DUCK_PARSE,
    LOAD_ORDER_PRICING_SQL,
    _duck_trim,
    landing_lines,
    order_files,
    price_orders,
)
from rowforge.sources.landing import data_lines, landing_files

SHOP_FOLDER = "/landing/shop"
SALES_COLUMNS = ("invoice_date", "unit_price", "units_sold", "total_sales", "channel")
# A decimal(18,9) times another one has at most 37 digits, 18 of them after the point, so products are exact.
_FACTOR, _PRODUCT = "decimal(18,9)", "decimal(38,18)"


def _month(cell: Column) -> Column:
    return F.trunc(parse_timestamp(cell).cast("date"), "month")


def _exact(number: Column, kind: str, before: int, after: int) -> Column:
    """Decimal text as an exact number, or NULL when it has more digits than that."""
    return F.when(number.rlike(rf"^[+-]?0*[0-9]{{0,{before}}}(\.[0-9]{{0,{after}}}0*)?$"), number.try_cast(kind))


def sales_by_month(lines: DataFrame, folder: str = SHOP_FOLDER) -> DataFrame:
    """Sales of every file under ``folder`` whose header has all :data:`SALES_COLUMNS`, per month and channel.

    Columns: ``month, channel, sales`` (lines), ``total_sales`` and ``unconfirmed``: lines whose total isn't exactly
    the price times the units, or one of the three isn't a number or has more than 18 digits.
    """
    lines = lines.filter(F.col("file_path").startswith(folder.rstrip("/") + "/"))
    names = F.transform("line1_fields", lambda h: normalize_header(h, True))
    files = landing_files(lines).withColumn("line1_fields", names)
    files = files.filter(F.size(F.array_intersect("line1_fields", F.array(*map(F.lit, SALES_COLUMNS)))) == len(SALES_COLUMNS))
    markers = [*STANDARD_MISSING_MARKERS, *ORDER_EXTRA_MARKERS]

    def cell(name: str) -> Column:
        return clean_cell(null_if_in(F.try_element_at("fields", F.array_position("header_fields", name).cast("int")), markers))

    def number(name: str) -> Column:
        value = F.regexp_replace(strip_unicode(cell(name)), r"^\$", "")
        return F.when(value.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), value)

    rows = data_lines(lines, files, "line1").select(
        _month(cell("invoice_date")).alias("month"), cell("channel").alias("channel"),
        *[number(c).alias(c) for c in ("unit_price", "units_sold", "total_sales")])
    product = (_exact(F.col("unit_price"), _FACTOR, 9, 9) * _exact(F.col("units_sold"), _FACTOR, 9, 9)).cast(_PRODUCT)
    confirmed = F.coalesce(product == _exact(F.col("total_sales"), _PRODUCT, 20, 18), F.lit(False))
    return rows.groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(F.col("total_sales").try_cast("double")).alias("total_sales"),
        F.count_if(~confirmed).alias("unconfirmed"))


def store_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed store sales per month and channel, with the lines whose total can't be confirmed."""
    return sales_by_month(landing_lines(spark, tables_dir))


def profit_by_month(priced: DataFrame) -> DataFrame:
    """Priced orders per region and month, with the revenue as a ratio of the calendar month before.

    Columns: ``region, month, orders, revenue, profit, revenue_ratio``.  The ratio is NULL when the month before has
    no row, no revenue or a revenue of 0.
    """
    totals = priced.groupBy(clean_cell(F.col("_region_")).alias("region"), F.trunc(F.col("order_date").cast("date"), "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("sale_price").alias("revenue"), F.sum("profit").alias("profit"))
    # A region has one row per month by now, so its window is small.
    before = F.lag(F.struct("month", "revenue")).over(Window.partitionBy("region").orderBy("month"))
    follows = F.col("before.month") == F.add_months("month", -1)
    ratio = F.when(follows & (F.col("before.revenue") != 0), F.col("revenue") / F.nullif("before.revenue", F.lit(0.0)))
    return totals.withColumn("before", before).select("region", "month", "orders", "revenue", "profit", ratio.alias("revenue_ratio"))


def order_profit_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue and profit of the landed order exports per region and month."""
    priced, _ = price_orders(order_files(landing_lines(spark, tables_dir)))
    return profit_by_month(priced)


def _duck_clean(v: str) -> str:
    return ("nullif(nullif(nullif(nullif(replace(regexp_replace(" + _duck_trim(v)
            + ", ',$', ''), ',', ''), ''), 'nan'), 'None'), 'NULL')")


def _duck_sales_cell(name: str) -> str:
    raw = f"fields[list_position(names, '{name}')]"
    return _duck_clean(f"CASE WHEN {raw} IN ({_DUCK_ORDER_MARKERS}) THEN NULL ELSE {raw} END")


def _duck_sales_number(name: str) -> str:
    value = "regexp_replace(" + _duck_trim(_duck_sales_cell(name)) + ", '^[$]', '')"
    return f"CASE WHEN regexp_full_match({value}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN {value} END"


STORE_SALES_BY_MONTH_SQL = _DUCK_HEADER_POSITIONS + """,
n AS (SELECT file_path, list(column_name ORDER BY position) AS names FROM p GROUP BY file_path),
r AS (SELECT d.fields, n.names FROM d JOIN n ON d.file_path = n.file_path
      WHERE starts_with(d.file_path, '""" + SHOP_FOLDER + """/')
        AND list_has_all(n.names, [""" + ", ".join(f"'{c}'" for c in SALES_COLUMNS) + """])),
v AS (SELECT """ + _DUCK_PARSE.format(v=_duck_sales_cell("invoice_date")) + """ AS day, """ + _duck_sales_cell("channel") + """ AS channel,
             """ + _duck_sales_number("unit_price") + """ AS price, """ + _duck_sales_number("units_sold") + """ AS units,
             """ + _duck_sales_number("total_sales") + """ AS total FROM r)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, channel, count(*) AS sales,
       sum(CAST(total AS DOUBLE)) AS total_sales,
       count(*) FILTER (WHERE coalesce(CAST(price AS DECIMAL(18, 9)) * CAST(units AS DECIMAL(18, 9)) <> CAST(total AS DECIMAL(37, 18)),
                                       true)) AS unconfirmed
FROM v GROUP BY ALL"""
ORDER_PROFIT_BY_MONTH_SQL = "WITH priced AS (" + LOAD_ORDER_PRICING_SQL + """),
m AS (SELECT """ + _duck_clean("_region_") + """ AS region, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
             sum(sale_price) AS revenue, sum(profit) AS profit FROM priced GROUP BY ALL)
SELECT m.region, m.month, m.orders, m.revenue, m.profit, m.revenue / nullif(b.revenue, 0) AS revenue_ratio
FROM m LEFT JOIN m b ON m.region IS NOT DISTINCT FROM b.region AND b.month = m.month - INTERVAL 1 MONTH"""
