"""Jobs over the shop: ``shoppers`` and their ``purchases``.

``order_date`` is ``yyyy-MM-dd`` text.  A few shoppers place most orders, so "first/last order of each
shopper" is an aggregate (``min_by``/``max_by`` over an ordering struct, combined map-side) and running totals
are computed on one row per shopper and day before being joined back to the orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.aggregates import count_by_month
from rowforge.operators.keys import semi_join
from rowforge.operators.ranking import first_and_last
from rowforge.operators.sequences import running_total, with_group_total
from rowforge.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "order_amount"]


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def order_day(c="order_date"):
    """``order_date`` text read as a DATE (NULL when absent or unreadable)."""
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd")


def _earliest_key():
    """Ascending by date with NULL dates after all dates, then by ``order_id``."""
    return F.struct(order_day().isNull(), order_day(), F.col("order_id"))


def _latest_key():
    """Descending by date with NULL dates after all dates, then by ``order_id`` (largest wins)."""
    return F.struct(order_day().isNotNull(), order_day(), F.col("order_id"))


def first_and_last_order_per_shopper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper's earliest and latest order (one row when they coincide); NULL shopper is one group."""
    orders = purchases(spark, tables_dir)
    return first_and_last(orders, ["customer_id"], _earliest_key(), _latest_key()) \
        .select("customer_id", "order_id", "order_date", "order_amount")


def latest_order_per_shopper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent order of each shopper (latest date, then largest id; undated orders only when a
    shopper has no dated one)."""
    orders = purchases(spark, tables_dir)
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    picked = orders.groupBy("customer_id").agg(F.max_by(row, _latest_key()).alias("o"))
    return picked.select(*[F.col(f"o.{c}").alias(c) for c in ["customer_id", "order_id", "order_date", "order_amount"]])


def first_seen_per_shopper(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper's earliest order date, the base of first-order cohorts; NULL is one group."""
    return purchases(spark, tables_dir).groupBy("customer_id").agg(F.min(order_day()).alias("first_order"))


def consecutive_order_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers who ordered on three consecutive days.  Each ordering day counts for itself and the two
    days before it; a day that gets all three starts such a run."""
    days = purchases(spark, tables_dir).select("customer_id", order_day().alias("day")).dropna().distinct()
    starts = days.select("customer_id", F.explode(F.transform(F.sequence(F.lit(0), F.lit(2)),
                                                              lambda back: F.date_sub("day", back))).alias("start"))
    return starts.groupBy("customer_id", "start").count().filter("count = 3").select("customer_id").distinct()


def latest_order_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most recent order: latest date, ties to the smallest id, undated rows last.  A top-1
    that keeps one row per partition."""
    orders = purchases(spark, tables_dir)
    return orders.orderBy(order_day().isNull(), order_day().desc(), F.col("order_id")).limit(1) \
        .select(*ORDER_COLUMNS)


def order_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated order of a known shopper with the amount that shopper ordered up to and including that
    day (same-day orders share the total)."""
    orders = purchases(spark, tables_dir).filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    return running_total(orders, ["customer_id"], "order_date", "order_amount", "running_total") \
        .select("order_id", "customer_id", "order_date", "running_total")


def same_day_order_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with its shopper's total for that day (NULL shopper or date each form one value)."""
    return with_group_total(purchases(spark, tables_dir), ["customer_id", "order_date"], "order_amount",
                            "day_total").select(*ORDER_COLUMNS, "day_total")


def orders_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per calendar year and month; missing or unreadable dates form one NULL group."""
    out = count_by_month(purchases(spark, tables_dir), order_day(), 1, ("order_year", "order_month", "orders"))
    return out.select(F.col("order_year").cast("int"), F.col("order_month").cast("int"), "orders")


def shoppers_without_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shoppers whose id appears in no purchase (NULL purchase ids match nobody)."""
    shoppers = read_table(spark, tables_dir, "shoppers").select("customer_id", "name")
    buyers = purchases(spark, tables_dir).select("customer_id").filter(F.col("customer_id").isNotNull()).distinct()
    return semi_join(shoppers, buyers, {"customer_id": "customer_id"}, anti=True)


_DAY = "try_strptime(order_date, '%Y-%m-%d')"

FIRST_AND_LAST_ORDER_PER_SHOPPER_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_DAY} ASC NULLS LAST, order_id ASC) AS a,
            row_number() OVER (PARTITION BY customer_id ORDER BY {_DAY} DESC NULLS LAST, order_id DESC) AS b
  FROM purchases)
SELECT DISTINCT customer_id, order_id, order_date, order_amount FROM r WHERE a = 1 OR b = 1"""
LATEST_ORDER_PER_SHOPPER_SQL = f"""
SELECT customer_id, order_id, order_date, order_amount FROM purchases
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {_DAY} DESC NULLS LAST, order_id DESC) = 1"""
FIRST_SEEN_PER_SHOPPER_SQL = """
SELECT customer_id, min(try_cast(try_strptime(order_date, '%Y-%m-%d') AS DATE)) AS first_order FROM purchases GROUP BY 1"""
CONSECUTIVE_ORDER_DAYS_SQL = """
WITH d AS (SELECT DISTINCT customer_id, CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) AS day FROM purchases)
SELECT DISTINCT a.customer_id FROM d a JOIN d b ON a.customer_id = b.customer_id AND b.day = a.day + 1
JOIN d c ON a.customer_id = c.customer_id AND c.day = a.day + 2"""
LATEST_ORDER_OVERALL_SQL = f"""
SELECT order_id, customer_id, order_date, order_amount FROM purchases
ORDER BY {_DAY} DESC NULLS LAST, order_id LIMIT 1"""
ORDER_RUNNING_TOTAL_SQL = """
SELECT order_id, customer_id, order_date,
       CAST(sum(order_amount) OVER (PARTITION BY customer_id ORDER BY order_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL"""
SAME_DAY_ORDER_TOTAL_SQL = """
SELECT order_id, customer_id, order_date, order_amount,
       CAST(sum(order_amount) OVER (PARTITION BY customer_id, order_date) AS BIGINT) AS day_total FROM purchases"""
ORDERS_PER_MONTH_SQL = f"""
SELECT CAST(year({_DAY}) AS INTEGER) AS order_year, CAST(month({_DAY}) AS INTEGER) AS order_month,
       count(*) AS orders FROM purchases GROUP BY 1, 2"""
SHOPPERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, name FROM shoppers s
WHERE NOT EXISTS (SELECT 1 FROM purchases p WHERE p.customer_id = s.customer_id)"""
