"""Jobs over the ride service: ``rides`` and ``ride_users``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.aggregates import conditional_ratio
from rowforge.operators.keys import semi_join
from rowforge.sources.tables import inline_table, read_table

DEFAULT_START = "2024-01-01"
DEFAULT_END = "2024-03-31"


def rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rides")


def rides_in_date_range(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                        end: str = DEFAULT_END) -> DataFrame:
    """Rides with ``start <= request_at <= end``; the range is pushed into the Parquet scan."""
    return rides(spark, tables_dir).filter(F.col("request_at").between(F.lit(start).cast("date"),
                                                                       F.lit(end).cast("date")))


CANCELLING_PARTIES = [("completed", "nobody"), ("cancelled_by_driver", "driver"), ("cancelled_by_client", "client")]


def rides_by_cancelling_party(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rides per city and cancelling party; statuses outside the lookup table drop out."""
    counts = rides(spark, tables_dir).groupBy("city_id", "status").agg(F.count(F.lit(1)).alias("rides"))
    parties = inline_table(spark, CANCELLING_PARTIES, "status string, cancelled_by string")
    return counts.join(parties, "status").select("city_id", "cancelled_by", "rides")


def eligible_rides(rides_df: DataFrame, users: DataFrame) -> DataFrame:
    """Rides whose client and driver both match a user whose ``banned`` is exactly ``No`` (roles are not
    checked).  Each party is a semi-join against the unbanned ids, so users never multiply rides."""
    allowed = users.filter(F.col("banned") == "No").select("users_id")
    by_client = semi_join(rides_df, allowed, {"client_id": "users_id"})
    return semi_join(by_client, allowed, {"driver_id": "users_id"})


def cancellation_rate(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                      end: str = DEFAULT_END) -> DataFrame:
    """Per day in ``[start, end]``: the cancelled share of eligible rides, rounded half up to two places;
    days without eligible rides are absent."""
    in_range = rides_in_date_range(spark, tables_dir, start, end).select("client_id", "driver_id", "status",
                                                                         "request_at")
    eligible = eligible_rides(in_range, read_table(spark, tables_dir, "ride_users"))
    return conditional_ratio(eligible.withColumnRenamed("request_at", "day"), ["day"],
                             F.col("status").startswith("cancelled"), 2, "cancellation_rate")


CANCELLATION_RATE_SPARK_SQL = """
WITH allowed AS (SELECT users_id FROM {users} WHERE banned = 'No'),
eligible AS (
  SELECT r.request_at AS day, r.status
  FROM {rides} r
  LEFT SEMI JOIN allowed c ON r.client_id = c.users_id
  LEFT SEMI JOIN allowed d ON r.driver_id = d.users_id
  WHERE r.request_at BETWEEN CAST(:start AS DATE) AND CAST(:end AS DATE)),
counted AS (
  SELECT day, count_if(status LIKE 'cancelled%') AS cancelled, count(*) AS total FROM eligible GROUP BY day)
SELECT day, CAST(floor((200 * cancelled + total) / (2 * total)) AS DOUBLE) / 100 AS cancellation_rate
FROM counted"""


def cancellation_rate_sql(spark: SparkSession, tables_dir: str, start: str = DEFAULT_START,
                          end: str = DEFAULT_END) -> DataFrame:
    """:func:`cancellation_rate` written as Spark SQL with common table expressions over the two tables
    (passed as DataFrame arguments, so no session-wide view names are claimed).  Catalyst plans it like
    the DataFrame form: the date range reaches the scan and both eligibility checks are semi-joins."""
    return spark.sql(CANCELLATION_RATE_SPARK_SQL, args={"start": start, "end": end},
                     rides=rides(spark, tables_dir), users=read_table(spark, tables_dir, "ride_users"))


def driver_cancellation_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver: ride count and the share they cancelled themselves, to two places (bans ignored)."""
    return conditional_ratio(rides(spark, tables_dir).select("driver_id", "status"), ["driver_id"],
                             F.col("status") == "cancelled_by_driver", 2, "cancel_share", "rides") \
        .select("driver_id", "rides", "cancel_share")


_ROUND = "floor((200 * {n} + {d}) / (2 * {d})) / 100.0"

RIDES_IN_DATE_RANGE_SQL = "SELECT * FROM rides WHERE request_at BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"
RIDES_BY_CANCELLING_PARTY_SQL = """
SELECT city_id, cancelled_by, count(*) AS rides FROM rides
JOIN (VALUES ('completed', 'nobody'), ('cancelled_by_driver', 'driver'), ('cancelled_by_client', 'client'))
     AS p(status, cancelled_by) USING (status) GROUP BY 1, 2"""
CANCELLATION_RATE_SQL = """
WITH ok AS (SELECT users_id FROM ride_users WHERE banned = 'No'),
r AS (SELECT request_at AS day, status FROM rides
      WHERE request_at BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
        AND client_id IN (SELECT users_id FROM ok) AND driver_id IN (SELECT users_id FROM ok)),
c AS (SELECT day, count(*) FILTER (WHERE status LIKE 'cancelled%') AS n, count(*) AS d FROM r GROUP BY day)
SELECT day, """ + _ROUND.format(n="n", d="d") + """ AS cancellation_rate FROM c"""
DRIVER_CANCELLATION_SHARE_SQL = """
WITH c AS (SELECT driver_id, count(*) FILTER (WHERE status = 'cancelled_by_driver') AS n, count(*) AS d
           FROM rides GROUP BY driver_id)
SELECT driver_id, d AS rides, """ + _ROUND.format(n="n", d="d") + """ AS cancel_share FROM c"""
