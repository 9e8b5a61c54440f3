"""Jobs over daily station reports (``weather_readings``).

Comparisons with the preceding reading and runs of equal readings need an order inside each station.  A
window partitioned by station would put a long-reporting station in one task, so these use exact ordered
positions (range-partitioned on the full ordering) and equi-joins on neighbouring positions instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowforge.operators.ordered import consecutive_values, with_previous
from rowforge.operators.relations import rise_over_previous_day
from rowforge.sources.tables import read_table

READING_COLUMNS = ["reading_id", "station_id", "record_date", "temperature"]


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_readings")


def warmer_than_yesterday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings warmer than some reading of the same station dated exactly one day earlier (hash equi-join
    on ``record_date == previous date + 1``)."""
    return rise_over_previous_day(readings(spark, tables_dir).select(*READING_COLUMNS), "record_date",
                                  "temperature", ["station_id"])


def warmer_than_previous_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings warmer than the station's immediately preceding reading (by date, then id), any gap."""
    data = readings(spark, tables_dir).select(*READING_COLUMNS)
    paired = with_previous(data, ["station_id"], [F.col("record_date"), F.col("reading_id")], ["temperature"])
    return paired.filter(F.col("temperature") > F.col("prev_temperature")).select(*READING_COLUMNS)


def three_in_a_row_temperatures(spark: SparkSession, tables_dir: str, length: int = 3) -> DataFrame:
    """Distinct (station, temperature) reported in ``length`` consecutive readings (by ``reading_id``)."""
    return consecutive_values(readings(spark, tables_dir), ["station_id"], ["reading_id"], "temperature", length)


WARMER_THAN_YESTERDAY_SQL = """
SELECT DISTINCT a.reading_id, a.station_id, a.record_date, a.temperature FROM weather_readings a
JOIN weather_readings b ON a.station_id = b.station_id AND a.record_date = b.record_date + 1
WHERE a.temperature > b.temperature"""
WARMER_THAN_PREVIOUS_READING_SQL = """
SELECT reading_id, station_id, record_date, temperature FROM (
  SELECT *, lag(temperature) OVER (PARTITION BY station_id ORDER BY record_date, reading_id) AS prev
  FROM weather_readings) WHERE temperature > prev"""
THREE_IN_A_ROW_TEMPERATURES_SQL = """
SELECT DISTINCT station_id, temperature FROM (
  SELECT station_id, temperature,
         lag(temperature, 1) OVER w AS p1, lag(temperature, 2) OVER w AS p2
  FROM weather_readings WINDOW w AS (PARTITION BY station_id ORDER BY reading_id))
WHERE temperature = p1 AND temperature = p2"""
