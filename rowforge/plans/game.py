"""Jobs over the game's daily activity feed (``game_activity``), the largest table.

Heavy players hold thousands of rows and one shared device appears for every player, so every per-player
value is an aggregate combined map-side (``min``, ``min_by``, ``sum``), activity is reduced to distinct
(player, day) pairs before it is joined, and per-player windows only ever run over one row per player and
day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowforge.functions.ratios import rounded_ratio
from rowforge.operators.aggregates import approx_distinct_per_group
from rowforge.operators.dedup import ascending_nulls_last
from rowforge.operators.relations import returned_after
from rowforge.operators.sequences import daily_running_total, with_first_seen
from rowforge.sources.tables import read_table

ACTIVITY_COLUMNS = ["player_id", "device_id", "event_date", "games_played", "ingested_at"]
GROUP_ROWS = 1_000_000  # rows of the feed that one task aggregates, on average


def activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_activity")


def first_login(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each player's earliest ``event_date``, whatever the arrival time."""
    return activity(spark, tables_dir).groupBy("player_id").agg(F.min("event_date").alias("first_login"))


def distinct_player_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (player, device) pairs."""
    return activity(spark, tables_dir).select("player_id", "device_id").distinct()


def first_device_per_player(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device of each player's earliest day, the smallest device id when several share it."""
    return activity(spark, tables_dir).groupBy("player_id").agg(
        F.min(F.struct("event_date", "device_id")).getField("device_id").alias("device_id"))


def first_day_devices_with_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device a player used on their first day, ties kept, repeats collapsed."""
    feed = activity(spark, tables_dir)
    firsts = feed.groupBy("player_id").agg(F.min("event_date").alias("first_day"))
    pairs = feed.select("player_id", "device_id", "event_date").distinct()
    joined = pairs.join(firsts, (pairs.player_id == firsts.player_id) & (pairs.event_date == firsts.first_day))
    return joined.select(pairs.player_id, pairs.device_id, firsts.first_day)


def returned_next_day_players(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """Players active exactly ``days`` after their first day, with that first day."""
    return returned_after(activity(spark, tables_dir).select("player_id", "event_date"), ["player_id"],
                          "event_date", days, "first_day")


def day1_retention(spark: SparkSession, tables_dir: str, days: int = 1) -> DataFrame:
    """One row: the share of players active on the day after their first, rounded half up to two places
    (NULL for an empty feed)."""
    feed = activity(spark, tables_dir).select("player_id", "event_date")
    firsts = feed.groupBy("player_id").agg(F.min("event_date").alias("first_day"))
    returned = returned_after(feed, ["player_id"], "event_date", days, "first_day") \
        .select("player_id", F.lit(True).alias("__back"))
    flagged = firsts.join(returned, "player_id", "left")
    totals = flagged.agg(F.count(F.lit(1)).alias("__players"), F.count("__back").alias("__back"))
    return totals.select(rounded_ratio("__back", "__players", 2).alias("fraction"))


def with_first_login_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every activity row with its player's first day attached."""
    return with_first_seen(activity(spark, tables_dir), ["player_id"], "event_date", "first_login") \
        .select(*ACTIVITY_COLUMNS, "first_login")


def games_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per player and day played, the games played up to and including that day (every row counts)."""
    return daily_running_total(activity(spark, tables_dir), ["player_id"], "event_date", "games_played",
                               "games_so_far")


def player_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per player: first day, first device, active days, total games, next-day return.

    The feed is first reduced to one row per player and day (games summed, smallest device kept), in groups whose
    number follows the feed's size, so that no task has to hold more than its share.  Each row also tells the day
    before that the player came back, so the next-day return needs no join.
    """
    feed = activity(spark, tables_dir)
    groups = feed.count() // GROUP_ROWS + 1
    told = F.inline(F.array(
        F.struct("event_date", F.col("device_id").alias("__device"), F.col("games_played").alias("__games"),
                 F.lit(True).alias("__played")),
        F.struct(F.date_sub("event_date", 1).alias("event_date"), F.lit(None).cast("long").alias("__device"),
                 F.lit(None).cast("long").alias("__games"), F.lit(False).alias("__played"))))
    days = feed.select("player_id", told).repartition(groups, "player_id", "event_date") \
        .groupBy("player_id", "event_date").agg(
            F.sum("__games").alias("__games"), F.min("__device").alias("__device"),
            F.bool_or("__played").alias("__played"), F.bool_or(~F.col("__played")).alias("__followed"))
    profile = days.filter("__played").repartition(groups, "player_id").groupBy("player_id").agg(
        F.min("event_date").alias("first_login"),
        F.min(F.struct("event_date", "__device")).getField("__device").alias("first_device"),
        F.count(F.lit(1)).alias("active_days"),
        F.sum("__games").alias("total_games"),
        F.min_by("__followed", "event_date").alias("__followed"),
    )
    returned = F.col("player_id").isNotNull() & F.coalesce("__followed", F.lit(False))
    return profile.select("player_id", "first_login", "first_device", F.col("active_days").cast("long"),
                          "total_games", returned.alias("returned_next_day"))


def approx_daily_active_players(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct players per day (HyperLogLog++, relative standard deviation ``rsd``)."""
    return approx_distinct_per_group(activity(spark, tables_dir), ["event_date"], "player_id", rsd, "players_est")


def first_and_last_activity_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first and last row of the feed by (arrival time, player, device, day, games), NULLs last.

    One global aggregate: every partition keeps its own smallest and largest row, then one final merge.
    """
    feed = activity(spark, tables_dir)
    order = ascending_nulls_last("ingested_at", "player_id", "device_id", "event_date", "games_played")
    row = F.struct(*[F.col(c) for c in ACTIVITY_COLUMNS])
    ends = feed.agg(F.min_by(row, order).alias("first"), F.max_by(row, order).alias("last"))
    both = ends.select(F.explode(F.array(
        F.struct(F.lit("first").alias("position"), F.col("first").alias("r")),
        F.struct(F.lit("last").alias("position"), F.col("last").alias("r")),
    )).alias("e")).filter(F.col("e.r").isNotNull())
    return both.select(F.col("e.position").alias("position"),
                       *[F.col(f"e.r.{c}").alias(c) for c in ACTIVITY_COLUMNS])


def player_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Players by the month they started: how many of them played in each month since.

    A player's months are few, so they are one set per player, combined before the only shuffle of the feed.
    """
    month = F.trunc("event_date", "month")
    months = activity(spark, tables_dir).groupBy("player_id").agg(F.collect_set(month).alias("months"))
    played = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = played.groupBy("cohort_month", since).agg(F.count(F.lit(1)).alias("active_players"))
    # Everyone plays in their first month.  A cohort has one row per month by now, so its window is small.
    everyone = F.max("active_players").over(Window.partitionBy("cohort_month"))
    return active.withColumn("players", everyone).select(
        "cohort_month", "months_since", "players", "active_players",
        rounded_ratio(F.col("active_players"), F.col("players")).alias("retention"))


FIRST_LOGIN_SQL = "SELECT player_id, min(event_date) AS first_login FROM game_activity GROUP BY player_id"
DISTINCT_PLAYER_DEVICES_SQL = "SELECT DISTINCT player_id, device_id FROM game_activity"
FIRST_DEVICE_PER_PLAYER_SQL = """
SELECT player_id, arg_min(device_id, (event_date, device_id)) AS device_id FROM game_activity GROUP BY player_id"""
FIRST_DAY_DEVICES_WITH_TIES_SQL = """
WITH f AS (SELECT player_id, min(event_date) AS first_day FROM game_activity GROUP BY player_id)
SELECT DISTINCT a.player_id, a.device_id, f.first_day FROM game_activity a
JOIN f ON a.player_id = f.player_id AND a.event_date = f.first_day"""
RETURNED_NEXT_DAY_PLAYERS_SQL = """
WITH f AS (SELECT player_id, min(event_date) AS first_day FROM game_activity GROUP BY player_id)
SELECT player_id, first_day FROM f WHERE EXISTS (
  SELECT 1 FROM game_activity a WHERE a.player_id = f.player_id AND a.event_date = f.first_day + 1)"""
DAY1_RETENTION_SQL = """
WITH f AS (SELECT player_id, min(event_date) AS first_day FROM game_activity GROUP BY player_id),
r AS (SELECT count(*) AS d, count(*) FILTER (WHERE EXISTS (
        SELECT 1 FROM game_activity a WHERE a.player_id = f.player_id AND a.event_date = f.first_day + 1)) AS n
      FROM f)
SELECT CASE WHEN d > 0 THEN floor((200 * n + d) / (2 * d)) / 100.0 END AS fraction FROM r"""
WITH_FIRST_LOGIN_DATE_SQL = """
SELECT *, min(event_date) OVER (PARTITION BY player_id) AS first_login FROM game_activity"""
GAMES_RUNNING_TOTAL_SQL = """
WITH d AS (SELECT player_id, event_date, sum(games_played) AS g FROM game_activity GROUP BY 1, 2)
SELECT player_id, event_date, CAST(sum(g) OVER (PARTITION BY player_id ORDER BY event_date) AS BIGINT)
  AS games_so_far FROM d"""
PLAYER_ACTIVITY_SUMMARY_SQL = """
WITH p AS (SELECT player_id, min(event_date) AS first_login,
                  arg_min(device_id, (event_date, device_id)) AS first_device,
                  count(DISTINCT event_date) AS active_days, CAST(sum(games_played) AS BIGINT) AS total_games
           FROM game_activity GROUP BY player_id)
SELECT p.*, EXISTS (SELECT 1 FROM game_activity a WHERE a.player_id = p.player_id
                    AND a.event_date = p.first_login + 1) AS returned_next_day FROM p"""
FIRST_AND_LAST_ACTIVITY_OVERALL_SQL = """
(SELECT 'first' AS position, player_id, device_id, event_date, games_played, ingested_at FROM game_activity
 ORDER BY ingested_at NULLS LAST, player_id NULLS LAST, device_id NULLS LAST, event_date NULLS LAST,
          games_played NULLS LAST LIMIT 1)
UNION ALL
(SELECT 'last', player_id, device_id, event_date, games_played, ingested_at FROM game_activity
 ORDER BY ingested_at IS NULL DESC, ingested_at DESC, player_id IS NULL DESC, player_id DESC,
          device_id IS NULL DESC, device_id DESC, event_date IS NULL DESC, event_date DESC,
          games_played IS NULL DESC, games_played DESC LIMIT 1)"""

PLAYER_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT player_id, CAST(date_trunc('month', event_date) AS DATE) AS month FROM game_activity),
c AS (SELECT player_id, min(month) AS cohort_month FROM m GROUP BY player_id),
n AS (SELECT cohort_month, count(*) AS players FROM c GROUP BY cohort_month),
a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS active_players
      FROM m JOIN c USING (player_id) GROUP BY ALL)
SELECT cohort_month, months_since, players, active_players,
       CAST((200 * active_players + players) // (2 * players) AS DOUBLE) / 100 AS retention
FROM a JOIN n USING (cohort_month)"""
