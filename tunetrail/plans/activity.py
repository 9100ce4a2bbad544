"""Listener activity: daily actives, heat map, streaks and weekly cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunetrail.functions import SECONDS_PER_DAY, utc_date, week_start
from tunetrail.plans.sql import duck_date
from tunetrail.sources import read_table


def _listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listens")


def daily_active_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners and plays per UTC day."""
    return _listens(spark, tables_dir).groupBy(utc_date("start_song").alias("date")).agg(
        F.count_distinct("username").alias("listeners"), F.count("*").alias("plays")
    )


def hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per (weekday 1 = Monday .. 7 = Sunday, UTC hour)."""
    plays = _listens(spark, tables_dir).filter(F.col("start_song") >= 0)
    weekday = (F.weekday(utc_date("start_song")) + 1).cast("int").alias("weekday")
    hour = (F.pmod("start_song", F.lit(SECONDS_PER_DAY)) / 3600).cast("int").alias("hour")
    return plays.groupBy(weekday, hour).agg(F.count("*").alias("plays"))


def listening_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's longest run of consecutive active days and its first day.

    Active days are distinct (listener, day) pairs, so a window per listener
    holds at most one row per day, however many plays the listener has.
    """
    days = _listens(spark, tables_dir).select("username", utc_date("start_song").alias("day")).distinct()
    w = Window.partitionBy("username").orderBy("day")
    islands = days.withColumn("island", F.date_sub("day", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("username", "island").agg(
        F.count("*").alias("longest_days"), F.min("day").alias("streak_start")
    )
    best = runs.groupBy("username").agg(
        F.min(F.struct(-F.col("longest_days"), F.col("streak_start"))).alias("b")
    )
    return best.select(
        "username", (-F.col("b.col1")).cast("int").alias("longest_days"), F.col("b.streak_start").alias("streak_start")
    )


def first_listen_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listeners by week of first play, counted in each later week they play."""
    weeks = (
        _listens(spark, tables_dir)
        .filter(F.col("start_song") >= 0)
        .select("username", week_start(utc_date("start_song")).alias("week"))
        .distinct()
    )
    first = weeks.groupBy("username").agg(F.min("week").alias("cohort_week"))
    joined = weeks.join(first, "username")
    offset = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    return joined.groupBy("cohort_week", offset).agg(F.count("*").alias("listeners"))


# ---- DuckDB SQL of the expected results ------------------------------------------------------

_D = duck_date("start_song")

DAILY_ACTIVE_LISTENERS_SQL = f"""
SELECT {_D} AS date, count(DISTINCT username) AS listeners, count(*) AS plays FROM listens GROUP BY 1"""

HOURLY_ACTIVITY_SQL = f"""
SELECT CAST(isodow({_D}) AS INTEGER) AS weekday, CAST(floor((start_song % 86400) / 3600) AS INTEGER) AS hour,
       count(*) AS plays
FROM listens WHERE start_song >= 0 GROUP BY 1, 2"""

LISTENING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT username, {_D} AS day FROM listens),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY username ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT username, count(*) AS n, min(day) AS s FROM i GROUP BY username, island)
SELECT username, CAST(n AS INTEGER) AS longest_days, s AS streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY n DESC, s) AS rn FROM r)
WHERE rn = 1"""

FIRST_LISTEN_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT username, CAST(date_trunc('week', {_D}) AS DATE) AS week FROM listens WHERE start_song >= 0),
f AS (SELECT username, min(week) AS cohort_week FROM w GROUP BY username)
SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS listeners
FROM w JOIN f USING (username) GROUP BY 1, 2"""
