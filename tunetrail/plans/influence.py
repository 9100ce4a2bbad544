"""Friend suggestions and the spread of tracks along friend lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunetrail.operators import influence
from tunetrail.plans.sql import duck_fold
from tunetrail.sources import read_table


def suggest_friends(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every user, the k people whom most of their friends list but they do not."""
    return influence.suggest_friends(read_table(spark, tables_dir, "friends"), k)


def track_spread(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """How often those who list a user take up the user's tracks soon after."""
    return influence.track_spread(read_table(spark, tables_dir, "friends"), read_table(spark, tables_dir, "listens"), days)


# ---- DuckDB SQL of the expected results ------------------------------------------------------

SUGGEST_FRIENDS_SQL = """
WITH links AS (SELECT DISTINCT username, friend FROM friends WHERE username <> friend),
ways AS (
  SELECT a.username, b.friend AS suggestion, count(*) AS common_friends
  FROM links a JOIN links b ON a.friend = b.username
  WHERE b.friend <> a.username AND b.friend IN (SELECT username FROM friends)
    AND NOT EXISTS (SELECT 1 FROM links l WHERE l.username = a.username AND l.friend = b.friend)
  GROUP BY ALL)
SELECT username, rank, suggestion, common_friends FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY username ORDER BY common_friends DESC, suggestion) AS INTEGER) AS rank FROM ways)
WHERE rank <= 10"""

TRACK_SPREAD_SQL = f"""
WITH firsts AS (
  SELECT username, {duck_fold('artist')} AS a, {duck_fold('title')} AS t, min(start_song) AS first
  FROM listens WHERE artist IS NOT NULL AND title IS NOT NULL GROUP BY ALL),
links AS (
  SELECT DISTINCT username AS follower, friend AS username FROM friends
  WHERE username <> friend AND username IN (SELECT username FROM firsts)),
pairs AS (
  SELECT v.username, l.follower, v.a, v.t, u.first - v.first AS later
  FROM firsts v JOIN links l USING (username)
  LEFT JOIN firsts u ON u.username = l.follower AND u.a = v.a AND u.t = v.t)
SELECT username, count(DISTINCT follower) AS followers, count(DISTINCT (a, t)) AS tracks,
       count(*) FILTER (WHERE later IS NULL OR later > 0) AS chances,
       count(*) FILTER (WHERE later > 0 AND later <= 7 * 86400) AS adoptions,
       CASE WHEN chances > 0 THEN adoptions / chances END AS adoption_rate
FROM pairs GROUP BY username"""
