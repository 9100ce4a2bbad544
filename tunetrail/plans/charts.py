"""Chart and period queries over a folder of landed tables.

Each query takes (spark, tables_dir) plus keyword parameters with the
defaults of the daily run, and returns a DataFrame. The *_SQL constants state
the same results in DuckDB SQL over views named after the tables; tests
compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.operators import charts, periods
from tunetrail.plans.sql import duck_date
from tunetrail.sources import read_table, run_dir

# Default run day of the reports: the day after the last completed ingestion.
REPORT_DAY = "2026-01-24"


def _listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listens")


def track_chart_daily(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY, k: int = 20) -> DataFrame:
    """The k most played tracks of the day before as_of."""
    return charts.track_chart(_listens(spark, tables_dir), "daily", as_of, k)


def track_chart_weekly(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY, k: int = 20) -> DataFrame:
    """The k most played tracks of the seven days before as_of."""
    return charts.track_chart(_listens(spark, tables_dir), "weekly", as_of, k)


def track_chart_monthly(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY, k: int = 20) -> DataFrame:
    """The k most played tracks of the thirty days before as_of."""
    return charts.track_chart(_listens(spark, tables_dir), "monthly", as_of, k)


def track_chart_all(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY, k: int = 20) -> DataFrame:
    """The k most played tracks of everything dated before as_of."""
    return charts.track_chart(_listens(spark, tables_dir), "all", as_of, k)


def _chart_sql(lo_days: int | None) -> str:
    d = duck_date("start_song")
    lo = f"{d} >= DATE '{REPORT_DAY}' - INTERVAL {lo_days} DAY AND " if lo_days else ""
    return f"""
    SELECT artist, title, count(*) AS count FROM listens
    WHERE {lo}{d} < DATE '{REPORT_DAY}'
    GROUP BY artist, title
    ORDER BY count DESC, artist ASC NULLS FIRST, title ASC NULLS FIRST LIMIT 20"""


TRACK_CHART_DAILY_SQL = _chart_sql(1)
TRACK_CHART_WEEKLY_SQL = _chart_sql(7)
TRACK_CHART_MONTHLY_SQL = _chart_sql(30)
TRACK_CHART_ALL_SQL = _chart_sql(None)


def date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play with the UTC date of start_song and its year, month and day."""
    return periods.date_parts(_listens(spark, tables_dir))


DATE_PARTS_SQL = f"""
SELECT username, artist, title, start_song, {duck_date('start_song')} AS date,
       CAST(year({duck_date('start_song')}) AS INTEGER) AS year,
       CAST(month({duck_date('start_song')}) AS INTEGER) AS month,
       CAST(day({duck_date('start_song')}) AS INTEGER) AS day
FROM listens"""


def filter_date_ops(spark: SparkSession, tables_dir: str, day: str = "2026-01-09") -> DataFrame:
    """Plays under each of =, >, <, >=, <= with day, counted in one scan."""
    return periods.count_by_comparison(_listens(spark, tables_dir), day)


FILTER_DATE_OPS_SQL = f"""
SELECT op, count FROM (
  SELECT '=' AS op, count(*) FILTER (WHERE {duck_date('start_song')} = DATE '2026-01-09') AS count FROM listens
  UNION ALL SELECT '>', count(*) FILTER (WHERE {duck_date('start_song')} > DATE '2026-01-09') FROM listens
  UNION ALL SELECT '<', count(*) FILTER (WHERE {duck_date('start_song')} < DATE '2026-01-09') FROM listens
  UNION ALL SELECT '>=', count(*) FILTER (WHERE {duck_date('start_song')} >= DATE '2026-01-09') FROM listens
  UNION ALL SELECT '<=', count(*) FILTER (WHERE {duck_date('start_song')} <= DATE '2026-01-09') FROM listens)"""


def filter_period(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Plays in each report period (daily, weekly, monthly, all), counted in one scan."""
    return periods.count_by_period(_listens(spark, tables_dir), as_of)


FILTER_PERIOD_SQL = f"""
WITH d AS (SELECT {duck_date('start_song')} AS d FROM listens)
SELECT 'daily' AS period, count(*) FILTER (WHERE d = DATE '{REPORT_DAY}' - INTERVAL 1 DAY) AS plays FROM d
UNION ALL SELECT 'weekly', count(*) FILTER (WHERE d >= DATE '{REPORT_DAY}' - INTERVAL 7 DAY AND d < DATE '{REPORT_DAY}') FROM d
UNION ALL SELECT 'monthly', count(*) FILTER (WHERE d >= DATE '{REPORT_DAY}' - INTERVAL 30 DAY AND d < DATE '{REPORT_DAY}') FROM d
UNION ALL SELECT 'all', count(*) FILTER (WHERE d < DATE '{REPORT_DAY}') FROM d"""


def top_artists(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY, k: int = 20) -> DataFrame:
    """The k most played artists (exact spelling) of the seven days before as_of."""
    return charts.top_artists(_listens(spark, tables_dir), "weekly", as_of, k)


TOP_ARTISTS_SQL = f"""
SELECT artist, count(*) AS plays FROM listens
WHERE {duck_date('start_song')} >= DATE '{REPORT_DAY}' - INTERVAL 7 DAY AND {duck_date('start_song')} < DATE '{REPORT_DAY}'
GROUP BY artist ORDER BY plays DESC, artist ASC NULLS FIRST LIMIT 20"""


def chart_movement(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY, k: int = 20) -> DataFrame:
    """The weekly chart with each track's rank in the previous week's chart."""
    return charts.chart_movement(_listens(spark, tables_dir), as_of, k)


def _ranked_sql(as_of: str) -> str:
    d = duck_date("start_song")
    return f"""
    SELECT artist, title, count,
           CAST(row_number() OVER (ORDER BY count DESC, artist ASC NULLS FIRST, title ASC NULLS FIRST) AS INTEGER) AS rank
    FROM (SELECT artist, title, count(*) AS count FROM listens
          WHERE {d} >= DATE '{as_of}' - INTERVAL 7 DAY AND {d} < DATE '{as_of}'
          GROUP BY artist, title
          ORDER BY count DESC, artist ASC NULLS FIRST, title ASC NULLS FIRST LIMIT 20)"""


CHART_MOVEMENT_SQL = f"""
SELECT n.artist, n.title, n.rank, n.count, p.rank AS prev_rank
FROM ({_ranked_sql(REPORT_DAY)}) n
LEFT JOIN ({_ranked_sql('2026-01-17')}) p
  ON n.artist IS NOT DISTINCT FROM p.artist AND n.title IS NOT DISTINCT FROM p.title"""


def backfill_charts(
    spark: SparkSession,
    tables_dir: str,
    first: str = "2025-10-08",
    last: str = REPORT_DAY,
    k: int = 20,
    out: str | None = None,
) -> DataFrame:
    """Weekly charts of every run date in [first, last], written one folder per
    run date (a rerun replaces those dates) and read back.

    A run date without plays is stored as one row without a rank, so that it
    replaces an earlier chart of that date; such rows are not returned.
    """
    target = out or run_dir(spark, "backfill_charts")
    run_dates = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    dates = spark.range(1).select(F.explode(run_dates).alias("as_of"))
    dates.join(charts.weekly_charts(_listens(spark, tables_dir), first, last, k), "as_of", "left").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("as_of").parquet(target)
    back = spark.read.schema(
        "rank int, artist string, title string, count long, as_of date"
    ).parquet(target)
    wanted = back.filter(F.col("as_of").between(F.lit(first).cast("date"), F.lit(last).cast("date")) & F.col("rank").isNotNull())
    return wanted.select("as_of", "rank", "artist", "title", "count")


BACKFILL_CHARTS_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2025-10-08', DATE '{REPORT_DAY}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)),
plays AS (SELECT artist, title, {duck_date('start_song')} AS d FROM listens),
counts AS (SELECT as_of, artist, title, count(*) AS count FROM days JOIN plays
           ON plays.d >= days.as_of - INTERVAL 7 DAY AND plays.d < days.as_of
           GROUP BY as_of, artist, title)
SELECT as_of, rank, artist, title, count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY as_of ORDER BY count DESC, artist ASC NULLS FIRST, title ASC NULLS FIRST) AS INTEGER) AS rank
  FROM counts) WHERE rank <= 20"""


def user_top_tracks(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each listener's k most played tracks of all time."""
    return charts.user_top_tracks(_listens(spark, tables_dir), k)


USER_TOP_TRACKS_SQL = """
SELECT username, rank, artist, title, plays FROM (
  SELECT username, artist, title, count(*) AS plays,
         CAST(row_number() OVER (PARTITION BY username ORDER BY count(*) DESC, artist ASC NULLS FIRST, title ASC NULLS FIRST) AS INTEGER) AS rank
  FROM listens GROUP BY username, artist, title) WHERE rank <= 5"""
