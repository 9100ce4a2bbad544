"""Catalog-matched play queries: genre reports, coverage and listening time.

Every query here matches plays to the usable rows of the catalog snapshot of
the run day, one row per case-folded track.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunetrail.functions import fold
from tunetrail.operators import genres
from tunetrail.plans.charts import REPORT_DAY
from tunetrail.plans.sql import duck_current_catalog, duck_date, duck_fold, duck_matched_plays
from tunetrail.sources import read_catalog, read_report, read_table, run_dir, write_report


def run_catalog(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """The usable catalog of the run day, one row per folded key."""
    return genres.current_catalog(read_catalog(spark, f"{tables_dir}/catalog.parquet", as_of))


def _listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listens")


def join_catalog(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Every play matched to the catalog, with the catalog's names, genre and duration."""
    return genres.join_catalog(_listens(spark, tables_dir), run_catalog(spark, tables_dir, as_of))


def popular_genres(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY, more_than: int = 10) -> DataFrame:
    """Genres with more than `more_than` matched plays in the week before as_of."""
    return genres.popular_genres(_listens(spark, tables_dir), run_catalog(spark, tables_dir, as_of), "weekly", as_of, more_than)


def genre_plays_daily(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Plays of the day before as_of whose genre has more than ten plays that day."""
    return genres.genre_plays(_listens(spark, tables_dir), run_catalog(spark, tables_dir, as_of), "daily", as_of)


def genre_plays_weekly(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Plays of the week before as_of whose genre has more than ten plays then."""
    return genres.genre_plays(_listens(spark, tables_dir), run_catalog(spark, tables_dir, as_of), "weekly", as_of)


REPORT_SCHEMA = T.StructType(
    [T.StructField("title", T.StringType()), T.StructField("count", T.LongType())]
)


def report_roundtrip(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY, out: str | None = None) -> DataFrame:
    """The weekly genre report written as pipe-delimited text by run date and genre, read back."""
    target = out or run_dir(spark, "genre_report")
    report = genre_plays_weekly(spark, tables_dir, as_of)
    write_report(report.select("title", "count", "genre"), target, as_of, partition_by=("genre",))
    back = read_report(spark, target, REPORT_SCHEMA, {"data": T.DateType(), "genre": T.StringType()})
    return back.filter(F.col("data") == F.lit(as_of).cast("date")).select("genre", "title", "count")


def genre_top_titles(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY, k: int = 10) -> DataFrame:
    """The k most played titles (catalog spelling) of each genre over the week before as_of."""
    return genres.genre_top_titles(_listens(spark, tables_dir), run_catalog(spark, tables_dir, as_of), "weekly", as_of, k)


def genre_share_per_user(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Each listener's plays and share per catalog genre over all history."""
    return genres.genre_share_per_user(_listens(spark, tables_dir), run_catalog(spark, tables_dir, as_of))


def genre_trend_daily(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Matched plays per day and genre over the thirty days before as_of."""
    return genres.genre_trend_daily(_listens(spark, tables_dir), run_catalog(spark, tables_dir, as_of), as_of)


def unmatched_plays(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Played spellings with no usable catalog row, with their play counts."""
    snapshot = read_catalog(spark, f"{tables_dir}/catalog.parquet", as_of)
    return genres.unmatched_plays(_listens(spark, tables_dir), snapshot)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks played under several spellings that differ only in case."""
    return genres.spelling_variants(_listens(spark, tables_dir))


def listening_time_per_user(spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY) -> DataFrame:
    """Plays and seconds listened per listener, from catalog durations."""
    return genres.listening_time_per_user(_listens(spark, tables_dir), run_catalog(spark, tables_dir, as_of))


def artist_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners and plays per artist, ignoring case."""
    plays = _listens(spark, tables_dir).filter(F.col("artist").isNotNull())
    return plays.groupBy(fold("artist").alias("artist_key")).agg(
        F.count_distinct("username").alias("listeners"), F.count("*").alias("plays")
    )


# ---- DuckDB SQL of the expected results ------------------------------------------------------

_MATCHED = duck_matched_plays(REPORT_DAY)
_D = duck_date("start_song")
_WEEK = f"{_D} >= DATE '{REPORT_DAY}' - INTERVAL 7 DAY AND {_D} < DATE '{REPORT_DAY}'"
_DAY = f"{_D} = DATE '{REPORT_DAY}' - INTERVAL 1 DAY"
_MONTH = f"{_D} >= DATE '{REPORT_DAY}' - INTERVAL 30 DAY AND {_D} < DATE '{REPORT_DAY}'"

JOIN_CATALOG_SQL = _MATCHED

POPULAR_GENRES_SQL = f"""
SELECT genre, count(*) AS count FROM ({_MATCHED}) WHERE {_WEEK} GROUP BY genre HAVING count(*) > 10"""


def _genre_plays_sql(cond: str) -> str:
    return f"""
    WITH m AS (SELECT * FROM ({_MATCHED}) WHERE {cond}),
    g AS (SELECT genre, count(*) AS count FROM m GROUP BY genre HAVING count(*) > 10)
    SELECT m.genre, m.play_title AS title, g.count FROM m JOIN g ON m.genre = g.genre"""


GENRE_PLAYS_DAILY_SQL = _genre_plays_sql(_DAY)
GENRE_PLAYS_WEEKLY_SQL = _genre_plays_sql(_WEEK)
REPORT_ROUNDTRIP_SQL = GENRE_PLAYS_WEEKLY_SQL

GENRE_TOP_TITLES_SQL = f"""
SELECT genre, rank, title, plays FROM (
  SELECT genre, title, count(*) AS plays,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, title) AS INTEGER) AS rank
  FROM ({_MATCHED}) WHERE {_WEEK} GROUP BY genre, title)
WHERE rank <= 10"""

GENRE_SHARE_PER_USER_SQL = f"""
SELECT username, genre, plays, plays / sum(plays) OVER (PARTITION BY username) AS share FROM (
  SELECT username, genre, count(*) AS plays FROM ({_MATCHED}) GROUP BY username, genre)"""

GENRE_TREND_DAILY_SQL = f"""
SELECT {_D} AS date, genre, count(*) AS plays FROM ({_MATCHED}) WHERE {_MONTH} GROUP BY 1, 2"""

UNMATCHED_PLAYS_SQL = f"""
SELECT artist, title, count(*) AS plays FROM listens l
WHERE artist IS NOT NULL AND title IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ({duck_current_catalog(REPORT_DAY)}) c
                  WHERE c.artist_key = {duck_fold('l.artist')} AND c.title_key = {duck_fold('l.title')})
GROUP BY artist, title"""

SPELLING_VARIANTS_SQL = f"""
SELECT {duck_fold('artist')} AS artist_key, {duck_fold('title')} AS title_key,
       count(DISTINCT (artist, title)) AS spellings, count(*) AS plays
FROM listens WHERE artist IS NOT NULL AND title IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT (artist, title)) >= 2"""

LISTENING_TIME_PER_USER_SQL = f"""
SELECT username, count(*) AS plays, sum(duration) AS seconds FROM (
  SELECT DISTINCT p.username, p.artist, p.title, p.start_song, c.duration
  FROM listens p JOIN ({duck_current_catalog(REPORT_DAY)}) c
    ON {duck_fold('p.artist')} = c.artist_key AND {duck_fold('p.title')} = c.title_key
  WHERE c.duration > 0)
GROUP BY username"""

ARTIST_REACH_SQL = f"""
SELECT {duck_fold('artist')} AS artist_key, count(DISTINCT username) AS listeners, count(*) AS plays
FROM listens WHERE artist IS NOT NULL GROUP BY 1"""
