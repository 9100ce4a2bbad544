"""Correct published charts after plays arrive late.

A play can reach the history pages after its day was ingested and charted. This
job lands such plays in the stored log and publishes again only those charts
whose tracks or counts they change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunetrail.functions import parse_day, utc_date
from tunetrail.operators import charts, pages
from tunetrail.plans.catalog import LATE_PLAYS_SQL
from tunetrail.plans.jobs import CHART_SCHEMA
from tunetrail.plans.sql import duck_date
from tunetrail.sources import path_exists, read_listens, read_report, read_table, run_dir, schemas, write_listens
from tunetrail.sources.checkpoint import read_state_day
from tunetrail.sources.sinks import REPORT_OPTIONS
from tunetrail.sources.storage import reliable_checkpoint

COLUMNS = "as_of date, period string, rank int, artist string, title string, count long"


def publish_charts(found: DataFrame, path: str) -> None:
    """Stores charts under path/period=<p>/data=<run date>; charts that are not in found stay as they are."""
    rows = found.withColumnRenamed("as_of", "data").repartition("period", "data").sortWithinPartitions("period", "data", "rank")
    writer = rows.drop("rank").write.options(**REPORT_OPTIONS).partitionBy("period", "data")
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").csv(path)


def plays_to_land(log: DataFrame, play_pages: DataFrame, last_day: dt.date) -> DataFrame:
    """Each distinct play dated before last_day that the log by date does not hold yet; nulls are equal."""
    late = pages.late_plays(play_pages, last_day).withColumnRenamed("played_at", "start_song")
    late = late.select(*schemas.LISTENS.fieldNames(), utc_date("start_song").alias("date")).distinct()
    span = late.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    if span["first"] is None:
        return late
    stored = log.filter(F.col("date").between(span["first"], span["last"])).alias("stored")  # opens only these days
    same = F.lit(True)
    for name in late.columns:
        same &= F.col(f"late.{name}").eqNullSafe(F.col(f"stored.{name}"))
    return late.alias("late").join(stored, same, "left_anti")


def _tracks(found: DataFrame, day: str) -> DataFrame:
    """Each chart's at most k tracks and their counts as one value to compare."""
    tracks = F.sort_array(F.collect_list(F.struct("count", "artist", "title")))
    return found.groupBy("period", F.col(day).alias("as_of")).agg(tracks.alias("tracks"))


def restate_charts(spark: SparkSession, tables_dir: str, first: str = "2025-10-08", k: int = 20, out: str | None = None) -> DataFrame:
    """Lands late plays and returns every published chart that they change, as it is now.

    Charts of all periods are published for each run date from first to the
    checkpoint day; a new store starts with the landed history and its charts.
    The plays join the log last: a run that was stopped before finds them again.
    """
    root = out or run_dir(spark, "restated")
    log_path, charts_path = f"{root}/listens", f"{root}/charts"
    last = read_state_day(read_table(spark, tables_dir, "ingest_state"))
    if last is None or last < parse_day(first):
        return spark.createDataFrame([], COLUMNS)
    if not path_exists(spark, f"{log_path}/_SUCCESS"):
        write_listens(read_table(spark, tables_dir, "listens"), log_path)
    log = read_listens(spark, log_path)
    if not path_exists(spark, f"{charts_path}/_SUCCESS"):
        publish_charts(charts.period_charts(log, first, last, k), charts_path)

    late = reliable_checkpoint(spark, plays_to_land(log, read_table(spark, tables_dir, "play_pages"), last))
    earliest = late.agg(F.min("date").alias("date")).first()["date"]
    if earliest is None:
        return spark.createDataFrame([], COLUMNS)
    since = max(parse_day(first), earliest + dt.timedelta(days=1))  # earlier charts hold no late play
    both = log.select(*schemas.LISTENS.fieldNames()).unionByName(late.drop("date"))
    now = reliable_checkpoint(spark, charts.period_charts(both, since, last, k))
    published = read_report(spark, charts_path, CHART_SCHEMA, {"period": T.StringType(), "data": T.DateType()}).filter(F.col("data") >= since)
    before = _tracks(published, "data").withColumnRenamed("tracks", "published")
    changed = _tracks(now, "as_of").join(before, ["period", "as_of"], "left").filter(~F.col("tracks").eqNullSafe(F.col("published")))
    restated = reliable_checkpoint(spark, now.join(changed, ["period", "as_of"], "left_semi").select("as_of", "period", "rank", "artist", "title", "count"))
    publish_charts(restated, charts_path)
    write_listens(late, log_path, mode="append")
    return restated


def _charts_sql(log: str) -> str:
    return f"""
    SELECT * FROM (
      SELECT *, CAST(row_number() OVER (PARTITION BY as_of, period ORDER BY count DESC, artist NULLS FIRST, title NULLS FIRST) AS INTEGER) AS rank
      FROM (SELECT as_of, period, artist, title, CAST(sum(n) AS BIGINT) AS count
            FROM runs JOIN (SELECT {duck_date('start_song')} AS d, artist, title, count(*) AS n FROM {log} GROUP BY ALL)
              ON d < as_of AND d >= as_of - days GROUP BY ALL)) WHERE rank <= 20"""


RESTATE_CHARTS_SQL = f"""
WITH runs AS (
  SELECT CAST(d AS DATE) AS as_of, period, days FROM range(DATE '2025-10-08', DATE '2026-01-25', INTERVAL 1 DAY) t(d),
  (VALUES ('daily', 1), ('weekly', 7), ('monthly', 30), ('all', 100000)) p(period, days)),
late AS (
  SELECT DISTINCT username, artist, title, played_at AS start_song FROM ({LATE_PLAYS_SQL})
  EXCEPT SELECT username, artist, title, start_song FROM listens),
completed AS (SELECT username, artist, title, start_song FROM listens UNION ALL SELECT * FROM late),
was AS ({_charts_sql('listens')}), now AS ({_charts_sql('completed')}),
changed AS (
  SELECT DISTINCT as_of, period FROM (
    SELECT as_of, period, artist, title, count FROM now EXCEPT SELECT as_of, period, artist, title, count FROM was))
SELECT as_of, period, rank, artist, title, count FROM now SEMI JOIN changed USING (as_of, period)"""
