"""Catalog, history-page and checkpoint queries over a folder of landed tables.

The batch of an ingestion run is the good history pages' entries inside the
window from the last ingestion day (the checkpoint) to the run day; the
history is the stored play log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.functions import parse_day
from tunetrail.operators import catalog as cat
from tunetrail.operators import catalog_history as history
from tunetrail.operators import pages, spelling
from tunetrail.plans.sql import duck_fold
from tunetrail.sources import (
    checkpoint_bounds,
    format_day,
    path_exists,
    read_catalog,
    read_state_day,
    read_table,
    run_dir,
    schemas,
    write_catalog,
)
from tunetrail.sources import write_checkpoint as store_checkpoint

# Default run day of an ingestion: the day after the fetched window.
INGEST_DAY = "2026-01-31"
SNAPSHOT_DAY = "2026-01-24"


def batch_plays(spark: SparkSession, tables_dir: str, as_of: str = INGEST_DAY) -> DataFrame:
    """The new plays of the run: good page entries in [checkpoint day, as_of)."""
    last = read_state_day(read_table(spark, tables_dir, "ingest_state"))
    lo, hi = pages.window_bounds(last, as_of)
    entries = pages.flatten_play_pages(read_table(spark, tables_dir, "play_pages"))
    return pages.ingest_window(entries, lo, hi)


def _keys(spark: SparkSession, tables_dir: str, as_of: str) -> DataFrame:
    return cat.track_keys(batch_plays(spark, tables_dir, as_of), read_table(spark, tables_dir, "listens"))


def track_keys(spark: SparkSession, tables_dir: str, as_of: str = INGEST_DAY) -> DataFrame:
    """Distinct exact spellings of the batch and all history."""
    return _keys(spark, tables_dir, as_of)


def lookup_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct played spelling of the history with its metadata or a miss."""
    return cat.lookup_tracks(read_table(spark, tables_dir, "listens"), read_table(spark, tables_dir, "track_info"))


def build_catalog(spark: SparkSession, tables_dir: str, as_of: str = INGEST_DAY) -> DataFrame:
    """The catalog of the run: one row per folded key of batch and history."""
    return cat.build_catalog(_keys(spark, tables_dir, as_of), read_table(spark, tables_dir, "track_info"))


def index_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct exact played tracks numbered 1..n by artist, then title."""
    return cat.index_tracks(read_table(spark, tables_dir, "listens"))


def read_catalog_snapshot(spark: SparkSession, tables_dir: str, day: str = "2026-01-23") -> DataFrame:
    """All rows of the catalog snapshot of exactly that day."""
    return read_catalog(spark, f"{tables_dir}/catalog.parquet", day).select(
        *schemas.LEGACY_CATALOG.fieldNames()
    )


def catalog_roundtrip(
    spark: SparkSession, tables_dir: str, days=("2026-01-30", "2026-01-31"), out: str | None = None
) -> DataFrame:
    """Writes the built catalog as the snapshot of each day and reads the last back."""
    target = out or run_dir(spark, "catalog")
    built = build_catalog(spark, tables_dir)
    for day in days:
        write_catalog(built, target, day)
    back = read_catalog(spark, target, days[-1])
    return back.select(*schemas.DATED_CATALOG.fieldNames())


def repair_catalog_snapshot(spark: SparkSession, tables_dir: str, day: str = SNAPSHOT_DAY) -> DataFrame:
    """A legacy snapshot repaired: names unswapped, failures flagged, one row per key."""
    return cat.repair_snapshot(read_catalog(spark, f"{tables_dir}/catalog.parquet", day)).select(
        *schemas.CATALOG.fieldNames()
    )


def catalog_changes(
    spark: SparkSession, tables_dir: str, old: str = "2026-01-23", new: str = SNAPSHOT_DAY
) -> DataFrame:
    """Tracks added, removed or changed between two repaired snapshots."""
    path = f"{tables_dir}/catalog.parquet"
    return cat.catalog_changes(
        cat.repair_snapshot(read_catalog(spark, path, old)),
        cat.repair_snapshot(read_catalog(spark, path, new)),
    )


def upsert_catalog(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Merges the snapshots that are newer than the stored current catalog into it, in date order.

    Each merge reads the stored table and writes its next version, named for the
    snapshot's day. A later call starts from the last version and merges only
    the days after it.
    """
    target = out or run_dir(spark, "current_catalog")
    legacy = read_table(spark, tables_dir, "catalog")
    days = sorted(r["date"] for r in legacy.select("date").distinct().collect())
    schema = "title string, artist string, genre string, duration long, lookup_ok boolean, updated date"
    stored = [n for n, day in enumerate(days) if path_exists(spark, f"{target}/version={day}/_SUCCESS")]
    current = spark.read.schema(schema).parquet(f"{target}/version={days[stored[-1]]}") if stored else None
    for day in days[stored[-1] + 1 if stored else 0 :]:
        snapshot = cat.repair_snapshot(legacy.filter(F.col("date") == F.lit(day)))
        path = f"{target}/version={day}"
        cat.merge_snapshot(current, snapshot, day).write.mode("overwrite").parquet(path)
        current = spark.read.schema(schema).parquet(path)
    if current is None:
        return spark.createDataFrame([], schema)
    return current


def catalog_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """From when to when each track's metadata held, from all daily snapshots.

    Snapshots are added one by one, as on each ingestion day; adding one reads
    only that day's rows and the history stored so far.
    """
    target = out or run_dir(spark, "catalog_history")
    snapshots = read_table(spark, tables_dir, "catalog")
    for day in sorted(r.date for r in snapshots.select("date").distinct().collect()):
        history.add_snapshot(spark, target, snapshots.filter(F.col("date") == F.lit(day)), day)
    return history.read_history(spark, target)


def suggest_track_matches(spark: SparkSession, tables_dir: str, max_distance: int = 2) -> DataFrame:
    """For played tracks without metadata, the known track nearest in spelling, to repair typos and stray spaces."""
    return spelling.suggest_matches(read_table(spark, tables_dir, "listens"), read_table(spark, tables_dir, "track_info"), max_distance)


# ---- history pages and the ingestion window --------------------------------


def flatten_play_pages(spark: SparkSession, tables_dir: str, users: list[str] | None = None) -> DataFrame:
    """Play rows of the good pages of all (or the given) users; no time filter."""
    chosen = None
    if users is not None:
        chosen = spark.createDataFrame([(u,) for u in users], "username string")
    return pages.flatten_play_pages(read_table(spark, tables_dir, "play_pages"), chosen)


def failed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least one failed page."""
    return pages.failed_users(read_table(spark, tables_dir, "play_pages"))


def ingest_window(spark: SparkSession, tables_dir: str, as_of: str = INGEST_DAY) -> DataFrame:
    """Good page entries from the checkpoint day's midnight up to as_of's."""
    return batch_plays(spark, tables_dir, as_of)


def late_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good page entries dated before the checkpoint day, with how late they are."""
    last = read_state_day(read_table(spark, tables_dir, "ingest_state"))
    return pages.late_plays(read_table(spark, tables_dir, "play_pages"), last or dt.date(1970, 1, 1))


def read_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The checkpoint day and its UTC midnight, lo (null and 0 without one)."""
    return checkpoint_bounds(read_table(spark, tables_dir, "ingest_state"))


def write_checkpoint(
    spark: SparkSession, tables_dir: str, as_of: str = INGEST_DAY, out: str | None = None
) -> DataFrame:
    """Stores as_of over the landed checkpoint unless that is later; reads it back."""
    target = out or run_dir(spark, "ingest_state")
    current = read_state_day(read_table(spark, tables_dir, "ingest_state"))
    if current is not None:
        store_checkpoint(spark, target, current)
    kept = store_checkpoint(spark, target, parse_day(as_of))
    return spark.read.text(target).where(F.col("value") == format_day(kept))


# ---- DuckDB SQL of the expected results ------------------------------------------------------

_ENTRIES = """
SELECT username, struct_extract(entry, 'artist') AS artist, struct_extract(entry, 'title') AS title,
       struct_extract(entry, 'played_at') AS played_at
FROM (SELECT username, unnest(tracks) AS entry FROM (SELECT DISTINCT * FROM play_pages)
      WHERE username NOT IN (SELECT username FROM play_pages WHERE error IS NOT NULL))
WHERE struct_extract(entry, 'now_playing') IS NOT TRUE"""

_LO = "epoch(DATE '2026-01-24')"
_HI = "epoch(DATE '2026-01-31')"

FLATTEN_PLAY_PAGES_SQL = f"SELECT username, artist, title, played_at AS start_song FROM ({_ENTRIES})"
FAILED_USERS_SQL = "SELECT DISTINCT username FROM play_pages WHERE error IS NOT NULL"
INGEST_WINDOW_SQL = f"""
SELECT username, artist, title, played_at AS start_song FROM ({_ENTRIES})
WHERE played_at >= {_LO} AND played_at < {_HI}"""
LATE_PLAYS_SQL = f"""
SELECT username, artist, title, played_at,
       CAST(DATE '2026-01-24' - (DATE '1970-01-01' + CAST(floor(played_at / 86400) AS INTEGER)) AS INTEGER) AS days_late
FROM ({_ENTRIES}) WHERE played_at < {_LO}"""
READ_CHECKPOINT_SQL = """
SELECT max(strptime(value, '%d-%m-%Y')::DATE) AS last_day,
       coalesce(CAST(epoch(max(strptime(value, '%d-%m-%Y')::DATE)) AS BIGINT), 0) AS lo
FROM ingest_state"""
WRITE_CHECKPOINT_SQL = "SELECT '31-1-2026' AS value"

TRACK_KEYS_SQL = f"""
SELECT DISTINCT artist, title FROM (
  SELECT artist, title FROM ({INGEST_WINDOW_SQL}) UNION ALL SELECT artist, title FROM listens)
WHERE artist IS NOT NULL AND title IS NOT NULL"""

_META = f"""
SELECT artist_key, title_key, artist, title, genre, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_key, title_key ORDER BY duration DESC, genre, artist, title) AS rn
  FROM (SELECT {duck_fold('artist')} AS artist_key, {duck_fold('title')} AS title_key, artist, title,
               coalesce(tags[1], 'no-genre') AS genre, duration FROM track_info))
WHERE rn = 1"""

LOOKUP_TRACKS_SQL = f"""
SELECT s.artist, s.title, m.artist AS canonical_artist, m.title AS canonical_title,
       coalesce(m.genre, 'no-genre') AS genre, coalesce(m.duration, -1) AS duration,
       m.artist IS NOT NULL AS lookup_ok
FROM (SELECT DISTINCT artist, title FROM listens WHERE artist IS NOT NULL AND title IS NOT NULL) s
LEFT JOIN ({_META}) m ON {duck_fold('s.artist')} = m.artist_key AND {duck_fold('s.title')} = m.title_key"""

BUILD_CATALOG_SQL = f"""
WITH spelled AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artist_key, title_key ORDER BY artist, title) AS rn
    FROM (SELECT {duck_fold('artist')} AS artist_key, {duck_fold('title')} AS title_key, artist, title
          FROM ({TRACK_KEYS_SQL})))
  WHERE rn = 1)
SELECT coalesce(m.title, s.title) AS title, coalesce(m.artist, s.artist) AS artist,
       coalesce(m.genre, 'no-genre') AS genre, coalesce(m.duration, -1) AS duration,
       m.artist IS NOT NULL AS lookup_ok
FROM spelled s LEFT JOIN ({_META}) m ON s.artist_key = m.artist_key AND s.title_key = m.title_key"""

CATALOG_ROUNDTRIP_SQL = f"""
SELECT *, DATE '2026-01-31' AS date, 2026 AS year, 1 AS month, 31 AS day FROM ({BUILD_CATALOG_SQL})"""

INDEX_TRACKS_SQL = """
SELECT artist, title,
       CAST(row_number() OVER (ORDER BY artist ASC NULLS FIRST, title ASC NULLS FIRST) AS INTEGER) AS index,
       count(*) OVER () AS total
FROM (SELECT DISTINCT artist, title FROM listens)"""

READ_CATALOG_SNAPSHOT_SQL = "SELECT * FROM catalog WHERE date = DATE '2026-01-23'"


def _repaired_sql(where: str) -> str:
    return f"""
    SELECT title, artist, genre, duration, lookup_ok, artist_key, title_key, date FROM (
      SELECT *, row_number() OVER (
          PARTITION BY date, artist_key, title_key
          ORDER BY NOT lookup_ok, CASE WHEN lookup_ok THEN -duration ELSE 0 END,
                   CASE WHEN lookup_ok THEN genre ELSE '' END, artist, title) AS rn
      FROM (SELECT *, {duck_fold('artist')} AS artist_key, {duck_fold('title')} AS title_key FROM (
              SELECT CASE WHEN duration = -1 THEN artist ELSE title END AS title,
                     CASE WHEN duration = -1 THEN title ELSE artist END AS artist,
                     genre, duration, duration <> -1 AS lookup_ok, date
              FROM catalog WHERE {where})))
    WHERE rn = 1"""


REPAIR_CATALOG_SNAPSHOT_SQL = f"""
SELECT title, artist, genre, duration, lookup_ok FROM ({_repaired_sql("date = DATE '2026-01-24'")})"""

CATALOG_CHANGES_SQL = f"""
SELECT CASE WHEN o.date IS NULL THEN n.artist_key ELSE o.artist_key END AS artist_key,
       CASE WHEN o.date IS NULL THEN n.title_key ELSE o.title_key END AS title_key,
       CASE WHEN o.date IS NULL THEN 'added' WHEN n.date IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.genre AS old_genre, n.genre AS new_genre, o.duration AS old_duration, n.duration AS new_duration
FROM ({_repaired_sql("date = DATE '2026-01-23'")}) o
FULL OUTER JOIN ({_repaired_sql("date = DATE '2026-01-24'")}) n
  ON o.artist_key IS NOT DISTINCT FROM n.artist_key AND o.title_key IS NOT DISTINCT FROM n.title_key
WHERE o.date IS NULL OR n.date IS NULL
   OR o.genre <> n.genre OR o.duration <> n.duration OR o.lookup_ok <> n.lookup_ok"""

UPSERT_CATALOG_SQL = f"""
SELECT title, artist, genre, duration, lookup_ok, date AS updated FROM (
  SELECT *, row_number() OVER (
      PARTITION BY artist_key, title_key
      ORDER BY lookup_ok DESC, CASE WHEN lookup_ok THEN date END DESC, date ASC) AS pick
  FROM ({_repaired_sql("TRUE")}))
WHERE pick = 1"""

CATALOG_HISTORY_SQL = f"""
WITH rows AS (
  SELECT *, dense_rank() OVER (ORDER BY date) AS n FROM ({_repaired_sql("TRUE")})),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY artist_key, title_key, artist, title, genre, duration, lookup_ok ORDER BY date) AS run
  FROM rows)
SELECT artist_key, title_key, artist, title, genre, duration, lookup_ok, min(date) AS valid_from, max(date) AS valid_to
FROM runs GROUP BY artist_key, title_key, artist, title, genre, duration, lookup_ok, run"""
