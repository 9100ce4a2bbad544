"""The daily ingestion job and the play-log upkeep queries.

Ingestion picks listeners from the friend graph, lands their new plays of
the window [checkpoint day, run day), rebuilds the catalog snapshot from the
batch and all history, and only then advances the checkpoint. Every write
replaces what it covers (the run day's snapshot, the days of the batch), so
a rerun after a crash ends in the same state as one clean run.

A store root holds `listens/` (partitioned by date), `catalog/`
(partitioned by year, month, day), `track_keys/` and `failed_users/` (one
folder per run day) and `ingest_state` (one text line).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunetrail.functions import parse_day
from tunetrail.operators import catalog as cat
from tunetrail.operators import graph, pages, playlog
from tunetrail.plans.catalog import _ENTRIES, _HI, _LO, INGEST_DAY
from tunetrail.plans.graph import DEFAULT_SEEDS, SELECT_USERS_SQL
from tunetrail.sources import (
    path_exists,
    read_checkpoint,
    read_listens,
    read_state_day,
    read_table,
    run_dir,
    schemas,
    write_catalog,
    write_checkpoint,
    write_listens,
)
from tunetrail.sources.storage import reliable_checkpoint

FAILED_USER = "username string, data date"


@dataclass
class IngestResult:
    """What one run did: its window, listeners, failed users and store paths."""

    lo: int
    hi: int
    users: DataFrame
    failed_users: DataFrame
    listens_path: str
    catalog_path: str
    state_path: str


def ingest(
    spark: SparkSession,
    play_pages: DataFrame,
    friends: DataFrame,
    track_info: DataFrame,
    root: str,
    as_of: str | dt.date,
    seeds: Iterable[str] = DEFAULT_SEEDS,
    depth: int = 2,
    limit: int = 150,
    max_degree: int = 200,
    history: DataFrame | None = None,
    full_refresh: bool = False,
    users: DataFrame | None = None,
) -> IngestResult:
    """Runs one daily ingestion into the store at root.

    history, if given, is play history kept outside the store (an older
    log); the store's own play log is always part of the history. Users
    whose pages failed are stored under failed_users/data=<run day>, from
    where retry_failed_users lands their plays later. users, if given, are
    the listeners to land, instead of those chosen from the friend graph.

    The catalog covers every spelling of the batch and of all history. The
    spellings are kept in the store (track_keys/as_of=<run day>), so a run
    reads the previous run's set and adds its batch instead of scanning the
    whole play log; the first run, or full_refresh, scans the history.
    """
    listens_path, catalog_path, state_path = f"{root}/listens", f"{root}/catalog", f"{root}/ingest_state"
    last = _window_start(spark, f"{root}/run_windows/{parse_day(as_of).isoformat()}", read_checkpoint(spark, state_path))
    lo, hi = pages.window_bounds(last, as_of)

    if users is None:
        reach = graph.friend_reach(spark, graph.followed_edges(friends, max_degree), seeds, depth)
        users = graph.select_users(reach, limit)
    failed = pages.failed_users(play_pages.join(users.select("username"), "username", "left_semi"))
    batch = pages.ingest_window(pages.flatten_play_pages(play_pages, users), lo, hi)

    keys = _run_keys(spark, root, batch, listens_path, history, as_of, full_refresh)
    snapshot = cat.build_catalog(keys, track_info)
    write_catalog(snapshot, catalog_path, as_of)
    # without a checkpoint, or after a retry, the days of the window may hold plays of others, which must stay
    if path_exists(spark, listens_path) and (last is None or path_exists(spark, f"{root}/retried_users")):
        playlog.merge_plays(spark, listens_path, batch)
    else:
        write_listens(batch, listens_path)
    failed.write.mode("overwrite").parquet(f"{root}/failed_users/data={parse_day(as_of).isoformat()}")
    write_checkpoint(spark, state_path, as_of)
    return IngestResult(lo, hi, users, failed, listens_path, catalog_path, state_path)


def _window_start(spark: SparkSession, path: str, checkpoint: dt.date | None) -> dt.date | None:
    """Where this run day's window starts: stored by its first run, so that a rerun covers the same days."""
    if path_exists(spark, f"{path}/_SUCCESS"):
        stored = spark.read.text(path).first()
        return parse_day(stored["value"]) if stored and stored["value"] else None
    day = checkpoint.isoformat() if checkpoint else ""
    spark.createDataFrame([(day,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return checkpoint


def waiting_users(spark: SparkSession, root: str) -> DataFrame:
    """Listeners whose plays are still missing, with the run day (data) that missed them."""
    waiting = spark.read.schema(FAILED_USER).parquet(f"{root}/failed_users")
    if path_exists(spark, f"{root}/retried_users"):
        waiting = waiting.join(spark.read.schema(FAILED_USER).parquet(f"{root}/retried_users"), ["username", "data"], "left_anti")
    return waiting


def retry_failed_users(spark: SparkSession, root: str, play_pages: DataFrame) -> None:
    """Lands the plays that earlier runs missed because a page of their listener failed.

    play_pages is a later fetch. For every waiting listener whose pages all
    succeed now, the plays in the windows of the failed runs are merged into the
    play log, and the listener is taken off the list (retried_users holds those
    done); others wait for the next retry. A play is never stored twice, so a
    retry that stopped halfway can be repeated. The checkpoint stays as it is.
    The plays' track spellings are kept beside those of the runs, for the next
    catalog.
    """
    answered = play_pages.select("username").distinct().join(pages.failed_users(play_pages), "username", "left_anti")
    failed = reliable_checkpoint(spark, waiting_users(spark, root).join(answered, "username", "left_semi"))
    run_day = F.regexp_extract("_metadata.file_path", r"run_windows/([0-9-]+)/", 1).cast("date")
    starts = spark.read.text(f"{root}/run_windows/*").select(run_day.alias("data"), F.col("value").try_cast("date").alias("start"))
    windows = failed.join(starts, "data").select(
        F.col("username").alias("failed_user"),
        F.coalesce(F.unix_date("start").cast("long") * 86400, F.lit(0)).alias("lo"),
        (F.unix_date("data").cast("long") * 86400).alias("hi"),
    )
    plays = pages.flatten_play_pages(play_pages, failed)
    in_window = (F.col("username") == F.col("failed_user")) & (F.col("start_song") >= F.col("lo")) & (F.col("start_song") < F.col("hi"))
    missed = plays.join(windows, in_window, "left_semi")
    kept = f"{root}/track_keys/retried"
    keys = missed.select("artist", "title").distinct()
    if path_exists(spark, kept):
        keys = keys.subtract(_read_keys(spark, kept))
    keys.write.mode("append").parquet(kept)
    playlog.merge_plays(spark, f"{root}/listens", missed)
    failed.write.mode("append").parquet(f"{root}/retried_users")


def _read_keys(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("artist string, title string").parquet(path)


def _run_keys(
    spark: SparkSession,
    root: str,
    batch: DataFrame,
    listens_path: str,
    history: DataFrame | None,
    as_of: str | dt.date,
    full_refresh: bool,
) -> DataFrame:
    """The track spellings of this run, stored under track_keys/as_of=<day> and read back."""
    day = parse_day(as_of)
    keys_root = f"{root}/track_keys"
    earlier = [] if full_refresh else _stored_key_days(spark, keys_root, day)
    if earlier:
        previous = _read_keys(spark, f"{keys_root}/as_of={earlier[-1].isoformat()}")
        if path_exists(spark, f"{keys_root}/retried"):
            previous = previous.unionByName(_read_keys(spark, f"{keys_root}/retried"))
        keys = cat.track_keys(batch, previous)
    else:
        stored = read_listens(spark, listens_path).select(*playlog.PLAY_COLUMNS)
        past = stored if history is None else stored.unionByName(history.select(*playlog.PLAY_COLUMNS))
        keys = cat.track_keys(batch, past)
    target = f"{keys_root}/as_of={day.isoformat()}"
    keys.write.mode("overwrite").parquet(target)
    return _read_keys(spark, target)


def _stored_key_days(spark: SparkSession, keys_root: str, before: dt.date) -> list[dt.date]:
    """Run days with a stored key set, earlier than `before`, in order."""
    if not path_exists(spark, keys_root):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(keys_root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    days = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("as_of="):
            d = parse_day(name[len("as_of="):])
            if d < before:
                days.append(d)
    return sorted(days)


def _inputs(spark: SparkSession, tables_dir: str) -> dict:
    return {
        "play_pages": read_table(spark, tables_dir, "play_pages"),
        "friends": read_table(spark, tables_dir, "friends"),
        "track_info": read_table(spark, tables_dir, "track_info"),
    }


def _new_store(spark: SparkSession, tables_dir: str, name: str, with_state: bool = True) -> str:
    """A fresh store whose checkpoint starts from the landed ingestion state."""
    root = run_dir(spark, name)
    if with_state:
        day = read_state_day(read_table(spark, tables_dir, "ingest_state"))
        if day is not None:
            write_checkpoint(spark, f"{root}/ingest_state", day)
    return root


def _landed(spark: SparkSession, root: str) -> DataFrame:
    return read_listens(spark, f"{root}/listens").select(*schemas.DATED_LISTENS.fieldNames())


def ingest_daily(spark: SparkSession, tables_dir: str, as_of: str = INGEST_DAY) -> DataFrame:
    """One daily ingestion; returns the plays it landed, read back from the store."""
    root = _new_store(spark, tables_dir, "ingest")
    ingest(spark, **_inputs(spark, tables_dir), root=root, as_of=as_of, history=read_table(spark, tables_dir, "listens"))
    return _landed(spark, root)


def ingest_rerun_same_day(spark: SparkSession, tables_dir: str, as_of: str = INGEST_DAY) -> DataFrame:
    """Two ingestions for one run day, as after a crash; the log holds each play once."""
    root = _new_store(spark, tables_dir, "ingest")
    history = read_table(spark, tables_dir, "listens")
    for _ in range(2):
        ingest(spark, **_inputs(spark, tables_dir), root=root, as_of=as_of, history=history)
    return _landed(spark, root)


def ingest_first_run(spark: SparkSession, tables_dir: str, as_of: str = INGEST_DAY) -> DataFrame:
    """The first ingestion into an empty store: no checkpoint and no earlier log."""
    root = _new_store(spark, tables_dir, "ingest", with_state=False)
    ingest(spark, **_inputs(spark, tables_dir), root=root, as_of=as_of)
    return _landed(spark, root)


def ingest_catch_up(
    spark: SparkSession, tables_dir: str, run_days: tuple[str, ...] = ("2026-01-27", INGEST_DAY)
) -> DataFrame:
    """Consecutive ingestions; together they land what one run over the joint window lands."""
    root = _new_store(spark, tables_dir, "ingest")
    history = read_table(spark, tables_dir, "listens")
    for day in run_days:
        ingest(spark, **_inputs(spark, tables_dir), root=root, as_of=day, history=history)
    return _landed(spark, root)


# ---- play-log upkeep -----------------------------------------------------------


def write_play_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The play log written partitioned by UTC date and read back with its declared schema."""
    target = out or run_dir(spark, "listens")
    write_listens(read_table(spark, tables_dir, "listens"), target)
    return read_listens(spark, target).select(*schemas.DATED_LISTENS.fieldNames())


def dedup_play_log(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The play log rewritten without repeated rows, read back."""
    target = out or run_dir(spark, "listens")
    write_listens(playlog.dedup_plays(read_table(spark, tables_dir, "listens"), by_time=True), target, by_time=True)
    return read_listens(spark, target).select(*playlog.PLAY_COLUMNS)


def merge_new_plays(spark: SparkSession, tables_dir: str, as_of: str = INGEST_DAY, out: str | None = None) -> DataFrame:
    """The de-duplicated log with the window's new plays merged into the days they touch."""
    from tunetrail.plans.catalog import batch_plays

    target = out or run_dir(spark, "listens")
    write_listens(playlog.dedup_plays(read_table(spark, tables_dir, "listens"), by_time=True), target, by_time=True)
    playlog.merge_plays(spark, target, batch_plays(spark, tables_dir, as_of))
    return read_listens(spark, target).select(*playlog.PLAY_COLUMNS)


def validate_listens(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every stored play with its problem; valid rows go to a clean log, the
    others with their problem to a quarantine table. Returns both read back."""
    target = out or run_dir(spark, "validated")
    checked = playlog.validate_listens(read_table(spark, tables_dir, "listens"))
    write_listens(checked.filter(F.col("problem").isNull()), f"{target}/clean")
    checked.filter(F.col("problem").isNotNull()).write.mode("overwrite").parquet(f"{target}/quarantine")
    clean = read_listens(spark, f"{target}/clean").select(*playlog.PLAY_COLUMNS).withColumn(
        "problem", F.lit(None).cast("string")
    )
    held = spark.read.schema(schemas.with_field(schemas.LISTENS, "problem", T.StringType())).parquet(f"{target}/quarantine")
    return clean.unionByName(held)


# ---- DuckDB SQL of the expected results ------------------------------------------------------

_PLAY_LOG = """
SELECT username, artist, title, start_song,
       DATE '1970-01-01' + CAST(floor(start_song / 86400) AS INTEGER) AS date"""

WRITE_PLAY_LOG_SQL = f"""
SELECT username, artist, title, start_song, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
FROM ({_PLAY_LOG} FROM listens)"""

DEDUP_PLAY_LOG_SQL = "SELECT DISTINCT username, artist, title, start_song FROM listens"

VALIDATE_LISTENS_SQL = """
SELECT username, artist, title, start_song,
       CASE WHEN start_song < 0 THEN 'placeholder'
            WHEN artist IS NULL OR regexp_matches(artist, '^\\s*$') THEN 'missing_artist'
            WHEN title IS NULL OR regexp_matches(title, '^\\s*$') THEN 'missing_title' END AS problem
FROM listens"""


def _landed_sql(lo: str, hi: str) -> str:
    return f"""
    SELECT username, artist, title, played_at AS start_song, date,
           CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day
    FROM (SELECT *, DATE '1970-01-01' + CAST(floor(played_at / 86400) AS INTEGER) AS date FROM ({_ENTRIES}))
    WHERE username IN (SELECT username FROM ({SELECT_USERS_SQL})) AND played_at >= {lo} AND played_at < {hi}"""


INGEST_DAILY_SQL = _landed_sql(_LO, _HI)
INGEST_RERUN_SAME_DAY_SQL = INGEST_DAILY_SQL
INGEST_CATCH_UP_SQL = INGEST_DAILY_SQL
INGEST_FIRST_RUN_SQL = _landed_sql("0", _HI)

MERGE_NEW_PLAYS_SQL = f"""
SELECT DISTINCT username, artist, title, start_song FROM (
  SELECT username, artist, title, start_song FROM listens
  UNION ALL
  SELECT username, artist, title, played_at FROM ({_ENTRIES}) WHERE played_at >= {_LO} AND played_at < {_HI})"""
