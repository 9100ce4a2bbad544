"""Streams over several arrivals and restarts; report jobs and the daily sequence."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tunetrail.plans import models
from tunetrail.plans import ingestion as ingestion_plans
from tunetrail.sources import read_table

PAGE = "username string, page int, error string, tracks array<struct<artist:string,title:string,played_at:long,now_playing:boolean>>"
LISTENS = "username string, artist string, title string, start_song long"


ENTRY = pa.struct([("artist", pa.string()), ("title", pa.string()), ("played_at", pa.int64()), ("now_playing", pa.bool_())])
ARROW = {
    PAGE: pa.schema([("username", pa.string()), ("page", pa.int32()), ("error", pa.string()), ("tracks", pa.list_(ENTRY))]),
    LISTENS: pa.schema([("username", pa.string()), ("artist", pa.string()), ("title", pa.string()), ("start_song", pa.int64())]),
}


def _land(spark, rows, schema, folder, name):
    """Lands one file of rows in the stream's source folder, as an upstream writer would."""
    arrow = ARROW[schema]
    columns = list(zip(*rows))
    data = {}
    for field, values in zip(arrow, columns):
        if field.name == "tracks":
            values = [None if v is None else [dict(zip(ENTRY.names, e)) for e in v] for v in values]
        data[field.name] = list(values)
    pq.write_table(pa.table(data, schema=arrow), os.path.join(folder, f"{name}.parquet"))


def test_taste_clusters_cover_every_matched_listener(spark, sf01):
    clusters = models.listener_taste_clusters(spark, sf01, k=4)
    rows = clusters.collect()
    assert len({r.username for r in rows}) == len(rows)
    assert all(0 <= r.cluster < 4 and r.top_genre for r in rows)


def test_ingestion_reruns_and_catch_up_agree(spark, sf01):
    once = ingestion_plans.ingest_daily(spark, sf01)
    twice = ingestion_plans.ingest_rerun_same_day(spark, sf01)
    split = ingestion_plans.ingest_catch_up(spark, sf01)
    for other in (twice, split):
        assert once.exceptAll(other).isEmpty() and other.exceptAll(once).isEmpty()
    listens = read_table(spark, sf01, "listens")
    assert once.filter(F.col("start_song") >= F.lit(1769817600)).isEmpty()
    assert listens.count() > 0


def test_stored_track_keys_give_the_catalog_of_a_full_scan(spark, sf01):
    from tunetrail.sources import read_catalog

    history = read_table(spark, sf01, "listens")
    kept_keys = ingestion_plans._new_store(spark, sf01, "ingest")
    rescanned = ingestion_plans._new_store(spark, sf01, "ingest")
    for day in ("2026-01-27", "2026-01-31"):
        inputs = ingestion_plans._inputs(spark, sf01)
        ingestion_plans.ingest(spark, **inputs, root=kept_keys, as_of=day, history=history)
        ingestion_plans.ingest(spark, **inputs, root=rescanned, as_of=day, history=history, full_refresh=True)
    a = read_catalog(spark, f"{kept_keys}/catalog", "2026-01-31")
    b = read_catalog(spark, f"{rescanned}/catalog", "2026-01-31")
    assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_backfill_replaces_emptied_dates_and_returns_its_range_only(spark, tmp_path):
    from tunetrail.plans import charts

    day, out = 86_400, str(tmp_path / "charts")
    for name, plays in (("full", [("u", "A", "x", 100 * day), ("u", "A", "x", 109 * day)]), ("less", [("u", "A", "x", 109 * day)])):
        (tmp_path / name).mkdir()
        _land(spark, plays, LISTENS, str(tmp_path / name), "listens")
    dates = [(dt.date(1970, 1, 1) + dt.timedelta(days=n)).isoformat() for n in (101, 107, 112)]
    assert charts.backfill_charts(spark, str(tmp_path / "full"), dates[0], dates[2], out=out).count() == 10
    assert charts.backfill_charts(spark, str(tmp_path / "less"), dates[0], dates[1], out=out).count() == 0
    assert charts.backfill_charts(spark, str(tmp_path / "less"), dates[0], dates[2], out=out).count() == 3


def test_a_rerun_covers_the_same_window_and_keeps_the_catalog(spark, sf01):
    from tunetrail.sources import read_catalog

    history = read_table(spark, sf01, "listens")
    root = ingestion_plans._new_store(spark, sf01, "ingest")
    seen = []
    for day in ("2026-01-27", "2026-01-31", "2026-01-31"):
        result = ingestion_plans.ingest(spark, **ingestion_plans._inputs(spark, sf01), root=root, as_of=day, history=history)
        plays = {tuple(r) for r in ingestion_plans._landed(spark, root).collect()}
        seen.append((result[:2] if isinstance(result, tuple) else (result.lo, result.hi), plays, {tuple(r) for r in read_catalog(spark, f"{root}/catalog", day).collect()}))
    assert seen[1] == seen[2]
    assert seen[1][0][0] < seen[1][0][1]


def test_retry_lands_the_plays_of_failed_users_once(spark, sf01):
    inputs = ingestion_plans._inputs(spark, sf01)
    later = inputs["play_pages"].filter("error IS NULL")  # made up: a second fetch in which every page succeeds
    retried, whole = (ingestion_plans._new_store(spark, sf01, "ingest") for _ in range(2))
    ingestion_plans.ingest(spark, **inputs, root=retried, as_of="2026-01-31")
    before = set(map(tuple, ingestion_plans._landed(spark, retried).collect()))
    ingestion_plans.ingest(spark, **inputs | {"play_pages": later}, root=whole, as_of="2026-01-31")
    expected = set(map(tuple, ingestion_plans._landed(spark, whole).collect()))
    counts = []
    for _ in range(2):
        ingestion_plans.retry_failed_users(spark, retried, later)
        rows = list(map(tuple, ingestion_plans._landed(spark, retried).collect()))
        assert set(rows) == expected > before
        counts.append(len(rows))
    assert counts[0] == counts[1]
    assert not spark.read.parquet(f"{retried}/failed_users").isEmpty() and ingestion_plans.waiting_users(spark, retried).isEmpty()
