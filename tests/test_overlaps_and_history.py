"""Simultaneous plays, the catalog's history, the year in review and shared taste, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tunetrail.operators import catalog_history as history
from tunetrail.operators.catalog import repair_snapshot
from tunetrail.operators.compatibility import friend_compatibility
from tunetrail.operators.genres import current_catalog, join_catalog
from tunetrail.operators.overlaps import simultaneous_plays
from tunetrail.operators.periods import filter_period
from tunetrail.plans import catalog as catalog_plans
from tunetrail.plans.approx import heavy_tracks
from tunetrail.sources import run_dir
from tunetrail.sources.checkpoint import read_checkpoint, write_checkpoint


@pytest.mark.parametrize("slice_seconds", [7, 3600])
def test_simultaneous_plays_match_a_count_of_every_second(spark, slice_seconds):
    rng = random.Random(slice_seconds)
    plays = [(rng.choice(["shared", "shared", "a", "b"]), s := rng.randrange(-50, 400), s + rng.randrange(1, 40)) for _ in range(80)]
    plays += [("neat", i * 10, i * 10 + 10) for i in range(5)] + [("once", 5, 2000)]
    got = {r.username: tuple(r)[1:] for r in simultaneous_plays(spark.createDataFrame(plays, "username string, start_song long, end_song long"), slice_seconds).collect()}
    want = {}
    for user in {p[0] for p in plays}:
        own = [p[1:] for p in plays if p[0] == user]
        running = {t: sum(s <= t < e for s, e in own) for t in range(-50, 2000)}
        peak = max(running.values())
        want[user] = (len(own), peak, min(t for t, n in running.items() if n == peak), sum(n >= 2 for n in running.values()))
    assert got == want


def _snapshots(rng: random.Random) -> dict[dt.date, list[tuple]]:
    """Made-up daily catalogs; failed lookups are stored with swapped names."""
    days, rows = {}, {}
    for n in range(5):
        for i in range(12):
            if rng.random() < 0.4:
                name = (f"T{i}", rng.choice([f"A{i}", f"a{i}"]) if i else None)
                rows[i] = rng.choice([None, (*name, "rock", rng.randrange(3)), (*name[::-1], "no-genre", -1)])
        days[dt.date(2026, 1, 1 + 2 * n)] = [r for r in rows.values() if r] * rng.choice([1, 2])
    return days


CATALOG = "title string, artist string, genre string, duration long"


def test_history_gives_back_every_snapshot_and_adds_days_by_themselves(spark):
    root = run_dir(spark, "history")
    days = _snapshots(random.Random(3))
    repaired = {}
    for day, rows in days.items():
        snapshot = spark.createDataFrame(rows, CATALOG)
        history.add_snapshot(spark, root, snapshot, day)
        repaired[day] = {tuple(r) for r in repair_snapshot(snapshot).select(*history.VALUES).collect()}
    history.add_snapshot(spark, root, spark.createDataFrame(days[day], CATALOG), day)  # the last day again
    rows = history.read_history(spark, root).collect()
    for day, want in repaired.items():
        assert {tuple(r[v] for v in history.VALUES) for r in rows if r.valid_from <= day <= r.valid_to} == want
    order = list(days)
    for a in rows:  # runs are as long as they can be
        for b in rows:
            same = all(a[c] == b[c] for c in ["artist_key", "title_key", *history.VALUES])
            assert not (same and a.valid_to != order[-1] and order[order.index(a.valid_to) + 1] == b.valid_from)
    with pytest.raises(ValueError, match="goes on to"):
        history.add_snapshot(spark, root, spark.createDataFrame([], CATALOG), order[0])


def test_an_unfinished_day_does_not_count(spark):
    root = run_dir(spark, "history")
    first, second = spark.createDataFrame([("T", "A", "rock", 1)], CATALOG), spark.createDataFrame([("T", "A", "jazz", 1)], CATALOG)
    history.add_snapshot(spark, root, first, "2026-01-01")
    history.add_snapshot(spark, root, second, "2026-01-02")
    history._mark(spark, root, dt.date(2026, 1, 2), done=False)  # as if replacing the day had stopped
    (row,) = history.read_history(spark, root).collect()
    assert (row.genre, row.valid_to) == ("rock", dt.date(2026, 1, 1))
    history.add_snapshot(spark, root, second, "2026-01-02")
    assert history.read_history(spark, root).count() == 2


def test_a_checkpoint_is_never_without_a_day(spark):
    path = run_dir(spark, "state")
    assert read_checkpoint(spark, path) is None
    for day in ("2026-01-30", "2026-01-31", "2026-01-31", "2026-01-02"):
        write_checkpoint(spark, path, day)
    assert read_checkpoint(spark, path) == dt.date(2026, 1, 31)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["30-1-2026", "31-1-2026"]  # earlier days stay readable


def test_a_hot_track_is_split_over_tasks(spark):
    catalog = current_catalog(spark.createDataFrame([(f"T{i}", f"A{i % 2}", "rock", 60) for i in range(200)], CATALOG))
    title = F.when(F.col("id") % 2 == 0, "t1").otherwise(F.concat(F.lit("t"), (F.col("id") % 200).cast("string")))
    plays = spark.range(0, 60_000, 1, 8).select(F.lit("u").alias("username"), F.concat(F.lit("a"), (F.substring(title, 2, 3).cast("int") % 2).cast("string")).alias("artist"), title.alias("title"), F.col("id").alias("start_song"))
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        joined = join_catalog(plays, catalog)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_both_directions_of_a_link_agree(spark):
    plays = [("u", "A", "x", 1), ("u", "a", "x", 2), ("u", "B", "x", 3), ("v", "a", "y", 4), ("v", "a", "y", 4), ("v", None, "y", 5), ("w", "C", "z", 6)]
    links = [("u", "v"), ("v", "u"), ("u", "v"), ("u", "u"), ("w", "u"), ("w", "nobody")]
    got = friend_compatibility(spark.createDataFrame(links, "username string, friend string"), spark.createDataFrame(plays, "username string, artist string, title string, start_song long"))
    rows = {r[:2]: tuple(r[2:]) for r in got.collect()}
    assert rows.keys() == {("u", "v"), ("v", "u"), ("w", "u")}
    assert rows["u", "v"] == rows["v", "u"] == (pytest.approx(2 / 5**0.5), 1, "a")
    assert rows["w", "u"] == (0.0, 0, None)


def test_heavy_tracks_stay_within_bounds_when_tracks_outnumber_the_sketch(spark):
    """Half of the plays fall on 20 tracks, the others each on a track of its own."""
    title = F.when(F.col("id") % 2 == 0, (F.col("id") % 40).cast("string")).otherwise(F.concat(F.lit("x"), F.col("id").cast("string")))
    plays = spark.range(0, 400_000, 1, 8).select(F.when(F.col("id") % 40 > 0, "A").alias("artist"), title.alias("title"))
    got = {(r.artist, r.title): r.plays for r in heavy_tracks(plays, 0.02).collect()}
    assert got.keys() == {("A" if i else None, str(i)) for i in range(0, 40, 2)}
    assert all(10_000 <= n <= 10_500 for n in got.values())


def test_the_current_catalog_merges_only_newer_snapshots(spark, tmp_path):
    schema = f"{CATALOG}, date date, year int, month int, day int"
    day = lambda n: (dt.date(2026, 1, n), 2026, 1, n)
    rows = [("T", "A", "rock", 1, *day(1)), ("T", "A", "jazz", 1, *day(2))]
    tables, out = str(tmp_path / "tables"), str(tmp_path / "current")

    def merged(rows):
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{tables}/catalog.parquet")
        return [(r.genre, r.updated.day) for r in catalog_plans.upsert_catalog(spark, tables, out).collect()]

    assert merged(rows) == [("jazz", 2)]
    # the stored days are not merged again: their rows, changed here, have no effect
    assert merged([("T", "A", "changed", 1, *day(1)), ("U", "A", "changed", 1, *day(2)), ("V", "A", "pop", 1, *day(3))]) in ([("jazz", 2), ("pop", 3)], [("pop", 3), ("jazz", 2)])
