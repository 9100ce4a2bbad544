"""Hand-written cases for boundaries and decisions: periods, ties, thresholds,
catalog spellings, the friend graph, history pages, sessions and round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tunetrail.functions import epoch_of
from tunetrail.operators import catalog as cat
from tunetrail.operators import charts, genres, graph, pages, periods, sessions
from tunetrail.sources import read_listens, read_report, write_listens, write_report
from tunetrail.sources.checkpoint import read_checkpoint, write_checkpoint

LISTENS = "username string, artist string, title string, start_song long"


def at(day: str, seconds: int = 3600) -> int:
    return epoch_of(day) + seconds


def plays(spark, rows):
    return spark.createDataFrame(rows, LISTENS)


def test_periods_compare_real_dates(spark):
    days = ["2023-12-31", "2024-01-09", "2024-01-23", "2024-01-24", "2024-01-30", "2024-01-31"]
    df = plays(spark, [("u", "a", d, at(d)) for d in days])
    got = {p: sorted(r.title for r in periods.filter_period(df, p, "2024-01-31").collect()) for p in periods.PERIOD_DAYS}
    assert got["daily"] == ["2024-01-30"]
    assert got["weekly"] == ["2024-01-24", "2024-01-30"]
    assert got["monthly"] == ["2024-01-09", "2024-01-23", "2024-01-24", "2024-01-30"]
    assert got["all"] == days[:-1]


def test_month_boundary_and_negative_epoch(spark):
    df = plays(spark, [("u", "a", "x", at("2024-10-01")), ("u", "a", "y", -1)])
    assert periods.filter_date(df, ">=", "2024-09-24").count() == 1
    parts = periods.date_parts(df).filter(F.col("start_song") == -1).first()
    assert parts["date"] == dt.date(1969, 12, 31) and parts["day"] == 31


def test_unknown_comparison_is_an_error(spark):
    with pytest.raises(ValueError):
        periods.filter_date(plays(spark, []), "!=", "2024-01-09")


def test_chart_ties_break_by_artist_then_title(spark):
    rows = [("u", a, t, at("2024-01-30")) for a, t in [("A", "x"), ("a", "x"), ("B", "y")] for _ in range(2)]
    top = charts.track_chart(plays(spark, rows), "daily", "2024-01-31", k=2).collect()
    assert [(r.artist, r.title, r["count"]) for r in top] == [("A", "x", 2), ("B", "y", 2)]


def test_chart_keeps_null_as_its_own_track(spark):
    rows = [("u", None, "x", at("2024-01-30"))] * 3 + [("u", "A", "x", at("2024-01-30"))]
    top = charts.track_chart(plays(spark, rows), "daily", "2024-01-31").collect()
    assert (top[0].artist, top[0]["count"]) == (None, 3)


def _snapshot(spark, rows):
    return spark.createDataFrame(rows, "title string, artist string, genre string, duration long")


def test_genre_threshold_counts_the_genre_not_the_title(spark):
    day = at("2024-01-30")
    rows = [("u", "A", "x", day)] * 6 + [("u", "A", "y", day)] * 5 + [("u", "J", "z", day)] * 10
    cat_rows = _snapshot(spark, [("x", "A", "Rock", 100), ("y", "a", "Rock", 90), ("z", "J", "Jazz", 80)])
    out = genres.genre_plays(plays(spark, rows), genres.current_catalog(cat_rows), "daily", "2024-01-31").collect()
    assert len(out) == 11 and {r.genre for r in out} == {"Rock"} and {r["count"] for r in out} == {11}


def test_catalog_joins_spellings_and_keeps_misses_in_order(spark):
    keys = spark.createDataFrame([("A", "x"), ("a", "X"), ("B", "y"), ("C", "z")], "artist string, title string")
    info = spark.createDataFrame(
        [("A", "x", ["rock", "pop"], 200), ("A", "X", ["pop"], 100), ("B", "y", [], 150), ("B", "y", None, 150)],
        "artist string, title string, tags array<string>, duration long",
    )
    got = {r.title.lower(): r for r in cat.build_catalog(keys, info).collect()}
    assert len(got) == 3
    assert (got["x"].genre, got["x"].duration, got["x"].lookup_ok) == ("rock", 200, True)
    assert got["y"].genre == "no-genre"
    assert (got["z"].artist, got["z"].genre, got["z"].duration, got["z"].lookup_ok) == ("C", "no-genre", -1, False)


def test_repair_unswaps_failed_lookups(spark):
    snap = _snapshot(spark, [("B", "x", "no-genre", -1), ("b", "x", "no-genre", -1), ("y", "A", "rock", 10)])
    got = sorted((r.artist, r.title, r.lookup_ok) for r in cat.repair_snapshot(snap).collect())
    assert got == [("A", "y", True), ("B", "x", False)]


def test_friend_reach_by_depth(spark):
    friends = spark.createDataFrame(
        [("s", "a", 1), ("s", "b", 2), ("a", "c", 1), ("b", "c", 1), ("c", "d", 1), ("d", "a", 1), ("s", "s", 3)],
        "username string, friend string, list_order long",
    )
    links = graph.followed_edges(friends)
    reach = {d: dict(graph.friend_reach(spark, links, ["s"], d).collect()) for d in range(5)}
    assert reach[0] == {"s": 0}
    assert reach[1] == {"s": 0, "a": 1, "b": 1}
    assert reach[2] == {**reach[1], "c": 2}
    assert reach[3] == {**reach[2], "d": 3}
    assert reach[4] == reach[3]


def test_followed_edges_cap_on_distinct_list_order(spark):
    rows = [("o", f"f{i}", i) for i in range(5)] + [("o", "f0", 0), ("o", "tie", 1)]
    friends = spark.createDataFrame(rows, "username string, friend string, list_order long")
    got = {r.friend for r in graph.followed_edges(friends, max_degree=2).collect()}
    assert got == {"f0", "f1", "tie"}


PAGE = "username string, page int, error string, tracks array<struct<artist:string,title:string,played_at:long,now_playing:boolean>>"


def test_pages_drop_now_playing_and_failed_users(spark):
    rows = [
        ("u1", 1, None, [("A", "x", 10, False), ("A", "y", 20, False), ("A", "z", None, True)]),
        ("u1", 1, None, [("A", "x", 10, False), ("A", "y", 20, False), ("A", "z", None, True)]),
        ("u2", 1, None, [("B", "x", 30, False)]),
        ("u2", 2, "timeout", None),
    ]
    pp = spark.createDataFrame(rows, PAGE)
    assert sorted(r.start_song for r in pages.flatten_play_pages(pp).collect()) == [10, 20]
    assert [r.username for r in pages.failed_users(pp).collect()] == ["u2"]


def test_ingest_window_is_half_open(spark):
    lo, hi = pages.window_bounds(dt.date(2024, 1, 24), "2024-01-31")
    df = plays(spark, [("u", "a", "t", s) for s in (lo - 1, lo, hi - 1, hi)])
    assert sorted(r.start_song for r in pages.ingest_window(df, lo, hi).collect()) == [lo, hi - 1]


def test_checkpoint_never_moves_back(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="state-"), "ingest_state")
    assert read_checkpoint(spark, path) is None
    write_checkpoint(spark, path, "2026-01-31")
    write_checkpoint(spark, path, "2026-01-20")
    assert read_checkpoint(spark, path) == dt.date(2026, 1, 31)
    assert spark.read.text(path).first().value == "31-1-2026"


def _session_catalog(spark):
    return genres.current_catalog(_snapshot(spark, [("x", "A", "g", 100), ("y", "A", "g", 200), ("z", "B", "g", 0)]))


SESSION_PLAYS = [
    ("u1", "A", "x", 0), ("u1", "a", "X", 110), ("u1", "A", "y", 200), ("u1", "A", "x", 411),
    ("u1", "A", "x", 500), ("u1", "A", "y", 600), ("u1", "A", "y", 600),
    ("u2", "A", "x", 0), ("u2", "A", "x", 100),
    ("u3", "A", "x", 0), ("u3", "B", "z", 100), ("u3", "A", "x", 250),
]


@pytest.mark.parametrize("bucket_seconds", [86400, 100, 7])
def test_sessions_hand_case(spark, bucket_seconds):
    intervals = sessions.play_intervals(plays(spark, SESSION_PLAYS), _session_catalog(spark))
    kept = sessions.kept_sessions(intervals, bucket_seconds=bucket_seconds).collect()
    got = sorted((r.username, r.start_song, r.session, r.start_after) for r in kept)
    assert got == [
        ("u1", 0, 0, None), ("u1", 110, 0, 10), ("u1", 200, 0, -10),
        ("u1", 500, 2, -11), ("u1", 600, 2, 0),
        ("u2", 0, 0, None), ("u2", 100, 0, 0),
    ]
    second = [r for r in kept if r.username == "u1" and r.start_song == 110][0]
    assert (second.artist, second.title) == ("A", "x")
    dropped = sessions.kept_sessions(intervals, keep_first_play=False, bucket_seconds=bucket_seconds).collect()
    assert sorted((r.username, r.start_song) for r in dropped) == [("u1", 110), ("u1", 200), ("u1", 500), ("u1", 600)]


def test_sessions_do_not_depend_on_bucket_size(spark, sf01):
    from tunetrail.plans.genres import run_catalog
    from tunetrail.sources import read_table

    intervals = sessions.play_intervals(read_table(spark, sf01, "listens"), run_catalog(spark, sf01))
    cols = ["username", "session", "start_song", "artist", "title", "start_after"]
    day = sessions.kept_sessions(intervals).select(*cols)
    hour = sessions.kept_sessions(intervals, bucket_seconds=86400).select(*cols)
    assert day.exceptAll(hour).isEmpty() and hour.exceptAll(day).isEmpty()


def test_play_log_round_trip_keeps_awkward_values(spark):
    # Made-up rows with awkward values: a digits-only username and odd titles.
    rows = [("007", "A|B", ' "quoted" | pipe ', at("2024-01-30")), ("007", None, "", at("2024-01-29"))]
    path = os.path.join(tempfile.mkdtemp(prefix="log-"), "listens")
    write_listens(plays(spark, rows), path)
    write_listens(plays(spark, rows[:1]), path)
    back = [tuple(r) for r in read_listens(spark, path).select("username", "artist", "title", "start_song").collect()]
    assert sorted(back, key=str) == sorted(rows, key=str)


def test_report_round_trip_keeps_awkward_values(spark):
    from pyspark.sql import types as T

    # Made-up report rows whose values stress the CSV writer.
    rows = [(" pipe | title ", 3, "r&b/soul"), ('say "hi"', 2, " rock "), ("", 1, "a=b"), (None, 1, "x")]
    df = spark.createDataFrame(rows, "title string, count long, genre string")
    root = os.path.join(tempfile.mkdtemp(prefix="report-"), "genres")
    write_report(df, root, "2024-01-31", partition_by=("genre",))
    write_report(df, root, "2024-01-31", partition_by=("genre",))
    schema = T.StructType([T.StructField("title", T.StringType()), T.StructField("count", T.LongType())])
    back = read_report(spark, root, schema, {"data": T.DateType(), "genre": T.StringType()})
    got = [(r.title, r["count"], r.genre) for r in back.collect()]
    assert sorted(rows, key=str) == sorted(got, key=str)


def test_co_listened_pairs_do_not_depend_on_block_size(spark, sf01):
    from tunetrail.plans.genres import run_catalog
    from tunetrail.sources import read_table

    intervals = sessions.play_intervals(read_table(spark, sf01, "listens"), run_catalog(spark, sf01))
    kept = sessions.kept_sessions(intervals)
    whole = sessions.co_listened_tracks(kept)
    split = sessions.co_listened_tracks(kept, block_size=2)
    assert whole.count() > 0
    assert whole.exceptAll(split).isEmpty() and split.exceptAll(whole).isEmpty()


def test_results_do_not_depend_on_row_order_or_partitions(spark, sf01):
    from tunetrail.plans.genres import run_catalog
    from tunetrail.sources import read_table

    listens = read_table(spark, sf01, "listens")
    shuffled = listens.withColumn("_r", F.rand(seed=5)).repartition(13, "_r").sortWithinPartitions("_r").drop("_r")
    catalog_rows = run_catalog(spark, sf01)
    for make in (
        lambda df: sessions.listening_sessions(df, catalog_rows),
        lambda df: charts.track_chart(df, "monthly", "2026-01-24"),
        lambda df: charts.user_top_tracks(df),
    ):
        a, b = make(listens), make(shuffled)
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_larger_session_threshold_matches_a_direct_count(spark, sf01):
    from pyspark.sql import Window

    from tunetrail.plans.genres import run_catalog
    from tunetrail.sources import read_table

    intervals = sessions.play_intervals(read_table(spark, sf01, "listens"), run_catalog(spark, sf01))
    cols = ["username", "session", "start_song", "artist", "title"]
    for keep in (True, False):
        rows = sessions.sessionize(intervals)
        if not keep:
            rows = rows.filter(F.col("start_after").isNotNull())
        size = F.count("*").over(Window.partitionBy("username", "session"))
        want = rows.withColumn("n", size).filter(F.col("n") > 3).select(*cols)
        got = sessions.kept_sessions(intervals, more_than=3, keep_first_play=keep).select(*cols)
        assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()


def test_lookup_service_path_turns_failures_into_misses(spark):
    keys = spark.createDataFrame([("A", "x"), ("a", "X"), ("B", "y"), ("C", "z")], "artist string, title string")

    def lookup(artist, title):
        # A made-up service: it knows two tracks and fails on anything else.
        known = {("a", "x"): ("A", "X!", ["rock"], 200), ("b", "y"): ("B", "y", [], 90)}
        return known[(artist.lower(), title.lower())]

    root = os.path.join(tempfile.mkdtemp(prefix="lookup-"), "catalog")
    got = {r.artist.lower(): r for r in cat.lookup_and_persist(spark, keys, lookup, root, partitions=2, pause_s=0).collect()}
    assert len(got) == 3
    assert (got["a"].title, got["a"].genre, got["a"].duration, got["a"].lookup_ok) == ("X!", "rock", 200, True)
    assert (got["b"].genre, got["b"].lookup_ok) == ("no-genre", True)
    assert (got["c"].artist, got["c"].title, got["c"].duration, got["c"].lookup_ok) == ("C", "z", -1, False)


def test_merging_a_snapshot_twice_changes_nothing(spark, sf01):
    from tunetrail.sources import read_table

    legacy = read_table(spark, sf01, "catalog")
    day = dt.date(2026, 1, 23)
    snapshot = cat.repair_snapshot(legacy.filter(F.col("date") == F.lit(day)))
    once = cat.merge_snapshot(None, snapshot, day)
    twice = cat.merge_snapshot(once, snapshot, day)
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()
    later = cat.merge_snapshot(once, cat.repair_snapshot(legacy.filter(F.col("date") == F.lit(dt.date(2026, 1, 24)))), dt.date(2026, 1, 24))
    failed_kept = later.filter(~F.col("lookup_ok")).join(once.filter(F.col("lookup_ok")).select("artist", "title"), ["artist", "title"], "left_semi")
    assert failed_kept.isEmpty()
