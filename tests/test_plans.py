"""Physical plan checks: pushdown, pruning, top-k and partial limits."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile
from tunetrail.operators import catalog as cat
from tunetrail.operators.charts import period_charts, weekly_charts
from tunetrail.plans import catalog, charts, genres
from tunetrail.sources import read_catalog, read_table, write_catalog


def shuffled_by(df, *names: str) -> bool:
    """Whether the plan deals rows by all of these columns together."""
    return any("hashpartitioning" in line and all(f"{name}#" in line for name in names) for line in plan(df).splitlines())


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_period_filter_reaches_the_parquet_reader(spark, sf01):
    text = plan(charts.track_chart_weekly(spark, sf01))
    assert "GreaterThanOrEqual(start_song," in text and "LessThan(start_song," in text
    assert "TakeOrderedAndProject" in text
    assert "partial_count" in text


def test_chart_scan_reads_only_needed_columns(spark, sf01):
    text = plan(charts.track_chart_all(spark, sf01))
    assert "ReadSchema: struct<artist:string,title:string,start_song:bigint>" in text


def test_per_listener_top_k_limits_before_the_shuffle(spark, sf01):
    text = plan(charts.user_top_tracks(spark, sf01))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_dense_numbering_windows_per_range_partition(spark, sf01):
    text = plan(cat.index_tracks(read_table(spark, sf01, "listens")))
    assert "windowspecdefinition(_part" in text


def test_snapshot_read_prunes_partitions(spark, sf01):
    root = os.path.join(tempfile.mkdtemp(prefix="snap-"), "catalog")
    write_catalog(catalog.build_catalog(spark, sf01), root, "2026-01-31")
    text = plan(read_catalog(spark, root, "2026-01-31"))
    assert "PartitionFilters: [" in text and "(year#" in text


def test_daily_counts_spread_over_run_dates_without_a_shuffle(spark, sf01):
    df = period_charts(read_table(spark, sf01, "listens"), "2026-01-20", "2026-01-24")
    assert shuffled_by(df, "as_of", "period") and not shuffled_by(df, "as_of", "artist")


def test_backfilled_charts_spread_counts_without_a_shuffle(spark, sf01):
    df = weekly_charts(read_table(spark, sf01, "listens"), "2026-01-20", "2026-01-24")
    assert shuffled_by(df, "as_of") and not shuffled_by(df, "as_of", "artist")


def test_plays_meet_the_catalog_without_being_sorted(spark, sf01):
    text = plan(genres.join_catalog(spark, sf01))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text and "BroadcastHashJoin" not in text
