"""Most-played charts: per period, per listener, per artist, over many run dates.

Counting is a grouped count, so Spark combines partial counts on the map side
before shuffling; a hot track costs one partial row per task, not one row per
play. Top-k is a sort with a limit, planned as TakeOrderedAndProject, or a
rank filter that Spark turns into a per-partition group limit before the
shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.functions import epoch_of, parse_day, utc_date
from tunetrail.operators.periods import PERIOD_DAYS, filter_period


def chart_order() -> list:
    """Chart order: most plays first, then artist and title in byte order, nulls first."""
    return [F.desc("count"), F.asc_nulls_first("artist"), F.asc_nulls_first("title")]


def track_play_counts(plays: DataFrame) -> DataFrame:
    """Plays per exact (artist, title): case, spaces and nulls distinguish tracks."""
    return plays.groupBy("artist", "title").count()


def top_tracks(counts: DataFrame, k: int = 20) -> DataFrame:
    """The first k tracks in chart order."""
    return counts.orderBy(*chart_order()).limit(k)


def track_chart(listens: DataFrame, period: str, as_of: str | dt.date, k: int = 20) -> DataFrame:
    """The k most played tracks of a report period."""
    return top_tracks(track_play_counts(filter_period(listens, period, as_of)), k)


def ranked_chart(listens: DataFrame, period: str, as_of: str | dt.date, k: int = 20) -> DataFrame:
    """track_chart with its rank 1..k."""
    top = track_chart(listens, period, as_of, k)
    # A window over the whole frame, but the frame is the k chart rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*chart_order())))


def top_artists(listens: DataFrame, period: str, as_of: str | dt.date, k: int = 20) -> DataFrame:
    """The k most played artists (exact spelling) of a period."""
    plays = filter_period(listens, period, as_of).groupBy("artist").agg(F.count("*").alias("plays"))
    return plays.orderBy(F.desc("plays"), F.asc_nulls_first("artist")).limit(k)


def chart_movement(listens: DataFrame, as_of: str | dt.date, k: int = 20) -> DataFrame:
    """The weekly chart with each track's rank in the week before (null if absent)."""
    d = parse_day(as_of)
    now = ranked_chart(listens, "weekly", d, k)
    before = ranked_chart(listens, "weekly", d - dt.timedelta(days=7), k).select(
        F.col("artist").alias("p_artist"), F.col("title").alias("p_title"), F.col("rank").alias("prev_rank")
    )
    joined = now.join(
        before,
        now["artist"].eqNullSafe(before["p_artist"]) & now["title"].eqNullSafe(before["p_title"]),
        "left",
    )
    return joined.select("artist", "title", F.col("rank").cast("int"), "count", F.col("prev_rank").cast("int"))


def _by_track(daily: DataFrame) -> DataFrame:
    """Daily counts with all days of a track together, so that spreading them over run dates and adding them up needs no shuffle.

    The number of partitions is set: the counts' size says little about the rows that they spread to.
    """
    return daily.repartition(int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions")), "artist", "title")


def weekly_charts(listens: DataFrame, first: str | dt.date, last: str | dt.date, k: int = 20) -> DataFrame:
    """The weekly chart of every run date D in [first, last], each as if run alone.

    Plays are counted once per (day, track); each daily count is then added to
    the seven run dates whose week holds that day. The ranking keeps k rows per
    run date with a window rank filter, which Spark limits per partition before
    the shuffle.
    """
    lo_day, hi_day = parse_day(first), parse_day(last)
    lo = epoch_of(lo_day - dt.timedelta(days=7))
    hi = epoch_of(hi_day)
    daily = (
        listens.filter((F.col("start_song") >= lo) & (F.col("start_song") < hi))
        .groupBy(utc_date("start_song").alias("date"), "artist", "title")
        .count()
    )
    first_run = F.greatest(F.date_add("date", 1), F.lit(lo_day))
    last_run = F.least(F.date_add("date", 7), F.lit(hi_day))
    spread = _by_track(daily).withColumn(
        "as_of", F.explode(F.sequence(first_run, last_run, F.expr("interval 1 day")))
    )
    weekly = spread.groupBy("as_of", "artist", "title").agg(F.sum("count").alias("count"))
    w = Window.partitionBy("as_of").orderBy(*chart_order())
    ranked = weekly.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("as_of", F.col("rank").cast("int"), "artist", "title", "count")


def period_charts(listens: DataFrame, first: str | dt.date, last: str | dt.date, k: int = 20) -> DataFrame:
    """The chart of every report period for every run date in [first, last]: as_of, period, rank, artist, title, count.

    Plays are counted once per (day, track). All-time totals only ever grow, so
    a track whose final total is below the k-th place at the first run date is
    in no all-time chart and is left out before totals are spread over dates.
    """
    start, end = parse_day(first), parse_day(last)
    daily = listens.filter(F.col("start_song") < epoch_of(end)).groupBy(utc_date("start_song").alias("date"), "artist", "title").count()
    daily = _by_track(daily)
    rolling = {p: days for p, days in PERIOD_DAYS.items() if days is not None}
    lengths = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.lit(days).alias("days")) for p, days in rolling.items()]))
    recent = daily.filter(F.col("date") >= start - dt.timedelta(days=max(rolling.values()))).select("*", lengths.alias("p"))
    recent = recent.select("p.period", "artist", "title", "count", F.greatest(F.date_add("date", 1), F.lit(start)).alias("since"), F.least(F.date_add("date", F.col("p.days")), F.lit(end)).alias("until"))
    moving = _each_run_date(recent).groupBy("as_of", "period", "artist", "title").agg(F.sum("count").alias("count"))

    leaders = top_tracks(track_play_counts(listens.filter(F.col("start_song") < epoch_of(start))), k).collect()
    least = min(r["count"] for r in leaders) if len(leaders) == k else 0
    track = Window.partitionBy("artist", "title")
    days = daily.groupBy(F.greatest(F.date_add("date", 1), F.lit(start)).alias("since"), "artist", "title").agg(F.sum("count").alias("count"))
    totals = days.withColumn("final", F.sum("count").over(track)).filter(F.col("final") >= least)
    totals = totals.select(
        F.lit("all").alias("period"), "artist", "title", "since",
        F.sum("count").over(track.orderBy("since")).alias("count"),
        F.coalesce(F.date_sub(F.lead("since").over(track.orderBy("since")), 1), F.lit(end)).alias("until"),
    )
    counts = moving.unionByName(_each_run_date(totals))
    place = F.row_number().over(Window.partitionBy("as_of", "period").orderBy(*chart_order()))
    return counts.withColumn("rank", place).filter(F.col("rank") <= k).select("as_of", "period", F.col("rank").cast("int"), "artist", "title", "count")


def _each_run_date(spans: DataFrame) -> DataFrame:
    """A row for each run date (as_of) from since to until."""
    dates = F.sequence("since", "until", F.expr("interval 1 day"))
    return spans.filter(F.col("since") <= F.col("until")).select(F.explode(dates).alias("as_of"), "period", "artist", "title", "count")


def user_top_tracks(listens: DataFrame, k: int = 5) -> DataFrame:
    """Each listener's k most played exact (artist, title) of all time."""
    plays = listens.groupBy("username", "artist", "title").agg(F.count("*").alias("plays"))
    w = Window.partitionBy("username").orderBy(
        F.desc("plays"), F.asc_nulls_first("artist"), F.asc_nulls_first("title")
    )
    ranked = plays.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("username", F.col("rank").cast("int"), "artist", "title", "plays")
