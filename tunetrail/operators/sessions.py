"""Listening sessions: runs of back-to-back plays per listener.

A play continues the session when it starts within `tolerance` seconds of
the end of the listener's previous play, either way; an overlap beyond that
is a skip and opens a new session. Plays are ordered per listener by
(start_song, artist, title).

Scale: one listener (a shared account) may hold a large share of all plays,
so nothing is computed with a window over a listener's whole history. Plays
are windowed per (listener, time bucket) instead, one hour by default (a
busy account's hour is still a bounded slice of its plays), and the
few values that cross a bucket boundary (the previous play's end, the next
play's gap, the count of earlier session breaks) come from a summary table
with one row per (listener, bucket), joined back on the same keys. The big
side is shuffled once; the summary is small and Spark may broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.operators.genres import join_catalog
from tunetrail.operators.numbering import number_rows
from tunetrail.sources.storage import reliable_checkpoint

ORDER = ["start_song", "artist", "title"]
INTERVAL_COLUMNS = ["username", "title", "start_song", "end_song", "artist", "duration"]
BUCKET = ["username", "bucket"]

# Width of the per-listener time slices that are windowed separately.
BUCKET_SECONDS = 3600


def matched_intervals(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched plays as intervals [start_song, start_song + duration], repeated ones included.

    Tracks of unknown length (duration 0) are dropped; artist and title are the catalog's.
    """
    matched = join_catalog(plays, catalog).filter(F.col("duration") > 0)
    return matched.withColumn("end_song", F.col("start_song") + F.col("duration")).select(*INTERVAL_COLUMNS)


def play_intervals(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """matched_intervals, identical ones once.

    They meet by listener and start before repeats are dropped, so no task holds
    all plays of a popular track.
    """
    return matched_intervals(plays, catalog).repartition("username", "start_song").distinct()


def _in_bucket() -> Window:
    return Window.partitionBy(*BUCKET).orderBy(*ORDER)


def _over_buckets() -> Window:
    return Window.partitionBy("username").orderBy("bucket")


def play_gaps(intervals: DataFrame, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Adds start_after = start_song - previous play's end_song (null for the first play).

    Negative values are overlaps. Also keeps the helper column `bucket`.
    """
    return sessionize(intervals, bucket_seconds=bucket_seconds).select(*INTERVAL_COLUMNS, "bucket", "start_after")


def sessionize(intervals: DataFrame, tolerance: int = 10, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Every interval with start_after, next_gap, session and size flags; identical intervals count once.

    session counts the breaks so far (the first play is no break), from 0;
    position numbers the listener's plays 1..n in order.
    `paired` is true when the play's session has at least two plays;
    `paired_without_first` is the same after each listener's first play is
    removed. Both are decided from neighbours: a session has two plays exactly
    when one of its plays continues the one before.

    One window pass per (listener, bucket) gives every gap but the first of
    the bucket, the breaks among them and the next gap. One row per bucket
    (first start, last end, break and zero counts) then yields, per listener
    in bucket order, the first gap of each bucket, the breaks before it and
    the gap after its last play; joining that back completes every row.
    """
    s = F.col("start_song")

    def within(c):
        return c.isNotNull() & c.between(-tolerance, tolerance)

    rows = intervals.withColumn("bucket", ((s - F.pmod(s, F.lit(bucket_seconds))) / bucket_seconds).cast("long"))
    # The join below implies this filter for one of its two branches only; stated here,
    # both branches are alike and share one scan and shuffle of the plays.
    rows = rows.filter(F.col("bucket").isNotNull())
    # Dealt by bucket before repeats are dropped: the windows, the summary and the join then
    # find every row in its place, and the plays are shuffled once instead of twice.
    # The end follows from start and duration, so it need not travel.
    rows = rows.drop("end_song").repartition(*BUCKET).distinct().withColumn("end_song", s + F.col("duration"))
    w = _in_bucket()
    rows = rows.withColumn("inner_gap", s - F.lag("end_song").over(w))
    rows = rows.withColumn("ibrk", (F.col("inner_gap").isNotNull() & ~within(F.col("inner_gap"))).cast("int"))
    rows = rows.withColumns(
        {
            "ilocal": F.sum("ibrk").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "next_local_gap": F.lead("inner_gap").over(w),
            "rn": F.row_number().over(w),
        }
    )
    per = rows.groupBy(*BUCKET).agg(
        F.count("*").alias("rows"),
        F.min("start_song").alias("first_start"),
        F.max_by("end_song", F.struct(*ORDER)).alias("last_end"),
        F.sum("ibrk").alias("inner_breaks"),
        F.count_if(F.col("ilocal") == 0).alias("inner_zeros"),
    )
    ub = _over_buckets()
    per = per.withColumn("first_gap", F.col("first_start") - F.lag("last_end").over(ub))
    per = per.withColumn("first_brk", (F.col("first_gap").isNotNull() & ~within(F.col("first_gap"))).cast("int"))
    per = per.withColumns(
        {
            "offset": F.coalesce(
                F.sum(F.col("first_brk") + F.col("inner_breaks")).over(ub.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0).cast("long"),
            ),
            "following_gap": F.lead("first_start").over(ub) - F.col("last_end"),
            "rows_before": F.coalesce(
                F.sum("rows").over(ub.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0).cast("long")
            ),
        }
    )
    zeros = F.when(F.col("first_brk") == 0, F.col("inner_zeros")).otherwise(0)
    per = per.withColumn(
        "size0", F.sum(F.when(F.col("offset") == 0, zeros).otherwise(0)).over(Window.partitionBy("username"))
    ).select(*BUCKET, "first_gap", "first_brk", "offset", "following_gap", "size0", "rows_before")
    out = rows.join(per, BUCKET)
    sa = F.coalesce(F.col("inner_gap"), F.col("first_gap"))
    next_gap = F.coalesce(F.col("next_local_gap"), F.col("following_gap"))
    out = out.withColumns(
        {
            "start_after": sa,
            "next_gap": next_gap,
            "session": (F.col("offset") + F.col("first_brk") + F.col("ilocal")).cast("long"),
            "position": F.col("rows_before") + F.col("rn"),
            "paired": within(sa) | within(next_gap),
        }
    )
    return out.withColumn(
        "paired_without_first",
        F.col("start_after").isNotNull()
        & F.when(F.col("session") == 0, F.col("size0") >= 3).otherwise(F.col("paired")),
    )


def _output(rows: DataFrame) -> DataFrame:
    return rows.select(
        "username",
        "session",
        "title",
        F.timestamp_seconds("start_song").alias("start_song"),
        F.timestamp_seconds("end_song").alias("end_song"),
        "artist",
        "duration",
        "start_after",
    )


def kept_sessions(
    intervals: DataFrame,
    tolerance: int = 10,
    more_than: int = 1,
    keep_first_play: bool = True,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Plays of sessions with more than `more_than` plays, times in epoch seconds.

    With keep_first_play False each listener's first play is removed before
    sessions are counted, as the original job did; ids are never renumbered.
    """
    rows = sessionize(intervals, tolerance, bucket_seconds)
    if more_than == 1:
        flag = "paired" if keep_first_play else "paired_without_first"
        return rows.filter(F.col(flag))
    if not keep_first_play:
        rows = rows.filter(F.col("start_after").isNotNull())
    # Sizes come from a partial aggregation and a semi-join, which adaptive
    # execution can split when one session is huge (a window could not).
    sizes = rows.groupBy("username", "session").agg(F.count("*").alias("size"))
    big = sizes.filter(F.col("size") > more_than).select("username", "session")
    return rows.join(big, ["username", "session"], "left_semi")


def listening_sessions(
    plays: DataFrame,
    catalog: DataFrame,
    tolerance: int = 10,
    more_than: int = 1,
    keep_first_play: bool = True,
    bucket_seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """(username, session, title, start_song, end_song, artist, duration, start_after)
    for every play of a kept session; start_song and end_song as timestamps."""
    intervals = matched_intervals(plays, catalog)
    return _output(kept_sessions(intervals, tolerance, more_than, keep_first_play, bucket_seconds))


def session_summary(kept: DataFrame) -> DataFrame:
    """One row per kept session: plays, first start, last end and length in seconds."""
    s = kept.groupBy("username", "session").agg(
        F.count("*").alias("plays"),
        F.min("start_song").alias("first_start"),
        F.max("end_song").alias("last_end"),
    )
    return s.withColumn("seconds", F.col("last_end") - F.col("first_start"))


def user_session_stats(kept: DataFrame) -> DataFrame:
    """Per listener: sessions, mean plays per session and the longest session in seconds."""
    s = session_summary(kept)
    return s.groupBy("username").agg(
        F.count("*").alias("sessions"),
        (F.sum("plays") / F.count("*")).alias("mean_plays"),
        F.max("seconds").alias("longest_seconds"),
    )


def repeat_listens(kept: DataFrame, min_plays: int = 2) -> DataFrame:
    """Runs of one track played back to back within a session, of at least min_plays.

    Consecutive plays of one track in one session have consecutive positions,
    so position minus the play's rank among that track's plays in the session
    names its run (gaps and islands). The window is per (listener, session,
    track), a handful of plays, never a whole session or listener.
    """
    group = ["username", "session", "artist", "title"]
    ranked = kept.withColumn(
        "island", F.col("position") - F.row_number().over(Window.partitionBy(*group).orderBy("position"))
    )
    runs = ranked.groupBy(*group, "island").agg(F.min("start_song").alias("start_song"), F.count("*").alias("plays"))
    return runs.filter(F.col("plays") >= min_plays).select(*group[:2], "artist", "title", "start_song", "plays")


def skip_rate(intervals: DataFrame, tolerance: int = 10, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Per catalog track: plays, skips (the next play starts over `tolerance`
    seconds before this one ends) and their ratio."""
    rows = sessionize(intervals, tolerance, bucket_seconds)
    skipped = F.coalesce(F.col("next_gap") < -tolerance, F.lit(False))
    per = rows.groupBy("artist", "title").agg(F.count("*").alias("plays"), F.count_if(skipped).alias("skips"))
    return per.withColumn("skip_rate", F.col("skips") / F.col("plays"))


def session_length_quantiles(kept: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of plays per kept session (rank error about 1/accuracy)."""
    sizes = kept.groupBy("username", "session").agg(F.count("*").alias("plays"))
    qs = sizes.agg(F.percentile_approx("plays", list(quantiles), accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("plays"))
    return qs.select(F.inline(pairs)).select(F.col("q"), F.col("plays").cast("long"))


def co_listened_tracks(kept: DataFrame, min_sessions: int = 5, block_size: int = 256) -> DataFrame:
    """Pairs of catalog tracks held together by at least min_sessions kept sessions.

    Tracks in fewer than min_sessions sessions cannot be part of such a pair
    and are removed before pairing. The others are numbered in the order of
    (artist, title); sessions, pairs and their counts hold these numbers, and
    only the pairs that are kept get their names back. A session pairs its
    tracks where it is; one with more than block_size of them is cut into
    blocks, and every pair of blocks is dealt out as its own row, so a very
    long session is paired by many tasks, never by one.
    """
    spark, track = kept.sparkSession, ["artist", "title"]
    members = reliable_checkpoint(spark, kept.select("username", "session", *track).distinct())
    frequent = members.groupBy(*track).agg(F.count("*").alias("n")).filter(F.col("n") >= min_sessions).select(*track)
    names = number_rows(frequent, [F.asc(c) for c in track], "track").withColumn("track", F.col("track").cast("int"))
    names = reliable_checkpoint(spark, names)
    held = members.join(names, track).groupBy("username", "session").agg(F.sort_array(F.collect_list("track")).alias("tracks"))
    held = reliable_checkpoint(spark, held.select("tracks"))

    short = held.filter(F.size("tracks") <= block_size).select(F.col("tracks").alias("left"), F.col("tracks").alias("right"))
    starts = F.sequence(F.lit(1), F.size("tracks"), F.lit(block_size))
    blocks = held.filter(F.size("tracks") > block_size).select("tracks", F.explode(starts).alias("i"))
    blocks = blocks.select("tracks", "i", F.explode(starts).alias("j")).filter("i <= j")
    blocks = blocks.select(*[F.slice("tracks", F.col(at), F.lit(block_size)).alias(side) for at, side in (("i", "left"), ("j", "right"))])
    sides = short.unionByName(blocks.repartition("left", "right"))

    pairs = sides.select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b")).filter("a < b")
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("sessions")).filter(F.col("sessions") >= min_sessions)
    for side in "ab":
        counted = counted.join(names.select(F.col("track").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in track]), side)
    return counted.select("artist_a", "title_a", "artist_b", "title_b", "sessions")
