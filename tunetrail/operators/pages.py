"""Raw play-history pages to play rows, and the ingestion window.

A fetch of one user's history yields pages of up to 200 entries, newest
first. A retried fetch may land a page twice; a failed request lands a page
with an error and no entries, and then none of that user's plays of the batch
are trusted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetrail.functions import day_number, epoch_of, parse_day


def failed_users(play_pages: DataFrame) -> DataFrame:
    """Users with at least one failed page in the batch."""
    return play_pages.filter(F.col("error").isNotNull()).select("username").distinct()


def page_entries(play_pages: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Entries of the good pages: (username, artist, title, played_at).

    Repeated page rows count once; users with any failed page and entries
    still marked now playing are dropped. `users`, if given, restricts the
    result to its username column. No time filter is applied.
    """
    pages = play_pages.distinct()
    if users is not None:
        pages = pages.join(users.select("username").distinct(), "username", "left_semi")
    good = pages.join(failed_users(play_pages), "username", "left_anti")
    entries = good.select("username", F.inline("tracks"))
    return entries.filter(~F.coalesce(F.col("now_playing"), F.lit(False))).select(
        "username", "artist", "title", "played_at"
    )


def flatten_play_pages(play_pages: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Play rows (username, artist, title, start_song) of the good pages."""
    return page_entries(play_pages, users).withColumnRenamed("played_at", "start_song")


def window_bounds(last_day: dt.date | None, as_of: str | dt.date) -> tuple[int, int]:
    """[lo, hi): the last ingestion's UTC midnight (0 if none) to as_of's."""
    lo = epoch_of(last_day) if last_day is not None else 0
    return lo, epoch_of(parse_day(as_of))


def ingest_window(plays: DataFrame, lo: int, hi: int) -> DataFrame:
    """Plays with lo <= start_song < hi."""
    return plays.filter((F.col("start_song") >= lo) & (F.col("start_song") < hi))


def late_plays(play_pages: DataFrame, last_day: dt.date) -> DataFrame:
    """Entries dated before the checkpoint day, which a windowed run never takes."""
    lo = epoch_of(last_day)
    late = page_entries(play_pages).filter(F.col("played_at") < lo)
    days = F.lit(lo // 86400) - day_number("played_at")
    return late.withColumn("days_late", days.cast("int"))
