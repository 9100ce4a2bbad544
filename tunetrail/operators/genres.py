"""Plays matched to the catalog without regard to case, and genre reports.

Reports that only need counts aggregate plays per folded track key first and
join the (much smaller) counts to the catalog, so hot tracks are reduced on
the map side before any shuffle. Only reports that return one row per play
join the plays themselves; there both sides are shuffled by track, the catalog
is hashed, and Spark's adaptive execution splits skewed partitions of plays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.functions import utc_date
from tunetrail.operators.catalog import KEY, _pick, with_keys
from tunetrail.operators.periods import filter_period


def current_catalog(snapshot: DataFrame) -> DataFrame:
    """The snapshot's usable rows, one per folded key.

    Failed lookups (duration -1) are left out; among rival rows the longest
    duration wins, then the smallest (genre, artist, title).
    """
    rows = with_keys(snapshot.filter(F.col("duration") != -1))
    order = [-F.col("duration"), F.col("genre"), F.col("artist"), F.col("title")]
    # The keys are folded anew from the chosen names. They are equal, but a join on them
    # then shuffles this side by itself, and only such a join can split a hot track's plays.
    return with_keys(_pick(rows, order, ["artist", "title", "genre", "duration"]).drop(*KEY))


def join_catalog(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play that matches a catalog track on folded artist and title.

    Keeps the play's username, spelling (play_artist, play_title) and
    start_song, and the catalog's artist, title, genre and duration. Plays with
    a null artist or title, or no match, drop out. The catalog has one row per
    key, so no play yields two rows.

    Each task holds its part of the catalog and lets the plays pass by unsorted,
    so the plays of a popular track take no memory.
    """
    named = plays.filter(F.col("artist").isNotNull() & F.col("title").isNotNull())
    p = with_keys(named.select(
        "username",
        F.col("artist").alias("play_artist"),
        F.col("title").alias("play_title"),
        "start_song",
    ), "play_artist", "play_title")
    tracks = catalog.select(*KEY, "artist", "title", "genre", "duration").hint("shuffle_hash")
    return p.join(tracks, KEY, "inner").select(
        "username", "play_artist", "play_title", "start_song", "artist", "title", "genre", "duration"
    )


def key_counts(plays: DataFrame, *extra: str) -> DataFrame:
    """Plays per folded (artist, title) (and extra columns), non-null names only."""
    named = plays.filter(F.col("artist").isNotNull() & F.col("title").isNotNull())
    return with_keys(named).groupBy(*extra, *KEY).agg(F.count("*").alias("plays"))


def genre_counts(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Matched plays per catalog genre."""
    matched = key_counts(plays).join(catalog.select(*KEY, "genre"), KEY)
    return matched.groupBy("genre").agg(F.sum("plays").alias("count"))


def popular_genres(
    listens: DataFrame, catalog: DataFrame, period: str, as_of: str | dt.date, more_than: int = 10
) -> DataFrame:
    """Genres with more than `more_than` matched plays in the period, with the count."""
    counts = genre_counts(filter_period(listens, period, as_of), catalog)
    return counts.filter(F.col("count") > more_than)


def genre_plays(
    listens: DataFrame, catalog: DataFrame, period: str, as_of: str | dt.date, more_than: int = 10
) -> DataFrame:
    """One row per matched play of a popular genre: (genre, title, count).

    The title is spelled as the play has it; count is the genre's total.
    Genre totals are attached to the catalog rows of the kept genres first,
    so the plays go through one join on the folded track key and never
    shuffle on the (heavily skewed) genre.
    """
    plays = filter_period(listens, period, as_of)
    kept = popular_genres(listens, catalog, period, as_of, more_than)
    kept_tracks = catalog.select(*KEY, "genre").join(kept, "genre")
    matched = with_keys(plays.select(F.col("title").alias("play_title"), "artist", "title"))
    return matched.join(kept_tracks, KEY).select("genre", "play_title", "count").withColumnRenamed("play_title", "title")


def genre_top_titles(
    listens: DataFrame, catalog: DataFrame, period: str, as_of: str | dt.date, k: int = 10
) -> DataFrame:
    """Per catalog genre, the k most played titles as the catalog spells them."""
    counts = key_counts(filter_period(listens, period, as_of)).join(
        catalog.select(*KEY, "genre", "title"), KEY
    )
    per_title = counts.groupBy("genre", "title").agg(F.sum("plays").alias("plays"))
    w = Window.partitionBy("genre").orderBy(F.desc("plays"), F.asc("title"))
    ranked = per_title.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("genre", F.col("rank").cast("int"), "title", "plays")


def genre_share_per_user(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each listener's matched plays per genre and their share of the listener's total."""
    counts = key_counts(listens, "username").join(catalog.select(*KEY, "genre"), KEY)
    per_genre = counts.groupBy("username", "genre").agg(F.sum("plays").alias("plays"))
    total = F.sum("plays").over(Window.partitionBy("username"))
    return per_genre.withColumn("share", F.col("plays") / total)


def genre_trend_daily(
    listens: DataFrame, catalog: DataFrame, as_of: str | dt.date, period: str = "monthly"
) -> DataFrame:
    """Matched plays per (UTC date, catalog genre) over a period."""
    plays = filter_period(listens, period, as_of).withColumn("date", utc_date("start_song"))
    counts = key_counts(plays, "date").join(catalog.select(*KEY, "genre"), KEY)
    return counts.groupBy("date", "genre").agg(F.sum("plays").alias("plays"))


def unmatched_plays(listens: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Exact played spellings whose folded key has no usable catalog row, with play counts."""
    spellings = listens.filter(F.col("artist").isNotNull() & F.col("title").isNotNull()).groupBy(
        "artist", "title"
    ).agg(F.count("*").alias("plays"))
    known = with_keys(snapshot.filter(F.col("duration") != -1)).select(*KEY)
    return with_keys(spellings).join(known, KEY, "left_anti").select("artist", "title", "plays")


def spelling_variants(listens: DataFrame) -> DataFrame:
    """Folded tracks played under at least two exact spellings."""
    spellings = listens.filter(F.col("artist").isNotNull() & F.col("title").isNotNull()).groupBy(
        "artist", "title"
    ).agg(F.count("*").alias("plays"))
    per_key = with_keys(spellings).groupBy(*KEY).agg(
        F.count("*").alias("spellings"), F.sum("plays").alias("plays")
    )
    return per_key.filter(F.col("spellings") >= 2)


def listening_time_per_user(listens: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays and seconds listened per user, from catalog durations.

    Repeated identical play rows count once; tracks of unknown length
    (duration 0) are left out.
    """
    plays = listens.select("username", "artist", "title", "start_song").distinct()
    counts = key_counts(plays, "username").join(
        catalog.filter(F.col("duration") > 0).select(*KEY, "duration"), KEY
    )
    return counts.groupBy("username").agg(
        F.sum("plays").alias("plays"), F.sum(F.col("plays") * F.col("duration")).alias("seconds")
    )
