"""Track recommendations from implicit play counts.

A track's score for a listener is (affinity + prior) times the track's total
plays, where affinity is the share of the listener's plays that fall in the
track's topic (by default its folded artist). The prior keeps popular tracks
in reach: a large prior gives plain popularity, a small one favours the
listener's own topics.

The top k is exact without scoring every listener against every track. The
k most popular tracks that a listener did not play give a score that the top k
must reach. Within one topic the score order is the popularity order, so a
topic whose most popular unheard track falls short of that score is left out
whole, and of the others only the first k unheard tracks count. Tracks and
topics are numbered once, and histories are shuffled as those numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.operators.catalog import KEY
from tunetrail.operators.numbering import number_rows
from tunetrail.operators.taste import played_keys
from tunetrail.sources.storage import reliable_checkpoint, stored

DEFAULT_PRIOR = 1.0


def _numbered_tracks(plays: DataFrame, min_listeners: int, topics: DataFrame | None) -> DataFrame:
    """Every played track with its topic's number; candidates also with total, pos and place.

    pos is the place by popularity among all candidates, place the one within
    the topic. A topic's number is the pos of its first candidate, so topics
    without candidates have none.
    """
    stats = plays.groupBy(*KEY).agg(F.count("*").alias("listeners"), F.sum("plays").alias("total"))
    candidates = stats.filter(F.col("listeners") >= min_listeners).select(*KEY, "total")
    ranked = number_rows(candidates, [F.desc("total"), *[F.asc(c) for c in KEY]])
    tracks = stats.select(*KEY).withColumn("topic", F.col("artist_key")) if topics is None else stats.select(*KEY).join(topics.select(*KEY, "topic"), KEY, "left")
    topic = Window.partitionBy("topic").orderBy(F.asc_nulls_last("pos"))
    tracks = tracks.join(ranked, KEY, "left").withColumns({"place": F.row_number().over(topic), "first": F.first("pos").over(topic)})
    tracks = tracks.select(
        *KEY, "total", "pos", F.when(F.col("topic").isNotNull(), F.col("first")).alias("topic"), F.when(F.col("pos").isNotNull(), F.col("place")).alias("place")
    )
    return reliable_checkpoint(plays.sparkSession, tracks)


def _first_unheard(heard: DataFrame, k: int) -> DataFrame:
    """(username, pos): the first k places missing from each listener's; each has a row with pos 0."""
    w = Window.partitionBy("username").orderBy("pos")
    gaps = heard.select("username", "pos", (F.col("pos") - F.row_number().over(w) + 1).alias("missing"), F.lead("pos").over(w).alias("next"))
    last = F.least(F.col("next") - 1, F.col("pos") + k - F.col("missing"))
    return gaps.filter(last > F.col("pos")).select("username", F.explode(F.sequence(F.col("pos") + 1, last)).alias("pos"))


def _contenders(heard: DataFrame, listeners: DataFrame, tracks: DataFrame, k: int, prior: float) -> DataFrame:
    """(username, pos, score) of unheard tracks, the top k of each listener among them.

    heard has a row for each listener and played track: plays, user_plays and
    the track's topic, place and pos.
    """
    ranked = tracks.filter(F.col("pos").isNotNull())
    known = heard.filter(F.col("pos").isNotNull()).select("username", "pos")
    start = listeners.select("username", F.lit(0).cast("long").alias("pos"))
    popular = _first_unheard(known.unionByName(start), k).join(ranked.select("pos", "total"), "pos")
    popular = popular.select("username", "pos", (F.lit(prior) * F.col("total")).alias("score"))
    # With fewer than k such tracks every unheard one is wanted.
    least = popular.groupBy("username").agg(F.when(F.count("*") >= k, F.min("score")).alias("least"))

    in_order = F.row_number().over(Window.partitionBy("username", "topic").orderBy(F.asc_nulls_last("place")))
    tastes = heard.filter(F.col("topic").isNotNull()).withColumn("nth", in_order).groupBy("username", "topic").agg(
        (F.sum("plays") / F.first("user_plays")).alias("affinity"),
        F.count("place").alias("h"),
        (F.count_if(F.col("place") == F.col("nth")) + 1).cast("int").alias("place"),
    )
    placed = ranked.select("topic", "place", "pos", "total")
    score = ((F.col("affinity") + F.lit(prior)) * F.col("total")).alias("score")
    reaches = F.col("least").isNull() | (score >= F.col("least"))
    wanted = tastes.join(placed, ["topic", "place"]).join(least, "username", "left").filter(reaches)
    places = F.explode(F.sequence(F.col("place"), (F.col("h") + k).cast("int")))
    personal = wanted.select("username", "topic", "affinity", "least", places.alias("place")).join(placed, ["topic", "place"]).filter(reaches)
    personal = personal.select("username", "pos", score).join(known, ["username", "pos"], "left_anti")
    return personal.unionByName(popular).groupBy("username", "pos").agg(F.max("score").alias("score"))


def recommend_tracks(
    plays: DataFrame,
    k: int = 10,
    min_plays: int = 20,
    min_listeners: int = 5,
    topics: DataFrame | None = None,
    prior: float = DEFAULT_PRIOR,
) -> DataFrame:
    """(username, rank, artist_key, title_key): k unheard tracks per listener with min_plays plays.

    plays has (username, artist_key, title_key, plays); topics, if given,
    maps (artist_key, title_key) to a `topic`. Candidates are tracks with at
    least min_listeners distinct listeners.
    """
    plays = stored(plays.select("username", *KEY, "plays"), "track_plays")
    totals = plays.groupBy("username").agg(F.sum("plays").alias("user_plays"))
    eligible = totals.filter(F.col("user_plays") >= min_plays)
    tracks = _numbered_tracks(plays, min_listeners, topics)
    heard = plays.join(eligible, "username").join(tracks.drop("total"), KEY)
    heard = stored(heard.select("username", "plays", "user_plays", "topic", "place", "pos"), "heard_tracks")

    # Places in popularity settle ties: they follow the total, then the names.
    w = Window.partitionBy("username").orderBy(F.desc("score"), "pos")
    best = _contenders(heard, eligible, tracks, k, prior).withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return best.join(tracks.filter(F.col("pos").isNotNull()).select("pos", *KEY), "pos").select("username", F.col("rank").cast("int"), *KEY)


def popular_unheard(plays: DataFrame, k: int = 10, min_plays: int = 20, min_listeners: int = 5) -> DataFrame:
    """The baseline: each eligible listener's k most played unheard candidates.

    Every track is its own topic, so no unheard track gains affinity and the
    ranking is popularity alone.
    """
    own = plays.select(*KEY).distinct().withColumn("topic", F.concat_ws("\u0001", *KEY))
    return recommend_tracks(plays, k, min_plays, min_listeners, topics=own, prior=1.0)


def recommend_from_listens(listens: DataFrame, k: int = 10) -> DataFrame:
    """Recommendations straight from the play log (non-null folded keys)."""
    return recommend_tracks(played_keys(listens), k)
