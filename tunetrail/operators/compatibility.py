"""Musical compatibility of linked users: the cosine of how often both play each artist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetrail.functions import fold
from tunetrail.operators.playlog import dedup_plays
from tunetrail.sources.storage import stored

COUNTS = ["username", "artist_key"]


def artist_profiles(plays: DataFrame) -> DataFrame:
    """Plays per (username, folded artist); repeated rows count once, null artists not at all."""
    named = dedup_plays(plays.filter(F.col("artist").isNotNull()))
    return named.select("username", fold("artist").alias("artist_key")).groupBy(*COUNTS).agg(F.count("*").alias("plays"))


def friend_compatibility(friends: DataFrame, plays: DataFrame) -> DataFrame:
    """One row per link whose two users have plays: score, shared_artists and top_shared_artist.

    A pair is compared once, whichever way it is linked, so both directions
    agree. Its smaller profile travels to the larger one, which is spread by
    artist: a listener with very many plays or followers is never sent along.
    """
    links = friends.select("username", "friend").distinct().filter("username <> friend")
    profiles = stored(artist_profiles(plays), "artist_profiles")
    users = profiles.groupBy("username").agg(F.count("*").alias("artists"), F.sqrt(F.sum(F.col("plays") * F.col("plays"))).alias("length"))

    ends = [F.least("username", "friend").alias("a"), F.greatest("username", "friend").alias("b")]
    pairs = links.select(*ends).distinct()
    for end in ("a", "b"):
        known = users.select(F.col("username").alias(end), F.col("artists").alias(f"artists_{end}"), F.col("length").alias(f"length_{end}"))
        pairs = pairs.join(known, end)
    a_is_less = F.col("artists_a") <= F.col("artists_b")
    less, more = F.when(a_is_less, F.col("a")).otherwise(F.col("b")), F.when(a_is_less, F.col("b")).otherwise(F.col("a"))

    sent = profiles.select(F.col("username").alias("less"), "artist_key", F.col("plays").alias("sent_plays"))
    sent = pairs.select("a", "b", less.alias("less"), more.alias("username")).join(sent, "less")
    both = sent.join(profiles, COUNTS)
    rank = F.struct((-F.least("plays", "sent_plays")).alias("fewer"), "artist_key")
    shared = both.groupBy("a", "b").agg(
        F.sum(F.col("plays") * F.col("sent_plays")).alias("product"), F.count("*").alias("shared_artists"), F.min(rank)["artist_key"].alias("top_shared_artist")
    )
    scored = pairs.join(shared, ["a", "b"], "left").select(
        "a",
        "b",
        F.coalesce(F.col("product") / (F.col("length_a") * F.col("length_b")), F.lit(0.0)).alias("score"),
        F.coalesce("shared_artists", F.lit(0)).alias("shared_artists"),
        "top_shared_artist",
    )
    return links.select("username", "friend", *ends).join(scored, ["a", "b"]).drop("a", "b")
