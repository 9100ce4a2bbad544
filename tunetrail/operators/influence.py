"""What friend lists tell: who might know whom, and whose music spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.functions import SECONDS_PER_DAY
from tunetrail.operators.catalog import KEY, with_keys
from tunetrail.operators.numbering import number_rows
from tunetrail.sources.storage import stored


def friend_links(friends: DataFrame) -> DataFrame:
    """Distinct (username, friend) pairs of different names."""
    return friends.select("username", "friend").distinct().filter("username <> friend")


def suggest_friends(friends: DataFrame, k: int = 10) -> DataFrame:
    """The k users whom most of a user's friends list and the user does not: rank, suggestion and common_friends.

    Names without a list of their own are not suggested. The links themselves
    are counted along with the ways over a friend, so those already listed drop
    out of the same aggregation instead of a further join.
    """
    links = friend_links(friends)
    listing = friends.select(F.col("username").alias("suggestion")).distinct()
    onward = links.select(F.col("username").alias("friend"), F.col("friend").alias("suggestion")).join(listing, "suggestion", "left_semi")
    ways = links.join(onward, "friend").filter("username <> suggestion").select("username", "suggestion", F.lit(False).alias("listed"))
    known = links.select("username", F.col("friend").alias("suggestion"), F.lit(True).alias("listed"))
    found = ways.unionByName(known).groupBy("username", "suggestion").agg(F.count("*").alias("common_friends"), F.max("listed").alias("listed"))
    place = F.row_number().over(Window.partitionBy("username").orderBy(F.desc("common_friends"), "suggestion"))
    ranked = found.filter(~F.col("listed")).withColumn("rank", place).filter(F.col("rank") <= k)
    return ranked.select("username", F.col("rank").cast("int"), "suggestion", "common_friends")


def track_spread(friends: DataFrame, plays: DataFrame, days: int = 7) -> DataFrame:
    """How often the followers of each user take up a track within ``days`` days after the user's first play of it.

    followers are those who list the user and play tracks themselves; chances are
    pairs of a follower and one of the user's tracks that the follower did not
    play before. They are counted as all pairs less the earlier plays, so only
    tracks that both play are ever joined. Of two linked users the one with fewer
    tracks is sent to the other, who is spread by track. Tracks travel as numbers.
    """
    named = with_keys(plays.filter(F.col("artist").isNotNull() & F.col("title").isNotNull()))
    firsts = named.groupBy("username", *KEY).agg(F.min("start_song").alias("first"))
    tracks = number_rows(named.select(*KEY).distinct(), [F.asc(c) for c in KEY], "track")
    firsts = stored(firsts.join(tracks, KEY).select("username", "track", "first"), "first_plays")
    sizes = firsts.groupBy("username").agg(F.count("*").alias("tracks"))

    links = friend_links(friends).select(F.col("username").alias("follower"), F.col("friend").alias("username"))
    links = links.join(sizes, "username").join(sizes.select(F.col("username").alias("follower"), F.col("tracks").alias("follower_tracks")), "follower")
    followed = links.groupBy("username").agg(F.count("*").alias("followers"), F.first("tracks").alias("tracks"))

    sends = F.col("follower_tracks") <= F.col("tracks")  # whether the follower's tracks travel
    ends = links.select(
        F.col("username").alias("followed"), sends.alias("sends"),
        F.when(sends, F.col("follower")).otherwise(F.col("username")).alias("sender"),
        F.when(sends, F.col("username")).otherwise(F.col("follower")).alias("username"),
    )
    sent = ends.join(firsts.select(F.col("username").alias("sender"), "track", F.col("first").alias("sent")), "sender")
    later = F.when(F.col("sends"), F.col("sent") - F.col("first")).otherwise(F.col("first") - F.col("sent"))
    shared = sent.join(firsts, ["username", "track"]).select(F.col("followed").alias("username"), later.alias("later"))
    taken = shared.groupBy("username").agg(F.count_if(F.col("later") <= 0).alias("before"), F.count_if((F.col("later") > 0) & (F.col("later") <= days * SECONDS_PER_DAY)).alias("adoptions"))

    counted = followed.join(taken, "username", "left").select(
        "username", "followers", "tracks",
        (F.col("followers") * F.col("tracks") - F.coalesce("before", F.lit(0))).alias("chances"),
        F.coalesce("adoptions", F.lit(0)).alias("adoptions"),
    )
    return counted.withColumn("adoption_rate", F.when(F.col("chances") > 0, F.col("adoptions") / F.col("chances")))
