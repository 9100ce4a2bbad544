"""Listener taste: genres inferred from who listens, and taste clusters.

Both work from a listener's genre profile, a table with one row per
(listener, genre), so nothing pairs listeners with each other or tracks
with each other.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunetrail.operators.catalog import KEY, with_keys
from tunetrail.sources.storage import stored


def tag_labels(track_info: DataFrame) -> DataFrame:
    """(artist_key, title_key, genre): the first usable tag of a track, trimmed and lower-cased.

    Rival metadata rows of one key vote; the label with most rows wins, ties
    to the smallest label.
    """
    rows = with_keys(track_info).filter(F.size("tags") > 0)
    labelled = rows.select(*KEY, F.lower(F.trim(F.col("tags")[0])).alias("genre")).filter(F.col("genre").isNotNull())
    votes = labelled.groupBy(*KEY, "genre").agg(F.count("*").alias("n"))
    best = votes.groupBy(*KEY).agg(F.min(F.struct(-F.col("n"), F.col("genre"))).alias("b"))
    return best.select(*KEY, F.col("b.genre").alias("genre"))


def played_keys(listens: DataFrame) -> DataFrame:
    """Plays per (listener, folded track key)."""
    named = listens.filter(F.col("artist").isNotNull() & F.col("title").isNotNull())
    return with_keys(named).groupBy("username", *KEY).agg(F.count("*").alias("plays"))


def listener_profiles(plays: DataFrame, labels: DataFrame) -> DataFrame:
    """(username, genre, share): each listener's share of labelled plays per genre."""
    per_genre = plays.join(labels, KEY).groupBy("username", "genre").agg(F.sum("plays").alias("plays"))
    return per_genre.withColumn("share", F.col("plays") / F.sum("plays").over(Window.partitionBy("username")))


def predict_genres(plays: DataFrame, labels: DataFrame, targets: DataFrame) -> DataFrame:
    """A genre for each target key from the profiles of the listeners who play it.

    A target's score for a genre is the sum, over its listeners, of their
    plays of the target times their share of that genre; the best genre wins
    (ties to the smallest name) and confidence is its share of all scores.
    Targets without a profiled listener fall back to the most common label
    with confidence 0.
    """
    profiles = listener_profiles(plays, labels).select("username", "genre", "share")
    heard = plays.join(targets.select(*KEY), KEY, "left_semi")
    scored = heard.join(profiles, "username").groupBy(*KEY, "genre").agg(
        F.sum(F.col("plays") * F.col("share")).alias("score")
    )
    best = scored.groupBy(*KEY).agg(
        F.min(F.struct(-F.col("score"), F.col("genre"))).alias("b"), F.sum("score").alias("total")
    )
    predicted = best.select(*KEY, F.col("b.genre").alias("genre"), (-F.col("b.col1") / F.col("total")).alias("confidence"))
    common = labels.groupBy("genre").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "genre").first()
    fallback = targets.select(*KEY).join(predicted.select(*KEY), KEY, "left_anti").select(
        *KEY, F.lit(common["genre"] if common else None).cast("string").alias("genre"), F.lit(0.0).alias("confidence")
    )
    return predicted.unionByName(fallback)


def infer_missing_genres(listens: DataFrame, track_info: DataFrame) -> DataFrame:
    """Genres for played tracks with no usable tags (no metadata row, or none with tags)."""
    labels = tag_labels(track_info)
    plays = stored(played_keys(listens), "track_plays")
    targets = plays.select(*KEY).distinct().join(labels.select(*KEY), KEY, "left_anti")
    return predict_genres(plays, labels, targets)


def taste_vectors(profiles: DataFrame, genres: list[str]) -> DataFrame:
    """(username, features): genre shares as a dense vector over the given genre order.

    One aggregation per listener with a conditional sum per genre, then
    array_to_vector; everything stays in the JVM.
    """
    cells = [F.sum(F.when(F.col("genre") == F.lit(g), F.col("share")).otherwise(F.lit(0.0))) for g in genres]
    grouped = profiles.groupBy("username").agg(F.array(*cells).alias("shares"))
    return grouped.select("username", array_to_vector("shares").alias("features"))


def taste_clusters(profiles: DataFrame, genres: list[str], k: int = 8, seed: int = 7) -> DataFrame:
    """(username, cluster, top_genre): k-means over listeners' genre shares.

    top_genre is the genre with the largest weight in the cluster's centre.
    """
    vectors = taste_vectors(profiles, genres)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    centres = [genres[int(c.argmax())] for c in model.clusterCenters()]
    names = vectors.sparkSession.createDataFrame(list(enumerate(centres)), "cluster int, top_genre string")
    return model.transform(vectors).select("username", F.col("cluster").cast("int")).join(F.broadcast(names), "cluster").select(
        "username", "cluster", "top_genre"
    )
