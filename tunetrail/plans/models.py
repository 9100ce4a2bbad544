"""Model-based queries: inferred genres and listener taste clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.operators import genres, recommend, taste
from tunetrail.plans.charts import REPORT_DAY
from tunetrail.plans.genres import run_catalog
from tunetrail.sources import read_table
from tunetrail.sources.storage import stored


def infer_missing_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A genre and confidence for every played track without usable tags."""
    return taste.infer_missing_genres(read_table(spark, tables_dir, "listens"), read_table(spark, tables_dir, "track_info"))


def listener_taste_clusters(
    spark: SparkSession, tables_dir: str, as_of: str = REPORT_DAY, k: int = 8
) -> DataFrame:
    """Listeners grouped by k-means over their shares of all catalog genres."""
    shares = genres.genre_share_per_user(read_table(spark, tables_dir, "listens"), run_catalog(spark, tables_dir, as_of))
    shares = stored(shares, "genre_shares")  # read for the names, the fit and the result
    # The first centres follow from the order of the listeners, which must not depend on the files.
    shares = shares.repartition("username").sortWithinPartitions("username")
    top = shares.groupBy("genre").agg(F.sum("plays").alias("plays")).orderBy(F.desc("plays"), "genre")
    names = [r["genre"] for r in top.collect()]
    return taste.taste_clusters(shares.select("username", "genre", "share"), names, k)


def track_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Ten unheard tracks for every listener with at least 20 plays, by artist affinity and popularity."""
    return recommend.recommend_from_listens(read_table(spark, tables_dir, "listens"), k)
