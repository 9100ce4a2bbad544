"""Approximate and sampled views of the play log, for dashboards at scale."""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.sources import read_table


def approx_track_listeners(spark: SparkSession, tables_dir: str, precision: int = 14) -> DataFrame:
    """Estimated distinct listeners per exact (artist, title), by HyperLogLog sketches.

    A sketch has at most 2**precision registers; 14 keeps every estimate well
    within 5% of the exact count. It grows with the listeners it has seen, so
    the many tracks with few listeners shuffle a few bytes each.
    """
    plays = read_table(spark, tables_dir, "listens").filter(F.col("artist").isNotNull() & F.col("title").isNotNull())
    return plays.groupBy("artist", "title").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("username", precision)).cast("double").alias("listeners")
    )


def approx_heavy_tracks(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Tracks holding at least `share` of all plays, with estimated play counts.

    One pass with a frequent-items sketch, whose size follows from `share` and
    not from the number of tracks. An estimate is never too low, and too high
    by at most about 1% of the least count asked for; up to some 100 / share
    different tracks, all counts are exact.
    """
    return heavy_tracks(read_table(spark, tables_dir, "listens"), share)


def heavy_tracks(plays: DataFrame, share: float) -> DataFrame:
    tracked = 1 << ceil(log2(130 / share))
    track = F.to_json(F.struct("artist", "title"))
    found = plays.agg(F.call_function("approx_top_k", track, F.lit(ceil(2 / share)), F.lit(tracked)).alias("top"), F.count("*").alias("total"))
    heavy = found.select("total", F.inline("top")).filter(F.col("count") >= F.lit(share) * F.col("total"))
    return heavy.select(F.from_json("item", "artist string, title string").alias("track"), F.col("count").cast("double").alias("plays")).select("track.*", "plays")


def sample_plays(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each play kept independently with probability `fraction`; one seed, one sample.

    A play is drawn by its file and row, so the sample does not depend on how
    files are split into tasks.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 32))
    return read_table(spark, tables_dir, "listens").filter(draw < int(fraction * (1 << 32)))


EXACT_TRACK_LISTENERS_SQL = """
SELECT artist, title, CAST(count(DISTINCT username) AS DOUBLE) AS listeners
FROM listens WHERE artist IS NOT NULL AND title IS NOT NULL GROUP BY artist, title"""

APPROX_HEAVY_TRACKS_SQL = """
SELECT artist, title, CAST(plays AS DOUBLE) AS plays FROM (
  SELECT artist, title, count(*) AS plays, sum(count(*)) OVER () AS total FROM listens GROUP BY artist, title)
WHERE plays >= 0.001 * total"""
