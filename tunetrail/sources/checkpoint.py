"""The ingestion checkpoint: the last completed day, as lines 'd-M-yyyy'.

The checkpoint is a control value, not data. A new day is added as a file of
its own and the latest day counts, so nothing is ever replaced: a crash at any
moment leaves the old day or the new one, never none.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.functions import SECONDS_PER_DAY, parse_day
from tunetrail.sources.storage import path_exists

CHECKPOINT_FORMAT = "d-M-yyyy"


def format_day(day: dt.date) -> str:
    """The stored form, day and month unpadded: 24-1-2026."""
    return f"{day.day}-{day.month}-{day.year}"


def checkpoint_bounds(state: DataFrame) -> DataFrame:
    """One row (last_day DATE, lo BIGINT) from a frame with a `value` column.

    lo is the UTC midnight of last_day; an empty state gives null and 0.
    """
    last = F.max(F.to_date(F.col("value"), CHECKPOINT_FORMAT)).alias("last_day")
    return state.agg(last).select(
        "last_day",
        F.coalesce(
            F.unix_date("last_day").cast("long") * F.lit(SECONDS_PER_DAY), F.lit(0).cast("long")
        ).alias("lo"),
    )


def read_checkpoint(spark: SparkSession, path: str) -> dt.date | None:
    """The last completed ingestion day stored at path, or None if absent."""
    if not path_exists(spark, path):
        return None
    return read_state_day(_read_state(spark, path))


def read_state_day(state: DataFrame) -> dt.date | None:
    row = checkpoint_bounds(state).first()
    return row["last_day"] if row else None


def _read_state(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select("value")
    return spark.read.text(path)


def write_checkpoint(spark: SparkSession, path: str, day: str | dt.date) -> dt.date:
    """Stores day unless the stored day is as late or later; returns the day that counts."""
    new = parse_day(day)
    old = read_checkpoint(spark, path)
    if old and old >= new:
        return old
    spark.createDataFrame([(format_day(new),)], "value string").coalesce(1).write.mode("append").text(path)
    return new
