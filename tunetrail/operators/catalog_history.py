"""The track catalog's history: from when to when each track's metadata held.

The store holds changes only. Adding a day's snapshot compares it with the rows
that hold so far and writes what begins and what ends, so no older snapshot is
read again and unchanged tracks take no space:

- ``begun/as_of=<day>``: rows that hold from that day on
- ``ended/as_of=<day>``: keys and first days of rows that hold no longer on that day
- ``days/as_of=<day>``: written last; a day without it was not finished and does not count
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.functions import parse_day
from tunetrail.operators.catalog import KEY, repair_snapshot, with_keys
from tunetrail.sources.storage import path_exists

VALUES = ["artist", "title", "genre", "duration", "lookup_ok"]
BEGUN = "artist_key string, title_key string, artist string, title string, genre string, duration long, lookup_ok boolean, valid_from date, as_of date"
ENDED = "artist_key string, title_key string, valid_from date, valid_to date, as_of date"


def _same(names: list[str], left: str, right: str):
    same = F.lit(True)
    for name in names:
        same = same & F.col(f"{left}.{name}").eqNullSafe(F.col(f"{right}.{name}"))
    return same


def _days(spark: SparkSession, root: str) -> list[dt.date]:
    """All finished days, a date each."""
    if not path_exists(spark, f"{root}/days"):
        return []
    return sorted(r.as_of for r in spark.read.schema("day date, as_of date").parquet(f"{root}/days").select("as_of").distinct().collect())


def _until(spark: SparkSession, root: str, days: list[dt.date]) -> DataFrame:
    """The history as of the last of `days`; valid_to is null for rows that hold then."""
    begun = spark.read.schema(BEGUN).parquet(f"{root}/begun").where(F.col("as_of").isin(days)).drop("as_of").alias("b")
    ended = spark.read.schema(ENDED).parquet(f"{root}/ended").where(F.col("as_of").isin(days)).drop("as_of").alias("e")
    return begun.join(ended, _same([*KEY, "valid_from"], "b", "e"), "left").select("b.*", "e.valid_to")


def add_snapshot(spark: SparkSession, root: str, snapshot: DataFrame, day: str | dt.date) -> None:
    """Adds one day's snapshot, as stored, to the history under root.

    Days are added in order. Adding the last day again replaces it; an earlier
    one is refused, since later days build on it.
    """
    day = parse_day(day)
    days = _days(spark, root)
    if any(d > day for d in days):
        raise ValueError(f"the history already goes on to {days[-1]}; {day} can't be added before it")
    days = [d for d in days if d < day]
    new = with_keys(repair_snapshot(snapshot)).select(*KEY, *VALUES).alias("n")
    if days:
        held = _until(spark, root, days).where("valid_to IS NULL").drop("valid_to").alias("h")
        both = [*KEY, *VALUES]
        begun = new.join(held, _same(both, "n", "h"), "left_anti")
        ended = held.join(new, _same(both, "h", "n"), "left_anti").select(*KEY, "valid_from", F.lit(days[-1]).alias("valid_to"))
    else:
        begun, ended = new, spark.createDataFrame([], ENDED).drop("as_of")
    if path_exists(spark, f"{root}/days/as_of={day}"):  # until it is replaced, this day is unfinished
        _mark(spark, root, day, done=False)
    begun.withColumn("valid_from", F.lit(day)).write.mode("overwrite").parquet(f"{root}/begun/as_of={day}")
    ended.write.mode("overwrite").parquet(f"{root}/ended/as_of={day}")
    _mark(spark, root, day, done=True)


def _mark(spark: SparkSession, root: str, day: dt.date, done: bool) -> None:
    """A day is finished once its folder holds a row."""
    spark.createDataFrame([(day,)] if done else [], "day date").coalesce(1).write.mode("overwrite").parquet(f"{root}/days/as_of={day}")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per key and unbroken run of snapshot days with the same values, with the first and last of those days."""
    days = _days(spark, root)
    if not days:
        return spark.createDataFrame([], BEGUN).drop("as_of").withColumn("valid_to", F.lit(None).cast("date"))
    return _until(spark, root, days).withColumn("valid_to", F.coalesce("valid_to", F.lit(days[-1])))
