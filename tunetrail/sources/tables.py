"""Readers for the landed tables and for the stores this library writes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.functions import parse_day
from tunetrail.sources import schemas
from tunetrail.sources.storage import path_exists


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table, `<tables_dir>/<name>.parquet`, with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{tables_dir}/{name}.parquet")


def read_listens(spark: SparkSession, path: str) -> DataFrame:
    """The play log: a landed file or a store partitioned by date.

    A missing store reads as an empty log, so a first run needs no set-up.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.LISTENS)
    if path.endswith(".parquet") and not _is_partitioned(spark, path):
        return spark.read.schema(schemas.LISTENS).parquet(path)
    return spark.read.schema(schemas.DATED_LISTENS).parquet(path)


def read_play_log(spark: SparkSession, path: str) -> DataFrame:
    """A log written by append_plays, with the columns date and batch; filters on date open only those days."""
    return spark.read.schema("username string, artist string, title string, start_song long, date date, batch long").parquet(path)


def read_catalog(spark: SparkSession, path: str, day: str | dt.date) -> DataFrame:
    """The catalog snapshot of exactly one day, or no rows if there is none.

    On a store partitioned by year/month/day the filter prunes partitions;
    on a single file it is pushed to the Parquet reader.
    """
    d = parse_day(day)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.DATED_CATALOG)
    if _is_partitioned(spark, path):
        df = spark.read.schema(schemas.DATED_CATALOG).parquet(path)
        return df.filter(
            (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)
        )
    df = spark.read.schema(schemas.LEGACY_CATALOG).parquet(path)
    return df.filter(F.col("date") == F.lit(d))


def _is_partitioned(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(p).isDirectory():
        return False
    return any("=" in s.getPath().getName() for s in fs.listStatus(p))
