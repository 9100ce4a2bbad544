"""Writers for the play log, catalog snapshots, reports, sessions and checkpoint.

By default every writer replaces what it writes (a day, a run date), so a
rerun after a crash leaves the same files as one clean run. `mode="append"`
keeps the older append-only behaviour available.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunetrail.functions import parse_day, utc_date, utc_date_parts
from tunetrail.sources import schemas

# Pipe-delimited text that round-trips every value: no trimming, and quotes
# doubled inside quoted fields.
REPORT_OPTIONS = {
    "sep": "|",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def _partition_path(root: str, parts: list[tuple[str, object]]) -> str:
    return root.rstrip("/") + "".join(f"/{k}={v}" for k, v in parts)


def write_listens(
    df: DataFrame,
    path: str,
    partition_by: tuple[str, ...] = ("date",),
    mode: str = "replace",
    by_time: bool = False,
) -> None:
    """Writes plays by UTC date; "replace" rewrites only the days present in df.

    Rows are range-partitioned on start_song first, so each task writes a
    contiguous stretch of time to a few day folders instead of every task
    writing a small file into every day. by_time says that df already is.
    """
    plays = df.select("username", "artist", "title", "start_song")
    dated = (plays if by_time else plays.repartitionByRange("start_song")).withColumns(utc_date_parts("start_song"))
    writer = dated.write.partitionBy(*partition_by)
    if mode == "replace":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.parquet(path)


def append_plays(df: DataFrame, path: str, batch: int) -> None:
    """Adds a batch of plays to a log by UTC date that keeps each batch's rows apart.

    Writing a batch again replaces its own rows and no others.
    """
    plays = df.select("username", "artist", "title", "start_song", utc_date("start_song").alias("date"), F.lit(batch).cast("long").alias("batch"))
    writer = plays.repartitionByRange("start_song").write.partitionBy("date", "batch").mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def write_catalog(df: DataFrame, path: str, as_of: str | dt.date, mode: str = "replace") -> None:
    """Writes one dated catalog snapshot under year=/month=/day= of the run day."""
    d = parse_day(as_of)
    target = _partition_path(path, [("year", d.year), ("month", d.month), ("day", d.day)])
    out = df.select(*schemas.CATALOG.fieldNames()).withColumn("date", F.lit(d))
    out.write.mode("overwrite" if mode == "replace" else mode).parquet(target)


def write_report(
    df: DataFrame,
    path: str,
    as_of: str | dt.date,
    partition_by: tuple[str, ...] = (),
    mode: str = "replace",
) -> None:
    """Writes a report as pipe-delimited CSV with a header under data=<run day>.

    Extra partition columns (such as genre) become folders below it. Rows are
    range-partitioned on those columns and the first other column, so each
    task writes a few folders and a large folder is split over several tasks
    instead of being funnelled into one.
    """
    d = parse_day(as_of)
    target = _partition_path(path, [("data", d.isoformat())])
    writer = df.write.options(**REPORT_OPTIONS)
    if partition_by:
        rest = [c for c in df.columns if c not in partition_by][:1]
        df = df.repartitionByRange(*partition_by, *rest)
        writer = df.write.options(**REPORT_OPTIONS).partitionBy(*partition_by)
    writer.mode("overwrite" if mode == "replace" else mode).csv(target)


_EMPTY = "\u0000"


def read_report(spark: SparkSession, path: str, schema, partition_columns: dict) -> DataFrame:
    """Reads a report back; partition folder values come back as written."""
    from pyspark.sql import types as T

    fields = list(schema.fields) + [
        T.StructField(name, typ) for name, typ in partition_columns.items()
    ]
    df = (
        spark.read.schema(T.StructType(fields))
        .options(**REPORT_OPTIONS)
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY)
        .csv(path)
    )
    # A quoted empty field is the empty string; a bare one is null.
    for f in schema.fields:
        if isinstance(f.dataType, T.StringType):
            df = df.withColumn(f.name, F.when(F.col(f.name) == _EMPTY, F.lit("")).otherwise(F.col(f.name)))
    # An empty partition value is stored as the default partition, read as null.
    for name, typ in partition_columns.items():
        if isinstance(typ, T.StringType):
            df = df.withColumn(name, F.coalesce(F.col(name), F.lit("")))
    return df


def write_sessions(
    df: DataFrame,
    path: str,
    as_of: str | dt.date,
    partition_by: tuple[str, ...] = (),
    mode: str = "replace",
) -> None:
    """Writes sessions as Parquet under data=<run day>."""
    d = parse_day(as_of)
    target = _partition_path(path, [("data", d.isoformat())])
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.mode("overwrite" if mode == "replace" else mode).parquet(target)
