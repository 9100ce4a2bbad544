"""Date comparisons and report periods over epoch-second play times.

Every comparison becomes a range on start_song itself, computed once from
the literal day, so Parquet readers can skip row groups (PushedFilters) and
date-partitioned stores prune folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunetrail.functions import SECONDS_PER_DAY, epoch_of, parse_day, utc_date_parts

# Report periods: days before the run date that each one covers; None is all time.
PERIOD_DAYS = {"daily": 1, "weekly": 7, "monthly": 30, "all": None}

COMPARISONS = ("=", ">", "<", ">=", "<=")


def date_parts(df: DataFrame, epoch_col: str = "start_song") -> DataFrame:
    """Adds date, year, month and day of the UTC date of epoch_col."""
    return df.withColumns(utc_date_parts(epoch_col))


def date_condition(op: str, day: str | dt.date, epoch_col: str = "start_song") -> Column:
    """True where the UTC date of epoch_col compares true with day."""
    lo = epoch_of(day)
    hi = lo + SECONDS_PER_DAY
    e = F.col(epoch_col)
    conditions = {
        "=": (e >= lo) & (e < hi),
        ">": e >= hi,
        "<": e < lo,
        ">=": e >= lo,
        "<=": e < hi,
    }
    if op not in conditions:
        raise ValueError(f"unknown date comparison {op!r}; use one of {', '.join(COMPARISONS)}")
    return conditions[op]


def filter_date(df: DataFrame, op: str, day: str | dt.date, epoch_col: str = "start_song") -> DataFrame:
    """Rows whose UTC date compares true with day under op (=, >, <, >=, <=)."""
    return df.filter(date_condition(op, day, epoch_col))


def period_bounds(period: str, as_of: str | dt.date) -> tuple[int | None, int]:
    """Half-open epoch range [lo, hi) of a report period; lo None means unbounded."""
    if period not in PERIOD_DAYS:
        raise ValueError(f"unknown period {period!r}; use one of {', '.join(PERIOD_DAYS)}")
    days = PERIOD_DAYS[period]
    end = parse_day(as_of)
    lo = None if days is None else epoch_of(end - dt.timedelta(days=days))
    return lo, epoch_of(end)


def period_condition(period: str, as_of: str | dt.date, epoch_col: str = "start_song") -> Column:
    lo, hi = period_bounds(period, as_of)
    e = F.col(epoch_col)
    return e < hi if lo is None else (e >= lo) & (e < hi)


def filter_period(df: DataFrame, period: str, as_of: str | dt.date, epoch_col: str = "start_song") -> DataFrame:
    """Plays of a report period: every period ends the day before as_of.

    daily: as_of - 1. weekly: the 7 days before. monthly: the 30 days before
    (not a calendar month). all: everything dated before as_of.
    """
    df = df.filter(period_condition(period, as_of, epoch_col))
    if epoch_col != "start_song" or dict(df.dtypes).get("date") != "date":
        return df
    # the stored play log has a folder for each date: open only those of the period
    end, days = parse_day(as_of), PERIOD_DAYS[period]
    df = df.filter(F.col("date") < F.lit(end))
    return df if days is None else df.filter(F.col("date") >= F.lit(end - dt.timedelta(days=days)))


def count_by_comparison(df: DataFrame, day: str | dt.date, epoch_col: str = "start_song") -> DataFrame:
    """(op, count) for each of the five comparisons, in one scan of df."""
    counts = df.agg(
        *[F.count_if(date_condition(op, day, epoch_col)).alias(f"c{i}") for i, op in enumerate(COMPARISONS)]
    )
    pairs = ", ".join(f"'{op}', c{i}" for i, op in enumerate(COMPARISONS))
    return counts.selectExpr(f"stack({len(COMPARISONS)}, {pairs}) as (op, count)")


def count_by_period(df: DataFrame, as_of: str | dt.date, epoch_col: str = "start_song") -> DataFrame:
    """(period, plays) for daily, weekly, monthly and all, in one scan of df."""
    names = list(PERIOD_DAYS)
    counts = df.agg(
        *[F.count_if(period_condition(p, as_of, epoch_col)).alias(p) for p in names]
    )
    pairs = ", ".join(f"'{p}', `{p}`" for p in names)
    return counts.selectExpr(f"stack({len(names)}, {pairs}) as (period, plays)")
