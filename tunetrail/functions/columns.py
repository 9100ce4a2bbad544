"""Scalar helpers: UTC dates from epoch seconds, case folding, first tags.

Dates are derived with integer arithmetic on epoch seconds, never through the
session time zone, so results do not depend on where the job runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Genre given to a track whose metadata carries no tag.
NO_GENRE = "no-genre"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_number(epoch: str | Column) -> Column:
    """Days since 1970-01-01 of epoch seconds, flooring negative values."""
    e = _col(epoch)
    return ((e - F.pmod(e, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).cast("int")


def utc_date(epoch: str | Column) -> Column:
    """UTC calendar date of epoch seconds (-1 gives 1969-12-31)."""
    return F.date_from_unix_date(day_number(epoch))


def utc_date_parts(epoch: str | Column) -> dict[str, Column]:
    """The columns date, year, month and day of epoch seconds, for withColumns."""
    d = utc_date(epoch)
    return {
        "date": d,
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
    }


def week_start(date_col: str | Column) -> Column:
    """Monday of the week holding a date."""
    return F.date_trunc("week", _col(date_col)).cast("date")


def fold(c: str | Column) -> Column:
    """Unicode full lower-casing, as used for case-insensitive track keys.

    Spark's lower() applies the full Unicode mapping (final sigma by context,
    dotted capital I to i plus combining dot). Nothing is trimmed and accents
    are kept.
    """
    return F.lower(_col(c))


def first_tag(tags: str | Column) -> Column:
    """First tag as stored, or no-genre when the list is null or empty."""
    return F.coalesce(F.try_element_at(_col(tags), F.lit(1)), F.lit(NO_GENRE))


def parse_day(day: str | dt.date) -> dt.date:
    """Accepts a date or an ISO 'yyyy-mm-dd' string."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(day)


def epoch_of(day: str | dt.date) -> int:
    """UTC midnight of a day, in epoch seconds."""
    return (parse_day(day) - dt.date(1970, 1, 1)).days * SECONDS_PER_DAY
