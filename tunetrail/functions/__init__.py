"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from tunetrail.functions.columns import (
    SECONDS_PER_DAY,
    day_number,
    epoch_of,
    first_tag,
    fold,
    parse_day,
    utc_date,
    utc_date_parts,
    week_start,
)

__all__ = [
    "SECONDS_PER_DAY",
    "day_number",
    "epoch_of",
    "first_tag",
    "fold",
    "parse_day",
    "utc_date",
    "utc_date_parts",
    "week_start",
]
