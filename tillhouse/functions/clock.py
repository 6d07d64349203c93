"""Arithmetic on wall-clock (``timestamp_ntz``) timestamps.

``date_trunc``, ``timestampdiff`` and ``date_format`` convert a ``timestamp_ntz`` using the session
time zone, which shifts values around DST transitions. These expressions avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, datediff, lit, lpad, make_dt_interval

SECONDS_PER_HOUR = 3600


def timestamp_ntz_lit(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_of(ts_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(ts_col).cast("date")


def is_on_date(ts_col: str, day: date) -> Column:
    """Check whether a timestamp falls on ``day``, using a range to allow partition pruning."""
    ts = col(ts_col)
    return (ts >= timestamp_ntz_lit(day)) & (
        ts < timestamp_ntz_lit(day + timedelta(days=1))
    )


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return date_of(ts_col).cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(ts_col)
    )


def clock_hours_between(start_col: str, end_col: str) -> Column:
    """Count the hour boundaries crossed between two timestamps: 13:59 to 14:00 is 1."""
    days = datediff(date_of(end_col), date_of(start_col)).cast("bigint")
    return days * 24 + F.hour(end_col) - F.hour(start_col)


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return elapsed seconds as a decimal with microsecond precision."""
    return (col(end_col) - col(start_col)).cast("decimal(20,6)")


def millis_between(start_col: str, end_col: str) -> Column:
    """Return elapsed milliseconds, truncated toward zero."""
    return (seconds_between(start_col, end_col) * 1000).cast("bigint")


def hour_label(ts_col: str) -> Column:
    """Format a timestamp as its date and hour, such as ``2026-09-04T14``."""
    hour = lpad(F.hour(ts_col).cast("string"), 2, "0")
    return concat(date_of(ts_col).cast("string"), lit("T"), hour)
