"""Date and time arithmetic on timezone-naive timestamps.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps in a daylight-saving gap. These helpers are independent of the time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tiergate.functions.numbers import integer_divide


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, discarding any time zone."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(value: timedelta) -> Column:
    """Return an interval literal for the given duration."""
    return F.expr(f"INTERVAL '{value.total_seconds():.6f}' SECOND")


def date_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring_index(date.cast("string"), "-", 2)


def minute_of_day(timestamp_col: str) -> Column:
    return F.hour(timestamp_col) * 60 + F.minute(timestamp_col)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of seconds from ``start`` to ``end``, truncated toward zero."""
    return integer_divide(end - start, interval_literal(timedelta(seconds=1)))


def time_bucket(timestamp: Column, bucket_width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return integer_divide(
        timestamp - timestamp_literal(datetime.min), interval_literal(bucket_width)
    )


def count_hour_boundaries(start_col: str, end_col: str) -> Column:
    """Count the hour boundaries crossed between two timestamps: 10:59 to 11:01 gives 1."""
    days = F.datediff(date_of(end_col), date_of(start_col)).cast("long")
    return days * 24 + F.hour(end_col) - F.hour(start_col)
