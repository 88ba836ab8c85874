"""Time helpers that do not depend on the session time zone.

All calendar logic of the jobs is in UTC.  Deriving dates from epoch
microseconds keeps results identical whatever ``spark.sql.session.timeZone``
the caller's session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts) -> Column:
    """Timestamp truncated to the start of its UTC clock hour."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(MICROS_PER_HOUR))


def seconds_between(start, end) -> Column:
    """``end - start`` in fractional seconds (microseconds kept)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_SECOND))


def hours_between(start, end) -> Column:
    """``end - start`` in fractional hours (microseconds kept)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(float(MICROS_PER_HOUR))


def date_lit(value) -> Column:
    return F.lit(value).cast("date")
