"""Built-in Spark column expressions with the trip domain's semantics.

All of them compile into whole-stage code; none calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.schema import DROPOFF_TS, PICKUP_TS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(start: str | Column = PICKUP_TS, end: str | Column = DROPOFF_TS) -> Column:
    """Whole minutes elapsed from start to end, truncated toward zero.

    89 seconds give 1 and -90 seconds give -1.  On zone-less timestamps the
    difference is taken on wall-clock values, independent of the session zone.
    Null if either end is null.
    """
    return F.timestamp_diff("MINUTE", _col(start), _col(end))


def trip_date(ts: str | Column = PICKUP_TS) -> Column:
    """Calendar date of a timestamp (the pickup day by default)."""
    return F.to_date(_col(ts))


def pickup_hour(ts: str | Column = PICKUP_TS) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts))


def iso_weekday(ts: str | Column = PICKUP_TS) -> Column:
    """ISO day of week: 1 for Monday through 7 for Sunday."""
    return F.weekday(_col(ts)) + F.lit(1)


def zone_key(location_id: str | Column = "LocationID") -> Column:
    """A text zone id read as a number and truncated toward zero to an int.

    '7', ' 7 ', '7.0' and '7.9' all give 7.  Text that is not a number, or a
    number outside the int range, gives null, so it matches no trip.  Going
    through a wide decimal keeps fractional ids and never yields NaN, and
    try_cast behaves the same with ANSI mode on or off.
    """
    return _col(location_id).try_cast("decimal(38,18)").try_cast("int")


def to_money(amount: str | Column, precision: int = 15, scale: int = 2) -> Column:
    """Round a double half-up to a fixed-point money value; null if it does not fit."""
    return _col(amount).try_cast(f"decimal({precision},{scale})")


HOUR = 3_600_000_000


def clock_micros(ts: str | Column) -> Column:
    """A timestamp as microseconds on its own clock since 1970, for arithmetic on times."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(ts))


def from_clock_micros(micros: str | Column) -> Column:
    """The zone-less timestamp that ``clock_micros`` gave as a number."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def clock_hour(micros: str | Column) -> Column:
    """The beginning of the hour that holds a time, both in microseconds."""
    return _col(micros) - F.pmod(_col(micros), F.lit(HOUR))
