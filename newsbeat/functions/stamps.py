"""Feed time stamps: `yyyyMMddHHmmss` text to UTC instants and calendar days.

Only exact stamps count: 14 ASCII digits forming a real calendar date-time (hour 00-23, minute
and second 00-59). Anything else maps to null; out-of-range parts never roll over into the next
day or month, and the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

STAMP_PATTERN = "yyyyMMddHHmmss"


def _parts(stamp: Column) -> list[Column]:
    spans = [(1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2)]
    return [F.substring(stamp, start, length).try_cast("int") for start, length in spans]


def _is_stamp_text(stamp: Column) -> Column:
    # Spark's timestamp functions accept second 60 as the next minute.
    return stamp.rlike(r"^[0-9]{12}[0-5][0-9]\z")


def stamp_time(stamp: Column) -> Column:
    """The UTC instant of an exact stamp, else null."""
    y, mo, d, h, mi, s = _parts(stamp)
    return F.when(_is_stamp_text(stamp),
                  F.try_make_timestamp(y, mo, d, h, mi, s, F.lit("UTC")))


def stamp_local_time(stamp: Column) -> Column:
    """The wall-clock date-time of an exact stamp without a zone, else null."""
    y, mo, d, h, mi, s = _parts(stamp)
    return F.when(_is_stamp_text(stamp), F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def stamp_day(stamp: Column) -> Column:
    """The calendar day of an exact stamp, else null."""
    return F.to_date(stamp_local_time(stamp))


def stamp_hour(stamp: Column) -> Column:
    """The UTC instant of an exact stamp truncated to its hour, else null."""
    y, mo, d, h, _, _ = _parts(stamp)
    return F.when(stamp_local_time(stamp).isNotNull(),
                  F.make_timestamp(y, mo, d, h, F.lit(0), F.lit(0), F.lit("UTC")))
