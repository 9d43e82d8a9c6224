"""Date parsing and range tests for integer-encoded and timestamp dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from goldleaf.functions.text import ColumnOrName, _col

# Smallest and largest eight-digit integers that can spell a yyyymmdd date.
_FIRST_YYYYMMDD = 10000101
_LAST_YYYYMMDD = 99991231


def _eight_chars(c: Column) -> Column:
    """Decimal text (sign included) is eight characters long."""
    return c.between(10_000_000, 99_999_999) | c.between(-9_999_999, -1_000_000)


def _yyyymmdd(c: Column) -> Column:
    """The calendar day an integer yyyymmdd names, or NULL when it names none.

    Computed with integer arithmetic rather than by formatting and parsing
    text: the month must be 1 to 12 and the day must exist in that month.
    """
    year = F.floor(c / 10000).cast("int")
    month = (F.floor(c / 100) % 100).cast("int")
    day = (c % 100).cast("int")
    shape = c.between(_FIRST_YYYYMMDD, _LAST_YYYYMMDD) & month.between(1, 12) & (day >= 1)
    month_length = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(shape, F.when(day <= month_length, F.make_date(year, month, day)))


def int_to_date(c: ColumnOrName, on_invalid: str = "null") -> Column:
    """Read an integer ``yyyymmdd`` as a date.

    NULL, 0 and values whose decimal text (sign included) is not eight
    characters long give NULL. An eight-character value that names no
    calendar day (``20230230``, negatives) gives NULL too, or fails the query
    with ``on_invalid="error"``. No range limit applies.
    """
    c = _col(c)
    parsed = _yyyymmdd(c)
    if on_invalid == "null":
        return parsed
    if on_invalid != "error":
        raise ValueError("on_invalid must be 'null' or 'error'")
    message = F.concat(F.lit("not a calendar date: "), c.cast("string"))
    return F.when(impossible_yyyymmdd(c), F.raise_error(message).cast("date")).otherwise(parsed)


def impossible_yyyymmdd(c: ColumnOrName) -> Column:
    """True for a non-NULL eight-character value that is no real date."""
    c = _col(c)
    return c.isNotNull() & _eight_chars(c) & _yyyymmdd(c).isNull()


def outside_int_range(c: ColumnOrName, low: int = 19000101, high: int = 20500101) -> Column:
    """True when an integer date lies outside ``[low, high]``; NULL for NULL."""
    c = _col(c)
    return (c < F.lit(low)) | (c > F.lit(high))


def timestamp_to_date(c: ColumnOrName) -> Column:
    """Drop the time of day."""
    return _col(c).cast("date")


def null_after(c: ColumnOrName, as_of: dt.date) -> Column:
    """NULL for dates later than ``as_of``; earlier dates, however old, stay."""
    c = _col(c)
    return F.when(c <= F.lit(as_of), c)
