"""Date and time rules of the ingest stage, as column expressions.

Days are ``DateType``; record start and end instants are timestamps in the
session time zone (UTC, see :mod:`pyrolink.session`).  A record's end instant
is the last second of its end day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_OF_DAY_SECONDS = 23 * 3600 + 59 * 60 + 59


def parse_year_day(text: Column) -> Column:
    """Parse ``yyyyDDD`` (year and day of year) to a date; null unless seven digits.

    Days of year outside 1..366, or 366 in a common year, give null.
    """
    ok = text.rlike(r"^[0-9]{7}$")
    year = F.substring(text, 1, 4).cast("int")
    doy = F.substring(text, 5, 3).cast("int")
    day = F.date_add(F.make_date(year, F.lit(1), F.lit(1)), doy - 1)
    return F.when(ok & (doy >= 1) & (F.year(day) == year), day)


def parse_ymd(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; null when it does not parse."""
    ok = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def parse_yyyymmdd(text: Column) -> Column:
    """Parse ``yyyyMMdd`` text (stream windows) to a date; null when it does not parse."""
    return F.when(
        F.trim(text).rlike(r"^[0-9]{8}$"), F.try_to_date(F.trim(text), "yyyyMMdd")
    )


def day_start(day: Column) -> Column:
    """Midnight at the start of a day."""
    return F.to_timestamp(day)


def day_end(day: Column) -> Column:
    """The last second (23:59:59) of a day."""
    return F.timestamp_seconds(F.unix_timestamp(F.to_timestamp(day)) + END_OF_DAY_SECONDS)


def ordered_interval(start: Column, end: Column) -> tuple[Column, Column]:
    """Interval rules shared by reports and perimeters.

    A missing end takes the start; when the end lies before the start, the
    start moves back to the end (the end stays).
    """
    e = F.coalesce(end, start)
    s = F.when(e < start, e).otherwise(start)
    return s, e


def days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end."""
    return F.datediff(end, start)


def overlaps(s1: Column, e1: Column, s2: Column, e2: Column) -> Column:
    """Closed interval overlap."""
    return (s1 <= e2) & (s2 <= e1)
