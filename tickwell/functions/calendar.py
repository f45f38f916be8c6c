"""Calendar keys computed from the date itself, so facts never join the calendar."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bounds of the warehouse calendar (inclusive).
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def date_key(day: Column | str, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> Column:
    """``yyyyMMdd`` integer key of a date, NULL outside ``[start, end]`` or for NULL.

    Equal to a left join on the calendar dimension's ``full_date``, without the join.
    """
    d = F.col(day) if isinstance(day, str) else day
    d = d.cast("date")
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
    return F.when(d.between(F.lit(start), F.lit(end)), key)


def key_to_date(key: Column | str) -> Column:
    """The date of a ``yyyyMMdd`` key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.make_date(
        (k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int")
    )


def timestamp_literal(moment: dt.date | dt.datetime) -> Column:
    """A zone-less timestamp; it travels as text, so the time zone of the machine has no part in it."""
    return F.lit(str(moment)).cast("timestamp_ntz")
