"""Lenient typing of landed values: NaN to NULL, decimal and integer casts, trimming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """A double with NaN replaced by NULL."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def to_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Double to decimal, rounding half away from zero; NaN and overflow give NULL."""
    return nan_to_null(col).try_cast(f"decimal({precision},{scale})")


def to_whole(col: Column | str) -> Column:
    """Double to bigint rounded half to even (2.5 -> 2, 3.5 -> 4); NaN gives NULL."""
    return F.rint(nan_to_null(col)).try_cast("bigint")


def trim_cut(col: Column | str, length: int | None = None) -> Column:
    """Trimmed text, cut to ``length`` characters when given."""
    c = F.trim(_c(col))
    return F.substring(c, 1, length) if length else c


def parse_double(col: Column | str) -> Column:
    """Text to double; 'None', 'nan', empty or unparsable text gives NULL, never NaN."""
    return nan_to_null(F.trim(_c(col)).try_cast("double"))


def parse_day(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a date; anything else gives NULL."""
    c = _c(col)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def parse_day_ts(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text as a zone-less midnight timestamp; anything else gives NULL."""
    return parse_day(col).cast("timestamp_ntz")


def safe_identifier(value: str) -> str:
    """A value made a column name: lower case, non-alphanumerics as underscores."""
    return "".join(ch if ch.isalnum() else "_" for ch in value.lower())
