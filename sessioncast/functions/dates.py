"""Date and time features, independent of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_to_int(date: datetime.date) -> int:
    """Convert a date to a ``yyyyMMdd`` integer."""
    return date.year * 1_00_00 + date.month * 1_00 + date.day


def parse_compact_date(number: Column) -> Column:
    """Parse a ``yyyyMMdd`` integer as a date, returning null if it is invalid."""
    return F.when(
        number.between(1000_01_01, 9999_12_31),
        F.try_to_date(number.cast("string"), "yyyyMMdd"),
    )


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return year, quarter, month, day of month, weekday (Monday is 0) and ISO week for ``withColumns``."""
    return {
        "year": F.year(date),
        "quarter": F.quarter(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "weekday": F.weekday(date),
        "weekofyear": F.weekofyear(date),
    }


def calendar_flags(date: Column) -> dict[str, Column]:
    """Return flags for the first and last day of the month, quarter and year."""
    next_day = F.date_add(date, 1)
    return {
        f"is_{period}_{boundary}": day == F.trunc(day, period)
        for period in ("month", "quarter", "year")
        for boundary, day in (("start", date), ("end", next_day))
    }


def time_of_day(epoch_seconds: Column) -> dict[str, Column]:
    """Extract the UTC hour and minute from a Unix timestamp in seconds."""
    return {
        "hour": F.floor(F.pmod(epoch_seconds, 86_400) / 3_600).cast("int"),
        "minute": F.floor(F.pmod(epoch_seconds, 3_600) / 60).cast("int"),
    }
