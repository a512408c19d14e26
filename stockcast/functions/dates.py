"""Date and time expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockcast.functions.text import col_


def month_start(ts: str | Column) -> Column:
    """First day of the month as a DATE (``trunc`` keeps the zone-less value;
    ``date_trunc`` would turn it into a zoned timestamp)."""
    return F.trunc(F.to_date(col_(ts)), "month")


def whole_days(start: str | Column, end: str | Column) -> Column:
    """Floor of the time from ``start`` to ``end`` in days (86,400 seconds),
    computed from exact microseconds.

    Two hours across midnight give 0, an end two hours before the start -1.
    """
    micros = F.timestamp_diff("MICROSECOND", col_(start), col_(end))
    return F.floor(micros / F.lit(86_400_000_000))


def calendar_parts(ts: str | Column, prefix: str) -> list[Column]:
    """Year, month, day, weekday (Monday 0), quarter, ISO week and hour."""
    t = col_(ts)
    return [
        F.year(t).alias(f"{prefix}_year"),
        F.month(t).alias(f"{prefix}_month"),
        F.dayofmonth(t).alias(f"{prefix}_day"),
        F.weekday(t).alias(f"{prefix}_dayofweek"),
        F.quarter(t).alias(f"{prefix}_quarter"),
        F.weekofyear(t).alias(f"{prefix}_week"),
        F.hour(t).alias(f"{prefix}_hour"),
    ]
