"""Calendar features of a click instant, always in UTC.

Both are plain arithmetic on the epoch seconds, so they do not depend on the
session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUNDAY_FIRST = "sunday1"   # Sunday 1 .. Saturday 7, as Spark's dayofweek
MONDAY_ZERO = "monday0"    # Monday 0 .. Sunday 6, as pandas' dayofweek

_EPOCH_WEEKDAY_SUNDAY0 = 4  # 1970-01-01 was a Thursday


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of_week(ts, convention: str = SUNDAY_FIRST) -> Column:
    """Weekday of a timestamp in UTC; null for a null timestamp."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400))
    sunday0 = F.pmod(days + F.lit(_EPOCH_WEEKDAY_SUNDAY0), F.lit(7))
    if convention == SUNDAY_FIRST:
        out = sunday0 + F.lit(1)
    elif convention == MONDAY_ZERO:
        out = F.pmod(sunday0 + F.lit(6), F.lit(7))
    else:
        raise ValueError(f"unknown weekday convention {convention!r}")
    return out.cast("int")


def hour_of_day(ts) -> Column:
    """Hour 0-23 of a timestamp in UTC; null for a null timestamp."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def add_calendar(df, ts: str = "click_time", convention: str = SUNDAY_FIRST):
    """Append ``day_of_week`` and ``hour`` computed from ``ts``."""
    return (df.withColumn("day_of_week", day_of_week(ts, convention))
              .withColumn("hour", hour_of_day(ts)))
