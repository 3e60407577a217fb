"""Zone-free time expressions over ``TIMESTAMP_NTZ`` columns."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value: datetime) -> Column:
    """A zone-free timestamp literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def midnight(ts: Column) -> Column:
    """Start of the calendar day of a zone-free timestamp, still zone-free."""
    return F.to_date(ts).cast("timestamp_ntz")


def plus_seconds(ts: Column, seconds: Column) -> Column:
    """``ts`` plus a whole number of seconds; the result stays zone-free."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("long"))


def plus_days(ts: Column, days: Column) -> Column:
    """``ts`` plus whole calendar days; time of day is kept."""
    return ts + F.make_dt_interval(days.cast("int"))


def is_weekday(ts: Column) -> Column:
    """Monday to Friday of the zone-free date (``weekday`` counts Monday as 0)."""
    return F.weekday(F.to_date(ts)) < 5


def seasonal_adjust(value: Column, ts: Column, months: Sequence[int], factor: float) -> Column:
    """``value * factor`` when the month of ``ts`` is in ``months``, else ``value``; no rounding."""
    return F.when(F.month(ts).isin(*months), value * F.lit(float(factor))).otherwise(value)
