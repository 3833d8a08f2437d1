"""Date helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000


def utc_date(instant: Column) -> Column:
    """Calendar date in UTC of a TIMESTAMP (instant), whatever the session zone."""
    micros = F.unix_micros(instant)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def month_start(day: Column) -> Column:
    """First day of the calendar month."""
    return F.trunc(day, "month")


def week_start(day: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def rounded_average(total: Column, count: Column) -> Column:
    """total / count rounded half away from zero to six decimals.

    Spark divides decimals at scale 15 with half-up rounding; the cast then
    rounds half-up to scale 6, which is exact for any count below 10^9.
    """
    return (total / count).cast(T.DecimalType(19, 6))
