"""UTC date and time bucketing, independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def period_index(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), to_micros(period))


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(offset))


def utc_hour(timestamp: Column | str) -> Column:
    hour = timedelta(hours=1)
    return F.timestamp_micros(period_index(timestamp, hour) * to_micros(hour))


def epoch_day(timestamp: Column | str) -> Column:
    return period_index(timestamp, timedelta(days=1)).cast("int")


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(epoch_day(timestamp))


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")
