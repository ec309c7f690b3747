"""Arithmetic on timezone-naive timestamps.

`date_trunc` and `unix_timestamp` convert through the session time zone, which shifts times that
fall in a daylight-saving gap. These functions operate on wall-clock time without conversion.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round `timestamp` down to a multiple of `minutes` minutes since midnight."""
    minute_of_day = F.hour(timestamp) * 60 + F.minute(timestamp)
    midnight = timestamp.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(mins=minute_of_day - minute_of_day % minutes)


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end - start` in fractional seconds."""
    return (end - start).cast("decimal(24,6)").cast("double")


def floor_to_decade(day: Column) -> Column:
    """Return the year of a date, rounded down to a multiple of ten."""
    return F.year(day) - F.pmod(F.year(day), F.lit(10))
