"""Keys derived from column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Replaces null in hashed keys, so that null and the empty string hash differently.
NULL_KEY_PLACEHOLDER = "<null>"


def surrogate_key(*columns: str) -> Column:
    """Return the hex MD5 hash of the column values, cast to strings and joined by `-`.

    The key depends only on the values, so any table can compute it without joining a dimension.
    """
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PLACEHOLDER))
        for name in columns
    ]
    return F.md5(F.concat_ws("-", *parts))


def fingerprint(text: Column) -> Column:
    """Return a comparison key of at most 32 bytes, to avoid shuffling long JSON strings.

    Text under 32 bytes is used as is, other text is hashed with SHA-256, and null stays null.
    """
    data = text.cast("binary")
    return F.when(F.octet_length(data) < 32, data).otherwise(F.unhex(F.sha2(data, 256)))


def day_key(day: Column) -> Column:
    """Format a date as `YYYY-MM-DD`."""
    return day.cast("string")


def format_date_range(start_date: Column, end_date: Column) -> Column:
    """Format two dates as `start_date,end_date`, the date range format of catalog service requests."""
    return F.concat(day_key(start_date), F.lit(","), day_key(end_date))
