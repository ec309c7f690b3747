"""Strict conversion of strings to column types.

Spark's casts are too lenient for ingestion: they accept `2024` as a date and `yes` as a boolean.
Here each string is validated against a regex for the target type before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel that DataFrame exports write for missing values.
MISSING_TEXT = "NaT"

_INTEGER_PATTERN = r"-?[0-9]+"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _INTEGER_PATTERN + r"(\.[0-9]+)?([eE][+-]?[0-9]{1,3})?",
    "boolean": "true|false",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def coerce(text: Column, data_type: str) -> Column:
    """Cast `text` to `data_type`, returning null if it is malformed or out of range. Decimals round half up."""
    if data_type == "string":
        return text
    pattern = _TYPE_PATTERNS[data_type.partition("(")[0]]
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def null_if_missing(value: Column, data_type: str = "string") -> Column:
    """Replace floating-point NaN or the exact string `NaT` with null, leaving other values unchanged."""
    if data_type in ("float", "double"):
        return F.when(~F.isnan(value), value)
    if data_type == "string":
        return F.when(value != MISSING_TEXT, value)
    return value
