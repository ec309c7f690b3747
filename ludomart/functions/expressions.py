"""General-purpose helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return F.transform(F.array(value), body)[0]


def nested_lit(value: object, data_type: str) -> Column:
    """Build a literal column from nested lists and dicts. `lit` would send each element to the JVM separately."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def coalesce_array(array: Column) -> Column:
    """Return `array`, or an empty array if it is null."""
    return F.coalesce(array, F.array())
