"""Aggregates and ratios that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero or null."""
    numerator, denominator = (
        F.col(arg) if isinstance(arg, str) else arg for arg in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_sum(value: Column | str) -> Column:
    """Sum values with two decimal places, using enough precision to avoid overflow."""
    return F.sum(
        (F.col(value) if isinstance(value, str) else value).cast("decimal(18,2)")
    )


def exact_mean(value: Column | str) -> Column:
    """Return the unrounded mean of non-null values with two decimal places; `avg` would round to six."""
    return safe_divide(exact_sum(value), F.count(value))
