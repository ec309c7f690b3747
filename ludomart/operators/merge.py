"""Key-based merge strategies, implemented as DataFrame transformations.

None of them adds a broadcast hint. The target is joined only to the batch's keys, so Spark can
broadcast those when their measured size allows it and avoid shuffling the target.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.functions.keys import fingerprint


class PrimaryKeyError(ValueError):
    """Raised when a primary key is duplicated or null."""


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key, ordering by `order_by` descending with nulls last.

    Spark optimizes the row number filter into a window group limit that runs before the shuffle,
    so even a hot key shuffles only one row per input partition.
    """
    latest_first = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in order_by)
    )
    return (
        df.withColumn("_place", F.row_number().over(latest_first))
        .where("_place = 1")
        .drop("_place")
    )


def get_latest_batch_per_key(
    df: DataFrame, keys: Sequence[str], batch: Column
) -> DataFrame:
    """Return each key's rows from the latest `batch` that contains the key."""
    batched_df = df.withColumn("_batch", batch)
    latest_batches = batched_df.groupBy(*keys).agg(F.max("_batch").alias("_batch"))
    return batched_df.join(latest_batches, [*keys, "_batch"], "left_semi").select(
        df.columns
    )


def delete_insert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    deleting: DataFrame | None = None,
) -> DataFrame:
    """Delete target rows whose key is in `deleting` (default: the batch), then insert the whole batch."""
    deleted_keys = (batch if deleting is None else deleting).select(*keys).distinct()
    retained_df = target.join(deleted_keys, list(keys), "left_anti")
    return retained_df.select(target.columns).unionByName(batch.select(target.columns))


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], last_by: Sequence[str]
) -> DataFrame:
    """Upsert the latest batch row for each key, ordered by `last_by`, into the target."""
    return delete_insert(
        target, get_latest_records(batch, keys, last_by), keys, deleting=batch
    )


def upsert_if_newer(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like `upsert`, but keep a target row that is newer by `order_by` than the batch rows for its key."""
    batch_keys = batch.select(*keys).distinct()
    matched_df = target.where(F.col(order_by[0]).isNotNull()).join(
        batch_keys, list(keys), "left_semi"
    )
    return delete_insert(
        target,
        get_latest_records(batch.unionByName(matched_df), keys, order_by),
        keys,
        deleting=batch,
    )


def fill_missing_columns(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill columns missing from the batch with the matching target row's values, or null if unmatched."""
    missing_columns = [name for name in target.columns if name not in batch.columns]
    # The semi join lets a small batch filter the target before any shuffle.
    matched_df = target.select(*keys, *missing_columns).join(
        batch.select(*keys), list(keys), "left_semi"
    )
    return batch.join(matched_df, list(keys), "left").select(target.columns)


def fingerprint_text_columns(df: DataFrame) -> DataFrame:
    """Replace each string column with its `fingerprint` for change detection."""
    return df.withColumns(
        {
            name: fingerprint(F.col(name))
            for name, dtype in df.dtypes
            if dtype == "string"
        }
    )


def high_water_mark(df: DataFrame, column: str) -> Column:
    """Return the column's maximum as a scalar subquery, which is null if there are no values."""
    return df.select(F.max(column)).scalar()


def filter_above_high_water_mark(
    source: DataFrame, target: DataFrame, column: str
) -> DataFrame:
    """Return source rows strictly above the target's high-water mark, or all rows if it has none.

    The mark is collected first so that it can be pushed down to the source scan as a literal filter.
    """
    max_value = target.select(F.max(column).cast("string")).first()[0]
    if max_value is None:
        return source
    return source.where(
        F.col(column) > F.lit(max_value).cast(target.schema[column].dataType)
    )


def has_null_key(keys: Sequence[str]) -> Column:
    """Return a condition that is true when any key column is null."""
    return reduce(or_, (F.col(name).isNull() for name in keys))


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are duplicated or contain a null, each with its `row_count`."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return key_counts.where(has_null_key(keys) | (F.col("row_count") > 1))


def validate_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise `PrimaryKeyError` unless `keys` is a valid primary key of `df`."""
    violation = key_violations(df, keys).first()
    if violation:
        raise PrimaryKeyError(f"{list(keys)} is no primary key: {violation.asDict()}")


def enforce_non_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a lazy check that fails the Spark job if any key column is null."""
    return df.withColumns(
        {name: F.coalesce(name, F.raise_error(f"key {name} is null")) for name in keys}
    )
