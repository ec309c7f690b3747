"""Standardize embedding tables to a common schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one row per non-null `id` with its `vector`, which is null if any element is null or non-finite.

    Duplicate ids are deduplicated by keeping the minimum finite vector.
    """
    is_finite = F.forall(vector_column, lambda x: F.abs(x) < float("inf"))
    return (
        df.select(
            F.col(id_column).cast("long").alias("id"),
            F.when(is_finite, F.col(vector_column)).alias("vector"),
        )
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
