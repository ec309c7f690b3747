"""Date spine generation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_date_spine(
    spark: SparkSession, start_date: date, end_date: date, date_column: str
) -> DataFrame:
    """Return one row per day from `start_date` to `end_date`, inclusive."""
    offsets_df = spark.range(max((end_date - start_date).days + 1, 0), numPartitions=1)
    return offsets_df.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(date_column)
    )
