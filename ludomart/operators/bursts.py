"""Sessionize each key's events into bursts, separated by an inactivity gap.

A partial burst is a row with `burst_start`, `burst_end` and `events`. Partial bursts from any source,
such as stored bursts and new events, can be unioned and merged again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludomart.functions.times import floor_to_minutes


def build_partial_bursts(
    events_df: DataFrame, key_column: str, time_column: str, gap_minutes: int
) -> DataFrame:
    """Pre-aggregate events into time buckets of `gap_minutes`, within which no gap can exceed the limit.

    Even a hot key has at most one row per bucket left for `merge_partial_bursts` to sort.
    """
    return (
        events_df.groupBy(
            key_column, floor_to_minutes(F.col(time_column), gap_minutes).alias("slot")
        )
        .agg(
            F.min(time_column).alias("burst_start"),
            F.max(time_column).alias("burst_end"),
            F.count("*").alias("events"),
        )
        .drop("slot")
    )


def merge_partial_bursts(
    partial_bursts_df: DataFrame, key_column: str, gap_minutes: int
) -> DataFrame:
    """Merge each key's partial bursts that overlap or are at most `gap_minutes` apart."""
    window = Window.partitionBy(key_column).orderBy("burst_start")
    previous_max_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    follows_gap = F.col("burst_start") > previous_max_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    return (
        partial_bursts_df.withColumn("follows_gap", follows_gap)
        .withColumn("burst", F.count_if(F.col("follows_gap")).over(window))
        .groupBy(key_column, "burst")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("events").alias("events"),
        )
        .drop("burst")
    )
