"""Skew mitigation for rows or keys that would otherwise overload a single task.

Adaptive query execution (AQE) splits partitions by input size, so it cannot detect a step with a
small input and a huge output. These operators split such steps into chunks of bounded work.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.session import get_full_parallelism
from ludomart.storage.scratch import materialize, materialize_summary

OUTPUT_ROWS_PER_CHUNK = 250_000
TILE_SIZE = 1_000

_BROADCAST_BYTES = 16 << 20
_BROADCAST_ROWS = 500_000
_SMALL_BYTES = 64 << 20
_BYTES_PER_PARSING_TASK = 256 << 10


def fan_out(
    rows: DataFrame,
    key: str,
    count: Column,
    work: Column | None = None,
    work_per_piece: int = OUTPUT_ROWS_PER_CHUNK,
) -> DataFrame:
    """Replicate each row `count` times (at least once), adding a 0-based `number` column.

    `work` is the total number of downstream rows that the copies will produce, and defaults to `count`.
    Expensive rows are split into chunks for different tasks and replicated only after the shuffle, so
    about one row is shuffled per input row.
    """
    return (
        rows.withColumns(
            {
                "_count": F.greatest(count, F.lit(1)),
                "_work": count if work is None else work,
            }
        )
        .selectExpr(
            "*",
            f"least(greatest(ceil(_work / {work_per_piece}), 1), _count) AS _pieces",
        )
        .selectExpr("*", "explode(sequence(0, _pieces - 1)) AS _piece")
        .repartition(get_full_parallelism(rows.sparkSession), key, "_piece")
        .selectExpr(
            *rows.columns, "explode(sequence(_piece, _count - 1, _pieces)) AS number"
        )
    )


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    ids: tuple[str, str],
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Run a many-to-many inner join, limiting each task to about `tile_side ** 2` matches per key.

    A key with more than `tile_side` rows on either side is salted over a 2D grid. Left rows are hashed
    to a grid row by `ids[0]` and right rows to a grid column by `ids[1]`. Each is replicated along the
    other axis, so every match occurs in exactly one tile. Other keys are not replicated.
    """
    on = list(on)
    tagged_keys = left.select(*on, F.lit(True).alias("_left")).union(
        right.select(*on, F.lit(False))
    )
    hot_key_grids = (
        tagged_keys.groupBy(*on)
        .agg(
            F.ceil(F.count_if(F.col("_left")) / tile_side).alias("_rows"),
            F.ceil(F.count_if(~F.col("_left")) / tile_side).alias("_columns"),
        )
        .where(F.col("_rows") * F.col("_columns") > 1)
    )
    hot_key_grids = materialize(hot_key_grids, "hot-keys")
    num_partitions = get_full_parallelism(left.sparkSession)
    if hot_key_grids.isEmpty():
        return left.repartition(num_partitions, *on).join(
            right.repartition(num_partitions, *on).hint("merge"), on
        )

    def assign_tiles(
        df: DataFrame, id_column: str, salted_axis: str, replicated_axis: str
    ) -> DataFrame:
        return (
            df.join(hot_key_grids, on, "left")
            .fillna(1, ["_rows", "_columns"])
            .withColumn(
                salted_axis, F.pmod(F.xxhash64(id_column), F.col(f"{salted_axis}s"))
            )
            .withColumn(
                replicated_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replicated_axis}s") - 1)),
            )
            .drop("_rows", "_columns")
            .repartition(num_partitions, *on, "_row", "_column")
        )

    left = assign_tiles(left, ids[0], "_row", "_column")
    right = assign_tiles(right, ids[1], "_column", "_row")
    return left.join(right.hint("merge"), [*on, "_row", "_column"]).drop(
        "_row", "_column"
    )


def repartition_by_row_count(
    materialized_df: DataFrame, key: str, rows_per_task: int
) -> DataFrame:
    """Repartition a materialized table by `key`, targeting at most about `rows_per_task` rows per task.

    AQE sizes tasks by compressed bytes. Narrow rows with repeated keys compress so well that it would
    give a single task millions of them to sort and hash.
    """
    num_partitions = max(
        materialized_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(materialized_df.count() / rows_per_task),
    )
    return materialized_df.repartition(num_partitions, key)


def rebalance_for_partitioned_write(
    rows: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Rebalance rows for a partitioned write: one file for a small partition, many tasks for a skewed one."""
    # File creation dominates the cost for small inputs, and a rebalance would leave it all to one task.
    if _estimate_size_bytes(rows) < _SMALL_BYTES:
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartitionByRange(
            num_cores, *partition_columns, F.hash(*rows.columns)
        )
    return rows.hint("rebalance", *partition_columns)


def repartition_for_parsing(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a table of JSON strings that is too small for its scan to use all cores.

    Spark splits files by compressed size, which is a poor proxy for parsing cost.
    A large table already has enough splits and is returned unchanged.
    """
    size_bytes = _estimate_size_bytes(rows)
    num_partitions = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _BYTES_PER_PARSING_TASK,
    )
    return (
        rows.repartition(num_partitions, *unique_key)
        if num_partitions > 1 and size_bytes < _SMALL_BYTES
        else rows
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is small; otherwise return it unchanged.

    Repetitive data can compress to almost nothing, so the row count is checked as well as the size.
    """
    is_small = (
        _estimate_size_bytes(materialized_df) <= _BROADCAST_BYTES
        and materialized_df.count() <= _BROADCAST_ROWS
    )
    return F.broadcast(materialized_df) if is_small else materialized_df


def materialize_lookup(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a lookup table for joins with larger tables, and broadcast it if it is small."""
    return broadcast_if_small(materialize_summary(rows, purpose))


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
