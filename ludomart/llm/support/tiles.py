"""Pairwise comparison of rows within groups that may be too large for a single task.

Large groups are hash-partitioned into blocks of bounded size. A *tile* holds either one block, whose rows
are compared with each other, or two blocks, whose rows are compared across blocks. Tasks emit per-row
results and never return pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.operators.skew import materialize_lookup

TILE_COLUMNS = ("low_block", "high_block")


def replicate_to_tiles(
    df: DataFrame, group_key: str, block_size: int, settled: Column | None = None
) -> DataFrame:
    """Replicate rows to their group's tiles so that each pair shares exactly one tile. Requires an `id` column.

    Group the result by `group_key` and `TILE_COLUMNS` to get the tiles. Rows matching `settled` need not be
    compared with each other, so a large group with few unsettled rows requires very little replication.
    """
    settled = F.lit(False) if settled is None else settled
    large_groups = (
        df.groupBy(group_key)
        .agg(
            F.count_if(~settled).alias("open_rows"),
            F.count_if(settled).alias("settled_rows"),
        )
        .where(F.col("open_rows") + F.col("settled_rows") > block_size)
        .select(
            group_key,
            F.ceil(F.col("open_rows") / block_size).alias("open_blocks"),
            F.ceil(F.col("settled_rows") / block_size).alias("settled_blocks"),
        )
    )
    open_blocks = F.col("open_blocks")
    settled_blocks = F.col("settled_blocks")
    id_hash = F.xxhash64("id")
    block_id = F.when(settled, open_blocks + F.pmod(id_hash, settled_blocks)).otherwise(
        F.pmod(id_hash, open_blocks)
    )
    num_replicas = F.coalesce(
        F.when(settled, open_blocks).otherwise(open_blocks + settled_blocks), F.lit(1)
    )
    replicated = (
        df.join(materialize_lookup(large_groups, "crowded-groups"), group_key, "left")
        .where(num_replicas > 0)
        .withColumn(
            "partner", F.explode(F.sequence(F.lit(0).cast("long"), num_replicas - 1))
        )
    )
    return replicated.select(
        *df.columns,
        *build_tile_columns(F.coalesce(block_id, F.lit(0)), F.col("partner"))
    )


def build_tile_columns(row_block: Column, partner_block: Column) -> list[Column]:
    """Build the `TILE_COLUMNS` for a pair of blocks, plus `on_left` and `on_right` flags for a row of `row_block`."""
    return [
        F.least(row_block, partner_block).alias(TILE_COLUMNS[0]),
        F.greatest(row_block, partner_block).alias(TILE_COLUMNS[1]),
        (row_block <= partner_block).alias("on_left"),
        (row_block >= partner_block).alias("on_right"),
    ]


def get_tile_side_indices(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a tile's left rows and right rows, which are identical for a single-block tile."""
    return np.flatnonzero(tile["on_left"].to_numpy()), np.flatnonzero(
        tile["on_right"].to_numpy()
    )
