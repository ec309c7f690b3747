"""Skew-tolerant lag, lead and row number for keys with more rows than one task can sort.

A window partitioned by key sends all rows of a key to one task. Here the rows are first
range-partitioned by key and sort order into similarly sized slices, so a hot key spans many
slices. Windows then run per key and slice, and values that cross slice boundaries are joined in
from a small carry-over table with one row per split key and slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from ludomart.storage.scratch import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class Sequences:
    """Rows range-partitioned into slices. `order_by` must be unique within a key; nulls sort first.

    `cut_keys` are the keys split across a slice boundary, at most one per boundary.
    """

    rows: DataFrame
    key: str
    order_by: Sequence[str]
    cut_keys: Sequence[object]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        order_by: Sequence[str],
        num_slices: int | None = None,
    ) -> "Sequences":
        """Range-partition `df` into slices. By default, AQE picks the slice count from the data size."""
        repartition_args = (
            [key, *order_by] if num_slices is None else [num_slices, key, *order_by]
        )
        # Range boundaries come from sampling, so materialize the slices before anything depends on them.
        sliced_df = df.repartitionByRange(*repartition_args).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
        sliced_df = materialize(sliced_df, "slices")
        slice_bounds = sorted(
            sliced_df.groupBy(_SLICE_COLUMN).agg(F.min(key), F.max(key)).collect()
        )
        cut_keys = {
            prev_max
            for (_, _, prev_max), (_, next_min, _) in pairwise(slice_bounds)
            if prev_max == next_min
        }
        return cls(sliced_df, key, order_by, sorted(cut_keys))

    def where(self, condition: Column) -> "Sequences":
        """Filter the rows and materialize the result so that later steps do not recompute it."""
        return replace(self, rows=materialize(self.rows.where(condition), "slices"))

    def with_previous(self, name: str, columns: Sequence[str]) -> "Sequences":
        """Add a struct of the previous row's `columns`; it is null for a key's first row."""
        return self._with_neighbour(name, F.struct(*columns), F.lag, F.max_by)

    def with_next(self, name: str, columns: Sequence[str]) -> "Sequences":
        """Add a struct of the next row's `columns`; it is null for a key's last row."""
        return self._with_neighbour(name, F.struct(*columns), F.lead, F.min_by)

    def with_number(self, name: str) -> "Sequences":
        """Add a 1-based row number within each key."""
        preceding_count = F.sum("count").over(self._across_slices()) - F.col("count")
        offsets = (
            self._cut_groups()
            .count()
            .select(self.key, _SLICE_COLUMN, preceding_count.alias("_carried"))
        )
        return self._add(
            name,
            offsets,
            F.row_number().over(self._in_slice()) + F.coalesce("_carried", F.lit(0)),
        )

    def _with_neighbour(
        self, name: str, value: Column, offset_fn: Callable, boundary_agg: Callable
    ) -> "Sequences":
        carryover_df = (
            self._cut_groups()
            .agg(boundary_agg(value, F.struct(*self.order_by)).alias("_edge"))
            .select(
                self.key,
                _SLICE_COLUMN,
                offset_fn("_edge").over(self._across_slices()).alias("_carried"),
            )
        )
        return self._add(
            name,
            carryover_df,
            F.coalesce(offset_fn(value).over(self._in_slice()), "_carried"),
        )

    def _cut_groups(self) -> GroupedData:
        return self.rows.where(F.col(self.key).isin(self.cut_keys)).groupBy(
            self.key, _SLICE_COLUMN
        )

    def _add(self, name: str, carryover_df: DataFrame, value: Column) -> "Sequences":
        joined_df = self.rows.join(carryover_df, [self.key, _SLICE_COLUMN], "left")
        return replace(self, rows=joined_df.withColumn(name, value).drop("_carried"))

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(self.key, _SLICE_COLUMN).orderBy(*self.order_by)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(_SLICE_COLUMN)
