"""Item co-occurrence counts and frequent itemsets for market basket analysis.

Combinations are generated within each basket rather than by a self-join on item, so popular items
do not cause skew. They feed directly into a partial aggregation, and only the counts are shuffled.
Very large baskets are split across multiple tasks.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.operators.skew import OUTPUT_ROWS_PER_CHUNK, fan_out
from ludomart.storage.scratch import materialize

# The frequent-items sketch has a maximum error of 3.5 / slots times the total count, and a load factor of 3/4.
_SKETCH_CAPACITY_FACTOR = 3
_SKETCH_MERGE_PARTITIONS = 64


@dataclass(frozen=True)
class Baskets:
    """A DataFrame of `basket` ids, each with an ascending array of distinct integer `items`."""

    rows: DataFrame
    work_per_piece: int = OUTPUT_ROWS_PER_CHUNK

    @classmethod
    def collect(
        cls, memberships_df: DataFrame, basket_column: str, item_column: str
    ) -> "Baskets":
        """Group distinct (basket, item) rows into baskets and materialize them to scratch storage."""
        items = F.sort_array(F.collect_list(item_column)).alias("items")
        return cls(
            materialize(
                memberships_df.groupBy(F.col(basket_column).alias("basket")).agg(items),
                "baskets",
            )
        )

    def memberships(self) -> DataFrame:
        """Explode the baskets into one row per `basket` and `item`."""
        return self.rows.select("basket", F.explode("items").alias("item"))

    def item_counts(self) -> DataFrame:
        """Count the `baskets` that contain each `item`."""
        return self.memberships().groupBy("item").agg(F.count("*").alias("baskets"))

    def pair_counts(self) -> DataFrame:
        """Count the `baskets` that contain each co-occurring pair, with `item_a < item_b`.

        `closeness` weights a basket of k items by 1 / (k - 1), so that one large basket does not
        outweigh many small ones.
        """
        return (
            self._pairs()
            .groupBy("item_a", "item_b")
            .agg(
                F.count("*").alias("baskets"),
                F.sum(1 / (F.size("items") - 1)).alias("closeness"),
            )
        )

    def with_item_counts(self, pairs_df: DataFrame) -> DataFrame:
        """Add `baskets_a` and `baskets_b`, the number of baskets that contain each item of a pair."""
        counts_df = self.item_counts()
        return pairs_df.join(counts_df.toDF("item_a", "baskets_a"), "item_a").join(
            counts_df.toDF("item_b", "baskets_b"), "item_b"
        )

    def frequent_sets(self, min_support: int, max_size: int) -> DataFrame:
        """Return each `item_set` of 2 to `max_size` items that occurs in at least `min_support` `baskets`.

        As in Apriori, each pass extends only the frequent itemsets by one item. FP-growth cannot
        limit the itemset size and would enumerate every subset of a large, repeated basket.
        """
        baskets = self._without_items_below(min_support)
        prefixes_df = baskets._first_items(F.pow(F.size("items"), 3) / 6).select(
            F.array("item_a").alias("item_set"), "later"
        )
        frequent_dfs = []
        for _ in range(2, max_size + 1):
            candidates_df = prefixes_df.select("*", F.posexplode("later")).select(
                F.array_append("item_set", F.col("col")).alias("item_set"),
                _slice_after(F.col("later"), F.col("pos")).alias("later"),
            )
            counts_df = candidates_df.groupBy("item_set").agg(
                F.count("*").alias("baskets")
            )
            frequent_dfs.append(
                materialize(
                    counts_df.where(F.col("baskets") >= min_support), "frequent-sets"
                )
            )
            prefixes_df = candidates_df.join(frequent_dfs[-1], "item_set", "left_semi")
        return reduce(lambda left, right: left.union(right), frequent_dfs)

    def heavy_pairs(self, inverse_frequency: int) -> DataFrame:
        """Return the heavy hitters: pairs that make up at least 1 / `inverse_frequency` of all pair occurrences.

        Each task keeps a sketch whose size depends only on `inverse_frequency`. The `estimate` count
        is never too low and is too high by less than half the threshold, so there are no false
        negatives and no pair below half the threshold is returned.
        """
        basket_size = F.size("items").cast("bigint")
        total_pairs = (
            self.rows.agg(F.sum(basket_size * (basket_size - 1))).first()[0] or 0
        ) // 2
        threshold = max(-(-total_pairs // inverse_frequency), 1)
        max_results = 2 * inverse_frequency
        max_items_tracked = _SKETCH_CAPACITY_FACTOR * max_results
        # Merge the per-task sketches in two stages so that no single task receives all of them.
        # The final stage groups by a constant key because merging fails on an empty partition.
        sketch_df = (
            self._without_items_below(threshold)
            ._pairs()
            .select(
                F.concat_ws(" ", "item_a", "item_b").alias("pair"),
                F.spark_partition_id().alias("task"),
            )
            .groupBy(F.col("task") % _SKETCH_MERGE_PARTITIONS)
            .agg(
                F.expr(f"approx_top_k_accumulate(pair, {max_items_tracked})").alias(
                    "sketch"
                )
            )
            .groupBy(F.lit("all"))
            .agg(
                F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                    "sketch"
                )
            )
        )
        items = F.split("item", " ").cast("array<bigint>")
        return (
            sketch_df.selectExpr(
                f"inline(approx_top_k_estimate(sketch, {max_results}))"
            )
            .where(F.col("count") >= threshold)
            .select(
                items[0].alias("item_a"),
                items[1].alias("item_b"),
                F.col("count").alias("estimate"),
            )
        )

    def _without_items_below(self, min_support: int) -> "Baskets":
        """Prune infrequent items. This is safe because an itemset's support cannot exceed its rarest item's."""
        frequent_items_df = materialize(
            self.item_counts().where(F.col("baskets") >= min_support), "common-items"
        )
        pruned_baskets = Baskets.collect(
            self.memberships().join(frequent_items_df, "item", "left_semi"),
            "basket",
            "item",
        )
        return Baskets(pruned_baskets.rows, self.work_per_piece)

    def _first_items(self, estimated_cost: Column) -> DataFrame:
        """Return each item except the last in its basket as `item_a`, with the subsequent items in `later`."""
        multi_item_df = self.rows.where(F.size("items") > 1)
        position = F.col("number").cast("int")
        return fan_out(
            multi_item_df,
            "basket",
            F.size("items") - 1,
            estimated_cost,
            self.work_per_piece,
        ).select(
            "items",
            F.col("items")[position].alias("item_a"),
            _slice_after(F.col("items"), position).alias("later"),
        )

    def _pairs(self) -> DataFrame:
        return self._first_items(F.pow(F.size("items"), 2) / 2).withColumn(
            "item_b", F.explode("later")
        )


def _slice_after(items: Column, position: Column) -> Column:
    return F.slice(items, position + 2, F.size(items))
