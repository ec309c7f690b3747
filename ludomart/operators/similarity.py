"""Jaccard similarity self-joins on baskets that avoid an all-pairs comparison.

Both the exact and the approximate join deduplicate item sets first, so duplicates add no cost
until the result is expanded. Each set gets several *signatures*, and only sets that share one are
compared. With a fixed vocabulary, every individual item is frequent in a large table, so each
signature combines several items. Signatures that are still hot are handled by a tiled join, and a
bitmap filter prunes most false positives before they are shuffled.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.functions.expressions import nested_lit, let
from ludomart.operators.baskets import Baskets
from ludomart.operators.skew import TILE_SIZE, fan_out, tiled_join
from ludomart.storage.scratch import materialize

# (min size, max size, items per signature), based on the larger set of a pair. Larger sets have
# longer prefixes, so they use fewer items per signature to keep the signature count in the hundreds.
_SIZE_CLASSES = ((1, 24, 4), (25, 60, 3), (61, 200, 2), (201, 2**31 - 1, 1))

_SAMPLE_WIDTH = 4
_MISS_PROBABILITY = 0.01
_BITMAP_WORDS = 2
_SIGNATURE_COLUMNS = ["set_id", "size", "bitmap", "signature"]

# A sampled signature shared by more than this many sets is extended to split its bucket.
MAX_BUCKET_SIZE = 64


def find_similar_baskets(
    baskets: Baskets, threshold: Fraction, min_size: int, tile_side: int = TILE_SIZE
) -> DataFrame:
    """Return all pairs of baskets with at least `min_size` items each and similarity >= `threshold`.

    The columns are `basket_a < basket_b`, `shared` and `similarity`. This uses prefix filtering with
    multi-item signatures (Wang, Li and Feng, 2012). With items sorted by ascending frequency, if two
    sets share `o` items, the first `w` of those are among the first `size - o + w` items of each set.
    """
    sets, members = _deduplicate_sets(baskets, min_size)
    sorted_sets = _sort_items_by_frequency(sets)
    # Each set gets signatures as the larger set of a pair (for its own size class) and as the smaller set
    # (for every class a larger partner could be in). The smaller set must share a higher fraction of its items.
    size_classes = [
        (low, high, min(width, math.ceil(threshold * max(low, min_size))))
        for low, high, width in _SIZE_CLASSES
    ]
    partner_classes = [
        (math.ceil(threshold * low), high, width) for low, high, width in size_classes
    ]
    larger_df = materialize(
        _build_prefix_signatures(sorted_sets, threshold, size_classes), "signatures"
    )
    smaller_df = materialize(
        _build_prefix_signatures(
            sorted_sets, 2 * threshold / (1 + threshold), partner_classes
        ),
        "signatures",
    )
    candidates = _generate_candidate_pairs(larger_df, smaller_df, threshold, tile_side)
    return _verify_and_expand(candidates, sets, members, threshold, tile_side)


def find_similar_baskets_approx(
    baskets: Baskets,
    threshold: Fraction,
    min_size: int,
    tile_side: int = TILE_SIZE,
    crowd: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Like `find_similar_baskets`, but miss each pair of distinct sets with at most 1% probability.

    Low thresholds make prefixes too long, so signatures are sampled instead: a set's first four items
    under a random permutation (bottom-k MinHash), with enough permutations to meet the miss rate.
    Every returned pair is verified, and identical sets are always found. `crowd` is the bucket size
    above which a signature is extended.
    """
    sets, members = _deduplicate_sets(baskets, min_size)
    signatures = _build_sampled_signatures(sets, threshold, min_size, crowd)
    return _verify_and_expand(
        _generate_candidate_pairs(signatures, signatures, threshold, tile_side),
        sets,
        members,
        threshold,
        tile_side,
    )


def _build_sampled_signatures(
    sets: DataFrame, threshold: Fraction, min_size: int, crowd: int
) -> DataFrame:
    min_overlap = math.ceil(2 * threshold / (1 + threshold) * min_size)
    width = min(_SAMPLE_WIDTH, min_overlap)
    # Two signatures collide if the first items of the union are all shared. Small sets are the worst case.
    collision_prob = math.prod(
        (min_overlap - i) / (min_overlap / threshold - i) for i in range(width)
    )
    num_permutations = (
        1
        if collision_prob == 1
        else math.ceil(math.log(_MISS_PROBABILITY) / math.log(1 - collision_prob))
    )

    sorted_hashes = F.sort_array(
        F.transform("items", lambda item: F.xxhash64("number", item))
    )
    signature = F.xxhash64(F.slice(sorted_hashes, 1, width)).alias("signature")
    sets_with_bitmap = sets.withColumns(
        {"size": F.size("items"), "bitmap": _item_bitmap()}
    )
    signatures = fan_out(sets_with_bitmap, "set_id", F.lit(num_permutations)).select(
        "set_id", "size", "bitmap", "number", signature
    )
    return _split_oversized_buckets(
        materialize(signatures, "samples"),
        sets,
        threshold,
        range(width, min_overlap),
        crowd,
    )


def _split_oversized_buckets(
    signatures: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    widths: range,
    crowd: int,
) -> DataFrame:
    """Extend signatures shared by more than `crowd` sets, one item per step in `widths`, without losing pairs.

    Two similar sets with the same sample also share other items. By prefix filtering, the rarest of those
    is among each set's few rarest unsampled items, so a set gets one extended signature for each of them.
    """
    size = F.col("size")
    position = F.col("position")
    sorted_sets = None
    small_bucket_dfs = []
    max_unshared = size - F.ceil(
        size * threshold.numerator / threshold.denominator
    ).cast("int")
    max_sampled_hash = F.sort_array(
        F.transform("items", lambda item: F.xxhash64("number", item))
    )[widths.start - 1]
    unsampled_items = let(
        max_sampled_hash,
        lambda cutoff: F.filter(
            "items", lambda item: F.xxhash64("number", item) > cutoff
        ),
    )
    signatures = signatures.withColumn("position", F.lit(-1))
    for num_added in range(len(widths)):
        oversized_buckets = materialize(
            signatures.groupBy("signature").count().where(F.col("count") > crowd),
            "crowded-signatures",
        )
        if oversized_buckets.isEmpty():
            break
        sorted_sets = sorted_sets or _sort_items_by_frequency(sets)
        small_bucket_dfs.append(
            signatures.join(oversized_buckets, "signature", "left_anti")
        )
        extended_signatures = (
            signatures.join(oversized_buckets, "signature", "left_semi")
            .join(sorted_sets, "set_id")
            .withColumn("items", unsampled_items)
            .withColumn(
                "position",
                F.explode(F.sequence(position + 1, max_unshared + num_added)),
            )
            .where(position < F.size("items"))
            .withColumn("signature", F.xxhash64("signature", F.col("items")[position]))
        )
        signatures = materialize(extended_signatures.drop("items"), "samples")
    return reduce(
        lambda left, right: left.unionByName(right), small_bucket_dfs, signatures
    ).select(_SIGNATURE_COLUMNS)


def _item_bitmap() -> Column:
    """Build an XOR bitmap of `items`. Hamming distance is a lower bound on the number of differing items."""

    def build_word(word_index: int) -> Column:
        def flip_bit(acc: Column, item: Column) -> Column:
            bit_index = F.pmod(F.hash(item), 64 * _BITMAP_WORDS) - 64 * word_index
            flipped = acc.bitwiseXOR(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
            )
            return F.when(bit_index.between(0, 63), flipped).otherwise(acc)

        return F.aggregate("items", F.lit(0).cast("long"), flip_bit)

    return F.array(*map(build_word, range(_BITMAP_WORDS)))


def _deduplicate_sets(baskets: Baskets, min_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the distinct item sets, keyed by their lowest basket ID, and the set-to-basket mapping."""
    eligible_baskets = baskets.rows.where(F.size("items") >= min_size)
    sets = eligible_baskets.groupBy("items").agg(
        F.min("basket").alias("set_id"), F.count("*").alias("copies")
    )
    sets = materialize(sets, "distinct-sets")
    return sets, eligible_baskets.join(sets, "items").select("set_id", "basket")


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    distinct_baskets = Baskets(sets.selectExpr("set_id AS basket", "items"))
    items_with_counts = distinct_baskets.memberships().join(
        materialize(distinct_baskets.item_counts(), "item-counts"), "item"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("baskets", "item")))["item"]
    return materialize(
        items_with_counts.groupBy("basket").agg(rarest_first).toDF("set_id", "items"),
        "ordered-sets",
    )


def _build_prefix_signatures(
    sets: DataFrame,
    min_overlap_ratio: Fraction,
    size_classes: list[tuple[int, int, int]],
) -> DataFrame:
    """Hash every k-item combination of each set's prefix, where k is the signature width of the size class."""
    size, position = F.col("size"), F.col("position")
    max_unshared = size - F.ceil(
        size * min_overlap_ratio.numerator / min_overlap_ratio.denominator
    ).cast("int")
    signatures = (
        sets.withColumns(
            {
                "size": F.size("items"),
                "bitmap": _item_bitmap(),
                "position": F.lit(-1),
                "signature": F.lit(0),
            }
        )
        .withColumn("class", F.explode(nested_lit(size_classes, "array<array<int>>")))
        .where("size BETWEEN class[0] AND class[1]")
    )
    for num_selected in range(max(width for _, _, width in size_classes)):
        # A signature that has reached its full width keeps its last position.
        next_positions = F.when(
            F.col("class")[2] > num_selected,
            F.sequence(position + 1, max_unshared + num_selected),
        )
        signatures = signatures.withColumn(
            "position", F.explode(next_positions.otherwise(F.array(position)))
        )
        signatures = signatures.withColumn(
            "signature", F.xxhash64("signature", F.col("items")[position])
        )
    return signatures.select(_SIGNATURE_COLUMNS)


def _generate_candidate_pairs(
    larger_df: DataFrame, smaller_df: DataFrame, threshold: Fraction, tile_side: int
) -> DataFrame:
    """Return the distinct pairs of sets that share a signature and pass the size and bitmap filters."""
    larger_df = larger_df.toDF("set_a", "size_a", "bitmap_a", "signature")
    smaller_df = smaller_df.toDF("set_b", "size_b", "bitmap_b", "signature")
    hamming_distance = sum(
        F.expr(f"bit_count(bitmap_a[{word}] ^ bitmap_b[{word}])")
        for word in range(_BITMAP_WORDS)
    )
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    return (
        tiled_join(larger_df, smaller_df, ["signature"], ("set_a", "set_b"), tile_side)
        .where(F.struct("size_a", "set_a") > F.struct("size_b", "set_b"))
        .where(
            F.col("size_b") * threshold.denominator
            >= F.col("size_a") * threshold.numerator
        )
        .where(
            hamming_distance * max_diff_ratio.denominator
            <= (F.col("size_a") + F.col("size_b")) * max_diff_ratio.numerator
        )
        .select("set_a", "set_b")
        .distinct()
    )


def _verify_and_expand(
    candidates: DataFrame,
    sets: DataFrame,
    members: DataFrame,
    threshold: Fraction,
    tile_side: int,
) -> DataFrame:
    """Keep the candidates that meet the threshold, and expand set pairs into basket pairs."""
    intersection_size = F.col("shared")
    union_size = F.col("either")
    verified_pairs = (
        candidates.join(sets.selectExpr("set_id AS set_a", "items AS items_a"), "set_a")
        .join(sets.selectExpr("set_id AS set_b", "items AS items_b"), "set_b")
        .withColumn("shared", F.size(F.array_intersect("items_a", "items_b")))
        .select(
            "set_a",
            "set_b",
            "shared",
            (F.size("items_a") + F.size("items_b") - intersection_size).alias("either"),
        )
        .where(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
    )
    self_pairs = sets.where("copies > 1").selectExpr(
        "set_id", "set_id", "size(items)", "size(items)"
    )
    left_expanded = materialize(
        verified_pairs.union(self_pairs).join(members.toDF("set_a", "one"), "set_a"),
        "similar-sets",
    )
    left_basket = F.col("one")
    right_basket = F.col("other")
    return (
        tiled_join(
            left_expanded,
            members.toDF("set_b", "other"),
            ["set_b"],
            ("one", "other"),
            tile_side,
        )
        .where((F.col("set_a") != F.col("set_b")) | (left_basket < right_basket))
        .select(
            F.least(left_basket, right_basket).alias("basket_a"),
            F.greatest(left_basket, right_basket).alias("basket_b"),
            "shared",
            (intersection_size / union_size).alias("similarity"),
        )
    )
