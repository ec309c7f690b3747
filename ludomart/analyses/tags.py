"""Tag usage and co-occurrence analyses."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.entities import TAGS
from ludomart.functions.measures import safe_divide
from ludomart.operators.components import connected_components
from ludomart.operators.graphs import cached_graph, page_rank
from ludomart.storage.scratch import materialize
from ludomart.warehouse.catalog import Catalog


def tag_popularity(catalog: Catalog) -> DataFrame:
    """Count the game-tag links of each linked tag. A tag listed twice on a game counts twice."""
    counts = (
        catalog.links(TAGS)
        .groupBy("tag_id")
        .agg(F.count("*").alias("tagged_game_count"))
    )
    return catalog.dimension(TAGS).join(counts, "tag_id")


def sort_by_usage(popularity: DataFrame) -> DataFrame:
    """Sort tags by descending usage count, then by id."""
    return popularity.orderBy(F.desc("tagged_game_count"), "tag_id")


def compute_tag_pair_affinity(catalog: Catalog, min_games: int = 5) -> DataFrame:
    """Compute the lift of each tag pair that co-occurs in at least `min_games` games."""
    tag_sets = catalog.tag_sets()
    num_tagged_games = tag_sets.rows.select(F.count("*").cast("double")).scalar()
    return tag_sets.with_item_counts(
        tag_sets.pair_counts().where(F.col("baskets") >= min_games)
    ).select(
        F.col("item_a").alias("tag_a"),
        F.col("item_b").alias("tag_b"),
        F.col("baskets").alias("shared_games"),
        F.col("baskets_a").alias("games_a"),
        F.col("baskets_b").alias("games_b"),
        safe_divide(
            F.col("baskets") * num_tagged_games,
            F.col("baskets_a").cast("double") * F.col("baskets_b"),
        ).alias("lift"),
    )


def find_frequent_tag_sets(
    catalog: Catalog, min_games: int = 5, inverse_support: int = 200, max_size: int = 4
) -> DataFrame:
    """Mine frequent itemsets of two to `max_size` tags.

    An itemset must occur in at least `min_games` games and at least 1 / `inverse_support` of all tagged games.
    """
    tag_sets = catalog.tag_sets()
    num_tagged_games = tag_sets.rows.count()
    return tag_sets.frequent_sets(
        max(min_games, -(-num_tagged_games // inverse_support)), max_size
    ).select(
        F.array_join(F.col("item_set").cast("array<string>"), ",").alias("tag_set"),
        F.size("item_set").alias("set_size"),
        F.col("baskets").alias("game_count"),
        safe_divide("baskets", F.lit(num_tagged_games)).alias("support"),
    )


def find_tag_families(
    catalog: Catalog, min_games: int = 3, min_jaccard: Fraction = Fraction(3, 10)
) -> DataFrame:
    """Cluster frequently co-occurring tags, such as a tag and its translations, into families.

    Two tags share an edge if they co-occur in at least `min_games` games with a Jaccard similarity of
    at least `min_jaccard`. Each family is a connected component, identified by its lowest tag id.
    """
    tag_sets = catalog.tag_sets()
    intersection_size = F.col("baskets")
    union_size = F.col("baskets_a") + F.col("baskets_b") - intersection_size
    edges = (
        tag_sets.with_item_counts(
            tag_sets.pair_counts().where(intersection_size >= min_games)
        )
        .where(
            intersection_size * min_jaccard.denominator
            >= union_size * min_jaccard.numerator
        )
        .select("item_a", "item_b")
    )
    families = connected_components(tag_sets.item_counts().select("item"), edges)
    families = materialize(
        families.toDF("tag_id", "family_id", "family_size"), "families"
    )
    family_game_counts = (
        tag_sets.memberships()
        .join(families, F.col("item") == F.col("tag_id"))
        .groupBy("family_id")
        .agg(F.count_distinct("basket").alias("family_games"))
    )
    return families.join(family_game_counts, "family_id").select(
        *families.columns, "family_games"
    )


def compute_tag_centrality(
    catalog: Catalog, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on the tag co-occurrence graph, weighting each edge by its number of shared games."""
    with cached_graph(
        catalog.tag_sets().pair_counts().select("item_a", "item_b", "baskets")
    ) as graph:
        return page_rank(graph, iterations, damping).withColumnRenamed("node", "tag_id")
