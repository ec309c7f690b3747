"""Platform- and store-level analyses. These keys can be skewed: one may cover most of the catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.entities import PLATFORMS, STORES
from ludomart.functions.measures import exact_sum, safe_divide
from ludomart.storage.scratch import materialize
from ludomart.warehouse.catalog import Catalog


def top_games_by_platform(catalog: Catalog) -> DataFrame:
    """Rank every game-platform link of a rated game within its platform. Ties leave gaps (1, 1, 3).

    Ranking the links directly would sort a whole platform in one task. Ratings have at most 2,000
    distinct values, so ranks are computed on each platform's histogram. Materializing the ranks lets
    Spark see that they are small enough to broadcast, so the links are never shuffled.
    """
    links = catalog.links(PLATFORMS, "name", "rating").where(
        F.col("rating").isNotNull()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("platform_id").orderBy(F.desc("rating"))
    )
    ranks = (
        links.groupBy("platform_id", "rating")
        .count()
        .withColumn(
            "platform_rank", (cumulative_count - F.col("count") + 1).cast("int")
        )
        .join(catalog.dimension(PLATFORMS), "platform_id")
    )
    return links.join(materialize(ranks, "ranks"), ["platform_id", "rating"]).select(
        "platform_name", "platform_rank", F.col("name").alias("game_name"), "rating"
    )


def sort_by_rating(ranking: DataFrame) -> DataFrame:
    """Sort by rating, descending. The secondary sort keys spread common ratings across partitions."""
    return ranking.orderBy(F.desc("rating"), "platform_name", "game_name")


def rank_games_by_platform(catalog: Catalog, top_n: int = 10) -> DataFrame:
    """Return each platform's `top_n` games by rating, breaking ties by most votes and then lowest id.

    Spark applies the limit within each input partition before the shuffle.
    """
    rank_window = Window.partitionBy("platform_id").orderBy(
        F.desc("rating"), F.desc_nulls_last("ratings_count"), "game_id"
    )
    return (
        catalog.members(
            PLATFORMS,
            "game_id",
            F.col("name").alias("game_name"),
            "rating",
            "ratings_count",
        )
        .where(F.col("rating").isNotNull())
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(catalog.dimension(PLATFORMS), "platform_id")
        .select(
            "platform_id",
            "platform_name",
            "place",
            "game_id",
            "game_name",
            "rating",
            "ratings_count",
        )
    )


def rank_platforms_by_rating(catalog: Catalog) -> DataFrame:
    """Rank platforms by mean rating, and compute each one's exact median from its rating histogram."""
    histogram = (
        catalog.members(PLATFORMS, "rating")
        .dropna()
        .groupBy("platform_id", "rating")
        .count()
    )
    platform_stats = histogram.groupBy("platform_id").agg(
        F.sum("count").alias("rated_games"),
        exact_sum(F.col("rating") * F.col("count")).alias("rating_sum"),
        F.percentile("rating", 0.5, F.col("count")).alias("median_rating"),
        F.max("rating").alias("best_rating"),
    )
    # A scale of 24 prevents false ties from rounding for means over up to a trillion games.
    precise_mean = F.col("rating_sum").cast("decimal(38,24)") / F.col("rated_games")
    return platform_stats.join(catalog.dimension(PLATFORMS), "platform_id").select(
        "platform_id",
        "platform_name",
        "rated_games",
        safe_divide("rating_sum", "rated_games").alias("avg_rating"),
        "median_rating",
        "best_rating",
        F.rank().over(Window.orderBy(precise_mean.desc())).alias("platform_rank"),
    )


def summarize_exclusives(catalog: Catalog) -> DataFrame:
    """Return total and exclusive game counts per platform and store, with exclusive and non-exclusive mean ratings."""
    lookups = (PLATFORMS, STORES)
    id_structs = [
        F.struct(
            F.lit(lookup.name).alias("entity"),
            F.sort_array(catalog.distinct_ids(lookup)).alias("ids"),
        )
        for lookup in lookups
    ]
    lookup_df = catalog.entries(lookups=lookups)
    is_exclusive = F.col("outlets") == 1

    def mean_rating_if(condition: Column) -> Column:
        return safe_divide(
            F.sum(F.when(condition, F.col("rating_sum"))),
            F.sum(F.when(condition, F.col("rated"))),
        )

    # Pre-aggregate by id set, since there are few distinct combinations of platforms or stores.
    totals = (
        catalog.games.select("rating", F.inline(F.array(*id_structs)))
        .groupBy("entity", "ids")
        .agg(
            F.count("*").alias("games"),
            F.count("rating").alias("rated"),
            exact_sum("rating").alias("rating_sum"),
        )
        .withColumn("lookup_id", F.explode("ids"))
        .join(lookup_df, ["entity", "lookup_id"])
        .withColumn("outlets", F.count("*").over(Window.partitionBy("entity", "ids")))
        .groupBy("entity", "lookup_id")
        .agg(
            F.sum("games").alias("game_count"),
            F.sum(F.when(is_exclusive, F.col("games"))).alias("exclusive_games"),
            mean_rating_if(is_exclusive).alias("exclusive_rating"),
            mean_rating_if(~is_exclusive).alias("shared_rating"),
        )
    )
    return lookup_df.join(totals, ["entity", "lookup_id"], "left").fillna(
        0, ["game_count", "exclusive_games"]
    )
