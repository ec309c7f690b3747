"""Genre-level analyses. Games are pre-aggregated or filtered before any shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.entities import GENRES, TAGS
from ludomart.functions.json_values import (
    variant_to_long,
    parse_json_strict,
    get_variant_string,
)
from ludomart.functions.measures import exact_mean, safe_divide
from ludomart.warehouse.catalog import Catalog

# Critics score out of 100 and players out of 5.
CRITIC_POINTS_PER_STAR = 20


def games_by_genre(catalog: Catalog) -> DataFrame:
    """Return each linked genre's distinct game count and mean rating across game-genre links.

    A game that lists a genre twice is counted once, but its rating is weighted twice.
    """
    # The exploded array holds the distinct ids (for the count) followed by all ids (for the mean rating).
    is_count_row = F.col("position") < F.col("distinct_ids")
    genre_stats = (
        catalog.games.select("rating", catalog.ids(GENRES).alias("ids"))
        .select(
            "rating",
            F.size(F.array_distinct("ids")).alias("distinct_ids"),
            F.posexplode(F.concat(F.array_distinct("ids"), "ids")).alias(
                "position", "genre_id"
            ),
        )
        .groupBy("genre_id")
        .agg(
            F.count_if(is_count_row).alias("game_count"),
            exact_mean(F.when(~is_count_row, F.col("rating"))).alias(
                "avg_genre_rating"
            ),
        )
    )
    return catalog.dimension(GENRES).join(genre_stats, "genre_id")


def rank_tags_by_genre(catalog: Catalog) -> DataFrame:
    """Count the games per genre and tag, and rank the tags by that count within each genre."""
    genre_tag_counts = (
        catalog.games.select(
            catalog.distinct_ids(GENRES).alias("genre_ids"),
            catalog.distinct_ids(TAGS).alias("tag_ids"),
        )
        .select(F.explode_outer("genre_ids").alias("genre_id"), "tag_ids")
        .select("genre_id", F.explode_outer("tag_ids").alias("tag_id"))
        .groupBy("genre_id", "tag_id")
        .agg(F.count("*").alias("game_count"))
    )
    # Each window partition has one row per tag, regardless of how many games the genre has.
    tag_rank = F.rank().over(
        Window.partitionBy("genre_id").orderBy(F.desc("game_count"))
    )
    return (
        genre_tag_counts.join(catalog.dimension(GENRES), "genre_id")
        .join(catalog.dimension(TAGS), "tag_id")
        .select(
            "genre_id",
            "genre_name",
            "tag_id",
            "tag_name",
            "game_count",
            tag_rank.alias("tag_rank"),
        )
    )


def rank_games_by_genre(
    catalog: Catalog, top_n: int = 10, prior_votes: int = 25
) -> DataFrame:
    """Return each genre's `top_n` games by Bayesian average rating, so a few high votes cannot dominate.

    `weighted_rating` is a game's rating after adding `prior_votes` votes at the mean rating of
    all games with votes. Spark applies the limit within each input partition before the shuffle.
    """
    rated_catalog = catalog.with_games(
        catalog.games.where("rating > 0 AND ratings_count > 0")
    )
    votes = F.col("ratings_count").cast("bigint")
    prior_mean = rated_catalog.games.select(exact_mean("rating")).scalar()
    bayesian_avg = safe_divide(
        (F.col("rating") * votes).cast("double") + prior_votes * prior_mean,
        votes + prior_votes,
    )
    rank_window = Window.partitionBy("genre_id").orderBy(
        F.desc("weighted_rating"), "game_id"
    )
    game_columns = [
        "game_id",
        "game_name",
        "rating",
        "ratings_count",
        "weighted_rating",
    ]
    return (
        rated_catalog.members(
            GENRES,
            "game_id",
            F.col("name").alias("game_name"),
            "rating",
            "ratings_count",
        )
        .withColumn("weighted_rating", bayesian_avg)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= top_n)
        .join(catalog.dimension(GENRES), "genre_id")
        .select("genre_id", "genre_name", "place", *game_columns)
    )


def compute_genre_share_by_year(catalog: Catalog) -> DataFrame:
    """Return release counts per genre and year, with the share, prior-year count, running total and rank."""
    # Also count every game under a null genre, which yields the yearly total in the same pass.
    genre_ids_with_total = F.array_append(catalog.distinct_ids(GENRES), F.lit(None))
    counts = (
        catalog.games.where(F.col("released").isNotNull())
        .select(
            F.explode(genre_ids_with_total).alias("genre_id"),
            F.year("released").alias("release_year"),
        )
        .groupBy("genre_id", "release_year")
        .agg(F.count("*").alias("game_count"))
    )
    year_window = Window.partitionBy("release_year")
    genre_window = Window.partitionBy("genre_id").orderBy("release_year")
    shares = counts.withColumn(
        "share", safe_divide("game_count", F.max("game_count").over(year_window))
    )
    return catalog.known(shares, GENRES).select(
        "*",
        F.coalesce(
            F.sum("game_count").over(genre_window.rangeBetween(-1, -1)), F.lit(0)
        ).alias("previous_count"),
        F.sum("game_count").over(genre_window).alias("running_count"),
        F.rank().over(year_window.orderBy(F.desc("game_count"))).alias("year_rank"),
    )


def compare_critic_and_player_scores(catalog: Catalog) -> DataFrame:
    """Compare critic and player scores per genre, for games that have both."""
    metacritic = F.col("metacritic")
    rating = F.col("rating")
    scored_games = catalog.members(GENRES, metacritic, rating).where(
        metacritic.isNotNull() & (rating > 0)
    )
    # `corr` raises on a constant column, and rounding error can hide zero variance.
    has_variance = (F.min(metacritic) < F.max(metacritic)) & (
        F.min(rating) < F.max(rating)
    )
    correlation = safe_divide(
        F.covar_pop(metacritic, rating), F.stddev_pop(metacritic) * F.stddev_pop(rating)
    )
    return scored_games.groupBy("genre_id").agg(
        F.count("*").alias("game_count"),
        exact_mean(metacritic).alias("avg_metacritic"),
        exact_mean(rating).alias("avg_rating"),
        F.when(has_variance, correlation).alias("correlation"),
        F.count_if(metacritic > rating * CRITIC_POINTS_PER_STAR).alias(
            "critics_higher"
        ),
    )


def compute_vote_distribution_by_genre(catalog: Catalog) -> DataFrame:
    """Return each genre's vote distribution across the categories in the games' `ratings` arrays."""
    is_first_occurrence = (
        F.array_position(F.col("votes.title"), F.col("vote.title"))
        == F.col("position") + 1
    )
    vote_totals = (
        catalog.games.select(
            catalog.distinct_ids(GENRES).alias("genre_ids"),
            _parse_votes().alias("votes"),
        )
        .select("*", F.posexplode_outer("votes").alias("position", "vote"))
        .where(F.col("position").isNotNull())
        .select(
            "vote.*",
            is_first_occurrence.alias("counts_game"),
            F.explode_outer("genre_ids").alias("genre_id"),
        )
        .groupBy("genre_id", "title")
        .agg(
            F.sum("count").alias("votes"),
            F.count_if(F.col("counts_game")).alias("game_count"),
        )
    )
    genre_votes = F.sum("votes").over(Window.partitionBy("genre_id"))
    return catalog.known(vote_totals, GENRES).withColumn(
        "vote_share", safe_divide("votes", genre_votes)
    )


def _parse_votes() -> Column:
    """Parse `ratings` into `(title, count)` structs, keeping those with a title and a positive count."""
    raw_votes = F.try_variant_get(
        parse_json_strict(F.col("ratings"), "variant"),
        "$",
        "array<struct<title: variant, count: variant>>",
    )
    votes = F.transform(
        raw_votes,
        lambda v: F.struct(
            get_variant_string(v["title"]).alias("title"),
            variant_to_long(v["count"]).alias("count"),
        ),
    )
    return F.filter(votes, lambda vote: vote["title"].isNotNull() & (vote["count"] > 0))
