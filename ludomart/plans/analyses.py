"""Catalog analytics jobs, both exact and sketch-based."""

from pyspark.sql import DataFrame, SparkSession

from ludomart.analyses import estimates, genres, likeness, overview, platforms, tags
from ludomart.entities import GENRES, PLATFORMS, STORES, TAGS
from ludomart.plans.places import open_catalog, open_warehouse
from ludomart.sources.inputs import Inputs
from ludomart.warehouse import history
from ludomart.warehouse.layers import MONITORING


def top_ten_games_by_platform(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top-rated games for each platform, without ties or duplicates."""
    return platforms.rank_games_by_platform(
        open_catalog(spark, data_dir, PLATFORMS), places
    )


def platform_rating_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank platforms by the overall rating of their games."""
    return platforms.rank_platforms_by_rating(open_catalog(spark, data_dir, PLATFORMS))


def platform_store_exclusives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize games exclusive to one platform or store and compare their ratings."""
    return platforms.summarize_exclusives(
        open_catalog(spark, data_dir, PLATFORMS, STORES)
    )


def top_tags_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent tags in each genre."""
    return genres.rank_tags_by_genre(open_catalog(spark, data_dir, GENRES, TAGS))


def best_games_by_genre(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top games in each genre by vote-weighted rating."""
    return genres.rank_games_by_genre(open_catalog(spark, data_dir, GENRES), places)


def genre_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's annual release count, share and year-over-year growth."""
    return genres.compute_genre_share_by_year(open_catalog(spark, data_dir, GENRES))


def critics_versus_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare critic scores with player ratings in each genre."""
    return genres.compare_critic_and_player_scores(
        open_catalog(spark, data_dir, GENRES)
    )


def vote_mix_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's vote distribution across rating categories."""
    return genres.compute_vote_distribution_by_genre(
        open_catalog(spark, data_dir, GENRES)
    )


def genre_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build end-of-day snapshots of each genre's game count and mean rating from the change feed."""
    changes = Inputs(spark, data_dir).game_changes()
    return history.build_genre_daily_snapshots(
        open_catalog(spark, data_dir, GENRES), changes
    )


def rating_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game ratings by release decade."""
    return overview.aggregate_ratings_by_decade(Inputs(spark, data_dir).games())


def catalog_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over genre, platform and decade without double-counting games."""
    return overview.build_catalog_cube(open_catalog(spark, data_dir, GENRES, PLATFORMS))


def player_status_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player statuses, such as owned, finished or dropped, by age band."""
    return overview.aggregate_player_status_by_age_band(Inputs(spark, data_dir).games())


def tag_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence and lift for tag pairs."""
    return tags.compute_tag_pair_affinity(open_catalog(spark, data_dir, TAGS))


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags."""
    return tags.find_frequent_tag_sets(open_catalog(spark, data_dir, TAGS))


def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tags that usually co-occur, such as translations and synonyms, into families."""
    return tags.find_tag_families(open_catalog(spark, data_dir, TAGS))


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's centrality in the tag co-occurrence graph."""
    return tags.compute_tag_centrality(open_catalog(spark, data_dir, TAGS))


def similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of games with nearly identical tags, such as sequels and editions."""
    return likeness.find_similar_games(open_catalog(spark, data_dir, TAGS))


def duplicate_game_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate games by matching title, slug or image."""
    return likeness.find_duplicate_game_groups(Inputs(spark, data_dir).games())


def approx_similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of games with broadly similar tags using an approximate, high-recall search."""
    return likeness.find_similar_games_approx(open_catalog(spark, data_dir, TAGS))


def approx_catalog_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games and estimate distinct tags for each genre and platform pair."""
    return estimates.estimate_catalog_coverage(
        open_catalog(spark, data_dir, GENRES, PLATFORMS, TAGS)
    )


def approx_genre_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of rating, playtime and votes in each genre."""
    return estimates.estimate_genre_quantiles(open_catalog(spark, data_dir, GENRES))


def approx_frequent_tag_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent tag pairs without keeping a counter for every distinct pair."""
    return estimates.find_frequent_tag_pairs(open_catalog(spark, data_dir, TAGS))


def approx_changed_games_rolling(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the change feed into the stored daily sketches and estimate games changed per day, week and to date."""
    table = open_warehouse(spark, target).table(MONITORING, "changed_game_sketches")
    sketches = estimates.build_daily_change_sketches(
        Inputs(spark, data_dir).game_changes(),
        earlier=table.read() if table.exists() else None,
    )
    return estimates.estimate_rolling_changed_games(table.replace(sketches))
