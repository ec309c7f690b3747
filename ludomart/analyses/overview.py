"""Catalog-wide aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludomart.entities import GENRES, PLATFORMS
from ludomart.functions.json_values import (
    variant_to_long,
    parse_json_strict,
    get_variant_string,
)
from ludomart.functions.measures import exact_mean, exact_sum, safe_divide
from ludomart.functions.times import floor_to_decade
from ludomart.operators.skew import repartition_for_parsing
from ludomart.warehouse.catalog import Catalog

DEFAULT_AGE_BAND = "unrated"


def aggregate_ratings_by_decade(games: DataFrame) -> DataFrame:
    """Return the game count and mean rating per release decade."""
    return (
        games.where(F.col("released").isNotNull())
        .groupBy(floor_to_decade(F.col("released")).alias("decade"))
        .agg(F.count("*").alias("game_count"), exact_mean("rating").alias("avg_rating"))
    )


def build_catalog_cube(catalog: Catalog) -> DataFrame:
    """Return the game count and mean rating by genre, platform and decade, where null marks a subtotal.

    A plain cube would count a game once per genre in the subtotals. Instead, a null is appended to
    each game's genre and platform arrays, so the game is counted exactly once in each of its cells.
    """
    genres, platforms = (
        F.array_append(catalog.distinct_ids(e), F.lit(None))
        for e in (GENRES, PLATFORMS)
    )
    cube_df = (
        catalog.games.select(
            genres.alias("genres"),
            platforms.alias("platforms"),
            floor_to_decade(F.col("released")).alias("decade"),
            "rating",
        )
        .withColumn("genre_id", F.explode_outer("genres"))
        .withColumn("platform_id", F.explode_outer("platforms"))
        .groupBy("genre_id", "platform_id", "decade")
        .agg(
            F.count("*").alias("games"),
            F.count("rating").alias("rated"),
            exact_sum("rating").alias("rating_sum"),
        )
    )
    for lookup in (GENRES, PLATFORMS):
        lookup_keys = catalog.lookups[lookup].select(
            lookup.key, F.lit(True).alias("is_known")
        )
        cube_df = cube_df.join(lookup_keys, lookup.key, "left")
        cube_df = cube_df.where(F.col("is_known") | F.col(lookup.key).isNull()).drop(
            "is_known"
        )
    # A game has at most one decade, so the all-decades subtotal can be rolled up from the aggregated rows.
    return (
        cube_df.withColumn(
            "decade", F.explode(F.array_distinct(F.array("decade", F.lit(None))))
        )
        .groupBy("genre_id", "platform_id", "decade")
        .agg(
            F.sum("games").alias("game_count"),
            safe_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        )
    )


def aggregate_player_status_by_age_band(games: DataFrame) -> DataFrame:
    """Aggregate player counts by ESRB age band and status, such as owned, finished or dropped."""
    band_name = F.col("esrb")["name"]
    return (
        repartition_for_parsing(games, "game_id")
        .select(
            parse_json_strict(F.col("esrb_rating"), "struct<name: variant>").alias(
                "esrb"
            ),
            "added_by_status",
        )
        .select(
            F.coalesce(get_variant_string(band_name), F.lit(DEFAULT_AGE_BAND)).alias(
                "age_band"
            ),
            "added_by_status",
        )
        .select(
            "age_band",
            F.explode(
                parse_json_strict(F.col("added_by_status"), "map<string, variant>")
            ).alias("status", "sent"),
        )
        .select("age_band", "status", variant_to_long(F.col("sent")).alias("players"))
        .where(F.col("players") > 0)
        .groupBy("age_band", "status")
        .agg(F.sum("players").alias("players"), F.count("*").alias("game_count"))
        .withColumn(
            "share",
            safe_divide(
                "players", F.sum("players").over(Window.partitionBy("age_band"))
            ),
        )
    )
