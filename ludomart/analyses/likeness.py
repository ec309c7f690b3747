"""Similarity search and duplicate detection for games."""

import string
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.operators.components import connected_components
from ludomart.operators.similarity import (
    find_similar_baskets_approx,
    find_similar_baskets,
)
from ludomart.storage.scratch import materialize
from ludomart.warehouse.catalog import Catalog

# Similarity is not meaningful for games with fewer tags than this.
MIN_TAGS = 8


def find_similar_games(
    catalog: Catalog, threshold: Fraction = Fraction(4, 5), min_tags: int = MIN_TAGS
) -> DataFrame:
    """Return all pairs of games whose tag sets have a Jaccard similarity of at least `threshold`."""
    pairs = find_similar_baskets(catalog.tag_sets(), threshold, min_tags)
    return pairs.toDF("game_a", "game_b", "shared_tags", "similarity")


def find_similar_games_approx(
    catalog: Catalog, threshold: Fraction = Fraction(3, 5), min_tags: int = MIN_TAGS
) -> DataFrame:
    """Find similar games at thresholds too low for the exact search, with high recall and no false positives."""
    pairs = find_similar_baskets_approx(catalog.tag_sets(), threshold, min_tags)
    return pairs.drop("shared").toDF("game_a", "game_b", "similarity")


def find_duplicate_game_groups(games: DataFrame) -> DataFrame:
    """Assign each game to a duplicate group by transitively matching on title, slug or cover image.

    Games that share a match key are linked only to the lowest game id with that key, so the number
    of edges grows linearly rather than quadratically with the number of matching games.
    """
    key_array = F.array(normalize_title(F.col("name")), "slug", "background_image")
    match_keys = games.select(
        "game_id", F.posexplode(key_array).alias("kind", "value")
    ).where(F.col("value") != "")
    duplicate_keys = (
        match_keys.groupBy("kind", "value")
        .agg(F.min("game_id").alias("first_game"), F.count("*").alias("games"))
        .where(F.col("games") > 1)
    )
    edges = match_keys.join(
        materialize(duplicate_keys, "shared-values"), ["kind", "value"]
    ).where("game_id != first_game")
    groups = connected_components(
        games.select("game_id"), edges.select("game_id", "first_game")
    )
    return groups.toDF("game_id", "group_id", "group_size")


def normalize_title(title: Column) -> Column:
    """Lowercase ASCII letters, then collapse and trim spaces. All other characters are unchanged."""
    lowercased = F.translate(title, string.ascii_uppercase, string.ascii_lowercase)
    return F.trim(F.regexp_replace(lowercased, " {2,}", " "))
