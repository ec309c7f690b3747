"""Jobs that train a model, save it with its holdout metric and run inference on the catalog."""

from pyspark.sql import DataFrame, SparkSession

from ludomart.entities import GENRES, TAGS
from ludomart.learning import genre, scores, segments, suggestions, themes
from ludomart.learning.registry import ModelRegistry
from ludomart.plans.places import open_catalog, resolve_output_folder
from ludomart.sources.inputs import Inputs


def predict_critic_score(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the critic score, which is missing for most games, from their other attributes."""
    registry = _open_model_folder(spark, target, "critic_score")
    return scores.train_and_predict(
        Inputs(spark, data_dir).games(), scores.CRITIC_SCORE, registry
    )


def predict_player_rating(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each game's player rating from features available at release."""
    registry = _open_model_folder(spark, target, "player_rating")
    return scores.train_and_predict(
        Inputs(spark, data_dir).games(), scores.PLAYER_RATING, registry
    )


def predict_genre(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each game's genre from its tags."""
    catalog = open_catalog(spark, data_dir, GENRES, TAGS)
    return genre.train_and_predict(catalog, _open_model_folder(spark, target, "genre"))


def suggest_tags(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Recommend ten additional tags for each game."""
    catalog = open_catalog(spark, data_dir, TAGS)
    return suggestions.train_and_suggest(
        catalog, _open_model_folder(spark, target, "tag_suggestions")
    )


def cluster_games(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster games into twenty segments by tag similarity."""
    catalog = open_catalog(spark, data_dir, TAGS)
    return segments.train_and_assign(
        catalog, _open_model_folder(spark, target, "segments")
    )


def tag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected tag communities, for finer-grained browsing than genres allow."""
    return themes.detect_tag_communities(open_catalog(spark, data_dir, TAGS))


def tag_vectors(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute and save a low-dimensional embedding per tag, to find related tags that rarely co-occur."""
    embeddings = themes.compute_tag_embeddings(open_catalog(spark, data_dir, TAGS))
    return _open_model_folder(spark, target, "tag_vectors").save_table(
        "vectors", embeddings
    )


def _open_model_folder(
    spark: SparkSession, target: str | None, name: str
) -> ModelRegistry:
    return ModelRegistry(spark, resolve_output_folder(spark, target, f"models/{name}"))
