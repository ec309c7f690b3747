"""Genre prediction from a game's tags.

Each tag has a weight (`vote`) per genre: the genre's frequency among games with that tag, minus its
overall frequency. Weights of rare tags are smoothed toward zero. The model is a table of these
weights, computed from counts, and inference is a join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.entities import GENRES, TAGS
from ludomart.functions.measures import safe_divide
from ludomart.learning.registry import ModelRegistry, EvaluationScore, is_held_out
from ludomart.session import get_full_parallelism
from ludomart.warehouse.catalog import Catalog

# Smoothing pseudo-count: a tag that appears on this many training games gets half weight.
PRIOR_GAMES = 5


def train_and_predict(catalog: Catalog, registry: ModelRegistry) -> DataFrame:
    """Fit on the training split, save the model and its holdout score, and predict for all tagged games."""
    catalog = catalog.parsed("game_id")
    training = catalog.with_games(catalog.games.where(~is_held_out()))

    priors = registry.save_table("genre_shares", _compute_genre_priors(training))
    registry.save_table("tag_votes", _compute_tag_votes(training, priors))
    predictions = registry.save_table("predictions", predict(catalog, registry))

    most_common_genre = priors.select(
        F.min_by("genre_id", F.struct(-F.col("share"), "genre_id"))
    ).scalar()
    holdout = (
        catalog.members(GENRES, "game_id")
        .join(predictions.where("is_held_out"), "game_id")
        .withColumn("commonest", most_common_genre)
    )
    game_count = F.count_distinct("game_id")
    hit_rates = (
        safe_divide(F.count_if(F.col("genre_id") == F.col(c)), game_count)
        for c in ("predicted_genre_id", "commonest")
    )
    registry.report(
        EvaluationScore("hit_rate", *holdout.agg(game_count, *hit_rates).first())
    )
    return predictions


def predict(catalog: Catalog, registry: ModelRegistry) -> DataFrame:
    """Predict a genre for each game with a known tag using the saved model; ties go to the lowest genre id."""
    priors = registry.load_table("genre_shares")
    # Every game also gets a null tag that acts as a bias term, adding each genre's prior.
    prior_votes = priors.selectExpr("genre_id", "share AS vote")
    # Integer sums are order-independent, so games with the same tags always get the same genre.
    scaled_votes = F.sort_array(
        F.collect_list(
            F.struct("genre_id", (F.col("vote") * 1e9).cast("bigint").alias("vote"))
        )
    )
    vote_vectors = (
        registry.load_table("tag_votes")
        .unionByName(prior_votes, allowMissingColumns=True)
        .groupBy("tag_id")
        .agg(scaled_votes["vote"].alias("votes"))
    )
    genre_scores = F.expr(
        f"array({', '.join(f'sum(votes[{i}])' for i in range(priors.count()))})"
    )
    top_genre = F.get(
        "genres", (F.array_position("votes", F.array_max("votes")) - 1).cast("int")
    )
    # The game-tag pairs are shuffled only once, because all later aggregations group by game.
    return (
        catalog.members(TAGS, "game_id")
        .repartition(get_full_parallelism(registry.spark), "game_id")
        .groupBy("game_id")
        .agg(F.collect_list("tag_id").alias("tags"))
        .select(
            "game_id", F.explode(F.array_append("tags", F.lit(None))).alias("voter")
        )
        .join(vote_vectors, F.col("voter").eqNullSafe(F.col("tag_id")))
        .groupBy("game_id")
        .agg(genre_scores.cast("array<bigint>").alias("votes"))
        .withColumn(
            "genres", priors.select(F.sort_array(F.collect_list("genre_id"))).scalar()
        )
        .select(
            "game_id",
            is_held_out().alias("is_held_out"),
            top_genre.alias("predicted_genre_id"),
        )
    )


def _compute_genre_priors(training: Catalog) -> DataFrame:
    """Compute each known genre's `share` of the games that have at least one genre."""
    game_genres = training.members(GENRES, "game_id")
    share = safe_divide(
        "count", game_genres.select(F.count_distinct("game_id")).scalar()
    )
    return (
        training.lookups[GENRES]
        .join(game_genres.groupBy("genre_id").count(), "genre_id", "left")
        .select("genre_id", F.coalesce(share, F.lit(0.0)).alias("share"))
    )


def _compute_tag_votes(training: Catalog, priors: DataFrame) -> DataFrame:
    """Compute the smoothed weight (`vote`) of each tag for each genre."""
    game_genres = training.members(
        GENRES, "game_id", F.array_distinct("tags").alias("tags")
    )
    game_genre_tags = game_genres.select(
        "game_id", "genre_id", F.explode("tags").alias("tag_id")
    )
    cooccurrences = game_genre_tags.groupBy("tag_id", "genre_id").agg(
        F.count("*").alias("together")
    )
    observed_minus_expected = F.coalesce("together", F.lit(0)) - F.col("games") * F.col(
        "share"
    )
    return (
        training.known(
            game_genre_tags.groupBy("tag_id").agg(
                F.count_distinct("game_id").alias("games")
            ),
            TAGS,
        )
        .withColumn(
            "shares",
            priors.select(F.collect_list(F.struct("genre_id", "share"))).scalar(),
        )
        .select("tag_id", "games", F.inline_outer("shares"))
        .join(cooccurrences, ["tag_id", "genre_id"], "left")
        .select(
            "tag_id",
            "genre_id",
            (observed_minus_expected / (F.col("games") + PRIOR_GAMES)).alias("vote"),
        )
    )
