"""Game score prediction with ridge regression.

Tags and other categorical features are hashed into a fixed-size vector. This bounds the model size,
avoids building a vocabulary, and handles unseen categories without special treatment.
Numeric features are thermometer-encoded (one category per threshold reached) to allow nonlinear effects.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.entities import LOOKUPS
from ludomart.functions.json_values import integers_at
from ludomart.learning.registry import ModelRegistry, EvaluationScore, is_held_out
from ludomart.operators.convergence import warn_unconverged
from ludomart.operators.skew import repartition_for_parsing
from ludomart.session import run_concurrently
from ludomart.storage.scratch import materialize

NUM_HASHED_FEATURES = 1 << 16
TOLERANCE = 1e-6
MAX_ITERATIONS = 1000
YEARS_PER_ERA = 5


@dataclass(frozen=True)
class PredictionTarget:
    """Configuration for a column to predict.

    `label` is a SQL expression for the target value, null where unknown. `numbers` holds SQL expressions
    for numeric features, each scaled to a few dozen unit-width bins. `prior_games` sets the regularization
    strength: a category seen in about that many games has its observed effect shrunk by half.
    """

    column: str
    label: str
    highest: float
    prior_games: float
    numbers: Mapping[str, str] = field(default_factory=dict)

    @property
    def prediction(self) -> str:
        return f"predicted_{self.column}"


# A rating of zero means no votes. To avoid leakage, use only features known at release.
PLAYER_RATING = PredictionTarget(
    "rating", "IF(rating > 0, rating, NULL)", highest=5, prior_games=20
)

CRITIC_SCORE = PredictionTarget(
    "metacritic",
    "metacritic",
    highest=100,
    prior_games=30,
    numbers={
        "verdict": "10 * rating",
        "votes": "ln(1D + ratings_count)",
        "players": "ln(1D + added)",
        "hours": "ln(1D + playtime)",
    },
)


def train_and_predict(
    games: DataFrame,
    target: PredictionTarget,
    registry: ModelRegistry,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit on the training split, save the model and its holdout RMSE, and predict for all games.

    Training stops when the relative loss improvement is below `tolerance`, or with a warning after `max_iterations`.
    """
    examples = materialize(
        _build_examples(repartition_for_parsing(games, "game_id"), target), "examples"
    )
    train_df = examples.where(F.col("label").isNotNull() & ~F.col("is_held_out"))
    num_examples, mean, stddev = train_df.agg(
        F.count("*"), F.avg("label"), F.stddev_pop("label")
    ).first()
    if not num_examples:
        # With no training data, fit on a dummy example so the model predicts the midpoint of the scale.
        num_examples, mean, stddev = 1, target.highest / 2, 0.0
        train_df = games.sparkSession.range(1).selectExpr(
            f"{mean}D AS label", "array('') AS categories"
        )

    model = _fit(
        train_df, target.prior_games * stddev / num_examples, tolerance, max_iterations
    )
    predictions = _apply_model(model, examples, target)

    def rmse(prediction: Column | float) -> Column:
        return F.sqrt(F.avg(F.pow(F.col("label") - prediction, 2)))

    def evaluate() -> None:
        holdout_df = predictions.where(
            F.col("label").isNotNull() & F.col("is_held_out")
        )
        registry.report(
            EvaluationScore(
                "rmse",
                *holdout_df.agg(
                    F.count("*"), rmse(F.col(target.prediction)), rmse(mean)
                ).first(),
            )
        )

    run_concurrently(
        games.sparkSession, [lambda: registry.save_pipeline(model), evaluate]
    )
    return predictions.drop("label")


def predict(
    games: DataFrame, target: PredictionTarget, registry: ModelRegistry
) -> DataFrame:
    """Predict the target for the given games using the saved model."""
    return _apply_model(
        registry.load_pipeline(), _build_examples(games, target), target
    ).drop("label")


def _build_examples(games: DataFrame, target: PredictionTarget) -> DataFrame:
    features = {
        **{lookup.name: integers_at(lookup.name, lookup.id_path) for lookup in LOOKUPS},
        **{
            name: F.expr(f"sequence(0, greatest(ceil({sql}), 0)::int)")
            for name, sql in target.numbers.items()
        },
        "age": F.array(F.get_json_object("esrb_rating", "$.name")),
        "era": F.array(F.floor(F.year("released") / YEARS_PER_ERA)),
    }

    def prefix_values(feature_name: str) -> Column:
        return F.transform(
            features[feature_name],
            lambda value: F.concat_ws(":", F.lit(feature_name), value),
        )

    return games.select(
        "game_id",
        is_held_out().alias("is_held_out"),
        target.column,
        F.expr(f"CAST({target.label} AS double) AS label"),
        F.concat(*map(prefix_values, features)).alias("categories"),
    )


def _fit(
    train_df: DataFrame, reg_param: float, tolerance: float, max_iterations: int
) -> PipelineModel:
    hashing_tf = HashingTF(
        inputCol="categories",
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
        binary=True,
    )
    # Standardization would weaken regularization on rare categories, which need it most.
    ridge = LinearRegression(
        regParam=reg_param,
        standardization=False,
        solver="l-bfgs",
        tol=tolerance,
        maxIter=max_iterations,
    )
    model = Pipeline(stages=[hashing_tf, ridge]).fit(train_df)
    if model.stages[-1].summary.totalIterations >= max_iterations:
        warn_unconverged("ridge regression", max_iterations)
    return model


def _apply_model(
    model: PipelineModel, examples: DataFrame, target: PredictionTarget
) -> DataFrame:
    clipped = F.least(
        F.greatest("prediction", F.lit(0.0)), F.lit(float(target.highest))
    )
    return model.transform(examples).select(
        "game_id",
        "is_held_out",
        target.column,
        clipped.alias(target.prediction),
        "label",
    )
