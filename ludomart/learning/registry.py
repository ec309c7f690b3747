"""Versioned storage for trained models and their holdout evaluation scores."""

import logging
from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.functions.expressions import nested_lit
from ludomart.storage.tables import Table
from ludomart.storage.versions import VersionStore

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5


def is_held_out(id_column: str = "game_id") -> Column:
    """Return whether a game is in the holdout set used for evaluation. The split depends only on the id."""
    return F.col(id_column) % HOLDOUT_MODULUS == 0


@dataclass(frozen=True)
class EvaluationScore:
    """A model's score on the holdout set, alongside the score of a naive baseline."""

    metric: str
    held_out_games: int
    model: float | None
    baseline: float | None


class ModelRegistry:
    """Stores the versions of one model under `root`. Retraining adds a version and keeps the earlier ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._pipelines = VersionStore(spark, f"{root}/pipeline")

    def save_pipeline(self, model: PipelineModel) -> None:
        version = self._pipelines.reserve("model")
        model.save(version.path)
        self._pipelines.publish(version)

    def load_pipeline(self) -> PipelineModel:
        return PipelineModel.load(self._pipelines.newest().path)

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save a tabular model artifact and return it as read back from storage."""
        return Table(self.spark, f"{self.root}/{name}").replace(df)

    def load_table(self, name: str) -> DataFrame:
        return Table(self.spark, f"{self.root}/{name}").read()

    def report(self, score: EvaluationScore) -> None:
        """Log the score and save it as the single-row table `score`."""
        log.info("%s: %s", self.root, score)
        schema = "metric string, held_out_games bigint, model double, baseline double"
        self.save_table(
            "score",
            self.spark.tvf.inline(
                nested_lit([asdict(score)], f"array<struct<{schema}>>")
            ),
        )

    def score(self) -> EvaluationScore:
        """Return the most recently reported score."""
        return EvaluationScore(*self.load_table("score").first())
