"""Catalog segmentation with k-means clustering on game tags.

Each game is an L2-normalized binary tag vector, so games with many tags do not dominate.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.entities import TAGS
from ludomart.learning.registry import ModelRegistry
from ludomart.operators.convergence import warn_unconverged
from ludomart.warehouse.catalog import Catalog

NUM_SEGMENTS = 20
TOLERANCE = 1e-3
MAX_ITERATIONS = 300
_SEED = 1


def train_and_assign(
    catalog: Catalog,
    registry: ModelRegistry,
    num_segments: int = NUM_SEGMENTS,
    tolerance: float = TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit and save the k-means model, and return each tagged game's `cluster_id`.

    Training stops when no centroid moves more than `tolerance`, or with a warning after `max_iterations`.
    """
    examples = _build_examples(catalog)
    if examples.isEmpty():
        return examples.select("game_id", "tag_count", F.lit(0).alias("cluster_id"))
    stages = [
        CountVectorizer(
            inputCol="tags", outputCol="flags", vocabSize=catalog.lookups[TAGS].count()
        ),
        Normalizer(inputCol="flags", outputCol="features"),
        KMeans(
            k=num_segments,
            tol=tolerance,
            maxIter=max_iterations,
            seed=_SEED,
            predictionCol="cluster_id",
        ),
    ]
    model = Pipeline(stages=stages).fit(examples)
    if model.stages[-1].summary.numIter >= max_iterations:
        warn_unconverged("k-means", max_iterations)
    registry.save_pipeline(model)
    return _apply_model(model, examples)


def assign_segments(catalog: Catalog, registry: ModelRegistry) -> DataFrame:
    """Assign each tagged game, including unseen ones, to the nearest centroid of the saved model."""
    return _apply_model(registry.load_pipeline(), _build_examples(catalog))


def _build_examples(catalog: Catalog) -> DataFrame:
    return catalog.tag_sets().rows.selectExpr(
        "basket AS game_id",
        "size(items) AS tag_count",
        "CAST(items AS array<string>) AS tags",
    )


def _apply_model(model: PipelineModel, examples: DataFrame) -> DataFrame:
    return model.transform(examples).select("game_id", "tag_count", "cluster_id")
