"""Train and apply the document quality classifier.

Spark computes the features of all documents and the score histograms used to estimate the class prior.
Only the few dozen model weights are fitted on bounded samples. No negative labels are required.
"""

import logging
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.llm.quality.features import extract_text_features
from ludomart.llm.quality.risk import (
    Scorer,
    estimate_prior,
    fit_pu_logistic_regression,
    fit_non_negative_risk,
)
from ludomart.llm.support.batches import (
    list_array_to_matrix,
    limit_batch_bytes,
    matrix_to_list_array,
    text_or_empty,
)
from ludomart.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

SAMPLE_SIZE = 20_000
KEEP_THRESHOLD = 0.3
NEUTRAL_SCORE = 0.5

_HISTOGRAM_BINS = 1000


@dataclass(frozen=True)
class QualityModel:
    """A scorer and the class prior (estimated fraction of good documents); both None if no document is trusted."""

    scorer: Scorer | None
    prior: float | None

    @classmethod
    def fit(cls, examples: DataFrame, sample_size: int = SAMPLE_SIZE) -> "QualityModel":
        """Fit on `build_training_examples` output, sampling up to `sample_size` each of trusted rows and all rows."""
        total_count, trusted_count = examples.agg(
            F.count("*"), F.count_if("trusted")
        ).first()
        if not trusted_count:
            log.warning(
                "no document is trusted, so every text will score %s", NEUTRAL_SCORE
            )
            return cls(None, None)
        positives = _sample_features(
            examples.where("trusted"), trusted_count, sample_size
        )
        unlabelled = _sample_features(examples, total_count, sample_size)
        initial_scorer = fit_pu_logistic_regression(positives, unlabelled)
        prior = estimate_prior(
            *_compute_score_histograms(examples, cls(initial_scorer, None))
        )
        log.info(
            "an estimated %.1f%% of %d documents are good", 100 * prior, total_count
        )
        return cls(
            fit_non_negative_risk(initial_scorer, positives, unlabelled, prior), prior
        )

    def score_features(self, features_column: str = "features") -> Column:
        """Score the precomputed features from `build_training_examples` without rereading the text."""
        scorer = self.scorer

        @F.arrow_udf("double")
        def score(features: pa.Array) -> pa.Array:
            return pa.array(scorer.scores(list_array_to_matrix(features)))

        return score(features_column) if scorer else F.lit(NEUTRAL_SCORE)

    def score(
        self,
        documents: DataFrame,
        text_column: str = "text",
        output_column: str = "score",
    ) -> DataFrame:
        """Add or overwrite `output_column` with a quality score from 0 to 1 for each document.

        The score depends only on the full text, with null treated as an empty string, so identical texts
        get the same score. Duplicate rows are preserved, and empty input produces empty output.
        """
        return documents.withColumn(
            output_column, self._text_score(documents, text_column)
        )

    def keep_good(
        self,
        documents: DataFrame,
        text_column: str = "text",
        threshold: float = KEEP_THRESHOLD,
    ) -> DataFrame:
        """Filter to rows that score at least `threshold`, without adding columns or shuffling."""
        return documents.where(self._text_score(documents, text_column) >= threshold)

    def _text_score(self, documents: DataFrame, text_column: str) -> Column:
        scorer = self.scorer

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return pa.array(scorer.scores(extract_text_features(texts)))

        limit_batch_bytes(documents.sparkSession)
        return score(text_or_empty(text_column)) if scorer else F.lit(NEUTRAL_SCORE)


def build_training_examples(
    documents: DataFrame,
    trusted: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Materialize one row per input document with its id, `features` and a flag for whether the id is in `trusted`.

    Null ids are never trusted, duplicate ids in `trusted` are allowed, and other columns are ignored.
    """

    @F.arrow_udf("array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        return matrix_to_list_array(extract_text_features(texts))

    limit_batch_bytes(documents.sparkSession)
    trusted_ids = trusted.select(id_column, F.lit(True).alias("trusted")).distinct()
    features = documents.select(
        id_column, extract_features(text_or_empty(text_column)).alias("features")
    )
    return materialize(
        features.join(trusted_ids, id_column, "left").fillna(False, ["trusted"]),
        "text-features",
    )


def train_quality_model(
    documents: DataFrame, trusted: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Train a model on `documents` (doc_id, text), using the doc_ids in `trusted` as positive examples."""
    with scratch_scope(documents.sparkSession):
        return QualityModel.fit(
            build_training_examples(documents, trusted), sample_size
        )


def _sample_features(
    examples: DataFrame, row_count: int, sample_size: int
) -> np.ndarray:
    """Collect the features of the `sample_size` rows with the lowest hash, independent of partitioning."""
    sample_key = F.shiftrightunsigned(F.xxhash64(*examples.columns), 11) / float(2**53)
    # Without this pre-filter, every task would send its own `sample_size` rows.
    candidates = examples.where(
        sample_key < (sample_size + 6 * sample_size**0.5) / row_count
    )
    return list_array_to_matrix(
        candidates.orderBy(sample_key)
        .limit(sample_size)
        .select("features")
        .toArrow()["features"]
    )


def _compute_score_histograms(
    examples: DataFrame, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the score histograms of the trusted rows and of all rows."""
    score_bin = F.floor(model.score_features() * _HISTOGRAM_BINS).alias("bin")
    histogram = (
        examples.select(score_bin, "trusted")
        .groupBy("bin")
        .agg(F.count_if("trusted"), F.count("*"))
    )
    counts = np.zeros((2, _HISTOGRAM_BINS + 1))
    for bin_index, *bin_counts in histogram.collect():
        counts[:, bin_index] = bin_counts
    return counts[0], counts[1]
