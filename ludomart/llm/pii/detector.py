"""Classify candidate PII spans and redact them.

Base spans are always accepted. All other candidates are scored by boosted trees and accepted if they
reach the calibrated threshold for their PII type. Detection and redaction are each a single row-level
expression, so they require no shuffle and no Python on the executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.functions.expressions import nested_lit, let
from ludomart.llm.pii.boosting import BoostedTrees, Sample
from ludomart.llm.pii.candidates import PII_TYPES, candidates, features
from ludomart.llm.support.batches import text_or_empty
from ludomart.llm.support.running import exclusive_scan
from ludomart.llm.support.stretches import SubstringFn, with_substring_fn

SAMPLE_SIZE = 100_000
FALSE_NEGATIVE_COST = 2.0

_CALIBRATION_MODULUS = 3
_MIN_COVERAGE = 0.8
_THRESHOLDS = np.arange(1, 20) / 20


@dataclass(frozen=True)
class Detector:
    """A PII detector made up of a boosted-tree classifier and a probability threshold per PII type."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        false_negative_cost: float = FALSE_NEGATIVE_COST,
        sample_size: int = SAMPLE_SIZE,
    ) -> "Detector":
        """Train on rows of `text` and ground-truth `spans` of (kind, start, end), e.g. from `generate_synthetic_examples`.

        Candidates are labelled and aggregated by feature vector in Spark, and at most `sample_size` groups
        are collected for fitting. Two thirds of the texts are used to train the trees. The rest are held out
        to calibrate them and to select the lowest-cost thresholds, where each false negative costs as much
        as `false_negative_cost` false positives.
        """
        text = text_or_empty("text")
        candidate = F.col("candidate")

        def matches_candidate(span: Column) -> Column:
            overlap = F.least(span["end"], candidate["end"]) - F.greatest(
                span["start"], candidate["start"]
            )
            return (span["kind"] == candidate["kind"]) & (
                overlap >= _MIN_COVERAGE * (span["end"] - span["start"])
            )

        feature_counts = (
            examples.select(
                "text", "spans", F.explode(let(text, candidates)).alias("candidate")
            )
            .where(~candidate["base"])
            .groupBy(
                (F.pmod(F.xxhash64("text"), _CALIBRATION_MODULUS) == 0).alias(
                    "calibrates"
                ),
                candidate["kind"].alias("kind"),
                features(candidate).alias("features"),
                F.coalesce(F.exists("spans", matches_candidate), F.lit(False))
                .cast("int")
                .alias("label"),
            )
            .count()
        )
        rows = (
            feature_counts.orderBy(F.xxhash64(*feature_counts.columns))
            .limit(sample_size)
            .collect()
        )
        if len({row["calibrates"] for row in rows}) < 2:
            raise ValueError("the examples have too few candidates to train on")
        calibration_mask, pii_types, *sample_arrays = map(np.array, zip(*rows))
        sample = Sample(*sample_arrays)
        trees = BoostedTrees.fit(sample.where(~calibration_mask)).calibrated(
            sample.where(calibration_mask)
        )
        held_out = {
            pii_type: sample.where(calibration_mask & (pii_types == pii_type))
            for pii_type in PII_TYPES
        }
        return cls(
            trees,
            {
                pii_type: _select_min_cost_threshold(
                    trees, held_out[pii_type], false_negative_cost
                )
                for pii_type in PII_TYPES
            },
        )

    def detect(
        self, documents: DataFrame, text_col: str = "text", output: str = "spans"
    ) -> DataFrame:
        """Add the PII spans of each full text as column `output`, replacing any existing column of that name.

        Each span has kind, start, end, `base` and `probability`. Offsets are 0-based code point positions,
        with an exclusive end. Spans are sorted by start, then by kind in `PII_TYPES` order. They may overlap,
        but a span contained in another is kept only if it is a base span; for identical ranges, the higher
        probability wins. Null or empty texts have no spans. Rows are processed independently, so duplicates
        are preserved and empty input produces empty output.
        """
        # explode() ensures detection is evaluated once, however often downstream expressions reference the result.
        return documents.withColumn(
            output, F.explode(F.array(let(text_or_empty(text_col), self.spans)))
        )

    def redact(self, documents: DataFrame, text_col: str = "text") -> DataFrame:
        """Replace detected spans with placeholders such as `<EMAIL>`. Overlapping spans share one placeholder.

        Texts without spans, null texts and all other columns are left unchanged.
        """
        redacted = let(
            text_or_empty(text_col),
            lambda text: let(
                self.spans(text), lambda spans: _redact_spans(text, spans)
            ),
        )
        return documents.withColumn(
            text_col, F.explode(F.array(F.coalesce(redacted, text_col)))
        )

    def spans(self, text: Column) -> Column:
        """Return the span array that `detect` adds. `text` must not be null."""
        thresholds = nested_lit(self.thresholds, "map<string, double>")

        def score_candidate(candidate: Column) -> Column:
            probability = F.when(candidate["base"], 1.0).otherwise(
                self.trees.probability(features(candidate))
            )
            fields = (
                candidate[name].alias(name) for name in ("kind", "start", "end", "base")
            )
            return F.struct(*fields, probability.alias("probability"))

        def drop_nested_spans(spans: Column) -> Column:
            def null_if_nested(span: Column, max_preceding_end: Column) -> Column:
                return F.when(span["base"] | (span["end"] > max_preceding_end), span)

            return F.array_compact(
                F.zip_with(spans, _max_preceding_ends(spans), null_if_nested)
            )

        scored_spans = F.transform(candidates(text), score_candidate)
        accepted_spans = F.filter(
            scored_spans, lambda span: span["probability"] >= thresholds[span["kind"]]
        )
        sorted_spans = _sort_spans(
            accepted_spans,
            lambda span: (span.start, -span.end, ~span.base, -span.probability),
        )
        pii_types = nested_lit(PII_TYPES, "array<string>")
        return _sort_spans(
            let(sorted_spans, drop_nested_spans),
            lambda span: (span.start, F.array_position(pii_types, span.kind)),
        )


def _select_min_cost_threshold(
    trees: BoostedTrees, sample: Sample, false_negative_cost: float
) -> float:
    """Return the threshold with the lowest misclassification cost on the sample, taking the middle one on ties."""
    predicted_positive = trees.probabilities(sample.features) >= _THRESHOLDS[:, None]
    costs = (
        np.where(
            predicted_positive, 1 - sample.labels, false_negative_cost * sample.labels
        )
        @ sample.weights
    )
    best_thresholds = _THRESHOLDS[costs == costs.min()]
    return float(best_thresholds[len(best_thresholds) // 2])


def _sort_spans(spans: Column, key: Callable[[Column], tuple[Column, ...]]) -> Column:
    return F.sort_array(
        F.transform(spans, lambda span: F.struct(*key(span), span.alias("span")))
    )["span"]


def _max_preceding_ends(spans: Column) -> Column:
    """Return, for each span, the maximum end offset of the preceding spans. `spans` must be sorted by start."""
    return exclusive_scan(spans["end"], F.greatest)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Return the text with its spans replaced by placeholders, or null if there are no spans."""

    def build_redacted_text(substring: SubstringFn) -> Column:
        def build_segment(span: Column, max_preceding_end: Column) -> Column:
            placeholder = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= max_preceding_end,
                F.concat(substring(max_preceding_end, span["start"]), placeholder),
            )

        segments = F.zip_with(spans, _max_preceding_ends(spans), build_segment)
        return F.concat(
            F.array_join(segments, ""),
            substring(F.array_max(spans["end"]), F.length(text)),
        )

    return F.when(F.size(spans) > 0, with_substring_fn(text, build_redacted_text))
