"""Resample the sources of a corpus to target weights using Pareto order sampling (Rosén, 1997).

A source whose target is 2.4 times its size contributes two full copies of every document, plus a sample
for the remaining 0.4. Sampling is stratified by source and document size. Each stratum has a fixed
sample size, which keeps the word count close to the target even for a source with few documents of very
different lengths. A document's rank is the odds of its random draw divided by the odds of its inclusion
probability, and the lowest ranks are selected.

Planning scans the texts once and produces one rank cutoff per stratum. Applying the plan shuffles no
text, except for duplicate rows that tie at a cutoff, which are numbered to meet the exact sample size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.functions.expressions import nested_lit
from ludomart.operators.sequences import Sequences
from ludomart.operators.skew import broadcast_if_small, materialize_lookup
from ludomart.storage.scratch import (
    materialize,
    materialize_result,
    materialize_summary,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SIZE_CLASSES_PER_DOUBLING = 4
_STRATUM_COLUMNS = ["origin", "size_class"]


def weights_by_source(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight, falling back to `default` for unlisted or null sources."""
    return F.coalesce(
        F.try_element_at(nested_lit(dict(weights), "map<string, double>"), "source"),
        F.lit(default),
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return nested_lit(list(weights), "array<double>")[source_index % len(weights)]


@dataclass(frozen=True)
class Mix:
    """A corpus sampling plan: one materialized row per stratum, with its source's target and its rank cutoff."""

    strata: DataFrame
    priority: Column
    seed: int

    @classmethod
    def plan(
        cls,
        documents: DataFrame,
        weight: Column,
        share: float = 1.0,
        max_repeats: float = 4.0,
        priority: Column | None = None,
        seed: int = 0,
    ) -> "Mix":
        """Allocate a budget of `share` times the total word count across sources.

        `documents` must have doc_id, source and text columns. `weight` is evaluated on one row per source,
        with columns `source` and `source_size`; null or negative weights are treated as 0. Each target is
        capped at `max_repeats` times the source size, and the excess is redistributed to the other sources
        by weight. Within a stratum, a document's inclusion probability is proportional to its word count
        times `priority` (e.g. a quality score), which defaults to 1 unless it is a finite positive number.
        """
        priority = F.lit(1.0) if priority is None else priority

        def compute_plan() -> DataFrame:
            document_stats = materialize(
                _add_sampling_columns(documents, priority, seed), "document-sizes"
            )
            strata = document_stats.groupBy(_STRATUM_COLUMNS).agg(
                F.count("*").alias("documents"),
                F.sum("size").alias("words"),
                F.sum("mass").alias("total_mass"),
            )
            strata = materialize_summary(strata, "strata")
            strata = _allocate_sample_sizes(
                strata.join(
                    _compute_source_targets(strata, weight, share, max_repeats),
                    "origin",
                )
            )
            strata = materialize_summary(strata, "sample-sizes")
            return strata.join(
                _compute_rank_cutoffs(document_stats, strata), _STRATUM_COLUMNS, "left"
            )

        return cls(
            materialize_result(documents.sparkSession, "mix", compute_plan),
            priority,
            seed,
        )

    def report(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, size, source_size, target, copies and `taken` (sampled words) for each planned row.

        Words are delimited by ASCII whitespace. Null or empty texts have no words and are never sampled.
        A null source is treated as a regular source. The random draw depends only on the seed, doc_id
        (which may be null) and text, so reruns are deterministic. Duplicate rows have the same rank; if
        only some fit in the sample, ties are broken by input order. Other columns are ignored, and empty
        input produces empty output.
        """
        return self._with_copies(documents, F.col("doc_id")).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
        )

    def take(self, documents: DataFrame) -> DataFrame:
        """Apply the plan to the documents it was built from, emitting one full row per sampled copy."""
        with_copies = self._with_copies(documents, F.struct("*").alias("document"))
        return with_copies.select(F.inline(F.array_repeat("document", F.col("copies"))))

    def _with_copies(self, documents: DataFrame, passthrough_col: Column) -> DataFrame:
        df = _add_sampling_columns(
            documents, self.priority, self.seed, passthrough_col
        ).join(broadcast_if_small(self.strata), _STRATUM_COLUMNS)
        df = df.withColumn(
            "sampled", F.coalesce(_pareto_rank() <= F.col("cutoff"), F.lit(False))
        )
        if not self.strata.where("ties_taken IS NOT NULL").isEmpty():
            df = _break_ties(df)
        copies = F.when(
            F.col("size") > 0, F.floor("repeats") + F.col("sampled").cast("int")
        ).otherwise(0)
        return df.withColumn("copies", copies.cast("int"))


def _add_sampling_columns(
    documents: DataFrame, priority: Column, seed: int, *passthrough_cols: Column
) -> DataFrame:
    """Compute each document's stratum key, `size`, `mass` and `draw` (uniform on the open interval (0, 1))."""
    word_count = F.coalesce(
        F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    return documents.select(
        *passthrough_cols,
        # Wrap the source in a struct to make the join key null-safe.
        F.struct("source").alias("origin"),
        ((hash_bits + 0.5) / float(2**52)).alias("draw"),
        F.when((priority > 0) & (priority < float("inf")), priority)
        .otherwise(1.0)
        .alias("mass"),
        # explode() stops the optimizer from re-evaluating the word count in every inferred filter.
        F.explode(F.array(word_count)).alias("size"),
    ).withColumns(
        {
            "size_class": F.floor(
                F.log2(F.col("size") + 1) * _SIZE_CLASSES_PER_DOUBLING
            ),
            "mass": F.col("mass").cast("double") * F.col("size"),
        }
    )


def _compute_source_targets(
    strata: DataFrame, weight: Column, share: float, max_repeats: float
) -> DataFrame:
    """Compute each source's `source_size`, `target` and `repeats` (target / source_size) by water-filling.

    Sources are sorted by how soon they reach their cap. Each row assumes that all preceding sources are
    capped and computes the words per unit of weight for the rest. The maximum is the actual water level.
    """
    sources = (
        strata.groupBy("origin")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("source", F.col("origin.source"))
        .withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        .withColumn(
            "room",
            F.when(
                F.col("weight") > 0, F.col("source_size") * float(max_repeats)
            ).otherwise(0.0),
        )
    )
    saturation_window = Window.orderBy(F.try_divide("room", "weight"), "source")
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def sum_preceding(column: str) -> Column:
        return F.sum(column).over(saturation_window) - F.col(column)

    remaining_words = F.sum("source_size").over(full_window) * float(
        share
    ) - sum_preceding("room")
    remaining_weight = F.sum("weight").over(full_window) - sum_preceding("weight")
    level = F.coalesce(F.max("level").over(full_window), F.lit(0.0))
    return (
        sources.withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .select(
            "origin",
            "source_size",
            F.least("room", F.col("weight") * level).alias("target"),
        )
        .withColumn(
            "repeats", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        )
    )


def _allocate_sample_sizes(strata: DataFrame) -> DataFrame:
    """Add each stratum's `sample_size`, carrying rounding error over to the strata of shorter documents."""

    def allocate(source_strata: pa.Table) -> pa.Table:
        source_strata = source_strata.sort_by([("size_class", "descending")])
        sample_sizes = []
        residual_words = 0.0
        for stratum in source_strata.to_pylist():
            mean_words = stratum["words"] / stratum["documents"]
            residual_words += stratum["repeats"] % 1 * stratum["words"]
            sample_sizes.append(
                min(max(round(residual_words / mean_words), 0), stratum["documents"])
                if mean_words
                else 0
            )
            residual_words -= sample_sizes[-1] * mean_words
        return source_strata.append_column(
            "sample_size", pa.array(sample_sizes, pa.int64())
        )

    schema = strata.withColumn("sample_size", F.lit(None).cast("long")).schema
    return strata.groupBy("origin").applyInArrow(allocate, schema)


def _pareto_rank() -> Column:
    """Return a document's Pareto rank, rescaled to be roughly uniform on [0, 1) within its stratum.

    The rank is 0 if the document is always sampled, and null if the stratum's sample size is 0.
    """
    sample_size = F.col("sample_size")
    draw = F.col("draw")
    inclusion_prob = sample_size * F.col("mass") / F.col("total_mass")
    odds_ratio = (draw / (1 - draw)) / (inclusion_prob / (1 - inclusion_prob))
    scaled_odds = odds_ratio * sample_size / (F.col("documents") - sample_size)
    return (
        F.when(sample_size == 0, None)
        .when((sample_size == F.col("documents")) | (inclusion_prob >= 1), 0.0)
        .otherwise(scaled_odds / (1 + scaled_odds))
    )


def _compute_rank_cutoffs(document_stats: DataFrame, strata: DataFrame) -> DataFrame:
    """Compute each stratum's highest sampled rank, and `ties_taken` if only some rows at that rank are sampled.

    A histogram locates the bin containing the cutoff, so only that bin is sorted. This guards against skew:
    for a stratum of n documents, no task processes more than about √n bins or √n distinct ranks.
    """
    ranked = (
        document_stats.join(broadcast_if_small(strata), _STRATUM_COLUMNS)
        .where("sample_size > 0")
        .withColumn("rank", _pareto_rank())
        .withColumn("bin", F.floor(F.col("rank") * F.ceil(F.sqrt("documents"))))
    )
    cutoff_bins = _find_cutoff_group(
        ranked.withColumn("wanted", F.col("sample_size")), "bin"
    ).drop("count")
    cutoff_bin_rows = ranked.join(
        materialize_lookup(cutoff_bins, "border-bins"), [*_STRATUM_COLUMNS, "bin"]
    )
    ties_taken = F.when(F.col("wanted") < F.col("count"), F.col("wanted")).alias(
        "ties_taken"
    )
    return _find_cutoff_group(cutoff_bin_rows, "rank").select(
        *_STRATUM_COLUMNS, F.col("rank").alias("cutoff"), ties_taken
    )


def _find_cutoff_group(df: DataFrame, key: str) -> DataFrame:
    """Find the `key` group at which each stratum's cumulative row count reaches `wanted`.

    In the result, `count` is the size of that group and `wanted` is the number of rows needed from it.
    """
    preceding_count = F.sum("count").over(
        Window.partitionBy(_STRATUM_COLUMNS).orderBy(key)
    ) - F.col("count")
    group_counts = df.groupBy(*_STRATUM_COLUMNS, "wanted", key).count()
    return group_counts.withColumn("wanted", F.col("wanted") - preceding_count).where(
        "wanted BETWEEN 1 AND count"
    )


def _break_ties(df: DataFrame) -> DataFrame:
    """Mark only the first `ties_taken` rows at each cutoff as `sampled`. Large ties are numbered in parallel."""
    is_tied = F.col("ties_taken").isNotNull() & _pareto_rank().eqNullSafe(
        F.col("cutoff")
    )
    ordering_cols = {
        "stratum": F.to_json(F.struct(*_STRATUM_COLUMNS)),
        "position": F.monotonically_increasing_id(),
    }
    # Materialize first, because monotonically_increasing_id() can change when a task is retried.
    ties = materialize(df.where(is_tied).withColumns(ordering_cols), "tied-documents")
    numbered_ties = (
        Sequences.of(ties, "stratum", ["position"]).with_number("place").rows
    )
    resolved_ties = numbered_ties.withColumn(
        "sampled", F.col("place") <= F.col("ties_taken")
    )
    return df.where(~is_tied).union(resolved_ties.select(df.columns))
