"""Approximate aggregations using sketches, whose size is bounded regardless of the input row count."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.entities import GENRES, PLATFORMS, TAGS
from ludomart.warehouse.catalog import Catalog

# HyperLogLog with 2^14 registers: at most 16 kB, with a standard error of 0.8%.
HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_MEASURES = ("rating", "playtime", "ratings_count")


def estimate_catalog_coverage(catalog: Catalog) -> DataFrame:
    """Return the game count and approximate distinct tag count per genre and platform.

    Counting only the row for each game's first tag counts it once per group, so no distinct count is
    needed. Only one count and one sketch per group are shuffled.
    """
    known_tags = catalog.lookups[TAGS].select(
        "tag_id", F.col("tag_id").alias("known_tag")
    )
    exploded_df = (
        catalog.games.select(
            *(catalog.distinct_ids(e).alias(e.name) for e in (GENRES, PLATFORMS, TAGS))
        )
        .select(
            "genres",
            "platforms",
            F.posexplode_outer("tags").alias("position", "tag_id"),
        )
        .join(known_tags, "tag_id", "left")
        .withColumn("genre_id", F.explode_outer("genres"))
        .withColumn("platform_id", F.explode_outer("platforms"))
    )
    coverage_df = exploded_df.groupBy("genre_id", "platform_id").agg(
        F.expr("count_if(position IS NULL OR position = 0) AS approx_games"),
        F.hll_sketch_estimate(F.hll_sketch_agg("known_tag", HLL_PRECISION)).alias(
            "approx_tags"
        ),
    )
    return catalog.known(catalog.known(coverage_df, GENRES), PLATFORMS)


def estimate_genre_quantiles(catalog: Catalog) -> DataFrame:
    """Return the non-null count and approximate p50, p90 and p99 per genre and measure."""

    def summarize_measure(measure: str) -> Column:
        quantiles = F.percentile_approx(
            F.col(measure).cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            quantiles.alias("quantiles"),
        )

    return (
        catalog.members(GENRES, *QUANTILE_MEASURES)
        .groupBy("genre_id")
        .agg(F.array(*map(summarize_measure, QUANTILE_MEASURES)).alias("summaries"))
        .select("genre_id", F.inline("summaries"))
        .where(F.col("value_count") > 0)
        .select(
            "genre_id",
            "measure",
            "value_count",
            *(
                F.col("quantiles")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def find_frequent_tag_pairs(
    catalog: Catalog, inverse_frequency: int = 5_000
) -> DataFrame:
    """Return tag pairs making up at least 1 / `inverse_frequency` of all pair occurrences, with estimated counts."""
    return (
        catalog.tag_sets()
        .heavy_pairs(inverse_frequency)
        .toDF("tag_a", "tag_b", "approx_games")
    )


def build_daily_change_sketches(
    changes: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Build one HLL `sketch` of changed game ids per `sync_day`, merged with `earlier` sketches if given.

    Sketches ignore duplicate ids, so reprocessing the same changes is idempotent.
    """
    sketches = changes.groupBy(F.col("synced_at").cast("date").alias("sync_day")).agg(
        F.hll_sketch_agg("game_id", HLL_PRECISION).alias("sketch")
    )
    if earlier is None:
        return sketches
    return (
        sketches.unionByName(earlier)
        .groupBy("sync_day")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def estimate_changed_games_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct games changed in an inclusive date range, using only the daily sketches."""
    sketches_in_range = sketches.where(F.col("sync_day").between(start_date, end_date))
    return sketches_in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    ).first()[0]


def estimate_rolling_changed_games(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct counts of changed games."""
    # The unpartitioned windows are small: one sketch per calendar day.
    day_window = Window.orderBy(F.unix_date("sync_day"))
    merged_sketch = F.hll_union_agg("sketch")
    return sketches.select(
        "sync_day",
        F.hll_sketch_estimate("sketch").alias("day_games"),
        F.hll_sketch_estimate(merged_sketch.over(day_window.rangeBetween(-6, 0))).alias(
            "week_games"
        ),
        F.hll_sketch_estimate(merged_sketch.over(day_window)).alias("total_games"),
    )
