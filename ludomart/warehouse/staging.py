"""Staging layer: the raw tables projected to the columns the marts need."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.entities import (
    CHANGE_ORDER,
    GAMES,
    GENRES,
    PLATFORMS,
    STORES,
    TAGS,
    Entity,
)
from ludomart.operators import merge
from ludomart.session import run_concurrently
from ludomart.warehouse.layers import STAGING, Warehouse
from ludomart.warehouse.revisions import Revision

# The columns of each staging table, in schema order.
STAGED_COLUMNS = {
    GAMES: [
        "game_id",
        "name",
        "slug",
        "tba",
        "rating",
        "stores",
        "genres",
        "tags",
        "ratings",
        "playtime",
        "released",
        "platforms",
        "metacritic",
        "rating_top",
        "updated_at",
        "ratings_count",
        "reviews_text_count",
    ],
    GENRES: ["genre_id", "name", "games_count", "games"],
    PLATFORMS: ["platform_id", "name", "games_count", "games"],
    STORES: ["store_id", "name", "domain", "games", "games_count"],
    TAGS: ["tag_id", "name", "games_count"],
}


def stage_table(
    entity: Entity,
    source: DataFrame,
    warehouse: Warehouse,
    full_refresh: bool = False,
    revision: Revision | None = None,
) -> None:
    """Load one staging table. An initial load or a full refresh overwrites it with the whole source.

    Incremental runs upsert only games above the `updated_at` high-water mark, upsert tags (retaining
    those deleted from the source), and overwrite the other lookups. With a `revision`, the result
    matches a full refresh, but games that are already staged may not need to be rewritten.
    """
    table = warehouse.keyed_table(STAGING, entity.name, entity.key)
    projected_df = source.select(STAGED_COLUMNS[entity])
    if revision:
        changed_df = revision.games_to_merge(table) if entity == GAMES else None
        if changed_df is None:
            table.replace(projected_df, label=revision.label)
        else:
            table.delete_insert(
                changed_df.select(projected_df.columns), label=revision.label
            )
    elif full_refresh or entity not in (GAMES, TAGS) or not table.exists():
        table.replace(projected_df)
    elif entity == GAMES:
        table.delete_insert(
            merge.filter_above_high_water_mark(projected_df, table.read(), "updated_at")
        )
    else:
        table.delete_insert(projected_df)


def restage_games(changed_df: DataFrame, warehouse: Warehouse) -> None:
    """Upsert changed games into staging, ignoring the high-water mark."""
    warehouse.keyed_table(STAGING, GAMES.name, GAMES.key).delete_insert(
        changed_df.select(STAGED_COLUMNS[GAMES])
    )


def stage(
    sources: Mapping[Entity, DataFrame],
    warehouse: Warehouse,
    full_refresh: bool = False,
    revision: Revision | None = None,
) -> None:
    """Load the staging tables for all given sources concurrently."""
    tasks = (
        partial(stage_table, *source, warehouse, full_refresh, revision)
        for source in sources.items()
    )
    run_concurrently(warehouse.spark, tasks)


def find_rows_missed_by_staging(
    staged_df: DataFrame, changes_df: DataFrame
) -> DataFrame:
    """Return new or changed games that an incremental run would skip.

    These have an `updated_at` that is null or not above the high-water mark. A large number of
    them indicates that a full refresh is needed.
    """
    row_struct = F.struct(*STAGED_COLUMNS[GAMES])
    latest_df = (
        merge.get_latest_records(
            merge.fingerprint_text_columns(changes_df), ["game_id"], CHANGE_ORDER
        )
        .select("game_id", "updated_at", row_struct.alias("current"))
        .withColumn("mark", merge.high_water_mark(staged_df, "updated_at"))
    )
    updated_at = F.col("updated_at")
    watermark = F.col("mark")
    reason = (
        F.when(updated_at.isNull(), "null_time")
        .when(updated_at == watermark, "at_mark")
        .when(updated_at < watermark, "below_mark")
    )
    return (
        latest_df.where(
            watermark.isNotNull() & (updated_at.isNull() | (updated_at <= watermark))
        )
        .join(
            merge.fingerprint_text_columns(staged_df).select(
                "game_id", row_struct.alias("staged")
            ),
            "game_id",
            "left",
        )
        .where(~F.col("current").eqNullSafe(F.col("staged")))
        .select(
            "game_id",
            F.col("staged").isNull().alias("is_new"),
            "updated_at",
            reason.alias("reason"),
        )
    )
