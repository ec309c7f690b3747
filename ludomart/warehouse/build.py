"""Build the warehouse: five staging tables, then fourteen marts."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.analyses import genres, platforms, tags
from ludomart.entities import ENTITIES, LOOKUPS, Entity
from ludomart.functions.measures import exact_mean
from ludomart.operators.skew import repartition_by_row_count
from ludomart.session import run_concurrently
from ludomart.storage.scratch import scratch_scope
from ludomart.warehouse import star
from ludomart.warehouse.catalog import Catalog, union_lookups
from ludomart.warehouse.layers import MARTS, STAGING, Warehouse
from ludomart.warehouse.revisions import REPORT_MODEL, Revision
from ludomart.warehouse.staging import stage

# Each mart depends only on the staged catalog, so they can all be written concurrently.
MART_MODELS: dict[str, Callable[[Catalog], DataFrame]] = {
    "dim_games": star.dim_games,
    **{
        f"dim_{lookup.name}": partial(Catalog.dimension, lookup=lookup)
        for lookup in LOOKUPS
    },
    "fact_games": star.fact_games,
    **{
        star.bridge_name(lookup): partial(star.bridge, lookup=lookup)
        for lookup in LOOKUPS
    },
    "report_games": star.report_games,
    "games_by_genre": genres.games_by_genre,
    "tag_popularity": tags.tag_popularity,
    "top_games_by_platform": platforms.top_games_by_platform,
}
MODELS = [(STAGING, entity.name) for entity in ENTITIES] + [
    (MARTS, name) for name in MART_MODELS
]

LINKS_PER_TASK = 200_000


def build_warehouse(
    sources: Mapping[Entity, DataFrame],
    warehouse: Warehouse,
    full_refresh: bool = False,
    revision: Revision | None = None,
) -> None:
    """Update the staging layer from the given raw tables, then rebuild all marts from it.

    Each table is published independently, and rerunning after a failure produces the same tables.
    With a `revision`, the result matches a full refresh but reuses the previous output for unchanged games.
    """
    stage(sources, warehouse, full_refresh, revision)
    with scratch_scope(warehouse.spark):
        if revision:
            catalog = revision.parsed_catalog()
            other_models = [model for model in MART_MODELS if model != REPORT_MODEL]
            tasks = [
                partial(revision.write_report, catalog),
                partial(build_marts, catalog, warehouse, other_models),
            ]
            run_concurrently(warehouse.spark, tasks)
        else:
            build_marts(warehouse.catalog().parsed(), warehouse)


def build_marts(
    catalog: Catalog, warehouse: Warehouse, models: Iterable[str] = tuple(MART_MODELS)
) -> dict[str, DataFrame]:
    """Overwrite the given marts concurrently and return them as read back from storage."""

    def build_mart(model: str) -> DataFrame:
        with scratch_scope(warehouse.spark):
            return warehouse.table(MARTS, model).replace(MART_MODELS[model](catalog))

    models = list(models)
    return dict(
        zip(
            models,
            run_concurrently(
                warehouse.spark, (partial(build_mart, model) for model in models)
            ),
        )
    )


def is_built(warehouse: Warehouse) -> bool:
    """Return whether every mart has been published at least once."""
    return all(warehouse.table(MARTS, model).exists() for model in MART_MODELS)


def count_model_rows(warehouse: Warehouse) -> DataFrame:
    """Return the stored row count of each of the nineteen models."""
    values_sql = ", ".join(f"('{layer}', '{model}', 0)" for layer, model in MODELS)
    zeros = warehouse.spark.sql(f"VALUES {values_sql} AS models(layer, model, one)")
    ones = (
        warehouse.read(layer, model).selectExpr(f"'{layer}'", f"'{model}'", "1")
        for layer, model in MODELS
    )
    unioned = reduce(lambda left, right: left.union(right), ones, zeros)
    return unioned.groupBy("layer", "model").agg(F.sum("one").alias("row_count"))


def read_lookup_dimensions(warehouse: Warehouse) -> DataFrame:
    """Union the four stored lookup dimensions as `entity`, `lookup_id`, `lookup_name` and `domain`."""
    dimensions = {
        lookup: warehouse.read(MARTS, f"dim_{lookup.name}").withColumnRenamed(
            lookup.label, "lookup_name"
        )
        for lookup in LOOKUPS
    }
    return union_lookups(dimensions, ["lookup_name", "domain"])


def star_summary(warehouse: Warehouse) -> DataFrame:
    """Return each lookup entry's link count, distinct game count and mean rating from the stored marts."""
    usage = (
        _union_bridges(warehouse)
        .join(warehouse.read(MARTS, "fact_games"), "game_key")
        .groupBy("entity", "lookup_id")
        .agg(
            F.count("*").alias("link_count"),
            F.count_distinct("game_key").alias("game_count"),
            exact_mean("rating").alias("avg_rating"),
        )
    )
    entries = read_lookup_dimensions(warehouse).selectExpr(
        "entity", "lookup_id", "lookup_name AS name"
    )
    return entries.join(usage, ["entity", "lookup_id"], "left").fillna(
        0, ["link_count", "game_count"]
    )


def named_links(warehouse: Warehouse) -> DataFrame:
    """Return each linked game and lookup entry pair in the stored marts, with its link count and names."""
    return (
        _union_bridges(warehouse)
        .join(warehouse.read(MARTS, "dim_games"), "game_key")
        .join(warehouse.read(MARTS, "fact_games"), "game_key")
        .groupBy("game_key", "entity", "lookup_id", "game_id", "game_name", "rating")
        .agg(F.count("*").alias("link_count"))
        .join(read_lookup_dimensions(warehouse), ["entity", "lookup_id"])
        .select(
            "entity",
            "game_id",
            "lookup_id",
            "link_count",
            "game_name",
            "rating",
            "lookup_name",
        )
    )


def _union_bridges(warehouse: Warehouse) -> DataFrame:
    """Union all four bridges and repartition by game, so joins and aggregations by game need no further shuffle."""
    bridges = {
        lookup: warehouse.read(MARTS, star.bridge_name(lookup)) for lookup in LOOKUPS
    }
    return repartition_by_row_count(
        union_lookups(bridges, ["game_key"]), "game_key", LINKS_PER_TASK
    )
