"""Jobs that build and refresh the full warehouse or individual models."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.analyses.platforms import sort_by_rating
from ludomart.analyses.tags import sort_by_usage
from ludomart.entities import (
    CHANGE_ORDER,
    GAMES,
    GENRES,
    LOOKUPS,
    PLATFORMS,
    STORES,
    TAGS,
    Lookup,
)
from ludomart.ingest.extract import extract_latest_records
from ludomart.ingest.loader import (
    GAMES_LOAD,
    LOOKUPS_LOAD,
    DEFAULT_PAGE_CAP,
    load_pages,
)
from ludomart.operators import merge
from ludomart.plans.places import open_catalog, open_store, open_warehouse
from ludomart.session import run_concurrently
from ludomart.sources.inputs import Inputs
from ludomart.storage.scratch import scratch_scope
from ludomart.warehouse import build, history, naming, star
from ludomart.warehouse.bridges import refresh_bridges
from ludomart.warehouse.catalog import Catalog, union_lookups
from ludomart.warehouse.layers import MARTS, STAGING
from ludomart.warehouse.replication import profile_columns, replicate
from ludomart.warehouse.staging import stage, stage_table


def pages_to_marts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_pages: int | None = DEFAULT_PAGE_CAP,
) -> DataFrame:
    """Run the full pipeline from landed pages to marts and summarize the resulting star schema.

    Every stage is idempotent, so an interrupted job can simply be rerun. Staging is always fully
    refreshed, because a fetch may contain a game with an old update timestamp. `max_pages` applies to
    games and tags.
    """
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target)
    warehouse = open_warehouse(spark, target)
    loads = [
        (inputs.game_pages(), GAMES_LOAD.capped_at(max_pages)),
        (inputs.lookup_pages(), LOOKUPS_LOAD.capped_at(max_pages)),
    ]
    run_concurrently(
        spark,
        (
            partial(load_pages, pages, load, store, inputs.raw_tables())
            for pages, load in loads
        ),
    )
    build.build_warehouse(
        replicate(store.read_all(), warehouse), warehouse, full_refresh=True
    )
    return build.star_summary(warehouse)


def replicate_raw_layer(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Replicate the five entity tables into the raw layer and profile each replicated column."""
    return profile_columns(
        replicate(Inputs(spark, data_dir).raw_tables(), open_warehouse(spark, target))
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Build all nineteen models from the raw tables and return their row counts."""
    warehouse = open_warehouse(spark, target)
    build.build_warehouse(Inputs(spark, data_dir).raw_tables(), warehouse, full_refresh)
    return build.count_model_rows(warehouse)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Refresh the warehouse with the change feed applied to the games and return `games_by_genre`.

    If no build has completed yet, the warehouse is first built from the unmodified raw tables.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark, target)
    if not build.is_built(warehouse):
        build.build_warehouse(inputs.raw_tables(), warehouse)
    sources = {
        **inputs.raw_tables(),
        GAMES: _apply_game_changes(inputs, inputs.game_changes()),
    }
    build.build_warehouse(sources, warehouse, full_refresh)
    return warehouse.read(MARTS, "games_by_genre")


def publish_warehouse_by_name(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    staging_namespace: str | None = STAGING,
    marts_namespace: str | None = MARTS,
) -> DataFrame:
    """Rebuild all models with the change feed applied, register them as tables and describe the registered marts.

    If no build has completed yet, the warehouse is first built from the unmodified raw tables and registered.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark, target)
    namespaces = {STAGING: staging_namespace, MARTS: marts_namespace}
    if not build.is_built(warehouse):
        build.build_warehouse(inputs.raw_tables(), warehouse)
        naming.register_tables(warehouse, namespaces)
    sources = {
        **inputs.raw_tables(),
        GAMES: _apply_game_changes(inputs, inputs.game_changes()),
    }
    build.build_warehouse(sources, warehouse, full_refresh=True)
    table_names = naming.register_tables(warehouse, namespaces)
    return naming.describe_columns(
        {model: spark.table(table_names[MARTS, model]) for model in build.MART_MODELS}
    )


def stage_games_incremental(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    interim_run: date = date(2026, 1, 15),
    full_refresh: bool = False,
) -> DataFrame:
    """Stage games in three runs: before any changes, as of the start of `interim_run` and after all changes.

    Returns the staging table. With `full_refresh`, the final run reprocesses every row.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark, target)
    changes = inputs.game_changes()
    interim_changes = changes.where(
        F.col("synced_at") < F.lit(interim_run).cast("timestamp_ntz")
    )
    stage_table(GAMES, inputs.games(), warehouse)
    stage_table(GAMES, _apply_game_changes(inputs, interim_changes), warehouse)
    stage_table(GAMES, _apply_game_changes(inputs, changes), warehouse, full_refresh)
    return warehouse.read(STAGING, GAMES.name)


def stage_lookups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stage the lookups from their raw tables and then from the pages, and return the staged rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark, target)
    stage(inputs.raw_tables(LOOKUPS), warehouse)
    stage(extract_latest_records(inputs.lookup_pages(), LOOKUPS), warehouse)
    staged = {lookup: warehouse.read(STAGING, lookup.name) for lookup in LOOKUPS}
    return union_lookups(staged, ["name", "games_count", "domain"])


def dim_games(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the game dimension, with a surrogate key hashed from the game ID."""
    return _build_mart(spark, data_dir, target, "dim_games")


def dim_lookups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the genre, platform, store and tag dimensions and return their union."""
    models = [f"dim_{lookup.name}" for lookup in LOOKUPS]
    warehouse = open_warehouse(spark, target)
    build.build_marts(open_catalog(spark, data_dir, *LOOKUPS), warehouse, models)
    return build.read_lookup_dimensions(warehouse)


def fact_games(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the fact table of each game's scores and counts."""
    return _build_mart(spark, data_dir, target, "fact_games")


def bridge_games_genres(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the bridge table between games and known genres."""
    return _build_mart(spark, data_dir, target, star.bridge_name(GENRES), GENRES)


def bridge_games_platforms(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the bridge table between games and known platforms."""
    return _build_mart(spark, data_dir, target, star.bridge_name(PLATFORMS), PLATFORMS)


def bridge_games_stores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the bridge table between games and known stores."""
    return _build_mart(spark, data_dir, target, star.bridge_name(STORES), STORES)


def bridge_games_tags(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the bridge table between games and known tags."""
    return _build_mart(spark, data_dir, target, star.bridge_name(TAGS), TAGS)


def report_games(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the denormalized report with one row per combination of game, platform, genre, store and tag."""
    return _build_mart(spark, data_dir, target, "report_games", *LOOKUPS)


def games_by_genre(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the mart of game counts and ratings per genre."""
    return _build_mart(spark, data_dir, target, "games_by_genre", GENRES)


def tag_popularity(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the tag popularity mart and return it with the most used tags first."""
    return sort_by_usage(_build_mart(spark, data_dir, target, "tag_popularity", TAGS))


def top_games_by_platform(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the ranking of all rated games within each platform and return it sorted by rating."""
    with scratch_scope(spark):
        # Parse up front because the ranking scans the game-platform links twice.
        catalog = open_catalog(spark, data_dir, PLATFORMS).parsed("name", "rating")
        (ranking,) = build.build_marts(
            catalog, open_warehouse(spark, target), ["top_games_by_platform"]
        ).values()
    return sort_by_rating(ranking)


def game_profiles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build one row per game with its genre, platform, store and tag names as lists."""
    profiles = star.build_game_profiles(open_catalog(spark, data_dir, *LOOKUPS))
    return open_warehouse(spark, target).table(MARTS, "game_profiles").replace(profiles)


def game_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 game dimension, with one row per version of a game's title, slug and release date."""
    inputs = Inputs(spark, data_dir)
    with scratch_scope(spark):
        versions = history.game_history(inputs.games(), inputs.game_changes())
        return (
            open_warehouse(spark, target).table(MARTS, "game_history").replace(versions)
        )


def refresh_bridges_incremental(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update the bridge tables only for games in the change feed and return the added and removed links."""
    catalog = open_catalog(spark, data_dir, *LOOKUPS)
    warehouse = open_warehouse(spark, target)
    missing_bridges = [
        name
        for name in map(star.bridge_name, LOOKUPS)
        if not warehouse.table(MARTS, name).exists()
    ]
    build.build_marts(catalog, warehouse, missing_bridges)
    changed_games = merge.get_latest_records(
        Inputs(spark, data_dir).game_changes(), [GAMES.key], CHANGE_ORDER
    )
    return refresh_bridges(Catalog(changed_games, catalog.lookups), warehouse)


def _build_mart(
    spark: SparkSession, data_dir: str, target: str | None, model: str, *lookups: Lookup
) -> DataFrame:
    catalog = open_catalog(spark, data_dir, *lookups)
    return build.build_marts(catalog, open_warehouse(spark, target), [model])[model]


def _apply_game_changes(inputs: Inputs, changes: DataFrame) -> DataFrame:
    return merge.upsert(inputs.games(), changes, [GAMES.key], last_by=CHANGE_ORDER)
