"""Jobs that ingest landed API pages into the operational store."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.entities import ENTITIES, GAMES, GENRES, PLATFORMS, STORES, TAGS
from ludomart.ingest import extract
from ludomart.ingest.backfill import backfill
from ludomart.ingest.loader import (
    GAMES_LOAD,
    LOOKUPS_LOAD,
    COMPACT_GAMES_LOAD,
    COMPACT_PAGE_CAP,
    DEFAULT_PAGE_CAP,
    Load,
    select_accepted_records,
    validate_fetches,
    load_pages,
    stage_records,
)
from ludomart.operators.flatten import flatten_records
from ludomart.operators.merge import get_latest_records
from ludomart.plans.places import open_store, resolve_output_folder
from ludomart.session import run_concurrently
from ludomart.sources.inputs import Inputs
from ludomart.sources.landing import land_pages, scan_pages
from ludomart.sources.pages import (
    AS_VARIANT,
    PAGE_KEY,
    deduplicate_pages,
    explode_page_records,
    parse_pages,
)
from ludomart.storage.scratch import scratch_scope
from ludomart.storage.tables import Table
from ludomart.warehouse.catalog import union_lookups

# Release date range that the catalog is expected to cover.
FIRST_RELEASE_DAY = date(2024, 1, 1)
LAST_RELEASE_DAY = date(2025, 12, 31)


def ingest_games(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_pages: int | None = DEFAULT_PAGE_CAP,
) -> DataFrame:
    """Upsert records from the landed pages into the games table and return the table."""
    inputs = Inputs(spark, data_dir)
    return _ingest(inputs, inputs.game_pages(), Load.of(GAMES, max_pages), target)


def ingest_games_compact(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    release_day: date | None = None,
    max_pages: int | None = COMPACT_PAGE_CAP,
) -> DataFrame:
    """Run the lightweight daily load (14 columns, five pages per fetch by default) for one or all release days."""
    inputs = Inputs(spark, data_dir)
    pages = inputs.game_pages()
    if release_day is not None:
        pages = pages.where(F.col("release_day") == release_day)
    return _ingest(inputs, pages, COMPACT_GAMES_LOAD.capped_at(max_pages), target)


def ingest_genres(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_pages: int | None = None,
) -> DataFrame:
    """Upsert records from the landed pages into the genres table and return the table."""
    inputs = Inputs(spark, data_dir)
    return _ingest(inputs, inputs.lookup_pages(), Load.of(GENRES, max_pages), target)


def ingest_platforms(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_pages: int | None = None,
) -> DataFrame:
    """Upsert records from the landed pages into the platforms table and return the table."""
    inputs = Inputs(spark, data_dir)
    return _ingest(inputs, inputs.lookup_pages(), Load.of(PLATFORMS, max_pages), target)


def ingest_stores(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_pages: int | None = None,
) -> DataFrame:
    """Upsert records from the landed pages into the stores table and return the table."""
    inputs = Inputs(spark, data_dir)
    return _ingest(inputs, inputs.lookup_pages(), Load.of(STORES, max_pages), target)


def ingest_tags(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_pages: int | None = DEFAULT_PAGE_CAP,
) -> DataFrame:
    """Upsert records from the first `max_pages` pages of each fetch into the tags table and return the table."""
    inputs = Inputs(spark, data_dir)
    return _ingest(inputs, inputs.lookup_pages(), Load.of(TAGS, max_pages), target)


def ingest_whole_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_game_pages: int | None = None,
    max_genre_pages: int | None = None,
    max_platform_pages: int | None = None,
    max_store_pages: int | None = None,
    max_tag_pages: int | None = None,
) -> DataFrame:
    """Load all five entities, with no page cap by default, and return every stored record with its source fetch ID."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target)
    caps = {
        GENRES: max_genre_pages,
        PLATFORMS: max_platform_pages,
        STORES: max_store_pages,
        TAGS: max_tag_pages,
    }
    loads = [
        (inputs.game_pages(), GAMES_LOAD.capped_at(max_game_pages)),
        (
            inputs.lookup_pages(),
            replace(
                LOOKUPS_LOAD,
                page_caps={lookup.name: cap for lookup, cap in caps.items()},
            ),
        ),
    ]
    run_concurrently(
        spark,
        (
            partial(load_pages, pages, load, store, inputs.raw_tables())
            for pages, load in loads
        ),
    )
    records = union_lookups(
        {entity: store.table(entity).read() for entity in ENTITIES},
        ["name", "fetch_id"],
    )
    return records.withColumnRenamed("lookup_id", "record_id")


def backfill_games(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = FIRST_RELEASE_DAY,
    last_day: date = LAST_RELEASE_DAY,
    redo: bool = False,
    max_pages: int | None = DEFAULT_PAGE_CAP,
) -> DataFrame:
    """Backfill unloaded fetches for a release date range and return the load status of each day."""
    pages = Inputs(spark, data_dir).game_pages()
    store = open_store(spark, target)
    return backfill(pages, store, first_day, last_day, redo=redo, max_pages=max_pages)


def scan_landed_pages(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all pages to the landing zone as JSON, read them back and return per-page metadata."""
    landing_path = resolve_output_folder(spark, target, "landing")
    land_pages(Inputs(spark, data_dir).all_pages(), landing_path)
    pages = parse_pages(scan_pages(spark, landing_path))
    return pages.select(
        *PAGE_KEY, "folder_day", "is_good", "record_count", "has_next", "listed_count"
    ).distinct()


def extract_game_records(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_pages: int | None = DEFAULT_PAGE_CAP,
) -> DataFrame:
    """Extract the untyped records of each game fetch in order, write them to a table and return them."""
    table = Table(spark, resolve_output_folder(spark, target, "extracts/games"))
    with scratch_scope(spark):
        records = extract.extract_records(
            Inputs(spark, data_dir).game_pages(), max_pages
        )
        return table.replace(extract.add_game_identifiers(records))


def extract_lookup_records(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    max_pages: int | None = DEFAULT_PAGE_CAP,
) -> DataFrame:
    """Extract the untyped records of each lookup fetch in order, write them to a table and return them.

    `max_pages` applies only to tags; the other lookups are read in full.
    """
    table = Table(spark, resolve_output_folder(spark, target, "extracts/lookups"))
    page_cap = LOOKUPS_LOAD.capped_at(max_pages).page_cap()
    with scratch_scope(spark):
        records = extract.extract_records(
            Inputs(spark, data_dir).lookup_pages(), page_cap
        )
        return table.replace(
            records.select(
                "entity", "fetch_id", "record_no", "fetched_at", "page_no", "record"
            )
        )


def typed_game_records(
    spark: SparkSession, data_dir: str, max_pages: int | None = DEFAULT_PAGE_CAP
) -> DataFrame:
    """Return the game records that pass load validation, renamed, cleaned, typed and deduplicated per fetch."""
    load = GAMES_LOAD.capped_at(max_pages)
    staged = stage_records(Inputs(spark, data_dir).game_pages(), load)
    accepted = select_accepted_records(
        staged, validate_fetches(staged, load), load, GAMES
    )
    return get_latest_records(accepted, ["fetch_id", GAMES.key], ["fetched_at"])


def flatten_game_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten game records to leaf fields with dotted paths, for exploring the API payload."""
    records = explode_page_records(
        parse_pages(deduplicate_pages(Inputs(spark, data_dir).game_pages()), AS_VARIANT)
    )
    return flatten_records(records.select("fetch_id", "page_no", "pos", "record"))


def _ingest(
    inputs: Inputs, pages: DataFrame, load: Load, target: str | None
) -> DataFrame:
    """Load one entity and return its table, seeding the table from the raw input if it does not exist."""
    store = open_store(inputs.spark, target)
    load_pages(pages, load, store, initial=inputs.raw_tables(load.entities))
    return store.read(*load.entities)
