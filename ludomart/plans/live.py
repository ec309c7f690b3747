"""Live ingestion: append fetched pages to an inbox and run streaming queries that consume it.

An inbox has one Parquet folder each for `game_pages`, `lookup_pages` and `game_changes`. It uses
the same naming as a data folder, so one folder can serve both streaming and batch jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludomart.entities import ENTITIES, GAMES, LOOKUPS, TAGS, Entity
from ludomart.ingest.loader import (
    GAMES_LOAD,
    LOOKUPS_LOAD,
    DEFAULT_PAGE_CAP,
    ALL_ENTITIES_LOAD,
)
from ludomart.plans.places import open_store, open_warehouse
from ludomart.sources.inputs import (
    FEED_SCHEMAS,
    Inputs,
    union_pages,
    create_empty_table,
    add_game_entity_column,
)
from ludomart.storage.scratch import materialize
from ludomart.streaming import monitors
from ludomart.streaming.runner import read_parquet_stream
from ludomart.streaming.tables import (
    GamesReplica,
    TagMarts,
    ingest_pages_to_marts,
    ingest_pages,
)
from ludomart.warehouse.catalog import Catalog

_CHANGE_MONITORS = {
    m.name: m
    for m in (monitors.CHANGE_ACTIVITY, monitors.RATING_MOVES, monitors.EDIT_BURSTS)
}
_PAGE_STREAMS = ("games", "lookups", "pages_to_marts", "fetch_health")
LIVE_STREAMS = (*_PAGE_STREAMS, "replica", "tag_marts", "warehouse", *_CHANGE_MONITORS)


def append_pages_to_inbox(pages: DataFrame, inbox: str) -> None:
    """Append newly fetched pages to the inbox, keeping all pages of a fetch in one file."""
    fetched_pages = materialize(pages, "fetched-pages").repartition("fetch_id")
    is_game = F.col("entity") == GAMES.name
    fetched_pages.where(is_game).drop("entity").write.mode("append").parquet(
        f"{inbox}/game_pages.parquet"
    )
    fetched_pages.where(~is_game).drop("release_day").write.mode("append").parquet(
        f"{inbox}/lookup_pages.parquet"
    )


def follow(
    spark: SparkSession,
    stream: str,
    inbox: str,
    data_dir: str | None,
    target: str,
    every: str | None = None,
    max_pages: int | None = DEFAULT_PAGE_CAP,
    bytes_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume one of `LIVE_STREAMS`, storing its tables and checkpoint under `target`.

    The raw tables in `data_dir` seed new tables and provide the lookups that changed games join to.
    If `data_dir` is None, they are treated as empty. `max_pages` applies to game and tag fetches.
    """
    store = open_store(spark, target)
    warehouse = open_warehouse(spark, target)

    def read_raw_tables(*entities: Entity) -> dict[Entity, DataFrame]:
        if data_dir is None:
            return {entity: create_empty_table(spark, entity) for entity in entities}
        return Inputs(spark, data_dir).raw_tables(entities)

    def read_stream(table: str) -> DataFrame:
        return read_parquet_stream(
            spark, f"{inbox}/{table}.parquet", FEED_SCHEMAS[table], bytes_per_batch
        )

    def read_all_pages() -> DataFrame:
        return union_pages(read_stream("game_pages"), read_stream("lookup_pages"))

    match stream:
        case "games":
            store.seed(read_raw_tables(GAMES))
            return ingest_pages(
                add_game_entity_column(read_stream("game_pages")),
                GAMES_LOAD.capped_at(max_pages),
                store,
                every,
            )
        case "lookups":
            store.seed(read_raw_tables(*LOOKUPS))
            return ingest_pages(
                read_stream("lookup_pages"),
                LOOKUPS_LOAD.capped_at(max_pages),
                store,
                every,
            )
        case "pages_to_marts":
            store.seed(read_raw_tables(*ENTITIES))
            return ingest_pages_to_marts(
                read_all_pages(),
                ALL_ENTITIES_LOAD.capped_at(max_pages),
                store,
                warehouse,
                every,
            )
        case "replica":
            return GamesReplica(warehouse, read_raw_tables(GAMES)[GAMES]).follow(
                read_stream("game_changes"), every
            )
        case "warehouse":
            replica = GamesReplica(warehouse, read_raw_tables(GAMES)[GAMES])
            return replica.follow_and_rebuild(
                read_stream("game_changes"), lambda: read_raw_tables(*LOOKUPS), every
            )
        case "tag_marts":
            return TagMarts(warehouse, Catalog.of(read_raw_tables(GAMES, TAGS))).follow(
                read_stream("game_changes"), every
            )
        case "fetch_health":
            return monitors.FETCH_HEALTH.follow(read_all_pages(), warehouse, every)
        case _:
            return _CHANGE_MONITORS[stream].follow(
                read_stream("game_changes"), warehouse, every
            )
