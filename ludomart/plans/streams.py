"""Jobs that replay historical input data through a streaming query and return its output table.

Each run creates new tables and a new checkpoint in scratch space. To process live data, pass your
own stream to the functions in `ludomart.streaming`, or use `python -m ludomart follow`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ludomart.entities import CHANGE_ORDER, GAMES, LOOKUPS, TAGS
from ludomart.ingest.loader import (
    GAMES_LOAD,
    LOOKUPS_LOAD,
    DEFAULT_PAGE_CAP,
    ALL_ENTITIES_LOAD,
    Load,
)
from ludomart.ingest.store import OperationalStore
from ludomart.plans.places import open_catalog, open_store, open_warehouse
from ludomart.sources.inputs import Inputs, union_pages
from ludomart.streaming import monitors
from ludomart.streaming.replay import replay, replay_folder
from ludomart.streaming.tables import (
    GamesReplica,
    TagMarts,
    ingest_pages_to_marts,
    ingest_pages,
)
from ludomart.warehouse.build import named_links
from ludomart.warehouse.catalog import union_lookups


def stream_ingest_games(
    spark: SparkSession, data_dir: str, max_pages: int | None = DEFAULT_PAGE_CAP
) -> DataFrame:
    """Incrementally update the games table as fetches arrive."""
    inputs = Inputs(spark, data_dir)
    return _replay_pages(
        inputs, inputs.game_pages(), GAMES_LOAD.capped_at(max_pages)
    ).read(GAMES)


def stream_ingest_lookups(
    spark: SparkSession, data_dir: str, max_pages: int | None = DEFAULT_PAGE_CAP
) -> DataFrame:
    """Route one stream of mixed lookup pages into the four lookup tables; `max_pages` applies to tags."""
    inputs = Inputs(spark, data_dir)
    store = _replay_pages(
        inputs, inputs.lookup_pages(), LOOKUPS_LOAD.capped_at(max_pages)
    )
    columns = ["name", "slug", "games_count", "image_background", "domain", "language"]
    return union_lookups({lookup: store.read(lookup) for lookup in LOOKUPS}, columns)


def stream_pages_to_marts(
    spark: SparkSession, data_dir: str, max_pages: int | None = DEFAULT_PAGE_CAP
) -> DataFrame:
    """Process both page streams end to end into the marts and return the resulting bridge table links."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark)
    warehouse = open_warehouse(spark)

    def start_query(games: DataFrame, lookups: DataFrame) -> StreamingQuery:
        return ingest_pages_to_marts(
            union_pages(games, lookups),
            ALL_ENTITIES_LOAD.capped_at(max_pages),
            store,
            warehouse,
        )

    store.seed(inputs.raw_tables())
    replay([inputs.game_pages(), inputs.lookup_pages()], "fetch_id", start_query)
    return named_links(warehouse)


def stream_replicate_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the warehouse's raw games table in sync with the change feed."""
    inputs = Inputs(spark, data_dir)
    replica = GamesReplica(open_warehouse(spark), inputs.games())
    _replay_feed(inputs, replica.follow, *GAMES.columns)
    return replica.table.read()


def stream_refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the tag bridge and tag popularity tables from the change feed."""
    marts = TagMarts(open_warehouse(spark), open_catalog(spark, data_dir, TAGS))
    _replay_feed(Inputs(spark, data_dir), marts.follow, GAMES.key, "tags")
    return marts.popularity.read()


def stream_change_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly change feed metrics: write count, games changed and freshness."""
    return _replay_changes(spark, data_dir, monitors.CHANGE_ACTIVITY, "updated_at")


def stream_rating_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each game's rating in the change feed to detect increases and decreases."""
    return _replay_changes(spark, data_dir, monitors.RATING_MOVES, "rating")


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each game's writes into edit bursts to identify what triggers repeated rebuilds."""
    return _replay_changes(spark, data_dir, monitors.EDIT_BURSTS)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor both page streams for errors, malformed response bodies and empty pages."""
    inputs = Inputs(spark, data_dir)
    warehouse = open_warehouse(spark)
    monitor = monitors.FETCH_HEALTH
    tables = [inputs.game_pages(), inputs.lookup_pages()]
    replay(
        tables,
        "fetch_id",
        lambda games, lookups: monitor.follow(union_pages(games, lookups), warehouse),
    )
    return monitor.table(warehouse).read()


def _replay_pages(inputs: Inputs, pages: DataFrame, load: Load) -> OperationalStore:
    store = open_store(inputs.spark)
    store.seed(inputs.raw_tables(load.entities))
    replay([pages], "fetch_id", lambda stream: ingest_pages(stream, load, store))
    return store


def _replay_changes(
    spark: SparkSession, data_dir: str, monitor: monitors.Monitor, *columns: str
) -> DataFrame:
    warehouse = open_warehouse(spark)
    _replay_feed(
        Inputs(spark, data_dir),
        lambda stream: monitor.follow(stream, warehouse),
        GAMES.key,
        *columns
    )
    return monitor.table(warehouse).read()


def _replay_feed(
    inputs: Inputs, job: Callable[[DataFrame], StreamingQuery], *columns: str
) -> None:
    changes = inputs.game_changes().select(*CHANGE_ORDER, *columns)
    replay_folder(changes, inputs.path("game_changes"), "change_id", job)
