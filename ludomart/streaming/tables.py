"""Streaming jobs that keep the operational store and the warehouse up to date.

The queries are stateless in Spark; all state lives in the target tables. Every stored row carries its
ordering columns, so late, out-of-order and duplicate rows are handled without a watermark dropping any.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludomart.entities import CHANGE_ORDER, GAMES, TAGS, Entity
from ludomart.functions.json_values import integers_at
from ludomart.ingest.loader import Load, load_pages
from ludomart.ingest.store import OperationalStore
from ludomart.operators.merge import get_latest_records
from ludomart.session import run_concurrently
from ludomart.storage.scratch import materialize
from ludomart.storage.tables import KeyedTable
from ludomart.streaming.runner import start
from ludomart.warehouse import star
from ludomart.warehouse.bridges import replace_links
from ludomart.warehouse.build import build_marts, build_warehouse, is_built
from ludomart.warehouse.catalog import Catalog
from ludomart.warehouse.layers import MARTS, RAW, STAGING, Warehouse
from ludomart.warehouse.replication import replicate
from ludomart.warehouse.revisions import Revision
from ludomart.warehouse.staging import restage_games


def ingest_pages(
    pages: DataFrame, load: Load, store: OperationalStore, every: str | None = None
) -> StreamingQuery:
    """Load a stream of landed pages. All pages of a fetch must arrive in one micro-batch, e.g. in one file."""
    checkpoint = f"{store.root}/checkpoints/{load.name}"
    return start(
        pages, lambda batch, _: load_pages(batch, load, store), checkpoint, every
    )


def ingest_pages_to_marts(
    pages: DataFrame,
    load: Load,
    store: OperationalStore,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Load a stream of pages for all five entities and update the warehouse after each batch that loads records.

    Every changed game is restaged regardless of its update time, and a new lookup entry is also linked to
    previously stored games. After a failure at any stage, the whole batch is replayed idempotently.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        load_results = load_pages(batch, load, store)
        if not (
            is_built(warehouse) and load_results.where("records_loaded > 0").isEmpty()
        ):
            games = store.stamped_games()
            revision = Revision.begin(games, warehouse)
            raw_tables = replicate(
                {**store.read_all(), GAMES: games.select(GAMES.columns)},
                warehouse,
                revision,
            )
            build_warehouse(raw_tables, warehouse, full_refresh=True, revision=revision)

    return start(pages, write_batch, warehouse.checkpoint("pages_to_marts"), every)


class GamesReplica:
    """Maintains the raw games table from the CDC feed, seeding it from `initial` if it does not exist."""

    def __init__(self, warehouse: Warehouse, initial: DataFrame):
        self.table = _open_cdc_table(warehouse, RAW, GAMES.name)
        self._warehouse = warehouse
        self._initial = _add_null_cdc_columns(initial.select(GAMES.columns))
        self._checkpoint = warehouse.checkpoint("games_replica")

    def follow(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Upsert each micro-batch of the CDC feed into the table."""
        self.table.create_if_absent(self._initial)
        return start(
            changes, lambda batch, _: self.table.upsert(batch), self._checkpoint, every
        )

    def follow_and_rebuild(
        self,
        changes: DataFrame,
        read_lookups: Callable[[], Mapping[Entity, DataFrame]],
        every: str | None = None,
    ) -> StreamingQuery:
        """Like `follow`, but also restage each batch's games and rebuild all marts.

        Games are staged from the replica regardless of their update time, so the marts do not depend on
        batch boundaries. `read_lookups` returns the current contents of the four raw lookup tables.
        """

        def write_batch(batch: DataFrame, _: int) -> None:
            self.table.upsert(batch)
            changed_games = self.table.read().join(
                batch.select(GAMES.key).distinct(), GAMES.key, "left_semi"
            )
            restage_games(changed_games, self._warehouse)
            build_warehouse(read_lookups(), self._warehouse)

        self.table.create_if_absent(self._initial)
        if not is_built(self._warehouse):
            build_warehouse(
                {GAMES: self.table.read(), **read_lookups()},
                self._warehouse,
                full_refresh=True,
            )
        return start(changes, write_batch, self._checkpoint, every)


class TagMarts:
    """Incrementally maintains the tag bridge and the tag popularity table from the CDC feed.

    Each batch affects only the games it contains: their links are replaced, and the delta between
    their new and old links is applied to the counts.
    """

    def __init__(self, warehouse: Warehouse, initial: Catalog):
        self.popularity = warehouse.table(MARTS, "tag_popularity")
        self._game_tags = _open_cdc_table(warehouse, STAGING, "game_tags")
        self._warehouse = warehouse
        self._initial = initial

    def follow(self, changes: DataFrame, every: str | None = None) -> StreamingQuery:
        """Apply each micro-batch of the CDC feed, first seeding the tables from the initial catalog if needed."""
        if not self._game_tags.exists():
            catalog = self._initial.parsed("game_id")
            build_marts(
                catalog, self._warehouse, [star.bridge_name(TAGS), "tag_popularity"]
            )
            self._game_tags.replace(_add_null_cdc_columns(catalog.games))
        tag_changes = changes.select("game_id", "tags", *CHANGE_ORDER)
        return start(
            tag_changes, self.apply, self._warehouse.checkpoint("tag_marts"), every
        )

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch. Safe to retry, even after a partial failure.

        The games' current tags are written last, so a retry computes the same deltas. Replacing
        links is idempotent, and the counts are labeled with the id of the last batch applied.
        """
        changed_catalog = self._initial.with_games(
            materialize(self._moved_games(changes), "moved-games")
        )
        write_tasks = [partial(replace_links, changed_catalog, TAGS, self._warehouse)]
        if self.popularity.last_label() != str(batch_id):
            write_tasks.append(
                lambda: self.popularity.replace(
                    self._recounted(changed_catalog), label=str(batch_id)
                )
            )
        run_concurrently(self._warehouse.spark, write_tasks)
        self._game_tags.upsert(changed_catalog.games.drop("old_tags"))

    def _moved_games(self, changes: DataFrame) -> DataFrame:
        """Return games whose latest change in the batch is newer than the stored row, with old and new tags."""
        latest_changes = get_latest_records(
            changes.select("game_id", "tags", *CHANGE_ORDER), ["game_id"], CHANGE_ORDER
        )
        stored_tags = (
            self._game_tags.read()
            .join(changes.select("game_id").distinct(), "game_id", "left_semi")
            .select(
                "game_id",
                F.col("tags").alias("old_tags"),
                F.struct(*CHANGE_ORDER).alias("old_place"),
            )
        )
        return (
            latest_changes.withColumn("tags", integers_at("tags", TAGS.id_path))
            .join(stored_tags, "game_id", "left")
            .where(
                F.coalesce(F.struct(*CHANGE_ORDER) > F.col("old_place"), F.lit(True))
            )
            .drop("old_place")
        )

    def _recounted(self, changed_catalog: Catalog) -> DataFrame:
        increments = changed_catalog.games.select(F.explode("tags"), F.lit(1))
        decrements = changed_catalog.games.select(F.explode("old_tags"), F.lit(-1))
        counts = (
            self.popularity.read()
            .select("tag_id", "tagged_game_count")
            .union(increments)
            .union(decrements)
            .groupBy("tag_id")
            .agg(F.sum("tagged_game_count").alias("tagged_game_count"))
        )
        return changed_catalog.dimension(TAGS).join(
            counts.where("tagged_game_count > 0"), "tag_id"
        )


def _open_cdc_table(warehouse: Warehouse, layer: str, name: str) -> KeyedTable:
    return warehouse.keyed_table(layer, name, GAMES.key, order_by=CHANGE_ORDER)


def _add_null_cdc_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "synced_at": F.lit(None).cast("timestamp_ntz"),
            "change_id": F.lit(None).cast("bigint"),
        }
    )
