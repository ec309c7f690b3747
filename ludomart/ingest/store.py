"""The operational store: one keyed table per entity, plus load metadata."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.entities import ENTITIES, FETCH_ORDER, GAMES, Entity
from ludomart.operators.merge import get_latest_records
from ludomart.session import run_concurrently
from ludomart.sources.inputs import create_empty_table
from ludomart.storage.tables import KeyedTable

# The columns of the games table that the daily job writes.
COMPACT_COLUMNS = (
    "game_id",
    "name",
    "slug",
    "released",
    "tba",
    "rating",
    "ratings",
    "rating_top",
    "ratings_count",
    "reviews_text_count",
    "metacritic",
    "playtime",
    "updated_at",
    "platforms",
)
_DETAIL_COLUMNS = [name for name in GAMES.columns if name not in COMPACT_COLUMNS]

# The source fetch of a game's detail columns if the daily job has since updated the row; otherwise null.
_DETAIL_FETCH_COLUMN = "detail_fetch"

WRITTEN_BY_COLUMN = "written_by"


@dataclass(frozen=True)
class OperationalStore:
    """The operational tables under `root`.

    Every row tracks the fetch that wrote it, and the latest fetch always takes precedence. Games track
    this separately for `COMPACT_COLUMNS` and the detail columns. Batch and streaming jobs can therefore
    load or replay fetches in any order, with all columns or only the compact ones.
    """

    spark: SparkSession
    root: str

    def table(self, entity: Entity) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{entity.name}", [entity.key], order_by=FETCH_ORDER
        )

    def fetch_log(self, load_name: str) -> KeyedTable:
        """Return the table of validation results, with one row per fetch processed by the named load."""
        return KeyedTable(
            self.spark, f"{self.root}/fetch_logs/{load_name}", ["entity", "fetch_id"]
        )

    def backfilled_days(self) -> KeyedTable:
        """Return the table of release days for which a backfill has loaded a fetch."""
        return KeyedTable(self.spark, f"{self.root}/backfilled_days", ["release_day"])

    def read(self, entity: Entity) -> DataFrame:
        """Read the entity's current rows, without the fetch metadata columns."""
        return self.table(entity).read().select(entity.columns)

    def read_all(self) -> dict[Entity, DataFrame]:
        return {entity: self.read(entity) for entity in ENTITIES}

    def stamped_games(self) -> DataFrame:
        """Read the current games with their source fetches in `WRITTEN_BY_COLUMN`, which acts as a row version."""
        row_version = F.struct(*FETCH_ORDER, _DETAIL_FETCH_COLUMN).alias(
            WRITTEN_BY_COLUMN
        )
        return self.table(GAMES).read().select(*GAMES.columns, row_version)

    def create_if_absent(
        self, entity: Entity, initial: DataFrame | None = None
    ) -> None:
        """Create the entity's table if missing, empty or seeded with `initial` rows that any fetch can overwrite."""
        table = self.table(entity)
        if table.exists():
            return
        if initial is None:
            initial = create_empty_table(self.spark, entity)
        null_fetch_columns = {
            "fetched_at": F.lit(None).cast("timestamp_ntz"),
            "fetch_id": F.lit(None).cast("bigint"),
        }
        rows = initial.select(entity.columns).withColumns(null_fetch_columns)
        if entity == GAMES:
            rows = rows.withColumn(
                _DETAIL_FETCH_COLUMN, F.when(F.lit(False), F.struct(*FETCH_ORDER))
            )
        table.replace(rows)

    def upsert(self, entity: Entity, records: DataFrame) -> None:
        """Upsert a non-empty batch of records, with their fetch metadata, into an existing table.

        Game records may be limited to `COMPACT_COLUMNS`.
        """
        table = self.table(entity)
        if entity == GAMES:
            reconcile = (
                _merge_late_full_records
                if _DETAIL_COLUMNS[0] in records.columns
                else _fill_stored_details
            )
            records = reconcile(
                get_latest_records(records, [GAMES.key], FETCH_ORDER), table.read()
            )
        table.upsert(records, may_be_empty=False)

    def seed(self, initial: Mapping[Entity, DataFrame]) -> None:
        """Create each of the given tables from its initial rows, unless it already exists."""
        run_concurrently(
            self.spark,
            (partial(self.create_if_absent, *item) for item in initial.items()),
        )


def _fill_stored_details(compact: DataFrame, stored: DataFrame) -> DataFrame:
    """Add the stored detail columns to compact records, along with the fetch those columns came from."""
    details = stored.select(
        GAMES.key,
        *_DETAIL_COLUMNS,
        F.coalesce(_DETAIL_FETCH_COLUMN, F.struct(*FETCH_ORDER)).alias(
            _DETAIL_FETCH_COLUMN
        ),
    )
    # For a small batch, the semi join filters the table to the matching keys before any shuffle.
    enriched = compact.join(
        details.join(compact, GAMES.key, "left_semi"), GAMES.key, "left"
    )
    return enriched.withColumn(
        _DETAIL_FETCH_COLUMN,
        F.struct(*(f"{_DETAIL_FETCH_COLUMN}.{name}" for name in FETCH_ORDER)),
    )


def _merge_late_full_records(full: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge late-arriving full records so they update the detail columns but keep newer compact values."""
    compact_columns = [*COMPACT_COLUMNS[1:], *FETCH_ORDER]
    compact_updates = stored.where(F.col(_DETAIL_FETCH_COLUMN).isNotNull()).select(
        GAMES.key,
        F.struct(*compact_columns).alias("ahead"),
        F.struct(*FETCH_ORDER).alias("ahead_fetch"),
        _DETAIL_FETCH_COLUMN,
    )
    incoming_fetch = F.struct(*FETCH_ORDER)
    updates_details_only = (F.col(_DETAIL_FETCH_COLUMN) < incoming_fetch) & (
        incoming_fetch < F.col("ahead_fetch")
    )
    merged_columns = {
        name: F.when(updates_details_only, F.col("ahead")[name]).otherwise(F.col(name))
        for name in compact_columns
    }
    merged_columns[_DETAIL_FETCH_COLUMN] = F.when(updates_details_only, incoming_fetch)
    return (
        full.join(compact_updates, GAMES.key, "left")
        .withColumns(merged_columns)
        .select(stored.columns)
    )
