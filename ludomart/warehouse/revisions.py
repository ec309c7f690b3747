"""Incremental builds that rerun the expensive steps only for changed games.

Most of a build is spent copying the games' JSON, parsing it and writing the wide report. A *revision*
commits those tables with its label. If the next revision finds the same label on all of them, they come
from one complete build and only the changes need to be written. After a partial failure or a write by
another job the labels differ, which triggers a full rebuild.
"""

import math
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.entities import ENTITIES, GAMES, LOOKUPS
from ludomart.ingest.store import WRITTEN_BY_COLUMN
from ludomart.operators import merge
from ludomart.storage.scratch import materialize
from ludomart.storage.tables import KeyedTable, Table
from ludomart.warehouse import star
from ludomart.warehouse.catalog import Catalog
from ludomart.warehouse.layers import MARTS, RAW, STAGING, Warehouse

REPORT_MODEL = "report_games"

# Renaming one genre or platform can affect a large part of the report, so it is only rewritten when its
# deltas would exceed the size of its snapshot. Readers therefore scan at most twice its size.
REPORT_COMPACTION_RATIO = 1.0


@dataclass(frozen=True)
class Revision:
    """One build of `warehouse` and, if it can run incrementally, the changes since the previous build.

    `changed` holds the inserted and updated games, `share` is their fraction of all games, and `earlier`
    holds the lookup entries of the previous build.
    """

    warehouse: Warehouse
    label: str
    changed: DataFrame | None = None
    share: float = 1.0
    earlier: DataFrame | None = None

    @classmethod
    def begin(cls, games: DataFrame, warehouse: Warehouse) -> "Revision":
        """Diff `OperationalStore.stamped_games` against the previous build and materialize the changed games."""
        lineage_table = _open_checkpoint_table(warehouse, "game_stamps")
        label = uuid.uuid4().hex
        previous = (
            lineage_table.read().withColumnRenamed(WRITTEN_BY_COLUMN, "before")
            if _has_consistent_build(warehouse)
            else None
        )
        current = lineage_table.replace(
            games.select(GAMES.key, WRITTEN_BY_COLUMN), label=label
        )
        if previous is None:
            return cls(warehouse, label)

        is_fetched = F.col(WRITTEN_BY_COLUMN)["fetch_id"].isNotNull()
        diff = current.join(previous, GAMES.key, "full").where(
            ~F.col(WRITTEN_BY_COLUMN).eqNullSafe(F.col("before"))
        )
        changed_keys = materialize(
            diff.select(GAMES.key, is_fetched.alias("is_fetched")), "changed-keys"
        )
        if not changed_keys.where("NOT is_fetched").isEmpty():
            # Games were added or deleted outside a fetch, so lineage may miss other changes. Do a full rebuild.
            return cls(warehouse, label)
        changed = (
            games.where(is_fetched)
            .join(changed_keys, GAMES.key, "left_semi")
            .select(GAMES.columns)
        )
        changed_ratio = changed_keys.count() / max(current.count(), 1)
        return cls(
            warehouse,
            label,
            materialize(changed, "changed-games"),
            changed_ratio,
            _get_lookup_entries(warehouse.catalog()),
        )

    def games_to_merge(self, table: KeyedTable) -> DataFrame | None:
        """Return the changed games, or None if `table` should be fully rewritten instead."""
        return (
            self.changed
            if self.changed is not None and table.has_room_for(self.share)
            else None
        )

    def parsed_catalog(self) -> Catalog:
        """Return the staged catalog with its JSON arrays parsed, persisting the games for the next revision."""
        staged = self.warehouse.catalog()
        table = _open_checkpoint_table(self.warehouse, "parsed_games")
        if self.changed is None:
            games = staged.parsed_games()
        else:
            changed = staged.with_games(
                self.changed.select(staged.games.columns)
            ).parsed_games()
            games = merge.delete_insert(
                table.read(), changed, [GAMES.key], deleting=self.changed
            )
        return staged.with_games(table.replace(games, label=self.label))

    def write_report(self, catalog: Catalog) -> None:
        """Update the wide report from the parsed catalog, incrementally where possible."""
        table = _open_report_table(self.warehouse)
        if self.changed is not None:
            stale = catalog.with_games(
                catalog.games.join(self._stale_keys(catalog), GAMES.key, "left_semi")
            )
            if table.has_room_for(
                _estimate_report_rows(stale) / max(_estimate_report_rows(catalog), 1)
            ):
                table.delete_insert(star.report_games(stale), label=self.label)
                return
        table.replace(star.report_games(catalog), label=self.label)

    def _stale_keys(self, catalog: Catalog) -> DataFrame:
        """Return the keys of games that changed or reference an inserted, deleted or updated lookup entry."""
        current = _get_lookup_entries(catalog)
        changed_entries = materialize(
            current.exceptAll(self.earlier).union(self.earlier.exceptAll(current)),
            "changed-entries",
        )
        diff_catalog = Catalog(
            catalog.games,
            {
                e: changed_entries.where(F.col("entity") == e.name).withColumnRenamed(
                    "lookup_id", e.key
                )
                for e in LOOKUPS
            },
        )
        linked_keys = (
            diff_catalog.links(lookup, GAMES.key).select(GAMES.key)
            for lookup in LOOKUPS
        )
        keys = reduce(
            lambda left, right: left.union(right),
            linked_keys,
            self.changed.select(GAMES.key),
        )
        return materialize(keys.distinct(), "stale-keys")


def _has_consistent_build(warehouse: Warehouse) -> bool:
    tables = [
        _open_checkpoint_table(warehouse, "game_stamps"),
        warehouse.table(RAW, GAMES.name),
        *(warehouse.table(STAGING, entity.name) for entity in ENTITIES),
        _open_checkpoint_table(warehouse, "parsed_games"),
        _open_report_table(warehouse),
    ]
    labels = {table.last_label() for table in tables}
    return len(labels) == 1 and None not in labels


def _open_checkpoint_table(warehouse: Warehouse, name: str) -> Table:
    return Table(warehouse.spark, warehouse.checkpoint(name))


def _open_report_table(warehouse: Warehouse) -> KeyedTable:
    path = warehouse.table(MARTS, REPORT_MODEL).path
    return KeyedTable(
        warehouse.spark, path, [GAMES.key], folding_share=REPORT_COMPACTION_RATIO
    )


def _get_lookup_entries(catalog: Catalog) -> DataFrame:
    return catalog.entries("name", "domain")


def _estimate_report_rows(catalog: Catalog) -> int:
    """Estimate the report's row count, assuming every id exists in its lookup table."""
    rows_per_game = math.prod(
        F.greatest(F.size(catalog.ids(lookup)), F.lit(1)).cast("bigint")
        for lookup in LOOKUPS
    )
    return catalog.games.select(F.sum(rows_per_game)).first()[0] or 0
