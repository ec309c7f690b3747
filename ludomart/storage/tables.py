"""Merge-on-read Parquet tables with atomic overwrites and merges.

A table consists of its latest snapshot plus the change sets written since. A small merge writes only its
batch, so its cost scales with the batch rather than the table, and reads reconcile the two with a join. Once
the change sets reach a quarter of the snapshot's size, the merge also compacts them into a new snapshot.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ludomart.operators import merge
from ludomart.storage.versions import Version, VersionStore

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLDED = "all-changes"
_VERSION, _DELETED = "_version", "_deleted"

FOLDING_SHARE = 0.25
# At this count, small change sets are compacted into one so that readers do not have to open them all.
MAX_CHANGE_SETS = 12

Audit = Callable[[DataFrame], None]


class Table:
    """A versioned Parquet table stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._versions = VersionStore(spark, path)

    def exists(self) -> bool:
        return any(self._versions.published())

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes do not affect the returned DataFrame."""
        *change_sets, snapshot = self._live_versions()
        snapshot_df = self._scan([snapshot])
        if not change_sets:
            return snapshot_df
        changes_df = self._scan(change_sets)
        metadata = self._versions.notes(change_sets[0])
        keys = metadata["keys"]
        order_by = metadata["order_by"]
        if order_by:
            merged_df = merge.upsert_if_newer(
                snapshot_df.withColumn(_VERSION, F.lit(0)),
                changes_df.drop(_DELETED),
                keys,
                [*order_by, _VERSION],
            )
        else:
            latest_df = (
                merge.get_latest_batch_per_key(changes_df, keys, F.col(_VERSION))
                if len(change_sets) > 1
                else changes_df
            )
            merged_df = merge.delete_insert(
                snapshot_df,
                latest_df.where(~F.col(_DELETED)),
                keys,
                deleting=changes_df,
            )
        return merged_df.select(snapshot_df.columns)

    def replace(
        self, rows: DataFrame, audit: Audit | None = None, label: str | None = None
    ) -> DataFrame:
        """Overwrite the table and return the rows as read back from storage.

        `audit` runs on the written rows before they are published; if it raises, the table is unchanged.
        """
        return self._write(self._versions.reserve(_SNAPSHOT), rows, audit, label=label)

    def create_if_absent(self, rows: DataFrame) -> None:
        """Create the table from `rows` if it does not exist."""
        if not self.exists():
            self.replace(rows)

    def last_label(self) -> str | None:
        """Return the `label` of the latest write, which streams use to detect an already published batch."""
        return (
            self._versions.notes(self._versions.newest())["label"]
            if self.exists()
            else None
        )

    def compact(self) -> None:
        """Compact all change sets into a new snapshot, so that reads no longer need a join."""
        if len(self._live_versions()) > 1:
            self.replace(self.read(), label=self.last_label())

    def snapshot_folder(self) -> str:
        """Compact the table and return an immutable folder of plain Parquet files with exactly the current rows."""
        self.compact()
        return self._live_versions()[0].path

    def obsolete_folders(self) -> list[str]:
        """List the folders that new readers no longer need, for a retention policy to delete."""
        live_versions = self._live_versions()
        return [
            v.path
            for v in self._versions.all()
            if v.number < live_versions[0].number and v not in live_versions
        ]

    def _live_versions(self) -> list[Version]:
        """Return the live change sets, newest first, followed by their base snapshot."""
        live_versions = []
        for version in self._versions.all():
            is_superseded = (
                version.kind != _SNAPSHOT
                and live_versions
                and live_versions[-1].kind == _FOLDED
            )
            if not is_superseded and self._versions.is_published(version):
                live_versions.append(version)
                if version.kind == _SNAPSHOT:
                    return live_versions
        raise FileNotFoundError(f"no table has been published at {self.path}")

    def _schema(self, version: Version) -> StructType:
        return StructType.fromJson(self._versions.notes(version)["schema"])

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        return self.spark.read.schema(self._schema(versions[0])).parquet(
            *(v.path for v in versions)
        )

    def _write(
        self, version: Version, rows: DataFrame, audit: Audit | None, **metadata: object
    ) -> DataFrame:
        rows.write.parquet(version.path)
        written_df = self.spark.read.schema(rows.schema).parquet(version.path)
        if audit:
            audit(written_df)
        self._versions.publish(
            version, schema=written_df.schema.jsonValue(), **metadata
        )
        return written_df


class KeyedTable(Table):
    """A table that merges batches on `keys`. The first batch creates the table.

    By default, the last write wins. With `order_by`, the row with the greatest values in those columns
    wins instead, so batches may arrive out of order or more than once. A null key fails the write.
    Change sets are compacted once they reach `folding_share` of the snapshot's size (a quarter by default).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        folding_share: float | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.order_by = list(order_by)
        self._folding_share = folding_share

    def has_room_for(self, share: float) -> bool:
        """Return whether a batch of `share` times the snapshot's size can be merged without writing a new snapshot."""
        *change_sets, snapshot = self._live_versions()
        return not self._is_due(change_sets, snapshot, share)

    def upsert(
        self,
        batch_df: DataFrame,
        last_by: Sequence[str] = (),
        may_be_empty: bool = True,
    ) -> None:
        """Insert new keys and update the batch's columns for existing keys, including with nulls.

        Columns missing from the batch keep their values, and are null for new keys. An empty batch
        writes nothing. Duplicate keys are resolved to the latest row by `last_by`, whose columns need not
        exist in the table, or otherwise by the table's `order_by`. If neither is set, a duplicate key raises
        `PrimaryKeyError` and the table is unchanged. If the batch is known to be non-empty, pass
        `may_be_empty=False` to save a Spark job.
        """
        if may_be_empty and batch_df.isEmpty():
            return
        order_columns = list(last_by) or self.order_by
        if order_columns:
            batch_df = merge.get_latest_records(batch_df, self.keys, order_columns)
        if self.exists():
            table_columns = set(self._schema(self._live_versions()[-1]).names)
            batch_df = batch_df.drop(*set(last_by) - table_columns)
            if table_columns > set(batch_df.columns):
                batch_df = merge.fill_missing_columns(self.read(), batch_df, self.keys)
        self._merge(
            batch_df,
            audit=(
                None
                if order_columns
                else lambda rows: merge.validate_primary_key(rows, self.keys)
            ),
        )

    def delete_insert(
        self,
        batch_df: DataFrame,
        deleting: DataFrame | None = None,
        label: str | None = None,
        audit: Audit | None = None,
    ) -> DataFrame:
        """Delete the keys in `batch_df` and `deleting`, then insert all of `batch_df`, including duplicates.

        Returns the batch as stored, so downstream steps need not recompute it. `audit` runs on the written
        rows before they are published. Nothing is written if there are no changes and no label to record.
        """
        if self.order_by:
            raise ValueError("a table with order_by holds one row per key; use upsert")
        if (
            label is None
            and self.exists()
            and (deleting is None or deleting.isEmpty())
            and batch_df.isEmpty()
        ):
            return self.read().select(batch_df.columns).limit(0)
        return self._merge(batch_df, deleting, audit, label)

    def _merge(
        self,
        batch_df: DataFrame,
        deleting: DataFrame | None = None,
        audit: Audit | None = None,
        label: str | None = None,
    ) -> DataFrame:
        batch_df = merge.enforce_non_null_keys(batch_df, self.keys)
        if not self.exists():
            return self.replace(batch_df, audit, label)
        live_versions = self._live_versions()
        self._require_columns(batch_df, self._schema(live_versions[-1]))

        changes_df = batch_df.withColumn(_DELETED, F.lit(False))
        if deleting is not None:
            tombstones_df = deleting.select(*self.keys, F.lit(True).alias(_DELETED))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        version = self._versions.reserve(_CHANGES)
        changes_df = changes_df.withColumn(_VERSION, F.lit(version.number))
        written_df = self._write(
            version,
            changes_df,
            audit,
            keys=self.keys,
            order_by=self.order_by,
            label=label,
        )
        self._fold_if_due([version, *live_versions[:-1]], live_versions[-1], label)
        return written_df.where(~F.col(_DELETED)).select(batch_df.columns)

    def _require_columns(self, batch_df: DataFrame, schema: StructType) -> None:
        mismatched_columns = set(batch_df.dtypes) ^ {
            (field.name, field.dataType.simpleString()) for field in schema
        }
        if mismatched_columns:
            raise ValueError(
                f"the batch and the table at {self.path} differ in {sorted(mismatched_columns)}"
            )

    def _is_due(
        self,
        change_sets: Sequence[Version],
        snapshot: Version,
        incoming_ratio: float = 0.0,
    ) -> bool:
        threshold_ratio = (self._folding_share or FOLDING_SHARE) - incoming_ratio
        return sum(
            map(self._versions.size, change_sets)
        ) >= threshold_ratio * self._versions.size(snapshot)

    def _fold_if_due(
        self, change_sets: Sequence[Version], snapshot: Version, label: str | None
    ) -> None:
        if self._is_due(change_sets, snapshot):
            self.compact()
        elif len(change_sets) >= MAX_CHANGE_SETS:
            changes_df = self._scan(change_sets)
            if self.order_by:
                compacted_df = merge.get_latest_records(
                    changes_df, self.keys, [*self.order_by, _VERSION]
                )
            else:
                compacted_df = merge.get_latest_batch_per_key(
                    changes_df, self.keys, F.col(_VERSION)
                )
            version = self._versions.reserve(_FOLDED)
            self._write(
                version,
                compacted_df,
                None,
                keys=self.keys,
                order_by=self.order_by,
                label=label,
            )
