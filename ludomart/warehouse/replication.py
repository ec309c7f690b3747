"""Replicate the operational tables into the raw layer."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.entities import GAMES, Entity
from ludomart.functions.keys import fingerprint
from ludomart.operators import merge
from ludomart.session import run_concurrently
from ludomart.storage.tables import KeyedTable, Table
from ludomart.warehouse.layers import RAW, Warehouse
from ludomart.warehouse.revisions import Revision


class RowCountMismatchError(RuntimeError):
    """Raised when a replica's row count differs from that of its source."""


def replicate_table(
    source: DataFrame, target: Table, label: str | None = None
) -> DataFrame:
    """Overwrite `target` with a full copy of `source`, committing only if the row counts match."""
    return target.replace(
        source, audit=partial(_validate_row_counts, source, target), label=label
    )


def replicate_changes(
    source: DataFrame, changed: DataFrame, target: KeyedTable, label: str | None = None
) -> DataFrame:
    """Like `replicate_table`, but incremental: `target` must be missing only the `changed` rows of `source`."""

    def validate_merged_count(written_df: DataFrame) -> None:
        _validate_row_counts(
            source, target, merge.delete_insert(target.read(), written_df, target.keys)
        )

    target.delete_insert(changed, label=label, audit=validate_merged_count)
    return target.read()


def replicate(
    sources: Mapping[Entity, DataFrame],
    warehouse: Warehouse,
    revision: Revision | None = None,
) -> dict[Entity, DataFrame]:
    """Replicate the tables into the raw layer concurrently and return them as read back from storage.

    With a `revision`, unchanged games already in the raw layer can be skipped.
    """
    label = revision.label if revision else None

    def copy_table(entity: Entity, source: DataFrame) -> DataFrame:
        target = warehouse.keyed_table(RAW, entity.name, entity.key)
        changed = (
            revision.games_to_merge(target) if revision and entity == GAMES else None
        )
        if changed is None:
            return replicate_table(source, target, label)
        return replicate_changes(source, changed, target, label)

    return dict(
        zip(
            sources,
            run_concurrently(
                warehouse.spark,
                (partial(copy_table, *source) for source in sources.items()),
            ),
        )
    )


def profile_columns(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the row count, null count and exact distinct count for each column of each table.

    Columns are unpivoted and aggregated by value once, because a `count(distinct)` per column would
    expand every row into one full-width copy per column.
    """

    def unpivot_table(entity: Entity, df: DataFrame) -> DataFrame:
        string_df = df.selectExpr(
            *(f"CAST(`{name}` AS string) AS `{name}`" for name in df.columns)
        )
        return string_df.unpivot([], None, "column_name", "value").withColumn(
            "table_name", F.lit(entity.name)
        )

    return (
        reduce(
            lambda left, right: left.unionByName(right),
            (unpivot_table(*table) for table in tables.items()),
        )
        .groupBy(
            "table_name", "column_name", fingerprint(F.col("value")).alias("value")
        )
        .count()
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
        )
        .join(_list_table_columns(tables), ["table_name", "column_name"], "right")
        .fillna(0)
    )


def _validate_row_counts(source: DataFrame, target: Table, copy: DataFrame) -> None:
    actual, expected = copy.count(), source.count()
    if actual != expected:
        raise RowCountMismatchError(
            f"{target.path} would have {actual} rows, but its source has {expected}"
        )


def _list_table_columns(tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """List every table and column name, so that empty tables also appear in the profile."""
    spark = next(iter(tables.values())).sparkSession
    values_sql = ", ".join(
        f"({e.name!r}, {column!r})" for e, df in tables.items() for column in df.columns
    )
    return spark.sql(f"VALUES {values_sql} AS names(table_name, column_name)")
