"""Shared job helpers for reading the input catalog and resolving output locations."""

from pyspark.sql import SparkSession

from ludomart.entities import GAMES, Lookup
from ludomart.ingest.store import OperationalStore
from ludomart.operators.skew import repartition_for_parsing
from ludomart.sources.inputs import Inputs
from ludomart.storage.scratch import new_scratch_folder
from ludomart.warehouse.catalog import Catalog
from ludomart.warehouse.layers import Warehouse


def open_catalog(spark: SparkSession, data_dir: str, *lookups: Lookup) -> Catalog:
    """Return a catalog of the raw games table and the given lookup tables in `data_dir`."""
    inputs = Inputs(spark, data_dir)
    games = (
        repartition_for_parsing(inputs.games(), GAMES.key)
        if lookups
        else inputs.games()
    )
    return Catalog(games, {lookup: inputs.raw(lookup) for lookup in lookups})


def resolve_output_folder(spark: SparkSession, target: str | None, name: str) -> str:
    """Return the path of `name` under `target`, or under a new scratch folder if no target is given."""
    return f"{target or new_scratch_folder(spark, 'run')}/{name}"


def open_store(spark: SparkSession, target: str | None = None) -> OperationalStore:
    return OperationalStore(spark, resolve_output_folder(spark, target, "store"))


def open_warehouse(spark: SparkSession, target: str | None = None) -> Warehouse:
    return Warehouse(spark, resolve_output_folder(spark, target, "warehouse"))
