"""Warehouse storage layout: one directory per layer, with one subdirectory per table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ludomart.entities import ENTITIES, Entity
from ludomart.storage.files import HadoopFileSystem
from ludomart.storage.tables import KeyedTable, Table
from ludomart.warehouse.catalog import Catalog

RAW = "raw"
STAGING = "staging"
MARTS = "marts"
MONITORING = "monitoring"


@dataclass(frozen=True)
class Warehouse:
    """The tables under `root`, addressed by layer and name."""

    spark: SparkSession
    root: str

    def table(self, layer: str, name: str) -> Table:
        return Table(self.spark, f"{self.root}/{layer}/{name}")

    def keyed_table(
        self, layer: str, name: str, *keys: str, order_by: Sequence[str] = ()
    ) -> KeyedTable:
        """Open a table with `keys` as its merge keys."""
        return KeyedTable(self.spark, f"{self.root}/{layer}/{name}", keys, order_by)

    def checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be kept with the tables the stream writes."""
        return f"{self.root}/checkpoints/{stream_name}"

    def read(self, layer: str, name: str) -> DataFrame:
        return self.table(layer, name).read()

    def create_views(self) -> list[str]:
        """Register the current contents of each table as the temporary view `<layer>_<table>`."""
        fs = HadoopFileSystem(self.spark, self.root)
        views = []
        for layer in (RAW, STAGING, MARTS, MONITORING):
            for name in fs.names(f"{self.root}/{layer}"):
                if self.table(layer, name).exists():
                    views.append(f"{layer}_{name}")
                    self.read(layer, name).createOrReplaceTempView(views[-1])
        return views

    def entity_tables(self, layer: str) -> dict[Entity, DataFrame]:
        """Read the five entity tables of the raw or staging layer."""
        return {entity: self.read(layer, entity.name) for entity in ENTITIES}

    def catalog(self) -> Catalog:
        """Return the staged catalog, the input to all marts and analyses."""
        return Catalog.of(self.entity_tables(STAGING))
