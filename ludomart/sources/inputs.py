"""Input tables and their declared schemas.

A data folder holds one Parquet file or folder per table, named `<table>.parquet`:

- `game_pages` and `lookup_pages`: one row per landed response from the catalog API.
- `raw_games`, `raw_genres`, `raw_platforms`, `raw_stores` and `raw_tags`: the keyed entity tables.
- `game_changes`: the change feed (CDC), one row per write with the game's full after-image.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.entities import ENTITIES, GAMES, Entity
from ludomart.operators.skew import repartition_for_parsing

_RESPONSE_SCHEMA = "fetch_id bigint, page_no int, fetched_at timestamp_ntz, http_status int, body string"
FEED_SCHEMAS = {
    "game_pages": f"release_day date, {_RESPONSE_SCHEMA}",
    "lookup_pages": f"entity string, {_RESPONSE_SCHEMA}",
    "game_changes": f"change_id bigint, synced_at timestamp_ntz, {GAMES.schema}",
}
SCHEMAS = {
    **FEED_SCHEMAS,
    **{f"raw_{entity.name}": entity.schema for entity in ENTITIES},
}


def create_empty_table(spark: SparkSession, entity: Entity) -> DataFrame:
    """Return an empty DataFrame with the entity's schema."""
    return spark.range(0).selectExpr(
        *(f"CAST(NULL AS {field.type}) AS {field.name}" for field in entity.fields)
    )


def add_game_entity_column(game_pages: DataFrame) -> DataFrame:
    """Add the `entity` column to game pages, matching the one on lookup pages."""
    return game_pages.withColumn("entity", F.lit(GAMES.name))


def union_pages(game_pages: DataFrame, lookup_pages: DataFrame) -> DataFrame:
    """Union game and lookup pages; `release_day` is null for lookups."""
    return add_game_entity_column(game_pages).unionByName(
        lookup_pages, allowMissingColumns=True
    )


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables in a data folder."""

    spark: SparkSession
    folder: str

    def game_pages(self) -> DataFrame:
        return add_game_entity_column(repartition_for_parsing(self._read("game_pages")))

    def lookup_pages(self) -> DataFrame:
        return repartition_for_parsing(self._read("lookup_pages"))

    def all_pages(self) -> DataFrame:
        return union_pages(self.game_pages(), self.lookup_pages())

    def game_changes(self) -> DataFrame:
        return self._read("game_changes")

    def raw(self, entity: Entity) -> DataFrame:
        return self._read(f"raw_{entity.name}")

    def games(self) -> DataFrame:
        return self.raw(GAMES)

    def raw_tables(
        self, entities: Iterable[Entity] = ENTITIES
    ) -> dict[Entity, DataFrame]:
        return {entity: self.raw(entity) for entity in entities}

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
