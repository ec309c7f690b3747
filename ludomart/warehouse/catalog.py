"""Games, their lookup tables and the links between them.

A game references genres, platforms, stores and tags in four JSON arrays. A *link* is an array element
whose id exists in the lookup table. Arrays are exploded from the game's row, so any game column can be
carried through and no model has to join two catalog-sized tables. Lookup tables have no broadcast
hint: Spark broadcasts them automatically as long as their measured size is below the threshold.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.entities import GAMES, LOOKUPS, TAGS, Entity, Lookup
from ludomart.functions.json_values import integers_at
from ludomart.operators.baskets import Baskets
from ludomart.operators.skew import repartition_for_parsing
from ludomart.storage.scratch import materialize


@dataclass(frozen=True)
class Catalog:
    """A view of raw or staged tables. Keys must be unique within each table."""

    games: DataFrame
    lookups: Mapping[Entity, DataFrame]

    @classmethod
    def of(cls, tables: Mapping[Entity, DataFrame]) -> "Catalog":
        """Create a catalog from the games table and any lookup tables in `tables`."""
        return cls(
            tables[GAMES],
            {entity: df for entity, df in tables.items() if entity != GAMES},
        )

    def with_games(self, games: DataFrame) -> "Catalog":
        """Return a copy with the given games and the same lookup tables."""
        return replace(self, games=games)

    def parsed(self, *columns: str) -> "Catalog":
        """Parse the JSON arrays and materialize the games in scratch space for reuse across models.

        If `columns` are given, only those columns and the arrays are kept.
        """
        games = self.parsed_games()
        array_cols = [lookup.name for lookup in self.lookups]
        return self.with_games(
            materialize(
                games.select(*columns, *array_cols) if columns else games,
                "parsed-games",
            )
        )

    def parsed_games(self) -> DataFrame:
        """Return the games with each lookup's JSON array replaced by its parsed `ids`."""
        id_arrays = {lookup.name: self.ids(lookup) for lookup in self.lookups}
        return repartition_for_parsing(self.games, GAMES.key).withColumns(id_arrays)

    def ids(self, lookup: Lookup) -> Column:
        """Return the ids in a game's array, including orphans and duplicates. Never null."""
        if dict(self.games.dtypes)[lookup.name] == "string":
            return integers_at(lookup.name, lookup.id_path)
        return F.col(lookup.name)

    def distinct_ids(self, lookup: Lookup) -> Column:
        return F.array_distinct(self.ids(lookup))

    def dimension(self, lookup: Lookup) -> DataFrame:
        """Return a lookup's dimension: its key, its name (e.g. `genre_name`) and, for stores, the domain."""
        lookup_df = self.lookups[lookup]
        domain_cols = ["domain"] if "domain" in lookup_df.columns else []
        return lookup_df.select(
            lookup.key, F.col("name").alias(lookup.label), *domain_cols
        )

    def known(self, df: DataFrame, lookup: Lookup) -> DataFrame:
        """Filter `df` to rows whose `lookup.key` value exists in the lookup table."""
        return df.join(
            self.lookups[lookup].select(lookup.key), lookup.key, "left_semi"
        ).select(df.columns)

    def links(self, lookup: Lookup, *columns: Column | str) -> DataFrame:
        """Return one row per link, including duplicates, with the game's `columns` and the lookup key."""
        return self.known(
            self.games.select(*columns, F.explode(self.ids(lookup)).alias(lookup.key)),
            lookup,
        )

    def members(self, lookup: Lookup, *columns: Column | str) -> DataFrame:
        """Like `links`, but with ids deduplicated within each game."""
        ids = F.explode(self.distinct_ids(lookup)).alias(lookup.key)
        return self.known(self.games.select(*columns, ids), lookup)

    def elements(self, lookups: Sequence[Lookup] = LOOKUPS) -> Column:
        """Concatenate several id arrays into one array of `(entity, lookup_id)` structs, including orphans."""

        def to_entity_structs(lookup: Lookup) -> Column:
            entity = F.lit(lookup.name).alias("entity")
            return F.transform(
                self.ids(lookup), lambda id_: F.struct(entity, id_.alias("lookup_id"))
            )

        return F.concat(*map(to_entity_structs, lookups))

    def entries(self, *columns: str, lookups: Sequence[Lookup] = LOOKUPS) -> DataFrame:
        """Union several lookup tables, keyed by `entity` and `lookup_id`."""
        return union_lookups(
            {lookup: self.lookups[lookup] for lookup in lookups}, columns
        )

    def tag_sets(self) -> Baskets:
        """Return a basket of tags for each game with a known tag, materialized in scratch space."""
        return Baskets.collect(self.members(TAGS, "game_id"), "game_id", TAGS.key)


def union_lookups(
    tables: Mapping[Entity, DataFrame], columns: Iterable[str]
) -> DataFrame:
    """Union the tables as `entity`, `lookup_id` and `columns`, filling missing columns with null."""
    entity_dfs = (
        df.withColumnRenamed(entity.key, "lookup_id").withColumn(
            "entity", F.lit(entity.name)
        )
        for entity, df in tables.items()
    )
    unioned = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        entity_dfs,
    )
    return unioned.select("entity", "lookup_id", *columns)
