"""Incremental updates of the bridge tables, and integrity checks on their links."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.entities import LOOKUPS, Lookup
from ludomart.functions.measures import safe_divide
from ludomart.session import run_concurrently
from ludomart.warehouse import star
from ludomart.warehouse.catalog import Catalog, union_lookups
from ludomart.warehouse.layers import MARTS, Warehouse

_LOOKUP_KEY = ["entity", "lookup_id"]


def replace_links(changed: Catalog, lookup: Lookup, warehouse: Warehouse) -> DataFrame:
    """Replace the changed games' links in one bridge table and return the new links.

    Only these games' rows are written. If a game's array is now empty, all its links are deleted.
    """
    table = warehouse.keyed_table(MARTS, star.bridge_name(lookup), "game_key")
    return table.delete_insert(
        star.bridge(changed, lookup), deleting=changed.games.select(star.game_key())
    )


def refresh_bridges(changed: Catalog, warehouse: Warehouse) -> DataFrame:
    """Update all four bridge tables for the games in `changed` and return a diff of their links.

    The diff has one row per game and lookup entry whose link count changed, with the counts before and after.
    """
    changed = changed.parsed("game_id")
    before = {
        lookup: warehouse.read(MARTS, star.bridge_name(lookup)) for lookup in LOOKUPS
    }
    after = run_concurrently(
        warehouse.spark,
        (partial(replace_links, changed, e, warehouse) for e in LOOKUPS),
    )

    old_links = union_lookups(before, ["game_key"]).withColumn("is_new", F.lit(False))
    new_links = union_lookups(dict(zip(LOOKUPS, after)), ["game_key"]).withColumn(
        "is_new", F.lit(True)
    )
    return (
        old_links.unionByName(new_links)
        .join(changed.games.select(star.game_key(), "game_id"), "game_key")
        .groupBy("entity", "game_id", "lookup_id")
        .agg(
            F.count_if(~F.col("is_new")).cast("int").alias("links_before"),
            F.count_if(F.col("is_new")).cast("int").alias("links_after"),
        )
        .where(F.col("links_before") != F.col("links_after"))
    )


def check_link_integrity(catalog: Catalog) -> DataFrame:
    """Return lookup ids that are orphaned (dropped by the bridges) or duplicated within a game (double-counted)."""
    return (
        _aggregate_lookup_usage(catalog)
        .join(
            catalog.entries().withColumn("is_known", F.lit(True)), _LOOKUP_KEY, "left"
        )
        .fillna({"is_known": False})
        .where(~F.col("is_known") | (F.col("repeating_games") > 0))
        .select(
            *_LOOKUP_KEY, "is_known", "element_count", "game_count", "repeating_games"
        )
    )


def reconcile_lookup_counts(catalog: Catalog) -> DataFrame:
    """Compare each lookup entry's reported game count with the number of games that link to it."""
    reported_count = F.col("games_count")
    linked_count = F.coalesce("game_count", F.lit(0))
    return (
        catalog.entries("games_count")
        .join(_aggregate_lookup_usage(catalog), _LOOKUP_KEY, "left")
        .select(
            *_LOOKUP_KEY,
            reported_count.alias("claimed_games"),
            linked_count.alias("linked_games"),
            (reported_count - linked_count).alias("shortfall"),
            F.when(reported_count > 0, safe_divide(linked_count, reported_count)).alias(
                "coverage"
            ),
        )
    )


def _aggregate_lookup_usage(catalog: Catalog) -> DataFrame:
    """Count occurrences, distinct games and games with duplicates for each referenced lookup id.

    Each game's array is sorted, so an id's first and second occurrences can be detected from the
    preceding elements. This counts distinct games without shuffling one row per game and id.
    """
    element = F.col("element")
    position = F.col("position")
    is_duplicate = element.eqNullSafe(F.get("elements", position - 1))
    is_first_duplicate = is_duplicate & ~element.eqNullSafe(
        F.get("elements", position - 2)
    )
    return (
        catalog.games.select(F.sort_array(catalog.elements()).alias("elements"))
        .select("elements", F.posexplode_outer("elements").alias("position", "element"))
        .where(position.isNotNull())
        .groupBy("element.entity", "element.lookup_id")
        .agg(
            F.count("*").alias("element_count"),
            F.count_if(~is_duplicate).alias("game_count"),
            F.count_if(is_first_duplicate).alias("repeating_games"),
        )
    )
