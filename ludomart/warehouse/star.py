"""The star schema and its denormalized wide tables."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.entities import GENRES, LOOKUPS, PLATFORMS, STORES, TAGS, Lookup
from ludomart.functions.expressions import coalesce_array
from ludomart.functions.keys import surrogate_key
from ludomart.functions.measures import safe_divide
from ludomart.operators.skew import OUTPUT_ROWS_PER_CHUNK, fan_out
from ludomart.storage.scratch import materialize
from ludomart.warehouse.catalog import Catalog

MEASURES = [
    "rating",
    "ratings",
    "ratings_count",
    "reviews_text_count",
    "playtime",
    "metacritic",
]
_GAME_ATTRIBUTES = [
    "game_id",
    "name AS game_name",
    "slug AS game_slug",
    "released",
    "updated_at",
]


def game_key() -> Column:
    """Return the surrogate key that joins the fact table, the game dimension and the bridge tables."""
    return surrogate_key("game_id").alias("game_key")


def bridge_name(lookup: Lookup) -> str:
    return f"bridge_games_{lookup.name}"


def dim_games(catalog: Catalog) -> DataFrame:
    """Build the game dimension: one row per game with its key, title, slug and dates."""
    return catalog.games.select(game_key(), "*").selectExpr(
        "game_key", *_GAME_ATTRIBUTES
    )


def fact_games(catalog: Catalog) -> DataFrame:
    """Build the fact table: one row per game with its key and measures."""
    return catalog.games.select(game_key(), *MEASURES)


def bridge(catalog: Catalog, lookup: Lookup) -> DataFrame:
    """Build a bridge table: one row per link from a game to an existing lookup entry, including duplicates."""
    return catalog.with_games(catalog.games.select(game_key(), "*")).links(
        lookup, "game_key"
    )


def report_games(
    catalog: Catalog, rows_per_piece: int = OUTPUT_ROWS_PER_CHUNK
) -> DataFrame:
    """Build the wide report: one row per game and combination of platform, genre, store and tag links.

    Each game is shuffled as a single row with four arrays and is exploded only at the end. Its
    combinations are indexed, and games with a very high fan-out are split by index to limit skew.
    """
    entry = F.struct("entry_name", "domain")
    games_df = catalog.games.selectExpr(*MEASURES, *_GAME_ATTRIBUTES)
    links_df = _collect_links_per_game(
        catalog, lambda matches_lookup: F.collect_list(F.when(matches_lookup, entry))
    )

    # Decode the combination index as a four-digit mixed-radix number, with the array sizes as radices.
    lookups = (PLATFORMS, GENRES, STORES, TAGS)
    radices = [f"greatest(size({lookup.name}), 1L)" for lookup in lookups]
    strides = [" * ".join(["1", *radices[i + 1 :]]) for i in range(len(lookups))]
    element_exprs = [
        f"get({lookup.name}, int(number div ({stride}) % {radix})) AS {lookup.name}"
        for lookup, radix, stride in zip(lookups, radices, strides)
    ]
    return (
        fan_out(
            games_df.join(links_df, "game_id", "left"),
            "game_id",
            F.expr(" * ".join(radices)),
            None,
            rows_per_piece,
        )
        .selectExpr(*games_df.columns, *element_exprs)
        .selectExpr(
            *games_df.columns,
            "platforms.entry_name AS platform_name",
            "genres.entry_name AS genre_name",
            "stores.entry_name AS store_name",
            "stores.domain",
            "tags.entry_name AS tag_name",
        )
    )


def build_game_profiles(catalog: Catalog) -> DataFrame:
    """Return one row per game with the names of its distinct genres, platforms, stores and tags, sorted by id."""
    entry = F.when(F.col("entry_name").isNotNull(), F.struct("lookup_id", "entry_name"))
    names_df = _collect_links_per_game(
        catalog,
        lambda matches_lookup: F.sort_array(
            F.collect_set(F.when(matches_lookup, entry))
        )["entry_name"],
    )
    games_df = catalog.games.selectExpr(
        "game_id", "name AS game_name", "released", "rating"
    )
    return games_df.join(names_df, "game_id", "left").select(
        *games_df.columns,
        *(
            coalesce_array(F.col(lookup.name)).alias(f"{lookup.label}s")
            for lookup in LOOKUPS
        ),
    )


def compute_report_fanout(catalog: Catalog) -> DataFrame:
    """Compute each game's link counts and its row count in the wide report, without building the report.

    `running_share` is the fraction of report rows that come from games with at least this fan-out.
    """
    count_columns = {lookup: lookup.key.replace("_id", "_links") for lookup in LOOKUPS}
    link_counts = [
        F.count_if(F.col("is_known") & (F.col("entity") == lookup.name))
        .cast("int")
        .alias(name)
        for lookup, name in count_columns.items()
    ]
    report_rows = math.prod(
        F.greatest(name, F.lit(1)).cast("bigint") for name in count_columns.values()
    )
    fanout_df = materialize(
        catalog.games.select("game_id", F.inline_outer(catalog.elements()))
        .join(
            catalog.entries().withColumn("is_known", F.lit(True)),
            ["entity", "lookup_id"],
            "left",
        )
        .groupBy("game_id")
        .agg(*link_counts)
        .withColumn("report_rows", report_rows),
        "link-counts",
    )
    # The unpartitioned window runs over the few distinct fan-out values rather than over all games.
    cumulative_rows = F.sum("rows").over(Window.orderBy(F.desc("report_rows")))
    shares_df = (
        fanout_df.groupBy("report_rows")
        .agg(F.sum("report_rows").alias("rows"))
        .select(
            "report_rows",
            safe_divide(
                cumulative_rows, F.sum("rows").over(Window.partitionBy())
            ).alias("running_share"),
        )
    )
    return fanout_df.join(materialize(shares_df, "shares"), "report_rows").select(
        *fanout_df.columns, "running_share"
    )


def _collect_links_per_game(
    catalog: Catalog, agg_fn: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate links into one row per linked game, with one column per lookup.

    `agg_fn` receives a boolean column that is true for the links of the lookup being aggregated.
    All four lookups share one join and one shuffle. Each collected array is bounded by the size
    of the game's source array.
    """
    entries_df = catalog.entries("name", "domain").withColumnRenamed(
        "name", "entry_name"
    )
    return (
        catalog.games.select("game_id", F.inline(catalog.elements()))
        .join(entries_df, ["entity", "lookup_id"])
        .groupBy("game_id")
        .agg(
            *(
                agg_fn(F.col("entity") == lookup.name).alias(lookup.name)
                for lookup in LOOKUPS
            )
        )
    )
