"""History of the games table, reconstructed from its initial snapshot and the CDC feed.

A game's *versions* are its initial row, if any, followed by its changes in the order they took
effect. The feed can be heavily skewed toward one frequently updated game, so nothing here sorts
all of a game's changes in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludomart.entities import CHANGE_ORDER, GAMES, GENRES
from ludomart.functions.measures import exact_sum, safe_divide
from ludomart.operators.merge import fingerprint_text_columns, get_latest_records
from ludomart.operators.sequences import Sequences
from ludomart.warehouse.catalog import Catalog

TRACKED_COLUMNS = ["name", "slug", "released"]


def game_history(games: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 game dimension that tracks changes to title, slug and release date."""
    has_tracked_change = ~F.struct(*TRACKED_COLUMNS).eqNullSafe(F.col("previous"))
    periods = (
        _versions(games, changes, TRACKED_COLUMNS)
        .with_previous("previous", TRACKED_COLUMNS)
        .where(has_tracked_change)
        .with_number("version_no")
        .with_next("next", ["synced_at"])
    )
    return periods.rows.selectExpr(
        "game_id",
        "CAST(version_no AS int) AS version_no",
        "name AS game_name",
        "slug AS game_slug",
        "released",
        "synced_at AS valid_from",
        "next.synced_at AS valid_to",
        "next IS NULL AS is_current",
    )


def summarize_column_changes(games: DataFrame, changes: DataFrame) -> DataFrame:
    """Count value changes, affected games and transitions to or from null, per day and column."""
    columns = GAMES.columns[1:]
    diffs_sql = ", ".join(
        f"IF({name} <=> previous.{name}, NULL, named_struct("
        f"'column_name', '{name}', 'to_null', {name} IS NULL, 'from_null', previous.{name} IS NULL))"
        for name in columns
    )
    return (
        _versions(
            fingerprint_text_columns(games), fingerprint_text_columns(changes), columns
        )
        .with_previous("previous", columns)
        .rows.where(F.col("previous").isNotNull())
        .selectExpr(
            "CAST(synced_at AS date) AS sync_day",
            "game_id",
            f"inline(array({diffs_sql}))",
        )
        .where(F.col("column_name").isNotNull())
        .groupBy("sync_day", "column_name")
        .agg(
            F.count("*").alias("change_count"),
            F.count_distinct("game_id").alias("game_count"),
            F.count_if(F.col("to_null")).alias("set_to_null"),
            F.count_if(F.col("from_null")).alias("set_from_null"),
        )
    )


def build_genre_daily_snapshots(catalog: Catalog, changes: DataFrame) -> DataFrame:
    """Compute each genre's end-of-day game count and mean rating for every day that has a change.

    To avoid copying the catalog per day, each game version emits a positive delta for its genres on the
    day it takes effect and a negative one on the day it is superseded. Running sums give the daily totals.
    """
    dated_changes = changes.withColumn("day", F.col("synced_at").cast("date"))
    columns = ["game_id", "rating", "genres"]
    # Initial rows have a null day, which sorts first. Each game has at most one row per day.
    latest_per_day = get_latest_records(
        dated_changes, ["game_id", "day"], CHANGE_ORDER
    ).select(*columns, "day")
    versions = latest_per_day.unionByName(
        catalog.games.select(columns), allowMissingColumns=True
    )
    valid_to = F.lead("day").over(Window.partitionBy("game_id").orderBy("day"))
    periods = (
        versions.withColumn("genre_ids", catalog.distinct_ids(GENRES))
        .drop("genres")
        .withColumn("until", valid_to)
    )

    sign = F.col("sign")
    deltas = (
        periods.select(
            "rating", "day", "until", F.explode_outer("genre_ids").alias("genre_id")
        )
        .selectExpr("genre_id", "rating", "stack(2, day, 1, until, -1) AS (day, sign)")
        .where((sign == 1) | F.col("day").isNotNull())
        .groupBy("genre_id", "day")
        .agg(
            F.sum(sign).alias("game_count"),
            F.sum(F.when(F.col("rating").isNotNull(), sign)).alias("rated"),
            exact_sum(F.col("rating") * sign).alias("rating_sum"),
        )
    )
    genre_window = Window.partitionBy("genre_id").orderBy("day")
    running_totals = catalog.known(deltas, GENRES).select(
        "genre_id",
        "day",
        F.lead("day").over(genre_window).alias("until"),
        *(
            F.sum(name).over(genre_window).alias(name)
            for name in ("game_count", "rated", "rating_sum")
        ),
    )

    def is_valid_on(snapshot_day: Column) -> Column:
        has_started = F.col("day").isNull() | (F.col("day") <= snapshot_day)
        return has_started & (F.col("until").isNull() | (snapshot_day < F.col("until")))

    return (
        running_totals.where(F.col("game_count") > 0)
        .withColumn("feed_days", dated_changes.select(F.collect_set("day")).scalar())
        .select(
            F.explode(F.filter("feed_days", is_valid_on)).alias("snapshot_day"),
            "genre_id",
            "game_count",
            safe_divide("rating_sum", "rated").alias("avg_rating"),
        )
    )


def _versions(games: DataFrame, changes: DataFrame, columns: list[str]) -> Sequences:
    distinct_changes = changes.select("game_id", *CHANGE_ORDER, *columns).distinct()
    versions = distinct_changes.unionByName(
        games.select("game_id", *columns), allowMissingColumns=True
    )
    return Sequences.of(versions, "game_id", CHANGE_ORDER)
