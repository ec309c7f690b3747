"""Jobs that merge the change feed into stored tables and export games by release day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.entities import CHANGE_ORDER, GAMES
from ludomart.functions.keys import format_date_range
from ludomart.ingest.store import COMPACT_COLUMNS
from ludomart.operators.merge import get_latest_batch_per_key
from ludomart.plans.places import open_warehouse, resolve_output_folder
from ludomart.sources.inputs import Inputs
from ludomart.storage.exports import DailyExport
from ludomart.warehouse import daily_scores
from ludomart.warehouse.layers import RAW, STAGING
from ludomart.warehouse.staging import STAGED_COLUMNS


def upsert_games(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the change feed into the games table (last write wins) and return the table."""
    return _upsert_feed(Inputs(spark, data_dir), GAMES.columns, target)


def partial_upsert_games(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert 14 change feed columns into the games table, preserving the other nine, and return the table."""
    return _upsert_feed(Inputs(spark, data_dir), list(COMPACT_COLUMNS), target)


def upsert_daily_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert one row of scores per game and update date, and return the table."""
    inputs = Inputs(spark, data_dir)
    return daily_scores.upsert_daily_scores(
        inputs.games(), inputs.game_changes(), open_warehouse(spark, target)
    )


def delete_insert_games(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the change feed to a staging table as weekly delete+insert batches keyed by game.

    A later batch would delete any rows an earlier one inserted for the same game, so only each
    game's latest batch is written, and all batches are published in a single commit.
    """
    inputs = Inputs(spark, data_dir)
    columns = STAGED_COLUMNS[GAMES]
    table = open_warehouse(spark, target).keyed_table(STAGING, "game_writes", GAMES.key)
    table.create_if_absent(inputs.games().select(columns))
    week = F.trunc(F.col("synced_at").cast("date"), "week")
    table.delete_insert(
        get_latest_batch_per_key(inputs.game_changes(), [GAMES.key], week).select(
            columns
        )
    )
    return table.read()


def export_release_range(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Export games released in a date range, partitioned by day, and return the full export."""
    export = DailyExport(spark, resolve_output_folder(spark, target, "exports/games"))
    export.replace_days(
        Inputs(spark, data_dir).games(), "released", first_day, last_day
    )
    day_range = format_date_range(F.col("released"), F.col("released")).alias(
        "day_range"
    )
    return export.read().select(
        "game_id", "day_key", day_range, "name", "released", "rating"
    )


def _upsert_feed(inputs: Inputs, columns: list[str], target: str | None) -> DataFrame:
    table = open_warehouse(inputs.spark, target).keyed_table(RAW, GAMES.name, GAMES.key)
    table.create_if_absent(inputs.games())
    table.upsert(
        inputs.game_changes().select(*columns, *CHANGE_ORDER), last_by=CHANGE_ORDER
    )
    return table.read()
