"""Streaming monitors for the replication feed and the raw pages.

Rows can be duplicated and arrive arbitrarily late, so there is no watermark: the state store keeps the
ID of every row seen, on disk. Each micro-batch replaces only the result rows that it changed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludomart.entities import CHANGE_ORDER
from ludomart.functions.times import floor_to_minutes, seconds_between
from ludomart.operators.bursts import build_partial_bursts, merge_partial_bursts
from ludomart.sources.pages import MIN_HTTP_ERROR_STATUS, PAGE_KEY, parse_pages
from ludomart.storage.scratch import materialize
from ludomart.storage.tables import KeyedTable
from ludomart.streaming.runner import start
from ludomart.warehouse.layers import MONITORING, Warehouse

LATE_AFTER_SECONDS = 3600
BURST_GAP_MINUTES = 30


def timed_writes(changes: DataFrame) -> DataFrame:
    """Deduplicate writes and return the game, sync hour and replication `lag` in seconds for each."""
    return changes.select(
        "change_id",
        "game_id",
        floor_to_minutes(F.col("synced_at"), 60).alias("hour_start"),
        seconds_between(F.col("updated_at"), F.col("synced_at")).alias("lag"),
    ).dropDuplicates(["change_id"])


def rating_moves(changes: DataFrame) -> DataFrame:
    """Aggregate each game's first, last, minimum and maximum rating in the feed, using write order."""
    sort_key = F.struct(*CHANGE_ORDER)
    first_rating = F.min_by("rating", sort_key)
    last_rating = F.max_by("rating", sort_key)
    return (
        changes.where(F.col("rating") > 0)
        .select("game_id", "rating", *CHANGE_ORDER)
        .dropDuplicates(["change_id"])
        .groupBy("game_id")
        .agg(
            F.count("*").alias("observations"),
            first_rating.alias("first_rating"),
            last_rating.alias("last_rating"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
            (last_rating - first_rating).alias("rating_move"),
            F.max("synced_at").alias("last_synced_at"),
        )
    )


def fetch_health(pages: DataFrame) -> DataFrame:
    """Count pages, HTTP errors, malformed bodies, empty pages and records per entity and day."""
    is_error = F.col("is_error")
    record_count = F.col("record_count")
    return (
        parse_pages(pages)
        .select(
            *PAGE_KEY,
            F.col("fetched_at").cast("date").alias("fetch_day"),
            (F.col("http_status") >= MIN_HTTP_ERROR_STATUS).alias("is_error"),
            "record_count",
        )
        .dropDuplicates(list(PAGE_KEY))
        .groupBy("entity", "fetch_day")
        .agg(
            F.count("*").alias("page_count"),
            F.count_if(is_error).alias("error_pages"),
            F.count_if(~is_error & record_count.isNull()).alias("broken_pages"),
            F.count_if(record_count == 0).alias("empty_pages"),
            F.coalesce(F.sum(record_count), F.lit(0)).alias("record_count"),
        )
    )


def distinct_writes(changes: DataFrame) -> DataFrame:
    """Deduplicate writes and return the game and sync time of each."""
    return changes.select("game_id", *CHANGE_ORDER).dropDuplicates(["change_id"])


def store_totals(totals: DataFrame, batch_id: int, table: KeyedTable) -> None:
    """Write cumulative aggregates to `table`, replacing the rows for their keys. This is idempotent."""
    table.delete_insert(totals, label=str(batch_id))


def add_activity(writes: DataFrame, batch_id: int, table: KeyedTable) -> None:
    """Add new writes to the hourly write counts, distinct game counts and lag metrics, exactly once per batch.

    A streaming distinct count would send all writes for a hot game to a single task. Instead, each
    micro-batch is pre-aggregated, and a second table tracks the games already seen in each hour. That table
    is written last, so a batch that is retried before its counts are published finds the same new games.
    """
    lag = F.col("lag")
    hour_game_keys = ["hour_start", "game_id"]
    per_game_df = writes.groupBy(hour_game_keys).agg(
        F.count("*").alias("change_count"),
        F.lit(1).alias("game_count"),
        F.count_if(lag > LATE_AFTER_SECONDS).alias("late_changes"),
        F.count_if(lag.isNull()).alias("undated_changes"),
        F.max(lag).alias("max_lag_seconds"),
    )
    partials_df = materialize(per_game_df, "hourly-games")
    seen_games_table = KeyedTable(table.spark, f"{table.path}_games", hour_game_keys)
    if seen_games_table.exists():
        seen_df = (
            seen_games_table.read()
            .join(partials_df, hour_game_keys, "left_semi")
            .withColumn("is_known", F.lit(True))
        )
        partials_df = partials_df.join(seen_df, hour_game_keys, "left").withColumn(
            "game_count", F.isnull("is_known").cast("int")
        )
    if table.last_label() != str(batch_id):
        counts_df = partials_df.select(per_game_df.columns).drop("game_id")
        if table.exists():
            counts_df = (
                table.read()
                .join(partials_df.select("hour_start").distinct(), "hour_start")
                .unionByName(counts_df)
            )
        sum_exprs = (
            F.sum(name).alias(name)
            for name in (
                "change_count",
                "game_count",
                "late_changes",
                "undated_changes",
            )
        )
        totals_df = counts_df.groupBy("hour_start").agg(
            *sum_exprs, F.max("max_lag_seconds").alias("max_lag_seconds")
        )
        table.delete_insert(totals_df, label=str(batch_id))
    seen_games_table.delete_insert(
        partials_df.where("game_count = 1").select(hour_game_keys)
    )


def extend_bursts(writes: DataFrame, batch_id: int, table: KeyedTable) -> None:
    """Merge new writes into each game's stored bursts, exactly once per batch.

    Spark's session windows require a watermark and sort all of a game's rows in one task, so they cannot
    handle arbitrarily late writes or hot keys.
    """
    # Compute retried batches too, because evaluating the batch is what commits the streaming state.
    partials_df = materialize(
        build_partial_bursts(writes, "game_id", "synced_at", BURST_GAP_MINUTES),
        "burst-parts",
    )
    if table.last_label() == str(batch_id):
        return
    if table.exists():
        existing_df = table.read().withColumnRenamed("change_count", "events")
        partials_df = existing_df.join(partials_df, "game_id", "left_semi").unionByName(
            partials_df
        )
    bursts_df = merge_partial_bursts(
        partials_df, "game_id", BURST_GAP_MINUTES
    ).withColumnRenamed("events", "change_count")
    table.delete_insert(bursts_df, label=str(batch_id))


@dataclass(frozen=True)
class Monitor:
    """A streaming job that maintains the table `name` in the warehouse's monitoring layer."""

    name: str
    keys: tuple[str, ...]
    transform: Callable[[DataFrame], DataFrame]
    write: Callable[[DataFrame, int, KeyedTable], None] = store_totals

    def table(self, warehouse: Warehouse) -> KeyedTable:
        return warehouse.keyed_table(MONITORING, self.name, *self.keys)

    def follow(
        self, stream_df: DataFrame, warehouse: Warehouse, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume the monitor on a stream of changes or pages."""
        table = self.table(warehouse)
        return start(
            self.transform(stream_df),
            lambda batch_df, batch_id: self.write(batch_df, batch_id, table),
            warehouse.checkpoint(self.name),
            every,
        )


CHANGE_ACTIVITY = Monitor(
    "change_activity", ("hour_start",), timed_writes, add_activity
)
RATING_MOVES = Monitor("rating_moves", ("game_id",), rating_moves)
EDIT_BURSTS = Monitor("edit_bursts", ("game_id",), distinct_writes, extend_bursts)
FETCH_HEALTH = Monitor("fetch_health", ("entity", "fetch_day"), fetch_health)
