"""Resumable, batched backfill of a range of release days."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.entities import GAMES
from ludomart.ingest.loader import GAMES_LOAD, DEFAULT_PAGE_CAP, load_pages
from ludomart.ingest.store import OperationalStore
from ludomart.operators import paging
from ludomart.operators.calendar import build_date_spine
from ludomart.sources.pages import FETCH_KEY
from ludomart.storage.scratch import materialize, scratch_scope

DAYS_PER_BATCH = 366


def backfill(
    pages: DataFrame,
    store: OperationalStore,
    first_day: date,
    last_day: date,
    days_per_step: int = DAYS_PER_BATCH,
    redo: bool = False,
    max_pages: int | None = DEFAULT_PAGE_CAP,
) -> DataFrame:
    """Load the pending game fetches in the date range and return the result of `summarize_daily_loads`.

    The fetch log determines what is pending, so a day with failed or missing fetches is filled once a valid
    one lands. Each batch loads its days in one job, then marks the days with a loaded fetch as completed.
    An interruption between the two loses no data. `redo` reloads all fetches, which is idempotent.
    """
    if first_day > last_day:
        raise ValueError(f"the range {first_day} to {last_day} ends before it starts")
    fetch_log = store.fetch_log(GAMES_LOAD.name)
    for offset in range(0, (last_day - first_day).days + 1, days_per_step):
        start = first_day + timedelta(offset)
        in_batch = F.col("release_day").between(
            start, min(start + timedelta(days_per_step - 1), last_day)
        )
        with scratch_scope(store.spark):
            batch_pages, is_resumed = (
                pages.where(in_batch),
                fetch_log.exists() and not redo,
            )
            if is_resumed:
                batch_pages = _filter_pending_pages(
                    batch_pages, fetch_log.read(), max_pages
                )
            if not (is_resumed and batch_pages.isEmpty()):
                load_pages(batch_pages, GAMES_LOAD.capped_at(max_pages), store)
        _mark_days_completed(
            fetch_log.read().where(in_batch & F.col("failure").isNull()), store
        )
    return summarize_daily_loads(store, first_day, last_day)


def summarize_daily_loads(
    store: OperationalStore, first_day: date, last_day: date
) -> DataFrame:
    """Count, per day, the loaded and failed fetches, the records loaded, and the games whose current row they wrote."""
    fetches = store.fetch_log(GAMES_LOAD.name).read()
    games_per_fetch = (
        store.table(GAMES)
        .read()
        .groupBy("fetch_id")
        .agg(F.count("*").alias("games_won"))
    )
    daily_counts = (
        fetches.join(games_per_fetch, "fetch_id", "left")
        .groupBy("release_day")
        .agg(
            F.count_if(F.col("failure").isNull()).alias("fetches_loaded"),
            F.count("failure").alias("fetches_failed"),
            F.sum("records_loaded").alias("records_loaded"),
            F.sum("games_won").alias("game_count"),
        )
    )
    date_spine = build_date_spine(store.spark, first_day, last_day, "release_day")
    return date_spine.join(daily_counts, "release_day", "left").fillna(0)


def _filter_pending_pages(
    pages: DataFrame, fetch_log: DataFrame, max_pages: int | None
) -> DataFrame:
    """Keep the pages of fetches that are not logged yet or can now be read beyond their logged stop page."""
    reason = F.col("stop_reason")
    stop_page = F.col("stop_page")
    page_no = F.col("page_no")
    resume_page = F.when(reason == paging.MISSING_PAGE, stop_page).when(
        reason == paging.PAGE_CAP, stop_page + 1
    )
    pending_fetches = (
        pages.select(*FETCH_KEY, "page_no")
        .distinct()
        .join(fetch_log, list(FETCH_KEY), "left")
        .where(
            reason.isNull()
            | ((page_no == resume_page) & paging.is_within_page_cap(max_pages))
        )
        .select(*FETCH_KEY)
        .distinct()
    )
    return pages.join(
        materialize(pending_fetches, "pending-fetches"), list(FETCH_KEY), "left_semi"
    )


def _mark_days_completed(loaded_fetches: DataFrame, store: OperationalStore) -> None:
    completed = store.backfilled_days()
    days = loaded_fetches.select("release_day").distinct()
    completed.delete_insert(
        days.join(completed.read(), "release_day", "left_anti")
        if completed.exists()
        else days
    )
