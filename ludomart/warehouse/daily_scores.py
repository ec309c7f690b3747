"""The daily scores table, with a composite key of game and update day."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.entities import CHANGE_ORDER
from ludomart.operators.merge import has_null_key
from ludomart.session import run_concurrently
from ludomart.warehouse.layers import MARTS, MONITORING, Warehouse

log = logging.getLogger(__name__)

_KEY = ["game_id", "updated_day"]
_SCORE_COLUMNS = ["rating", "ratings_count", "metacritic", "updated_at"]


def upsert_daily_scores(
    games: DataFrame, changes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert the CDC feed into the daily scores table, seeded from `games`, and return the table.

    A late-arriving change updates the day it belongs to. Rows without an update time have a null key and
    are recorded in the monitoring table `unkeyed_scores`, where initial rows have a null `change_id`.
    """
    updated_day = F.col("updated_at").cast("date").alias("updated_day")
    initial = games.select("game_id", updated_day, *_SCORE_COLUMNS)
    updates = changes.select("game_id", updated_day, *_SCORE_COLUMNS, *CHANGE_ORDER)
    table = warehouse.keyed_table(MARTS, "daily_scores", *_KEY)

    def upsert_valid_rows() -> None:
        table.create_if_absent(initial.where(~has_null_key(_KEY)))
        table.upsert(updates.where(~has_null_key(_KEY)), last_by=CHANGE_ORDER)

    def write_rejected_rows() -> None:
        null_key_rows = updates.unionByName(initial, allowMissingColumns=True).where(
            has_null_key(_KEY)
        )
        rejects_table = warehouse.table(MONITORING, "unkeyed_scores")
        if count := rejects_table.replace(
            null_key_rows.select("game_id", "change_id").distinct()
        ).count():
            log.warning(
                "%d rows have no update time and were left out; see %s",
                count,
                rejects_table.path,
            )

    run_concurrently(warehouse.spark, [upsert_valid_rows, write_rejected_rows])
    return table.read()
