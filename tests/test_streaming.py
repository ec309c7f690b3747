"""Tests that streams match batch results despite out-of-order arrival, duplicate delivery and crashes."""

import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ludomart.entities import GAMES, TAGS
from ludomart.plans import streams
from ludomart.plans.live import follow
from ludomart.plans.places import open_store, open_warehouse
from ludomart.plans.sql import load_equivalent_sql
from ludomart.sources.inputs import FEED_SCHEMAS
from ludomart.storage.versions import VersionStore
from ludomart.warehouse.build import named_links, star_summary
from ludomart.warehouse.layers import MARTS, MONITORING, RAW
from tests.builders import make_change, write_data_folder, write_rows
from tests.comparing import assert_matches_sql, collect_rows


def deliver_feed_batch(data_dir: str, inbox: Path, batch_index: int) -> None:
    """Write one of three overlapping batches of each feed to the inbox, keeping the rows of a fetch together."""
    for table in FEED_SCHEMAS:
        group_key = "change_id" if table == "game_changes" else "fetch_id"
        rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        batch_rows = [
            row
            for row in rows
            if batch_index in random.Random(row[group_key]).choices(range(3), k=2)
        ]
        write_rows(
            inbox / f"{table}.parquet" / f"{batch_index}.parquet", table, batch_rows
        )


@pytest.fixture
def follow_with_crash(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a runner that streams three batches.

    During the second batch, the stream crashes right after publishing the given table and is then restarted.
    """
    original_publish = VersionStore.publish

    def run(stream_name: str, crash_after: str) -> str:
        def process_available_data() -> None:
            follow(
                spark, stream_name, str(tmp_path / "inbox"), awkward_dir, str(tmp_path)
            ).awaitTermination()

        def publish_then_fail(version_store, *args, **kwargs) -> None:
            original_publish(version_store, *args, **kwargs)
            if version_store.root.endswith(crash_after):
                raise OSError("made to fail")

        for batch_index in range(3):
            deliver_feed_batch(awkward_dir, tmp_path / "inbox", batch_index)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="made to fail"
                ):
                    patch.setattr(VersionStore, "publish", publish_then_fail)
                    process_available_data()
            process_available_data()
        return str(tmp_path)

    return run


@pytest.mark.parametrize(("stream", "entity"), [("games", GAMES), ("lookups", TAGS)])
def test_page_ingestion_recovers_from_crash(
    spark, awkward_dir, follow_with_crash, stream, entity
):
    store = open_store(spark, follow_with_crash(stream, f"store/{entity.name}"))
    assert_matches_sql(
        store.read(entity),
        load_equivalent_sql(f"ingest_{entity.name}"),
        awkward_dir,
        any_json_spelling=True,
    )


def test_replication_recovers_from_crash(spark, awkward_dir, follow_with_crash):
    warehouse = open_warehouse(spark, follow_with_crash("replica", "raw/games"))
    assert_matches_sql(
        warehouse.read(RAW, "games"),
        load_equivalent_sql("stream_replicate_games"),
        awkward_dir,
    )


def test_warehouse_matches_change_feed_regardless_of_batch_boundaries(
    spark, awkward_dir, follow_with_crash
):
    warehouse = open_warehouse(spark, follow_with_crash("warehouse", "raw/games"))
    expected_links_sql = """
        WITH ${feed}, ${raw_entries}, entries AS (FROM raw_entries), games AS (FROM current_games), ${links}
        SELECT entity, game_id, lookup_id, count(*) AS link_count, name AS game_name, rating, entry_name AS lookup_name
        FROM links JOIN games USING (game_id) GROUP BY ALL
    """
    assert_matches_sql(named_links(warehouse), expected_links_sql, awkward_dir)


def test_pages_to_marts_recovers_from_mid_build_crash(
    spark, awkward_dir, follow_with_crash
):
    warehouse = open_warehouse(
        spark, follow_with_crash("pages_to_marts", "staging/tags")
    )
    assert_matches_sql(
        star_summary(warehouse), load_equivalent_sql("pages_to_marts"), awkward_dir
    )


def test_backlog_is_processed_in_micro_batches_with_rocksdb_state(
    spark, awkward_dir, tmp_path
):
    for batch_index in range(3):
        deliver_feed_batch(awkward_dir, tmp_path / "inbox", batch_index)
    query = follow(
        spark,
        "change_activity",
        str(tmp_path / "inbox"),
        None,
        str(tmp_path),
        bytes_per_batch=1,
    )
    query.awaitTermination()
    assert [progress.numInputRows > 0 for progress in query.recentProgress] == [
        True
    ] * 3
    # The only streaming state is keyed by change_id; hours and games are handled by a batch aggregation.
    (state_operator,) = query.lastProgress.stateOperators
    assert any(metric.startswith("rocksdb") for metric in state_operator.customMetrics)
    activity_df = open_warehouse(spark, str(tmp_path)).read(
        MONITORING, "change_activity"
    )
    assert state_operator.numRowsTotal == sum(
        count for count, in collect_rows(activity_df, "change_count")
    )
    assert_matches_sql(
        activity_df, load_equivalent_sql("stream_change_activity"), awkward_dir
    )


def test_multi_file_feed_is_replayed_in_place(
    spark, awkward_dir, tmp_path, monkeypatch
):
    for batch_index in range(3):
        deliver_feed_batch(awkward_dir, tmp_path, batch_index)
    monkeypatch.delattr("ludomart.streaming.replay.replay")
    rating_changes_df = streams.stream_rating_moves(spark, str(tmp_path))
    assert_matches_sql(
        rating_changes_df, load_equivalent_sql("stream_rating_moves"), awkward_dir
    )


@pytest.mark.parametrize("crash_after", ["tag_popularity", "staging/game_tags"])
def test_tag_marts_recover_from_crash(
    spark, awkward_dir, follow_with_crash, crash_after
):
    warehouse = open_warehouse(spark, follow_with_crash("tag_marts", crash_after))
    assert_matches_sql(
        warehouse.read(MARTS, "tag_popularity"),
        load_equivalent_sql("stream_refresh_marts"),
        awkward_dir,
    )
    expected_bridge_sql = """
        WITH ${feed}, ${raw_entries}, entries AS (FROM raw_entries), games AS (FROM current_games), ${links}
        SELECT md5(game_id::VARCHAR) AS game_key, lookup_id AS tag_id FROM links WHERE entity = 'tags'
    """
    assert_matches_sql(
        warehouse.read(MARTS, "bridge_games_tags"), expected_bridge_sql, awkward_dir
    )


@pytest.mark.parametrize(
    "monitor", ["change_activity", "rating_moves", "edit_bursts", "fetch_health"]
)
def test_monitors_recover_from_crash(spark, awkward_dir, follow_with_crash, monitor):
    warehouse = open_warehouse(spark, follow_with_crash(monitor, monitor))
    assert_matches_sql(
        warehouse.read(MONITORING, monitor),
        load_equivalent_sql(f"stream_{monitor}"),
        awkward_dir,
    )


def test_late_event_merges_two_edit_sessions_in_running_stream(spark, tmp_path):
    def ingest_changes(file_name: str, *times: str) -> None:
        rows = [
            make_change(int(time.replace(":", "")), f"2026-01-01 {time}", 1)
            for time in times
        ]
        write_rows(tmp_path / file_name, "game_changes", rows)
        (tmp_path / file_name).rename(inbox / "game_changes.parquet" / file_name)
        query.processAllAvailable()

    inbox = tmp_path / "inbox"
    target_dir = str(tmp_path)
    (inbox / "game_changes.parquet").mkdir(parents=True)
    sessions_table = open_warehouse(spark, target_dir).table(MONITORING, "edit_bursts")
    query = follow(
        spark,
        "edit_bursts",
        str(inbox),
        write_data_folder(tmp_path),
        target_dir,
        every="100 milliseconds",
    )
    try:
        ingest_changes("first.parquet", "10:00", "11:00", "11:31")
        assert sessions_table.read().count() == 3
        ingest_changes("late.parquet", "10:30", "11:00")
    finally:
        query.stop()
    assert collect_rows(sessions_table.read()) == [
        (1, datetime(2026, 1, 1, 10), datetime(2026, 1, 1, 11), 3),
        (1, datetime(2026, 1, 1, 11, 31), datetime(2026, 1, 1, 11, 31), 1),
    ]
