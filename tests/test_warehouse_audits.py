"""Tests for jobs that profile and audit the stored games, using hand-computed results."""

from datetime import date, datetime

from ludomart.plans import audits, warehouse
from tests.builders import make_change, entries, make_game

NOON = "2026-01-01 12:00"
NEXT_NOON = "2026-01-02 12:00"


def test_profiles_order_names_by_id_dropping_nulls_and_keeping_duplicate_names(run):
    tags = [
        {"tag_id": id_, "name": name}
        for id_, name in {1: "z", 2: None, 3: "a", 4: "a"}.items()
    ]
    assert run(
        warehouse.game_profiles,
        raw_games=[make_game(1, tags=[4, 3, 9, 2, 1, 1]), make_game(2)],
        raw_tags=tags,
    ) == [
        (1, "Game 1", None, None, [], [], [], ["z", "a", "a"]),
        (2, "Game 2", None, None, [], [], [], []),
    ]


def test_history_keeps_zero_length_intervals_and_reverted_values(run):
    name_change = make_change(1, NOON, 1, name="Other")
    changes = [
        make_change(2, NOON, 1),
        name_change,
        name_change,
        make_change(3, NEXT_NOON, 1, "4.00"),
        make_change(4, NEXT_NOON, 2),
    ]
    noon, next_noon = map(datetime.fromisoformat, (NOON, NEXT_NOON))
    assert run(
        warehouse.game_history, raw_games=[make_game(1)], game_changes=changes
    ) == [
        (1, 1, "Game 1", None, None, None, noon, False),
        (1, 2, "Other", None, None, noon, noon, False),
        (1, 3, "Game 1", None, None, noon, None, True),
        (2, 1, "Game 2", None, None, next_noon, None, True),
    ]


def test_expectations_count_only_applicable_games(run):
    games = [
        make_game(1, "5.00", tags="null"),
        make_game(2, "5.01", name=" ", tags="[1"),
        make_game(3, name=None, tags="[]"),
    ]
    results = {
        name: metrics
        for name, *metrics in run(audits.game_expectations, raw_games=games)
    }
    assert results["rating_from_0_to_5"] == results["tags_is_json_array"] == [2, 1, 2]
    assert results["has_title"] == [3, 2, 2]
    assert results["metacritic_from_0_to_100"] == [0, 0, None]


def test_staging_audit_reports_changes_at_or_below_high_water_mark_and_ignores_unstaged_columns(
    run,
):
    older_ts, high_water_mark, newer_ts = (
        datetime(2025, month, 1) for month in (1, 6, 12)
    )
    games = [
        make_game(1, updated_at=high_water_mark),
        *(make_game(id_, updated_at=older_ts) for id_ in (2, 3, 4)),
    ]
    updates = {
        1: {"name": "x"},
        2: {"name": "x"},
        3: {"added": 5},
        4: {"name": "x"},
        5: {},
    }
    timestamps = {1: high_water_mark, 2: older_ts, 3: older_ts, 4: newer_ts, 5: None}
    changes = [
        make_change(id_, NOON, id_, updated_at=timestamps[id_], **fields)
        for id_, fields in updates.items()
    ]
    assert run(
        audits.rows_missed_by_staging, raw_games=games, game_changes=changes
    ) == [
        (1, False, high_water_mark, "at_mark"),
        (2, False, older_ts, "below_mark"),
        (5, True, None, "null_time"),
    ]


def test_link_integrity_reports_only_unknown_or_duplicate_ids(run):
    games = [make_game(1, genres=[1, "1", 2, 9]), make_game(2, genres=[1, 2, 9])]
    assert run(
        audits.link_integrity, raw_games=games, raw_genres=entries("genre_id", 1, 2)
    ) == [
        ("genres", 1, True, 3, 2, 1),
        ("genres", 9, False, 2, 2, 0),
    ]


def test_reported_counts_are_reconciled_with_distinct_game_counts(run):
    stores = [
        {"store_id": id_, "games_count": count}
        for id_, count in {1: 8, 2: 0, 3: None}.items()
    ]
    games = [make_game(1, stores=[1, 1, 2]), make_game(2, stores=[1])]
    assert run(
        audits.lookup_count_reconciliation, raw_games=games, raw_stores=stores
    ) == [
        ("stores", 1, 8, 2, 6, 0.25),
        ("stores", 2, 0, 1, -1, None),
        ("stores", 3, None, 0, None, None),
    ]


def test_games_with_equal_fanout_have_same_cumulative_share(run):
    games = [
        make_game(1, genres=[1, 1], tags=[1, 1, 1, 9]),
        make_game(2, tags=[1]),
        make_game(3),
    ]
    lookups = {"raw_genres": entries("genre_id", 1), "raw_tags": entries("tag_id", 1)}
    assert run(audits.report_fanout, raw_games=games, **lookups) == [
        (1, 2, 0, 0, 3, 6, 0.75),
        (2, 0, 0, 0, 1, 1, 1.0),
        (3, 0, 0, 0, 0, 1, 1.0),
    ]


def test_column_changes_are_counted_against_previous_version(run):
    null_rating_change = make_change(1, NOON, 1)
    changes = [
        null_rating_change,
        null_rating_change,
        make_change(2, NOON, 1, "3.00"),
        make_change(3, NOON, 2, "1.00"),
    ]
    changes.append(make_change(0, NEXT_NOON, 2, "1.00", tags="null"))
    assert run(
        audits.column_change_summary,
        raw_games=[make_game(1, "4.00")],
        game_changes=changes,
    ) == [
        (date(2026, 1, 1), "rating", 2, 1, 1, 1),
        (date(2026, 1, 2), "tags", 1, 1, 0, 1),
    ]
