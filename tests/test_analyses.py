"""Tests for the analysis jobs against hand-computed expected results."""

import json
from datetime import date
from decimal import Decimal

import pytest

from ludomart.plans import analyses
from tests.builders import make_change, entries, make_game

GENRES = entries("genre_id", 1, 2)
PLATFORMS = entries("platform_id", 1, 2, 3)


def make_games_with_tags(*groups: tuple[int, list[int]]) -> list[dict]:
    """Build `count` games with the given tags for each `(count, tags)` group."""
    tag_lists = [tags for count, tags in groups for _ in range(count)]
    return [make_game(id_, tags=tags) for id_, tags in enumerate(tag_lists)]


def test_top_ten_breaks_ties_by_vote_count_then_id(run):
    games = [make_game(id_, "4.00", platforms=[1, 1]) for id_ in range(1, 10)]
    games += [
        make_game(10, "4.00", ratings_count=0, platforms=[1]),
        make_game(11, "4.01", platforms=[1]),
    ]
    games += [make_game(12, "0.00", platforms=[1, 2]), make_game(13, platforms=[2, 3])]
    actual = run(
        analyses.top_ten_games_by_platform, raw_games=games, raw_platforms=PLATFORMS
    )
    first_platform_rows = [
        (1, rank, id_) for rank, id_ in enumerate([11, 10, *range(1, 9)], 1)
    ]
    assert [(platform, rank, id_) for platform, _, rank, id_, *_ in actual] == [
        *first_platform_rows,
        (2, 1, 12),
    ]


def test_platform_ranking_ties_equal_means_and_interpolates_median(run):
    ratings_by_platform = {
        1: ["0.00", "3.00", "4.00", "5.00"],
        2: ["3.00", None],
        3: ["2.99"],
    }
    rating_platform_pairs = [
        (rating, platform)
        for platform, ratings in ratings_by_platform.items()
        for rating in ratings
    ]
    games = [
        make_game(id_, rating, platforms=[platform] * 2)
        for id_, (rating, platform) in enumerate(rating_platform_pairs)
    ]
    assert run(
        analyses.platform_rating_ranking, raw_games=games, raw_platforms=PLATFORMS
    ) == [
        (1, "platform 1", 4, 3.0, 3.5, Decimal("5.00"), 1),
        (2, "platform 2", 1, 3.0, 3.0, Decimal("3.00"), 1),
        (3, "platform 3", 1, 2.99, 2.99, Decimal("2.99"), 3),
    ]


def test_exclusives_ignore_unknown_and_duplicate_ids(run):
    games = [
        make_game(1, "4.00", platforms=[1, 1, 9]),
        make_game(2, "0.00", platforms=[1]),
        make_game(3, "3.00", platforms=[1, 2]),
    ]
    assert run(
        analyses.platform_store_exclusives, raw_games=games, raw_platforms=PLATFORMS
    ) == [
        ("platforms", 1, 3, 2, 2.0, 3.0),
        ("platforms", 2, 1, 0, None, 3.0),
        ("platforms", 3, 0, 0, None, None),
    ]


def test_genre_ranking_weights_ratings_by_vote_count(run):
    ratings = [("5.00", 1), ("4.50", 75), ("2.50", 25), ("0.00", 0)]
    games = [
        make_game(id_, rating, ratings_count=count, genres=[1])
        for id_, (rating, count) in enumerate(ratings)
    ]
    actual = run(analyses.best_games_by_genre, raw_games=games, raw_genres=GENRES)
    assert [(row[3], row[-1]) for row in actual] == [
        (1, 437.5 / 100),
        (0, 105 / 26),
        (2, 162.5 / 50),
    ]


def test_genre_share_includes_games_without_genre_and_treats_missing_year_as_zero(run):
    releases = [(2020, [1, 2, 2]), (2020, []), (2021, [1]), (2021, [1, 2]), (2023, [1])]
    games = [
        make_game(id_, released=date(year, 1, 1), genres=genres)
        for id_, (year, genres) in enumerate(releases)
    ]
    assert run(
        analyses.genre_share_by_year,
        raw_games=[*games, make_game(9, genres=[1])],
        raw_genres=GENRES,
    ) == [
        (1, 2020, 1, 0.5, 0, 1, 1),
        (1, 2021, 2, 1.0, 1, 3, 1),
        (1, 2023, 1, 1.0, 0, 4, 1),
        (2, 2020, 1, 0.5, 0, 1, 1),
        (2, 2021, 1, 0.5, 1, 2, 2),
    ]


def test_correlation_is_null_for_constant_scores(run):
    scores = [
        (80, "4.00", 1),
        (90, "3.00", 1),
        (99, "0.00", 1),
        (70, "3.30", 2),
        (60, "3.30", 2),
        (80, "3.30", 2),
    ]
    games = [
        make_game(id_, rating, metacritic=Decimal(critic_score), genres=[genre])
        for id_, (critic_score, rating, genre) in enumerate(scores)
    ]
    assert run(analyses.critics_versus_players, raw_games=games, raw_genres=GENRES) == [
        (1, 2, 85.0, 3.5, pytest.approx(-1), 1),
        (2, 3, 70.0, pytest.approx(3.3), None, 2),
    ]


def test_vote_distribution_sums_duplicate_titles_and_ignores_non_positive_counts(run):
    def make_ratings_json(*pairs: tuple) -> str:
        return json.dumps([{"title": title, "count": count} for title, count in pairs])

    games = [
        make_game(
            1,
            genres=[1, 1],
            ratings=make_ratings_json(("good", 2), ("good", "3"), ("meh", 0), (7, 1)),
        ),
        make_game(
            2,
            genres=[1],
            ratings=make_ratings_json(("good", 1), ("Good", 2), ("meh", -1)),
        ),
    ]
    actual = run(analyses.vote_mix_by_genre, raw_games=games, raw_genres=GENRES)
    assert actual == [(1, "Good", 2, 1, 0.25), (1, "good", 6, 2, 0.75)]


def test_daily_snapshots_use_end_of_day_game_state(run):
    changes = [
        make_change(9, "2026-01-01 10:00", 1, "1.00", genres=[1]),
        make_change(1, "2026-01-01 23:59", 1, "2.00", genres=[2]),
        make_change(2, "2026-01-03 00:00", 2, None, genres=[1, 2]),
    ]
    tables = {
        "raw_games": [make_game(1, "4.00", genres=[1])],
        "game_changes": changes,
        "raw_genres": GENRES,
    }
    jan_1, jan_3 = date(2026, 1, 1), date(2026, 1, 3)
    actual = run(analyses.genre_daily_snapshots, **tables)
    assert actual == [(jan_1, 2, 1, 2.0), (jan_3, 1, 1, None), (jan_3, 2, 2, 2.0)]


def test_cube_counts_distinct_games_and_grand_total_includes_all_games(run):
    games = [
        make_game(1, "4.00", genres=[1, 2]),
        make_game(2, "1.00", platforms=[1], released=date(1999, 1, 1)),
        make_game(3),
    ]
    assert run(
        analyses.catalog_cube,
        raw_games=games,
        raw_genres=GENRES,
        raw_platforms=PLATFORMS,
    ) == [
        (None, None, None, 3, 2.5),
        (None, None, 1990, 1, 1.0),
        (None, 1, None, 1, 1.0),
        (None, 1, 1990, 1, 1.0),
        (1, None, None, 1, 4.0),
        (2, None, None, 1, 4.0),
    ]


def test_missing_or_invalid_age_band_defaults_to_unrated(run):
    games = [
        make_game(
            1,
            esrb_rating='{"name":"Teen"}',
            added_by_status='{"owned":3,"beaten":"1","dropped":0}',
        ),
        make_game(2, esrb_rating='{"name":5}', added_by_status='{"owned":2,"x":1.5}'),
        make_game(3, added_by_status='{"owned":2}'),
        make_game(4, added_by_status="[1]"),
    ]
    assert run(analyses.player_status_by_age_band, raw_games=games) == [
        ("Teen", "beaten", 1, 1, 0.25),
        ("Teen", "owned", 3, 1, 0.75),
        ("unrated", "owned", 4, 2, 1.0),
    ]


def test_tag_affinity_requires_five_shared_games_and_excludes_untagged_games(run):
    games = make_games_with_tags((5, [2, 1, 1]), (4, [1, 3]), (3, [2]), (6, [99]))
    actual = run(
        analyses.tag_pair_affinity, raw_games=games, raw_tags=entries("tag_id", 1, 2, 3)
    )
    assert actual == [(1, 2, 5, 9, 8, pytest.approx(5 * 12 / (9 * 8)))]


def test_tag_families_are_transitive_with_inclusive_thirty_percent_threshold(run):
    games = make_games_with_tags(
        (3, [1, 2]), (3, [2, 3]), (4, [2]), (3, [4, 5]), (8, [5]), (2, [6, 7])
    )
    assert run(
        analyses.tag_families, raw_games=games, raw_tags=entries("tag_id", *range(1, 9))
    ) == [
        *[(tag, 1, 3, 10) for tag in (1, 2, 3)],
        (4, 4, 1, 3),
        (5, 5, 1, 11),
        (6, 6, 1, 2),
        (7, 7, 1, 2),
    ]


def test_duplicates_match_transitively_on_non_empty_name_slug_or_image(run):
    games = [
        make_game(1, name=" Moss  GARDEN"),
        make_game(2, name="moss garden", slug="m"),
    ]
    games += [
        make_game(3, slug="m", background_image="p"),
        make_game(4, background_image="p"),
    ]
    games += [
        make_game(5, name="É", slug=""),
        make_game(6, name="é", slug=""),
        make_game(7, slug="p"),
    ]
    expected = [(id_, 1, 4) for id_ in (1, 2, 3, 4)] + [
        (id_, id_, 1) for id_ in (5, 6, 7)
    ]
    assert run(analyses.duplicate_game_groups, raw_games=games) == expected
