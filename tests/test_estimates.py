"""Tests that approximate analyses stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from ludomart.analyses import estimates
from ludomart.plans import analyses
from tests.comparing import collect_rows, collect_sql_rows


@pytest.fixture(params=["large", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def assert_close(
    estimated: list[tuple], exact: list[tuple], num_key_columns: int
) -> None:
    assert [row[:num_key_columns] for row in estimated] == [
        row[:num_key_columns] for row in exact
    ]
    for estimated_row, exact_row in zip(estimated, exact):
        assert estimated_row[num_key_columns:] == pytest.approx(
            exact_row[num_key_columns:], rel=0.05, abs=2
        )


def test_catalog_reach(spark, data_dir):
    exact_sql = """
        WITH ${catalog}
        SELECT genre_id, platform_id, count(DISTINCT game_id), count(DISTINCT tag_id)
        FROM game_genres JOIN game_platforms USING (game_id) LEFT JOIN game_tags USING (game_id) GROUP BY ALL
    """
    assert_close(
        collect_rows(analyses.approx_catalog_reach(spark, data_dir)),
        collect_sql_rows(exact_sql, data_dir),
        2,
    )


def test_rolling_changed_games_is_accurate_and_idempotent(spark, data_dir, tmp_path):
    exact_sql = """
        SELECT day, count(DISTINCT game_id) FILTER (synced_at::DATE = day),
            count(DISTINCT game_id) FILTER (synced_at::DATE >= day - 6), count(DISTINCT game_id)
        FROM (SELECT DISTINCT synced_at::DATE AS day FROM game_changes)
        JOIN game_changes ON synced_at::DATE <= day GROUP BY day
    """
    for _ in range(2):
        rolling_df = analyses.approx_changed_games_rolling(
            spark, data_dir, str(tmp_path)
        )
        assert_close(collect_rows(rolling_df), collect_sql_rows(exact_sql, data_dir), 1)


def test_bounded_size_sketches_support_date_range_queries(spark):
    changes = spark.range(900_000).selectExpr(
        "id - 200000 * (id div 300000) AS game_id",
        "make_timestamp_ntz(2026, 1, int(1 + id div 300000), 0, 0, 0) AS synced_at",
    )
    sketches = estimates.build_daily_change_sketches(changes)
    assert max(len(row.sketch) for row in sketches.collect()) < 17_000
    two_day_estimate = estimates.estimate_changed_games_between(
        sketches, date(2026, 1, 2), date(2026, 1, 9)
    )
    assert two_day_estimate == pytest.approx(400_000, rel=0.03)
    assert (
        estimates.estimate_changed_games_between(
            sketches, date(2027, 1, 1), date(2027, 1, 2)
        )
        == 0
    )


def test_genre_quantiles(spark, data_dir):
    exact_sql = """
        WITH ${catalog}
        SELECT genre_id, measure, list(value ORDER BY value) FROM (
            SELECT genre_id, COLUMNS(['rating', 'playtime', 'ratings_count'])::DOUBLE
            FROM game_genres JOIN games USING (game_id)
        ) UNPIVOT (value FOR measure IN (rating, playtime, ratings_count)) GROUP BY ALL
    """
    actual = collect_rows(analyses.approx_genre_quantiles(spark, data_dir))
    for row, (genre_id, measure, values) in zip(
        actual, collect_sql_rows(exact_sql, data_dir), strict=True
    ):
        assert row[:3] == (genre_id, measure, len(values))
        rank_tolerance = 0.005 * len(values) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(values)
                <= max_rank + rank_tolerance
            )


def test_frequent_tag_pairs(spark, data_dir):
    exact_rows = collect_sql_rows(
        "WITH ${catalog}, ${tag_pairs} SELECT tag_a, tag_b, shared_games FROM tag_pairs",
        data_dir,
    )
    exact_counts = {(a, b): count for a, b, count in exact_rows}
    error_bound = sum(exact_counts.values()) / 10_000
    estimated_counts = {
        (a, b): count
        for a, b, count in analyses.approx_frequent_tag_pairs(spark, data_dir).collect()
    }
    assert {
        pair for pair, count in exact_counts.items() if count >= 2 * error_bound
    } <= set(estimated_counts)
    assert all(
        abs(estimate - exact_counts[pair]) <= error_bound <= exact_counts[pair]
        for pair, estimate in estimated_counts.items()
    )


def test_similar_games_have_high_recall_and_no_false_positives(spark, data_dir):
    exact_sql = """
        WITH ${catalog}, ${game_pairs}
        SELECT game_a, game_b, shared / either FROM game_pairs WHERE shared * 5 >= either * 3
    """
    expected = set(collect_sql_rows(exact_sql, data_dir))
    actual = collect_rows(analyses.approx_similar_games(spark, data_dir))
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.97 * len(expected) > 0
