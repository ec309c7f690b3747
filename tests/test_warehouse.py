"""Tests for the warehouse build, using five games with hand-computed results, and for reruns."""

import re
from collections import Counter
from datetime import date, datetime
from functools import partial

import pytest

from ludomart.analyses import genres, overview
from ludomart.entities import GAMES, GENRES, LOOKUPS, TAGS
from ludomart.plans import merges
from ludomart.plans import warehouse as jobs
from ludomart.plans.places import open_catalog, open_warehouse
from ludomart.plans.sql import load_equivalent_sql
from ludomart.sources.inputs import Inputs
from ludomart.warehouse import build, star
from ludomart.warehouse.catalog import Catalog
from ludomart.warehouse.layers import MARTS, MONITORING, STAGING, Warehouse
from ludomart.warehouse.staging import stage_table
from tests.builders import (
    make_change,
    write_data_folder,
    entries,
    with_write_failure,
    make_game,
)
from tests.comparing import assert_matches_sql, collect_rows

FIVE_GAME_CATALOG = {
    "raw_games": [
        make_game(
            1,
            "4.50",
            released=date(2019, 5, 1),
            genres=[10, 10, 20],
            platforms=[1, 2],
            stores=[5],
            tags=[7, 8, 999],
        ),
        make_game(
            2,
            "4.50",
            released=date(2021, 3, 1),
            genres=[20],
            platforms=[1],
            tags=[7, 7],
        ),
        make_game(
            3,
            "3.00",
            released=date(2024, 1, 1),
            genres=[10],
            platforms=[1],
            stores="null",
            tags=[],
        ),
        make_game(4, genres=[10], platforms=[1], stores=[]),
        make_game(
            5,
            "0.00",
            released=date(2024, 1, 2),
            genres=[],
            platforms=[2],
            stores=[5],
            tags=[999],
        ),
    ],
    "raw_genres": entries("genre_id", 10, 20, 30),
    "raw_platforms": entries("platform_id", 1, 2),
    "raw_stores": entries("store_id", 5),
    "raw_tags": entries("tag_id", 7, 8),
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("five-games")
    jobs.build_warehouse(
        spark, write_data_folder(base_dir, **FIVE_GAME_CATALOG), str(base_dir)
    )
    return open_warehouse(spark, str(base_dir))


def test_bridges_drop_unknown_ids_and_keep_duplicates(built):
    assert [
        built.read(MARTS, star.bridge_name(lookup)).count() for lookup in LOOKUPS
    ] == [6, 6, 2, 4]


def test_duplicate_genre_counts_game_once_and_rating_twice(built):
    assert collect_rows(built.read(MARTS, "games_by_genre")) == [
        (10, "genre 10", 3, 4.0),
        (20, "genre 20", 2, 4.5),
    ]


def test_tag_popularity_counts_links(built):
    assert collect_rows(built.read(MARTS, "tag_popularity")) == [
        (7, "tag 7", 3),
        (8, "tag 8", 1),
    ]


def test_tied_games_share_a_rank(built):
    ranking = collect_rows(
        built.read(MARTS, "top_games_by_platform"),
        "platform_name",
        "platform_rank",
        "game_name",
    )
    ranking_by_id = [
        (platform[-1], rank, title[-1]) for platform, rank, title in ranking
    ]
    assert ranking_by_id == [
        ("1", 1, "1"),
        ("1", 1, "2"),
        ("1", 3, "3"),
        ("2", 1, "1"),
        ("2", 2, "5"),
    ]


def test_report_fans_out_links_and_keeps_unlinked_games(built):
    rows_per_game = Counter(
        row.game_id for row in built.read(MARTS, "report_games").collect()
    )
    assert rows_per_game == {1: 12, 2: 2, 3: 1, 4: 1, 5: 1}


def test_report_is_unchanged_when_game_is_split_across_tasks(built):
    assert collect_rows(
        star.report_games(built.catalog(), rows_per_piece=5)
    ) == collect_rows(built.read(MARTS, "report_games"))


def test_star_schema_can_be_joined_in_sql(spark, built):
    assert len(built.create_views()) == 19
    by_genre_df = spark.sql("""
        SELECT genre_id, genre_name, count(DISTINCT game_key), double(avg(rating))
        FROM marts_fact_games JOIN marts_bridge_games_genres USING (game_key) JOIN marts_dim_genres USING (genre_id)
        GROUP BY ALL
    """)
    assert collect_rows(by_genre_df) == collect_rows(
        built.read(MARTS, "games_by_genre")
    )


@pytest.mark.parametrize("summarize", [build.star_summary, build.named_links])
def test_partition_count_scales_with_link_count(
    built, summarize, settings, monkeypatch, capsys
):
    expected = collect_rows(summarize(built))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(build, "LINKS_PER_TASK", 2)
    summary_df = summarize(built)
    summary_df.explain()
    # 18 links at 2 per task give 9 partitions, for both the links and the games they are joined to.
    assert set(
        re.findall(
            r"hashpartitioning\([^)]*game_key[^)]*, (\d+)\)", capsys.readouterr().out
        )
    ) == {"9"}
    assert collect_rows(summary_df) == expected


def test_analyses_run_on_staging_layer(built):
    tag_ranks = collect_rows(
        genres.rank_tags_by_genre(built.catalog()),
        "genre_id",
        "tag_id",
        "game_count",
        "tag_rank",
    )
    assert tag_ranks == [(10, 7, 1, 1), (10, 8, 1, 1), (20, 7, 2, 1), (20, 8, 1, 2)]
    assert collect_rows(
        overview.aggregate_ratings_by_decade(built.catalog().games)
    ) == [(2010, 1, 4.5), (2020, 3, 2.5)]


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (jobs.tag_popularity, "tagged_game_count"),
        (jobs.top_games_by_platform, "rating"),
    ],
)
def test_rankings_are_sorted_descending(spark, sample_dir, job, column):
    values = [row[column] for row in job(spark, sample_dir).collect()]
    assert values == sorted(values, reverse=True)


@pytest.fixture
def staged_after(spark, tmp_path, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path))

    def stage_and_collect_ids(entity, rows, full_refresh=False) -> list[int]:
        data_dir = write_data_folder(
            tmp_path_factory.mktemp("source"), **{f"raw_{entity.name}": rows}
        )
        stage_table(
            entity, Inputs(spark, data_dir).raw(entity), warehouse, full_refresh
        )
        return [
            id_
            for (id_,) in collect_rows(warehouse.read(STAGING, entity.name), entity.key)
        ]

    return stage_and_collect_ids


def test_only_games_above_high_water_mark_are_staged_until_full_refresh(staged_after):
    make_timestamp = partial(datetime, 2026, 1, 1, 0, 0, 0)
    next_batch = [
        make_game(2, updated_at=make_timestamp(4)),
        make_game(3, updated_at=make_timestamp(5)),
        make_game(4, updated_at=make_timestamp(6)),
        make_game(5),
    ]
    assert staged_after(GAMES, []) == []
    assert staged_after(
        GAMES, [make_game(0), make_game(1, updated_at=make_timestamp(5))]
    ) == [0, 1]
    assert staged_after(GAMES, next_batch) == [0, 1, 4]
    assert staged_after(GAMES, next_batch, full_refresh=True) == [2, 3, 4, 5]


@pytest.mark.parametrize(("lookup", "expected"), [(GENRES, [2, 3]), (TAGS, [1, 2, 3])])
def test_staging_propagates_source_deletes_for_genres_but_not_tags(
    staged_after, lookup, expected
):
    staged_after(lookup, entries(lookup.key, 1, 2))
    assert staged_after(lookup, entries(lookup.key, 2, 3)) == expected


def test_pipeline_can_be_rerun_after_failure(spark, tmp_path, awkward_dir, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setitem(
            build.MART_MODELS,
            "fact_games",
            lambda catalog: with_write_failure(star.fact_games(catalog)),
        )
        with pytest.raises(Exception, match="made to fail"):
            jobs.pages_to_marts(spark, awkward_dir, str(tmp_path))
    summary_df = jobs.pages_to_marts(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(summary_df, load_equivalent_sql("pages_to_marts"), awkward_dir)


def test_warehouse_refresh_is_idempotent(spark, tmp_path, awkward_dir):
    first_run, second_run = (
        collect_rows(jobs.refresh_warehouse(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first_run == second_run


def test_incremental_bridge_refresh_matches_full_rebuild(spark, tmp_path, awkward_dir):
    jobs.refresh_bridges_incremental(spark, awkward_dir, str(tmp_path))
    updated_catalog = Catalog(
        merges.upsert_games(spark, awkward_dir),
        open_catalog(spark, awkward_dir, *LOOKUPS).lookups,
    )
    for lookup in LOOKUPS:
        bridge_df = open_warehouse(spark, str(tmp_path)).read(
            MARTS, star.bridge_name(lookup)
        )
        assert collect_rows(bridge_df) == collect_rows(
            star.bridge(updated_catalog, lookup)
        )
    assert jobs.refresh_bridges_incremental(spark, awkward_dir, str(tmp_path)).isEmpty()


def test_scores_with_null_update_date_are_reported(spark, tmp_path):
    changes = [
        make_change(7, "2026-01-02", 1),
        make_change(8, "2026-01-02", 1, updated_at=datetime(2026, 1, 1)),
    ]
    data_dir = write_data_folder(
        tmp_path, raw_games=[make_game(2)], game_changes=changes * 2
    )
    assert collect_rows(
        merges.upsert_daily_scores(spark, data_dir, data_dir), "game_id", "updated_day"
    ) == [(1, date(2026, 1, 1))]
    assert collect_rows(
        open_warehouse(spark, data_dir).read(MONITORING, "unkeyed_scores")
    ) == [(1, 7), (2, None)]
