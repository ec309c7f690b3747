"""Tests for physical plan properties that matter on a cluster but do not show up in small results."""

import re

import pytest

from ludomart.entities import CHANGE_ORDER, GAMES, LOOKUPS, TAGS
from ludomart.operators import merge
from ludomart.plans import analyses, audits, ingestion, merges
from ludomart.plans.places import open_catalog
from ludomart.sources.inputs import Inputs
from ludomart.storage.tables import KeyedTable
from ludomart.warehouse import star
from ludomart.warehouse.build import MART_MODELS


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def find_json_parsing_operators(plan: str) -> list[str]:
    return [
        re.search(r"[A-Z]\w+", line)[0]
        for line in plan.splitlines()
        if "from_json" in line
    ]


@pytest.mark.parametrize(
    ("job", "expected_steps"),
    [
        (ingestion.flatten_game_records, 1),
        (audits.type_violations, 1),
        (audits.record_schema_drift, 1),
        (audits.release_day_gaps, 1),
        (audits.link_integrity, 1),
        (audits.lookup_count_reconciliation, 1),
        (analyses.top_ten_games_by_platform, 1),
        (analyses.platform_rating_ranking, 1),
        (analyses.platform_store_exclusives, 1),
        (analyses.top_tags_by_genre, 1),
        (analyses.genre_share_by_year, 1),
        (analyses.critics_versus_players, 1),
        (analyses.vote_mix_by_genre, 1),
        (analyses.catalog_cube, 1),
        (analyses.approx_catalog_reach, 1),
        (analyses.approx_genre_quantiles, 1),
        # These jobs parse two tables, or two columns, once each.
        (audits.missing_fields, 2),
        (audits.key_violations, 2),
        (analyses.player_status_by_age_band, 2),
        (analyses.genre_daily_snapshots, 2),
    ],
)
def test_json_is_parsed_once_without_python_udfs(
    spark, awkward_dir, plan_of, job, expected_steps
):
    plan = plan_of(job(spark, awkward_dir))
    assert len(find_json_parsing_operators(plan)) == expected_steps
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("model", MART_MODELS)
def test_marts_avoid_json_parsing_in_filters_and_single_partition_stages(
    spark, awkward_dir, plan_of, model
):
    plan = plan_of(MART_MODELS[model](open_catalog(spark, awkward_dir, *LOOKUPS)))
    assert "Filter" not in find_json_parsing_operators(plan)
    assert not re.search(
        "Python|CartesianProduct|NestedLoop|SinglePartition|Window", plan
    )


def test_bridge_prunes_columns_and_avoids_shuffle(spark, awkward_dir, plan_of):
    plan = plan_of(star.bridge(open_catalog(spark, awkward_dir, TAGS), TAGS))
    assert "ReadSchema: struct<game_id:bigint,tags:string>" in plan
    assert "partitioning" not in plan


def test_window_group_limit_reduces_hot_keys_before_shuffle(
    spark, awkward_dir, plan_of
):
    latest_df = merge.get_latest_records(
        Inputs(spark, awkward_dir).game_changes(), [GAMES.key], CHANGE_ORDER
    )
    for df in (latest_df, analyses.top_ten_games_by_platform(spark, awkward_dir)):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit .*Partial", plan_of(df)
        )


def test_high_water_mark_filter_is_pushed_down(spark, awkward_dir, plan_of):
    inputs = Inputs(spark, awkward_dir)
    assert "GreaterThan(updated_at" in plan_of(
        merge.filter_above_high_water_mark(
            inputs.game_changes(), inputs.games(), "updated_at"
        )
    )


def test_small_upsert_does_not_shuffle_target_table(
    spark, sample_dir, tmp_path, plan_of
):
    inputs = Inputs(spark, sample_dir)
    table = KeyedTable(spark, str(tmp_path), [GAMES.key])
    table.replace(inputs.games())
    table.upsert(inputs.game_changes().limit(10), last_by=CHANGE_ORDER)
    assert re.findall(r"\w+Join", plan_of(table.read())) == ["BroadcastHashJoin"]


@pytest.mark.parametrize("job", [merges.upsert_games, ingestion.ingest_games])
def test_large_upsert_requires_no_merge_on_read(spark, sample_dir, plan_of, job):
    assert not re.search("Join|Window|Exchange", plan_of(job(spark, sample_dir)))


def test_marts_do_not_broadcast_when_auto_broadcast_is_disabled(
    spark, awkward_dir, plan_of, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for model in MART_MODELS.values():
        assert "Broadcast" not in plan_of(
            model(open_catalog(spark, awkward_dir, *LOOKUPS))
        )
