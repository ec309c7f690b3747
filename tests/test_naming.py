"""Tests for registering warehouse tables in the Spark catalog."""

import pytest

from ludomart.plans import warehouse as jobs
from ludomart.plans.places import open_warehouse
from ludomart.storage.tables import Table
from ludomart.warehouse.layers import MARTS, STAGING
from ludomart.warehouse.naming import register_tables
from tests.builders import write_data_folder, make_game
from tests.comparing import collect_rows

NAMESPACES = {STAGING: "  ", MARTS: " shop "}


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("named") / "it's here"
    jobs.build_warehouse(
        spark,
        write_data_folder(base_dir, raw_games=[make_game(1), make_game(2)]),
        str(base_dir),
    )
    return open_warehouse(spark, str(base_dir))


def test_registered_tables_reflect_rebuilds_and_survive_a_failed_publish(
    spark, warehouse, monkeypatch
):
    def read_game_ids(table_name: str) -> list[tuple]:
        return collect_rows(spark.newSession().sql(f"SELECT game_id FROM {table_name}"))

    def failing_compact(_table):
        raise OSError("made to fail")

    register_tables(warehouse, NAMESPACES)
    assert (
        read_game_ids("shop.dim_games")
        == read_game_ids("default.games")
        == [(1,), (2,)]
    )

    warehouse.table(MARTS, "dim_games").replace(
        warehouse.read(MARTS, "dim_games").where("game_id = 2")
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made to fail"):
        patch.setattr(Table, "compact", failing_compact)
        register_tables(warehouse, NAMESPACES)
    assert read_game_ids("shop.dim_games") == [(1,), (2,)]
    register_tables(warehouse, NAMESPACES)
    assert read_game_ids("shop.dim_games") == [(2,)]


def test_register_tables_rejects_name_conflict_with_unrelated_table(spark, warehouse):
    spark.sql("CREATE NAMESPACE taken")
    warehouse.read(MARTS, "dim_tags").write.saveAsTable("taken.dim_tags")
    with pytest.raises(ValueError, match="different table"):
        register_tables(warehouse, {STAGING: "taken", MARTS: "taken"})
