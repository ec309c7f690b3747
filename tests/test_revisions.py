"""Tests that the streaming pipeline writes only the rows a batch changes and matches a full rebuild.

All games, names and responses are synthetic test data.
"""

import hashlib
import itertools

import pytest

from ludomart.entities import ENTITIES, GAMES
from ludomart.ingest.loader import COMPACT_GAMES_LOAD, load_pages
from ludomart.plans.live import follow
from ludomart.plans.places import open_store, open_warehouse
from ludomart.sources.inputs import Inputs
from ludomart.storage.tables import KeyedTable
from ludomart.storage.versions import VersionStore
from ludomart.warehouse.build import MODELS, build_warehouse
from ludomart.warehouse.layers import MARTS, RAW, STAGING
from ludomart.warehouse.replication import RowCountMismatchError, replicate_changes
from ludomart.warehouse.revisions import Revision
from tests.builders import write_data_folder, entries, make_game, make_page, write_rows
from tests.comparing import collect_rows

WIDE_TABLES = [(RAW, "games"), (STAGING, "games"), (MARTS, "report_games")]


@pytest.fixture(scope="module")
def target(spark, tmp_path_factory) -> str:
    """Return the output directory after two batches over 2,000 stored games, with a daily load of game 6 in between."""
    base_dir = tmp_path_factory.mktemp("chain")
    file_counter = itertools.count()
    links_by_game = {3: {"tags": [8, 8]}, 4: {"tags": [9]}, 5: {"stores": [5]}}
    games = [
        make_game(
            id_,
            "3.00",
            slug=hashlib.sha256(bytes(id_)).hexdigest(),
            **links_by_game.get(id_, {"tags": [7]}),
        )
        for id_ in range(1, 2001)
    ]
    data_dir = write_data_folder(
        base_dir,
        raw_games=games,
        raw_tags=entries("tag_id", 7, 8),
        raw_stores=entries("store_id", 5),
    )

    def ingest_batch(**tables: list[dict]) -> None:
        for table, rows in tables.items():
            write_rows(
                base_dir
                / "inbox"
                / f"{table}.parquet"
                / f"{next(file_counter)}.parquet",
                table,
                rows,
            )
        follow(
            spark, "pages_to_marts", str(base_dir / "inbox"), data_dir, str(base_dir)
        ).awaitTermination()

    ingest_batch(
        game_pages=[
            make_page(1, 1, [{"id": 1, "name": "Newest", "tags": [{"id": 7}]}], hour=9)
        ],
        lookup_pages=[],
    )
    daily_dir = write_data_folder(
        base_dir / "daily",
        game_pages=[make_page(2, 1, [{"id": 6, "name": "From the daily job"}])],
    )
    load_pages(
        Inputs(spark, daily_dir).game_pages(),
        COMPACT_GAMES_LOAD,
        open_store(spark, str(base_dir)),
    )
    records = [
        {"id": 1, "name": "Overtaken"},
        {"id": 2, "name": "No links"},
        {"id": 9000, "tags": [{"id": 7}]},
    ]
    ingest_batch(
        game_pages=[make_page(3, 1, records, hour=1)],
        lookup_pages=[
            make_page(
                4,
                1,
                [{"id": 7, "name": "tag 7"}, {"id": 8, "name": "renamed"}, {"id": 9}],
                entity="tags",
            ),
            make_page(
                5,
                1,
                [{"id": 5, "name": "store 5", "domain": "shop.example"}],
                entity="stores",
            ),
        ],
    )
    return str(base_dir)


@pytest.mark.parametrize(("layer", "name"), WIDE_TABLES)
def test_batch_writes_only_affected_games(spark, target, layer, name):
    latest_version = VersionStore(
        spark, open_warehouse(spark, target).table(layer, name).path
    ).newest()
    written_ids = {
        id_
        for (id_,) in collect_rows(spark.read.parquet(latest_version.path), "game_id")
    }
    assert written_ids == ({2, 3, 4, 5, 6, 9000} if layer == MARTS else {2, 6, 9000})


def test_incremental_tables_match_full_rebuild(spark, target, tmp_path):
    incremental = open_warehouse(spark, target)
    rebuilt = open_warehouse(spark, str(tmp_path))
    source_dfs = open_store(spark, target).read_all()
    build_warehouse(source_dfs, rebuilt)
    for entity in ENTITIES:
        assert collect_rows(incremental.read(RAW, entity.name)) == collect_rows(
            source_dfs[entity]
        )
    for model in MODELS:
        assert incremental.read(*model).dtypes == rebuilt.read(*model).dtypes
        assert collect_rows(incremental.read(*model)) == collect_rows(
            rebuilt.read(*model)
        )


def test_interrupted_build_is_not_resumed_incrementally(spark, target):
    games = open_store(spark, target).stamped_games()
    warehouse = open_warehouse(spark, target)
    assert collect_rows(Revision.begin(games, warehouse).changed, GAMES.key) == []
    assert Revision.begin(games, warehouse).changed is None


def test_incremental_replication_is_not_published_on_row_count_mismatch(
    spark, tmp_path
):
    replica = KeyedTable(spark, str(tmp_path), ["id"])
    replica.replace(spark.range(2))
    with pytest.raises(RowCountMismatchError):
        replicate_changes(spark.range(4), spark.range(1, 3), replica)
    assert collect_rows(replica.read()) == [(0,), (1,)]
