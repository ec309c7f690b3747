"""Tests for page ingestion. All API responses, including the malformed ones, are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import permutations
from pathlib import Path

import pytest

from ludomart.entities import GAMES, GENRES
from ludomart.ingest import backfill as backfill_module
from ludomart.ingest.backfill import backfill
from ludomart.ingest.extract import extract_records
from ludomart.ingest.loader import GAMES_LOAD, COMPACT_GAMES_LOAD, load_pages
from ludomart.ingest.store import OperationalStore
from ludomart.operators.paging import find_stop_pages
from ludomart.plans import ingestion
from ludomart.sources import jdbc
from ludomart.sources.inputs import Inputs
from ludomart.sources.landing import BAD, land_pages, scan_pages
from tests.builders import write_data_folder, make_df, make_game, make_page
from tests.comparing import collect_rows


@pytest.fixture
def store(spark, tmp_path):
    return OperationalStore(spark, str(tmp_path / "store"))


@pytest.fixture
def landed(spark, tmp_path_factory):
    return lambda *pages: Inputs(
        spark, write_data_folder(tmp_path_factory.mktemp("data"), game_pages=pages)
    ).game_pages()


def ids(*values):
    return [{"id": value} for value in values]


@pytest.mark.parametrize(
    ("max_pages", "stop_at_empty_page", "expected"),
    [
        (
            None,
            True,
            [
                ("empty_page", 2),
                ("last_page", 1),
                ("missing_page", 4),
                ("missing_page", 1),
                ("bad_page", 2),
            ],
        ),
        (
            None,
            False,
            [
                ("last_page", 3),
                ("last_page", 1),
                ("missing_page", 4),
                ("missing_page", 1),
                ("bad_page", 2),
            ],
        ),
        (
            2,
            True,
            [
                ("empty_page", 2),
                ("last_page", 1),
                ("page_cap", 2),
                ("missing_page", 1),
                ("bad_page", 2),
            ],
        ),
        (0, True, [("page_cap", 0)] * 5),
    ],
)
def test_find_stop_pages_returns_stop_reason_and_page(
    spark, max_pages, stop_at_empty_page, expected
):
    full = (True, 2, True)
    empty = (True, 0, True)
    last = (True, 1, False)
    bad = (False, None, None)
    fetches = [
        {1: full, 2: empty, 3: last},
        {1: last, 2: bad},
        {1: full, 2: full, 3: full, 5: last},
        {0: full, 2: last, 2**31 - 1: full},
        {1: full, 2: bad, 3: last},
    ]
    rows = [
        (fetch_id, page_no, *metadata)
        for fetch_id, pages in enumerate(fetches)
        for page_no, metadata in pages.items()
    ]
    pages = make_df(
        spark,
        "fetch int, page_no int, is_good boolean, record_count int, has_next boolean",
        rows * 2,
    )
    assert [
        row[1:]
        for row in collect_rows(
            find_stop_pages(pages, ["fetch"], max_pages, stop_at_empty_page)
        )
    ] == expected


def test_load_logs_rejection_reasons_and_loads_valid_fetches(store, landed, caplog):
    pages = landed(
        make_page(1, 1, ids(1, "2")),
        make_page(1, 1, ids(1, "2")),
        make_page(1, 2, None, http_status=500),
        make_page(2, 1, ids(3), has_next=True),
        make_page(2, 2, None, body='{"results":[{"id":4}'),
        make_page(3, 1, [{"id": 5}, None]),
        make_page(4, 1, ids(6), has_next=True),
        make_page(4, 2, ids("6")),
        make_page(5, 1, [{"id": 7, "playtime": 1000}]),
        make_page(6, 1, [{"id": 8, "tba": "true"}]),
        make_page(7, 1, []),
    )
    load_pages(pages, GAMES_LOAD, store)
    assert collect_rows(
        store.fetch_log("games").read(),
        "fetch_id",
        "failure",
        "detail",
        "records_loaded",
    ) == [
        (1, None, None, 2),
        (2, "bad_page", "page 2", 0),
        (3, "null_key", "field id", 0),
        (4, "repeated_key", "id 6", 0),
        (5, "bad_value", "field playtime", 0),
        (6, "bad_value", "field tba", 0),
        (7, None, None, 0),
    ]
    assert collect_rows(store.read(GAMES), "game_id") == [(1,), (2,)]
    assert (
        "2 fetches of games were rejected for bad_value, such as fetch 5"
        in caplog.messages
    )


def test_field_is_reported_missing_only_if_absent_from_all_records(
    store, landed, caplog
):
    record_without_slug = dict.fromkeys(set(GAMES.expected_fields) - {"slug"})
    fetch_results = load_pages(
        landed(make_page(1, 1, [{**record_without_slug, "id": 1}, {"id": 2}])),
        GAMES_LOAD,
        store,
    )
    assert fetch_results.first()["missing_fields"] == ["slug"]
    assert caplog.messages == [
        "1 fetches of games have no record with field slug, such as fetch 1"
    ]


def test_fetches_without_loadable_records_write_nothing(store, landed):
    store.create_if_absent(GAMES)
    files_before = set(Path(store.table(GAMES).path).rglob("*"))
    load_pages(
        landed(make_page(1, 1, []), make_page(2, 1, ids(None))), GAMES_LOAD, store
    )
    assert set(Path(store.table(GAMES).path).rglob("*")) == files_before


def test_daily_load_renames_and_casts_fields_and_drops_unknown_ones(store, landed):
    platforms = [{"platform": {"name": "Handheld"}}]
    record = {
        "id": 31,
        "name": "Moss Garden",
        "released": "2021-04-09",
        "rating": 3.25,
        "platforms": platforms,
    }
    record |= {
        "updated": "2024-05-06T07:08:09",
        "added": "lots",
        "unheard_of": "dropped",
    }
    load_pages(
        landed(make_page(1, 1, [], has_next=True), make_page(1, 2, [record])),
        COMPACT_GAMES_LOAD,
        store,
    )
    loaded = {
        name: value
        for name, value in store.read(GAMES).first().asDict().items()
        if value is not None
    }
    assert json.loads(loaded.pop("platforms")) == platforms
    assert loaded == {
        "game_id": 31,
        "name": "Moss Garden",
        "released": date(2021, 4, 9),
        "rating": Decimal("3.25"),
        "updated_at": datetime(2024, 5, 6, 7, 8, 9),
    }


def test_daily_load_filters_to_one_day_and_is_idempotent(spark, tmp_path):
    pages = [
        make_page(1, 1, [{"id": 1, "name": "new"}]),
        make_page(2, 1, ids(2), release_day=date(2024, 1, 2)),
    ]
    data_dir = write_data_folder(
        tmp_path, game_pages=pages, raw_games=[make_game(1, "4.00", tags=[7])]
    )
    for _ in range(2):
        games_df = ingestion.ingest_games_compact(
            spark, data_dir, str(tmp_path / "out"), release_day=date(2024, 1, 1)
        )
        assert collect_rows(games_df, "game_id", "name", "rating", "tags") == [
            (1, "new", None, '[{"id": 7}]')
        ]


@pytest.mark.parametrize(
    "order", list(permutations(["early", "late", "compact"])), ids="-".join
)
def test_full_and_compact_loads_are_order_independent(store, landed, order):
    def make_records(version: str, *game_ids: int) -> list[dict]:
        return [
            {"id": id_, "name": version, "background_image": version}
            for id_ in game_ids
        ]

    # Only the compact load continues past the empty page.
    fetch_with_empty_page = [
        make_page(3, 1, [], has_next=True, hour=3),
        make_page(3, 2, make_records("third", 1, 2, 4), hour=3),
    ]
    late = [
        make_page(2, 1, make_records("second", 1), hour=2),
        *fetch_with_empty_page,
        make_page(4, 1, make_records("fourth", 2), hour=4),
    ]
    early = [make_page(1, 1, make_records("first", 1, 2, 3), hour=1)]
    loads = {
        "early": (early, GAMES_LOAD),
        "late": (late, GAMES_LOAD),
        "compact": (early + late, COMPACT_GAMES_LOAD),
    }
    for pages, load_config in map(loads.get, order):
        load_pages(landed(*pages), load_config, store)
    assert collect_rows(store.read(GAMES), "game_id", "name", "background_image") == [
        (1, "third", "second"),
        (2, "fourth", "fourth"),
        (3, "first", "first"),
        (4, "third", None),
    ]


def test_fetch_is_not_logged_when_upsert_fails(store, landed, monkeypatch):
    def failing_upsert(*_):
        raise OSError("made to fail")

    monkeypatch.setattr(OperationalStore, "upsert", failing_upsert)
    with pytest.raises(OSError, match="made to fail"):
        load_pages(landed(make_page(1, 1, ids(1))), GAMES_LOAD, store)
    assert not store.fetch_log("games").exists()


def test_page_cap_is_optional_and_warns_on_truncation(spark, tmp_path, caplog):
    pages = [
        make_page(1, page_no, ids(page_no), has_next=page_no < 22)
        for page_no in range(1, 23)
    ]
    data_dir = write_data_folder(
        tmp_path,
        game_pages=pages,
        lookup_pages=[{**row, "entity": "tags"} for row in pages],
    )
    stored_df = ingestion.ingest_whole_catalog(spark, data_dir, max_tag_pages=3)
    assert collect_rows(stored_df.groupBy("entity").count()) == [
        ("games", 22),
        ("tags", 3),
    ]
    assert [message for message in caplog.messages if "cut off" in message] == [
        "1 fetches of tags were cut off after page 3, such as fetch 1"
    ]


def test_zero_page_cap_reads_nothing(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, game_pages=[make_page(1, 1, ids(1))])
    assert ingestion.extract_game_records(spark, data_dir, max_pages=0).isEmpty()
    assert ingestion.ingest_games(spark, data_dir, max_pages=0).isEmpty()


def test_record_numbers_are_sequential_across_a_large_fetch(spark):
    pages = spark.range(1, 70_001).selectExpr(
        "'tags' AS entity",
        "1L AS fetch_id",
        "int(id) AS page_no",
        "TIMESTAMP_NTZ '2026-01-01' AS fetched_at",
        "200 AS http_status",
        """format_string('{"next":"more","results":[{"id":%d},{"id":%d}]}', 2 * id - 1, 2 * id) AS body""",
    )
    record_no_matches_id = "record_no = get_json_object(record, '$.id')"
    assert extract_records(pages).where(record_no_matches_id).count() == 140_000


def test_backfill_resumes_after_interruption_and_handles_out_of_order_days(
    store, landed, monkeypatch
):
    days = [date(2024, 1, day) for day in (1, 2, 3)]
    pages = landed(
        make_page(1, 1, [{"id": 1, "name": "early"}], release_day=days[0], hour=1),
        make_page(2, 1, ids(2), release_day=days[1]),
        make_page(3, 1, ids(None), release_day=days[1]),
        make_page(4, 1, [{"id": 1, "name": "late"}], release_day=days[2], hour=9),
    )
    backfill(pages, store, days[2], days[2])
    loaded_days = []

    def load_and_interrupt_once(batch_pages, *args):
        loaded_days.append(batch_pages.first()["release_day"])
        load_pages(batch_pages, *args)
        if len(loaded_days) == 2:
            raise KeyboardInterrupt

    monkeypatch.setattr(backfill_module, "load_pages", load_and_interrupt_once)
    with pytest.raises(KeyboardInterrupt):
        backfill(pages, store, days[0], days[2], days_per_step=1)
    summary_df = backfill(pages, store, days[0], days[2], days_per_step=1)

    assert loaded_days == [days[0], days[1]]
    assert collect_rows(summary_df) == [
        (days[0], 1, 0, 1, 0),
        (days[1], 1, 1, 1, 1),
        (days[2], 1, 0, 1, 1),
    ]
    assert collect_rows(store.read(GAMES), "game_id", "name") == [
        (1, "late"),
        (2, None),
    ]


def test_backfill_loads_late_arriving_data_and_previously_capped_pages(store, landed):
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    initial_pages = [
        make_page(1, 1, None, http_status=500),
        make_page(2, 1, ids(1), has_next=True, release_day=second_day),
    ]
    backfill(landed(*initial_pages), store, first_day, second_day)
    assert collect_rows(store.backfilled_days().read()) == [(second_day,)]

    late_pages = [
        make_page(3, 1, ids(9)),
        *(
            make_page(2, n, ids(n), has_next=True, release_day=second_day)
            for n in (2, 3)
        ),
    ]
    summary_df = backfill(
        landed(*initial_pages, *late_pages), store, first_day, second_day, max_pages=2
    )
    assert collect_rows(summary_df) == [
        (first_day, 1, 1, 1, 1),
        (second_day, 1, 0, 2, 2),
    ]
    assert collect_rows(store.backfilled_days().read()) == [(first_day,), (second_day,)]
    backfill(
        landed(*initial_pages, *late_pages),
        store,
        first_day,
        second_day,
        max_pages=None,
    )
    assert collect_rows(store.read(GAMES), "game_id") == [(1,), (2,), (3,), (9,)]


def test_landing_is_lossless_and_idempotent_and_scans_prune_partitions(
    spark, tmp_path, awkward_dir
):
    pages = Inputs(spark, awkward_dir).all_pages()
    landing_dir = str(tmp_path)
    for batch in (pages.where("fetch_id % 2 = 0"), pages, pages):
        land_pages(batch, landing_dir)
    assert collect_rows(scan_pages(spark, landing_dir), *pages.columns) == collect_rows(
        pages
    )

    single_day_df = scan_pages(spark, landing_dir, entity="games", day=date(2024, 1, 1))
    assert (
        single_day_df.count() == pages.where("release_day = '2024-01-01'").count() > 0
    )
    assert all(
        "entity=games/folder_day=2024-01-01" in path
        for path in single_day_df.inputFiles()
    )
    assert scan_pages(spark, landing_dir, day=date(1900, 1, 1)).isEmpty()
    quarantined_df = scan_pages(spark, landing_dir, quality=BAD)
    assert (
        quarantined_df.where("http_status >= 400").count()
        == pages.where("http_status >= 400").count()
        > 0
    )


def test_jdbc_read_partitions_by_key_range_and_applies_entity_schema(
    spark, monkeypatch
):
    call_options = []

    def fake_jdbc(_reader, _url, table, properties, **options):
        call_options.append(options)
        if "MIN" in table:
            return make_df(spark, "low int, high int", [(3, 90)])
        schema = "GENRE_ID int, NAME string, SLUG string, GAMES_COUNT int, IMAGE_BACKGROUND string, GAMES string"
        return make_df(spark, schema, [])

    monkeypatch.setattr(type(spark.read), "jdbc", fake_jdbc)
    genres_df = jdbc.read_entity(spark, "jdbc:made-up", GENRES, connections=4)
    assert ", ".join(map(" ".join, genres_df.dtypes)) == GENRES.schema
    assert call_options[1] == {
        "column": "genre_id",
        "lowerBound": 3,
        "upperBound": 90,
        "numPartitions": 4,
    }
