"""Tests for jobs that read landed pages, with hand-computed expected results. All API responses are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal

from ludomart.entities import GENRES
from ludomart.plans import audits, ingestion
from tests.builders import make_game, make_page

DAY = date(2024, 1, 1)


def at(hour: int) -> datetime:
    return datetime(2026, 1, 1, hour)


def test_missing_fields_treats_null_as_present_and_is_case_sensitive(run):
    record = dict.fromkeys(set(GENRES.expected_fields) - {"slug", "name"}) | {
        "Slug": "x"
    }
    pages = [make_page(1, 1, [record, 5], entity="genres")] * 2 + [
        make_page(1, 9, [{"name": "n"}], entity="genres")
    ]
    pages += [
        make_page(1, 2, [{"slug": "s"}], entity="genres", http_status=404),
        make_page(2, 1, [None], entity="genres"),
    ]
    assert run(audits.missing_fields, lookup_pages=pages) == [("genres", 1, "slug", 2)]


def test_type_violations_at_column_type_boundaries(run):
    valid_record = {
        "id": "7",
        "rating": 9.994,
        "added": 2**31 - 1,
        "released": "NaT",
        "tba": None,
        "name": 5,
    }
    invalid_record = {
        "id": 1.5,
        "rating": 9.995,
        "added": 2**31,
        "released": "2023-02-29",
        "tba": "true",
    }
    violations = run(
        audits.type_violations,
        game_pages=[make_page(1, 30, [valid_record, None, invalid_record])] * 2,
    )
    assert [row[:4] for row in violations] == [
        (1, 30, 3, name) for name in sorted(invalid_record)
    ]


def test_key_violations_are_per_fetch_and_ignore_duplicate_pages(run):
    first_page = make_page(1, 1, [{"id": 1}, {"id": 2}, None])
    pages = [
        first_page,
        first_page,
        make_page(1, 5, [{"id": "2"}, {"id": "two"}, 3]),
        make_page(2, 1, [{"id": 1}]),
    ]
    assert run(audits.key_violations, game_pages=pages) == [
        ("games", 1, "null_key", None, 3),
        ("games", 1, "repeated_key", 2, 2),
    ]


def test_fetch_audit_reports_each_stop_reason(run):
    records = [{"id": 1}, None]
    pages = [
        make_page(1, 1, records, has_next=True),
        make_page(1, 3, records),
        make_page(1, 3, records),
    ]
    pages += [
        make_page(2, 1, records, http_status=500),
        make_page(3, 1, [], has_next=True),
        make_page(4, 1, records),
        make_page(4, 2, records),
    ]
    pages += [make_page(5, page_no, records, has_next=True) for page_no in range(1, 23)]
    assert run(audits.fetch_audit, game_pages=pages) == [
        (1, DAY, "missing_page", 2, 2, 100, 98, 1),
        (2, DAY, "bad_page", 1, 0, None, None, 0),
        (3, DAY, "empty_page", 1, 0, 100, 100, 0),
        (4, DAY, "last_page", 1, 2, 100, 98, 1),
        (5, DAY, "page_cap", 20, 40, 100, 60, 2),
    ]


def test_schema_drift_counts_fields_by_json_type_and_skips_absent_fields(run):
    pages = [make_page(1, 1, [{"id": 1}, {"id": "1"}, 7], hour=1)] * 2 + [
        make_page(2, 1, [{"id": 2, "x": None}, {}], hour=5)
    ]
    assert run(audits.record_schema_drift, game_pages=pages) == [
        ("games", "id", "number", 2, 0.5, at(1), at(5)),
        ("games", "id", "string", 1, 0.25, at(1), at(1)),
        ("games", "x", "null", 1, 0.25, at(5), at(5)),
    ]


def test_game_is_unlisted_only_if_release_day_was_fetched_and_no_day_lists_it(run):
    games = [
        make_game(1, released=DAY),
        make_game(2, released=DAY),
        make_game(3, released=date(2024, 1, 9)),
        make_game(4),
    ]
    pages = [
        make_page(1, 1, [], hour=1),
        make_page(1, 2, [], hour=1),
        make_page(2, 1, [], hour=2),
    ]
    pages += [
        make_page(3, 1, [{"id": 1}], hour=3, http_status=500),
        make_page(4, 1, [{"id": "2"}], release_day=date(2024, 1, 2)),
    ]
    assert run(audits.unlisted_games, raw_games=games, game_pages=pages) == [
        (1, "Game 1", DAY, 2, at(2))
    ]


def test_typed_records_appear_once_per_accepted_fetch(run):
    record = {
        "id": "1",
        "name": "NaT",
        "slug": "one",
        "released": "2024-02-29",
        "tba": False,
        "rating": "4.005",
    }
    pages = [make_page(1, 1, [record], hour=1)] * 2 + [
        make_page(2, 1, [record], hour=2),
        make_page(3, 1, [record, record]),
    ]
    typed_values = (
        1,
        None,
        "one",
        date(2024, 2, 29),
        False,
        None,
        Decimal("4.01"),
        *[None] * 16,
    )
    assert run(ingestion.typed_game_records, game_pages=pages) == [
        (*typed_values, at(1), 1),
        (*typed_values, at(2), 2),
    ]


def test_lookup_extraction_caps_only_tags_and_drops_fetches_with_bad_pages(run):
    pages = [
        make_page(1, n, [{"id": n}], has_next=True, entity=entity)
        for entity in ("stores", "tags")
        for n in range(1, 23)
    ]
    pages += [
        make_page(2, 1, [{"id": 1}], has_next=True, entity="genres"),
        make_page(2, 2, [], entity="genres", body="<html>"),
    ]
    records = [
        (*row[:-1], json.loads(row[-1]))
        for row in run(ingestion.extract_lookup_records, lookup_pages=pages * 2)
    ]
    expected_pages = {"stores": range(1, 23), "tags": range(1, 21)}
    assert records == [
        (entity, 1, n, at(0), n, {"id": n})
        for entity, page_numbers in expected_pages.items()
        for n in page_numbers
    ]


def test_page_with_json_wrapper_injection_is_marked_bad(run):
    malformed_page = make_page(1, 1, None, body='{"results":[{"id":1}]}],"x":[1')
    assert run(ingestion.scan_landed_pages, game_pages=[malformed_page]) == [
        ("games", 1, 1, DAY, False, None, None, None)
    ]
