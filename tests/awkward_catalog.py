"""Generate a small random catalog with far more dirty data and edge cases than a real one.

All data is synthetic, and the malformed JSON is intentional.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from ludomart.entities import GAMES, LOOKUPS
from tests.builders import write_data_folder

GAME_IDS = [-7, 0, *range(1, 90), 5_000_000_001, 2**63 - 1]
KNOWN_IDS = {
    "genres": [-1, 0, 1, 2, 3],
    "platforms": [1, 2, 3, 2**40],
    "stores": [1, 2, 3],
    "tags": list(range(1, 26)),
}

TITLES = [
    None,
    "",
    " ",
    "NaT",
    "nat",
    "Alpha",
    " ALPHA  ",
    "É",
    "é",
    'say "hi"\t\n',
    "{braced}",
    "null",
    "🎮",
]
MALFORMED_JSON = [
    None,
    "",
    " ",
    "null",
    "[]",
    "{}",
    "7",
    '"text"',
    '{"id":1}',
    '[{"id":1}',
    '[{"id":1}]]',
    '[{"id":1}] x',
]
MALFORMED_BODIES = [None, "", "<html>busy</html>", "null", "[]"]
MALFORMED_BODIES += ['{"results":[{"id":1}', '{"results":[{"id":1}]}}', "{'a':1}"]
AGE_RATINGS = [
    None,
    "null",
    '{"name":"Teen"}',
    '{"name":"teen"}',
    '{"name":4}',
    '[{"name":"x"}]',
]
PAGE_FAULTS = [None] * 20 + ["skip", "status", "body", "results", "results", "next"]
EDGE_CASE_IDS = [None, True, 1.5, 2.0, "x", "", " 1", "1.0", [1], {"id": 1}, 2**63, 999]
EDGE_CASE_ELEMENTS = [
    None,
    1,
    "text",
    '{"id":1}',
    [{"id": 1}],
    {},
    {"ID": 1},
    {"platform": 1},
    {"store": None},
]

# Per record field: (valid values, invalid values that fail the fetch).
COUNT_VALUES = ([0, 7, "12", -3, 2**31 - 1], [2**31, 1.5, "lots", "", True, [1]])
SCORE_VALUES = ([0, 88, "12.5", 999.994, 1e2], [999.995, 1000, "n/a", False, {}])
FIELD_VALUES = {
    "rating": ([0, 4.005, "3.6", 9.994, -2.345], [9.995, "high", "", True]),
    "tba": ([True, False], ["true", 1]),
    "released": (
        ["2024-02-29", "1999-12-31"],
        ["2023-02-29", "2024-1-1", "2024", "0000-01-01", 20240101],
    ),
    "updated": (
        ["2026-03-08T02:30:00", "2020-01-01T00:00:00"],
        ["2026-01-01 00:00:00", "2026-01-01T24:00:00", "2026-01-01"],
    ),
    **dict.fromkeys(["rating_top", "metacritic", "playtime"], SCORE_VALUES),
    **dict.fromkeys(
        [
            "ratings_count",
            "reviews_text_count",
            "added",
            "suggestions_count",
            "reviews_count",
        ],
        COUNT_VALUES,
    ),
    "games_count": COUNT_VALUES,
}


def write(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    lookups = {
        f"raw_{lookup.name}": [
            _random_lookup_entry(rng, lookup.key, id_) for id_ in KNOWN_IDS[lookup.name]
        ]
        for lookup in LOOKUPS
    }
    games = [_random_game(rng, id_) for id_ in GAME_IDS if id_ not in range(80, 90)]
    return write_data_folder(
        folder,
        raw_games=games,
        game_changes=_with_copies(rng, _random_changes(rng, games)),
        game_pages=_with_copies(
            rng,
            [
                page
                for id_ in range(90)
                for page in _random_fetch_pages(rng, id_, GAMES)
            ],
        ),
        lookup_pages=_with_copies(
            rng,
            [
                page
                for id_ in range(60)
                for page in _random_fetch_pages(rng, id_, LOOKUPS[id_ % 4])
            ],
        ),
        **lookups,
    )


def _with_copies(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rng.choice(rows)] * 15
    rng.shuffle(rows)
    return rows


def _random_lookup_entry(rng, key, id_):
    return {
        key: id_,
        "name": rng.choice([None, "Same", "Same", f"Entry {id_} "]),
        "domain": rng.choice([None, "shop.example"]),
        "games_count": rng.choice([None, 0, -5, 40, -(2**31)]),
        "games": rng.choice([None, "", "null", "[]"]),
    }


def _random_links(rng, entity):
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_JSON)
    known_ids = KNOWN_IDS[entity]
    if entity == "tags" and rng.random() < 0.6:
        start = rng.choice([0, 12])
        ids = rng.sample(known_ids[start : start + 11], rng.randint(8, 11))
    else:
        ids = rng.choices(known_ids, k=rng.randint(1, 4))
    ids = [str(id_) if rng.random() < 0.2 else id_ for id_ in ids] + rng.sample(
        EDGE_CASE_IDS, rng.choice([0, 0, 2])
    )
    nested_field = {"platforms": "platform", "stores": "store"}.get(entity)
    elements = [
        (
            {"id": 1, nested_field: {"id": id_}}
            if nested_field
            else {"name": "x", "id": id_}
        )
        for id_ in ids
    ]
    elements += rng.sample(EDGE_CASE_ELEMENTS, rng.choice([0, 0, 0, 2]))
    rng.shuffle(elements)
    return json.dumps(elements, indent=rng.choice([None, 1]))


def _random_game(rng, id_):
    votes = [
        {
            "title": rng.choice(["good", "Good", "good ", "", None, 5]),
            "count": rng.choice([3, "4", 0, -1, 1.5, None]),
        }
        for _ in range(rng.randint(0, 4))
    ]
    statuses = {
        name: rng.choice([2, "3", 0, -1, None, 1.5, "x", [1]])
        for name in ["owned", "Owned", "a.b", ""]
    }
    return {
        "game_id": id_,
        "name": (
            rng.choice(TITLES) if rng.random() < 0.3 else f"Game {rng.randint(1, 150)}"
        ),
        "slug": rng.choice(
            [None, "", f"game {rng.randint(1, 150)}", f"slug-{rng.randint(1, 30)}"]
        ),
        "background_image": rng.choice(
            [None, "", f"https://img.example/{rng.randint(1, 60)}"]
        ),
        "released": rng.choice(
            [
                None,
                date(1999, 12, 31),
                date(2022, 5, 1),
                *_random_dates(rng, 3),
                date(2024, 12, 31),
            ]
        ),
        "tba": rng.choice([None, True, False]),
        "rating": rng.choice(
            [
                None,
                Decimal(0),
                Decimal("4.5"),
                Decimal("4.5"),
                Decimal(rng.randint(1, 500)) / 100,
            ]
        ),
        "ratings": rng.choice(
            [
                *MALFORMED_JSON[:5],
                *[json.dumps([*votes, rng.choice(EDGE_CASE_ELEMENTS)])] * 10,
            ]
        ),
        "ratings_count": rng.choice([None, 0, 5, 5, 900, -1]),
        "metacritic": rng.choice([None, Decimal(90), Decimal(rng.randint(20, 99))]),
        "playtime": rng.choice([None, Decimal(rng.randint(0, 99))]),
        "added_by_status": rng.choice(
            [rng.choice(MALFORMED_JSON), json.dumps(statuses), json.dumps(statuses)]
        ),
        "updated_at": rng.choice(
            [None, datetime(2025, 12, 31), datetime(2025, 6, 1, 12, 0, 0, 250)]
        ),
        "esrb_rating": rng.choice(AGE_RATINGS),
        **{lookup.name: _random_links(rng, lookup.name) for lookup in LOOKUPS},
    }


def _random_dates(rng, count):
    return [
        date(2023, 12, 30)
        + timedelta(rng.choice([0, 1, 2, 3, 4, 9, 10, 400, 732, 733]))
        for _ in range(count)
    ]


def _random_changes(rng, games):
    latest_by_id = {row["game_id"]: row for row in games}
    # The last start time is just before the daylight saving gap in the test session's time zone.
    start_times = [
        datetime(2026, 1, 4, 23),
        datetime(2026, 1, 14, 23),
        datetime(2026, 1, 20),
        datetime(2026, 3, 8, 1),
    ]
    rows = []
    for change_id in rng.sample(range(-50, 5000), 400):
        id_ = 3 if rng.random() < 0.33 else rng.choice(GAME_IDS[30:])
        synced_at = rng.choice(start_times) + timedelta(
            minutes=rng.choice([0, 1, 30, 31, 60, 61, 91, 122, 200])
        )
        new_record = _random_game(rng, id_)
        updates = {
            name: new_record[name]
            for name in rng.sample(sorted(new_record), rng.randint(0, 4))
        }
        lag_seconds = rng.choice([0, 3600, 3600.5, -60, 86400 * 200])
        updated_at = rng.choice(
            [new_record["updated_at"], synced_at - timedelta(seconds=lag_seconds)]
        )
        latest_by_id[id_] = {
            **latest_by_id.get(id_, new_record),
            **updates,
            "updated_at": updated_at,
        }
        rows.append(
            {"change_id": change_id, "synced_at": synced_at, **latest_by_id[id_]}
        )
    return rows


def _random_record(rng, entity, id_, error_rate):
    if rng.random() < error_rate:
        return rng.choice(
            [*EDGE_CASE_ELEMENTS, {"id": rng.choice(EDGE_CASE_IDS)}, {"id": 1}]
        )
    record = {}
    for name in entity.expected_fields[1:]:
        valid, invalid = FIELD_VALUES.get(
            name,
            ([*TITLES[:-3], 5, [{"id": 1, "platform": {"id": "2"}}], {"a": {}}], []),
        )
        if rng.random() < 0.9:
            record[name] = rng.choice(
                invalid
                if invalid and rng.random() < error_rate / 3
                else [*valid, None, "NaT"]
            )
    if rng.random() < 0.2:
        record["extra"] = {
            "deep": {"er": {"still": rng.choice(TITLES), "": 1e-7}, "none": {}},
            "Name": [1, None],
        }
    return {"id": rng.choice([id_, str(id_)]), **record}


def _random_fetch_pages(rng, fetch_id, entity):
    is_long_fetch = fetch_id < 8
    page_count = rng.randint(19, 23) if is_long_fetch else rng.choice([1, 1, 2, 3, 7])
    error_rate = 0 if is_long_fetch else rng.choice([0, 0.1])
    ids = iter(rng.sample([*range(2, 120), 5_000_000_001], 3 * page_count + 3))
    fetch_metadata = {
        "entity": entity.name,
        "fetch_id": fetch_id,
        "release_day": _random_dates(rng, 1)[0],
        "fetched_at": rng.choice(
            [datetime(2026, 1, 1, 0, 0, 0, 123456), datetime(2026, 3, 8, 2, 30)]
        ),
    }
    for page_no in range(rng.choice([1] * 9 + [0]), page_count + 1):
        results = [
            _random_record(rng, entity, next(ids), error_rate)
            for _ in range(rng.randint(1, 3))
        ]
        has_next = page_no < page_count or rng.random() < 0.2
        count = rng.choice([9, 9, None, 1.5, "many"])
        body = {
            "count": count,
            "next": "more" if has_next else None,
            "results": results,
        }
        fault = None if is_long_fetch else rng.choice(PAGE_FAULTS)
        if fault == "results":
            body["results"] = rng.choice([[], None, {}, {"id": 1}, "", 3])
        if fault == "next":
            body["next"] = rng.choice([None, "", 2, True, ["more"]])
        body_json = json.dumps(
            body, indent=rng.choice([None, 2]), ensure_ascii=rng.random() < 0.5
        )
        if fault != "skip":
            yield {
                **fetch_metadata,
                "page_no": page_no,
                "http_status": 400 if fault == "status" else rng.choice([200, 399]),
                "body": rng.choice(MALFORMED_BODIES) if fault == "body" else body_json,
            }
