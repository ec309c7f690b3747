"""Tests for fetching from a stubbed catalog service. The URL, API key and responses are fake."""

import io
import json
from datetime import date
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

from ludomart.plans import audits
from ludomart.plans.live import append_pages_to_inbox
from ludomart.sources.inputs import Inputs
from ludomart.sources.service import fetch_pages, build_fetch_requests
from tests.comparing import collect_rows


def test_fetched_pages_are_loadable_and_do_not_leak_api_key(spark, tmp_path):
    def fake_urlopen(url: str, timeout: int):
        entity = urlsplit(url).path.strip("/")
        query = dict(parse_qsl(urlsplit(url).query))
        if entity == "stores" or query["key"] != "made up":
            raise HTTPError(url, 429, "busy", None, io.BytesIO(b'{"error":"busy"}'))
        if entity == "platforms":
            raise TimeoutError(timeout)
        last_page = {"2024-01-01,2024-01-01": 1, "2024-01-02,2024-01-02": 2}.get(
            query.get("dates"), 5
        )
        page_number = int(query["page"])
        body = {
            "next": url if page_number < last_page else None,
            "results": [{"id": page_number}],
        }
        return addinfourl(io.BytesIO(json.dumps(body).encode()), {}, url, 200)

    requests_df = build_fetch_requests(spark, date(2024, 1, 1), date(2024, 1, 2))
    append_pages_to_inbox(
        fetch_pages(
            requests_df,
            "https://catalog.example",
            "made up",
            {"tags": 3},
            2,
            fake_urlopen,
        ),
        str(tmp_path),
    )

    assert collect_rows(
        audits.fetch_verdicts(spark, str(tmp_path)),
        "entity",
        "failure",
        "records_loaded",
    ) == [
        ("games", None, 1),
        ("games", None, 2),
        ("genres", None, 5),
        ("platforms", "bad_page", 0),
        ("stores", "bad_page", 0),
        ("tags", None, 3),
    ]
    assert (
        Inputs(spark, str(tmp_path))
        .all_pages()
        .where("contains(body, 'made')")
        .isEmpty()
    )
