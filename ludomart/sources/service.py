"""Fetch pages from the catalog API, with one fetch per release day or lookup list.

Pagination within a fetch is sequential, but fetches are independent, so a date range is
distributed across executors. Responses are returned unvalidated, including errors; validation is
left to the loader.
"""

import json
import random
from collections.abc import Callable, Iterator, Mapping
from datetime import UTC, date, datetime
from itertools import count, islice
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.entities import GAMES, LOOKUPS
from ludomart.functions.expressions import nested_lit
from ludomart.functions.keys import format_date_range
from ludomart.operators.calendar import build_date_spine
from ludomart.sources.inputs import SCHEMAS

PAGE_SIZE = 40
TIMEOUT_SECONDS = 60

# Status recorded for a request that received no HTTP response.
NO_RESPONSE_STATUS = 599


def build_fetch_requests(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build one games request per release day in the range, plus one request per lookup list."""
    game_requests_df = build_date_spine(
        spark, start_date, end_date, "release_day"
    ).withColumn("entity", F.lit(GAMES.name))
    lookup_requests_df = spark.tvf.explode(
        nested_lit([lookup.name for lookup in LOOKUPS], "array<string>")
    ).toDF("entity")
    return game_requests_df.unionByName(lookup_requests_df, allowMissingColumns=True)


def fetch_pages(
    requests_df: DataFrame,
    base_url: str,
    api_key: str,
    max_pages_by_entity: Mapping[str, int | None],
    num_connections: int = 8,
    open_url: Callable = urlopen,
) -> DataFrame:
    """Paginate through each request in `requests_df` and return one raw page row per response.

    Every Spark action calls the API again, so write the result once and read it back. Each attempt
    generates a new `fetch_id`, so pages from a retried task never mix with those from the failed attempt.
    """

    def http_get(url: str) -> tuple[int, str | None]:
        try:
            with open_url(url, timeout=TIMEOUT_SECONDS) as response:
                status, body = response.status, response.read()
        except HTTPError as error:
            status, body = error.code, error.read()
        except OSError:
            return NO_RESPONSE_STATUS, None
        # Pagination links include the API key, so redact it before the body is stored.
        return status, body.decode(errors="replace").replace(
            f"key={quote_plus(api_key)}", "key=hidden"
        )

    def has_next_page(body: str | None) -> bool:
        try:
            return bool(json.loads(body)["next"])
        except (ValueError, TypeError, KeyError):
            return False

    def paginate(
        entity: str, release_day: date | None, dates: str | None
    ) -> Iterator[dict]:
        fetch_metadata = {
            "entity": entity,
            "release_day": release_day,
            "fetch_id": random.SystemRandom().getrandbits(63),
        }
        fetch_metadata["fetched_at"] = datetime.now(UTC).replace(tzinfo=None)
        query_params = {
            "key": api_key,
            "page_size": PAGE_SIZE,
            **({"dates": dates, "ordering": "released"} if dates else {}),
        }
        for page_no in islice(count(1), max_pages_by_entity.get(entity)):
            status, body = http_get(
                f"{base_url}/{entity}?{urlencode({**query_params, 'page': page_no})}"
            )
            yield {
                **fetch_metadata,
                "page_no": page_no,
                "http_status": status,
                "body": body,
            }
            if not has_next_page(body):
                break

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.itertuples(index=False):
                yield from (pd.DataFrame([page]) for page in paginate(*request))

    day = F.col("release_day")
    request_params_df = requests_df.select(
        "entity", day, format_date_range(day, day).alias("dates")
    )
    return request_params_df.repartition(num_connections).mapInPandas(
        fetch_partition, f"entity string, {SCHEMAS['game_pages']}"
    )
