"""Extraction of each fetch's raw records, in order and before type casting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ludomart.entities import FETCH_ORDER, Entity, build_alias_exprs
from ludomart.functions.json_values import variant_to_long, get_variant_string
from ludomart.operators import paging
from ludomart.operators.conform import get_boolean_fields, conform_to_schema
from ludomart.operators.merge import get_latest_records
from ludomart.sources.pages import (
    AS_TEXT,
    FETCH_KEY,
    PAGE_KEY,
    as_fields,
    deduplicate_pages,
    explode_page_records,
    parse_pages,
    record_id,
)
from ludomart.storage.scratch import materialize


def extract_records(
    pages: DataFrame, max_pages: paging.PageCap = None, stop_at_empty_page: bool = True
) -> DataFrame:
    """Return one row per record read, with its page's columns, `record_no` and the raw JSON in `record`.

    `record_no` is the 1-based position within the fetch. A fetch that reads an invalid page yields no rows.
    """
    capped_pages = pages.where(paging.is_within_page_cap(max_pages))
    parsed = materialize(
        parse_pages(capped_pages, AS_TEXT).drop("body"), "parsed-pages"
    )
    page_metadata = parsed.drop("results").distinct()
    stop_pages = paging.find_stop_pages(
        page_metadata, FETCH_KEY, max_pages, stop_at_empty_page
    )
    read_pages = paging.filter_to_read_pages(
        page_metadata,
        stop_pages.where(F.col("stop_reason") != paging.BAD_PAGE),
        FETCH_KEY,
    )
    # The deduplication and the join use the same key, so the records are shuffled only once.
    records = explode_page_records(
        deduplicate_pages(parsed).join(
            paging.compute_record_offsets(read_pages, FETCH_KEY), list(PAGE_KEY)
        )
    )
    record_no = (F.col("records_before") + F.col("pos")).cast("int").alias("record_no")
    record = F.coalesce("record", F.lit("null")).alias("record")
    return records.select(*pages.drop("body", "http_status").columns, record_no, record)


def add_game_identifiers(records: DataFrame) -> DataFrame:
    """Add each game record's source id, name and dates as columns, so that it can be looked up."""
    raw_fields = F.from_json(
        "record", "id variant, name variant, released variant, updated variant"
    )
    return records.withColumn("sent", raw_fields).select(
        "fetch_id",
        "record_no",
        "release_day",
        "page_no",
        variant_to_long(F.col("sent.id")).alias("game_id"),
        get_variant_string(F.col("sent.name")).alias("name"),
        get_variant_string(F.col("sent.released")).alias("released"),
        get_variant_string(F.col("sent.updated")).alias("updated_at"),
        "record",
    )


def extract_latest_records(
    pages: DataFrame, entities: Sequence[Entity]
) -> dict[Entity, DataFrame]:
    """Return a DataFrame per entity with the latest record for each id across all valid pages.

    Pagination rules are ignored and no fetch is rejected; values that cannot be cast become null.
    """
    field_types = {
        field.source: field.type for entity in entities for field in entity.fields
    }
    records = explode_page_records(
        parse_pages(pages, as_fields(get_boolean_fields(field_types)))
    )
    records = records.withColumn("id", record_id(F.col("record")))
    latest = get_latest_records(
        records, ["entity", "id"], [*FETCH_ORDER, "page_no", "pos"]
    ).select("entity", "record")
    typed = materialize(
        conform_to_schema(latest, field_types).select("entity", *field_types),
        "last-listed",
    ).dropna(subset="id")
    return {
        entity: typed.where(F.col("entity") == entity.name).selectExpr(
            *build_alias_exprs(entity.fields)
        )
        for entity in entities
    }
