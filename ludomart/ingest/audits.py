"""Data quality audits of landed pages: load failures, source schema drift and coverage gaps.

Unless noted otherwise, each audit checks every valid page regardless of the pagination rules,
and counts duplicate pages once.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ludomart.entities import ENTITIES, Entity
from ludomart.functions.expressions import nested_lit
from ludomart.functions.json_values import variant_to_map, get_json_type
from ludomart.functions.measures import safe_divide
from ludomart.ingest.loader import DEFAULT_PAGE_CAP, NULL_KEY, REPEATED_KEY
from ludomart.operators import merge, paging
from ludomart.operators.calendar import build_date_spine
from ludomart.operators.conform import (
    missing_fields_mask,
    get_boolean_fields,
    conform_to_schema,
    decode_field_mask,
)
from ludomart.sources.pages import (
    AS_NAMES,
    AS_VARIANT,
    PAGE_KEY,
    as_fields,
    deduplicate_pages,
    explode_page_records,
    parse_pages,
    record_id,
)
from ludomart.storage.scratch import materialize

_FIELD_TYPE_SCHEMA = "struct<field_name: string, kind: string>"


def missing_fields(pages: DataFrame) -> DataFrame:
    """Return the expected fields missing from every record of a fetch; null values count as present."""
    expected = nested_lit(
        {e.name: e.expected_fields for e in ENTITIES}, "map<string, array<string>>"
    )[F.col("entity")]
    return (
        explode_page_records(parse_pages(pages, AS_NAMES))
        .where("record IS NOT NULL")
        .select(*PAGE_KEY, "pos", missing_fields_mask(expected).alias("absent"))
        .groupBy("entity", "fetch_id")
        .agg(
            F.count_distinct("page_no", "pos").alias("record_count"),
            F.bit_and("absent").alias("absent"),
        )
        .select(
            "entity",
            "fetch_id",
            F.explode(decode_field_mask(expected, F.col("absent"))).alias("field_name"),
            "record_count",
        )
    )


def find_type_violations(pages: DataFrame, entity: Entity) -> DataFrame:
    """Return each value in the entity's records that cannot be cast to its column type, with its location."""
    field_types = {
        field.source: field.type for field in entity.fields if field.type != "string"
    }
    entity_pages = pages.where(F.col("entity") == entity.name)
    records = explode_page_records(
        parse_pages(
            entity_pages,
            as_fields(get_boolean_fields(field_types), only=tuple(field_types)),
        )
    )
    return (
        conform_to_schema(records, field_types)
        .select("fetch_id", "page_no", "pos", F.inline_outer("violations"))
        .where(F.col("field_name").isNotNull())
        .distinct()
    )


def find_key_violations(pages: DataFrame) -> DataFrame:
    """Return the duplicate and null record ids in each fetch, with their record counts."""
    ids = (
        explode_page_records(parse_pages(pages))
        .select(*PAGE_KEY, "pos", record_id(F.col("record")).alias("record_id"))
        .distinct()
    )
    return merge.key_violations(ids, ["entity", "fetch_id", "record_id"]).select(
        "entity",
        "fetch_id",
        F.when(F.col("record_id").isNull(), NULL_KEY)
        .otherwise(REPEATED_KEY)
        .alias("violation"),
        "record_id",
        F.col("row_count").alias("record_count"),
    )


def audit_fetches(
    game_pages: DataFrame, max_pages: int | None = DEFAULT_PAGE_CAP
) -> DataFrame:
    """Report each fetch's stop page and reason, and its counts of records read, records missed and pages ignored."""
    parsed = parse_pages(game_pages, only=paging.is_within_page_cap(max_pages))
    page_metadata = materialize(parsed.drop("body", "results").distinct(), "page-facts")
    stop_pages = paging.find_stop_pages(
        page_metadata, ["fetch_id", "release_day"], max_pages
    )
    landed_counts = page_metadata.groupBy("fetch_id").agg(
        F.count_if(F.col("page_no") >= 1).alias("pages_landed"),
        F.max(F.when(F.col("page_no") == 1, F.col("listed_count"))).alias(
            "listed_count"
        ),
    )
    read_counts = (
        paging.filter_to_read_pages(page_metadata, stop_pages, ["fetch_id"])
        .groupBy("fetch_id")
        .agg(
            F.count("*").alias("pages_read"),
            F.sum("record_count").alias("records_read"),
        )
    )
    return (
        stop_pages.join(landed_counts, "fetch_id")
        .join(read_counts, "fetch_id", "left")
        .fillna(0, ["pages_read", "records_read"])
        .selectExpr(
            *stop_pages.columns,
            "records_read",
            "listed_count",
            "listed_count - records_read AS records_missed",
            "pages_landed - pages_read AS pages_ignored",
        )
    )


def profile_schema_drift(pages: DataFrame) -> DataFrame:
    """Profile each entity's top-level fields and JSON types, with frequency and first and last seen times."""
    entries = F.map_entries(variant_to_map(F.col("record")))
    field_types = F.transform(
        entries,
        lambda e: F.struct(
            e["key"].alias("field_name"), get_json_type(e["value"]).alias("kind")
        ),
    )
    # Append a null entry to each record so that the same pass also yields the total record count.
    is_total = F.col("field_name").isNull()
    total = F.max(F.when(is_total, F.col("record_count"))).over(
        Window.partitionBy("entity")
    )
    return (
        explode_page_records(parse_pages(deduplicate_pages(pages), AS_VARIANT))
        .select(
            "entity",
            "fetched_at",
            F.inline(F.array_append(field_types, F.lit(None).cast(_FIELD_TYPE_SCHEMA))),
        )
        .groupBy("entity", "field_name", "kind")
        .agg(
            F.count("*").alias("record_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("share", safe_divide("record_count", total))
        .where(~is_total)
        .select(
            "entity",
            "field_name",
            "kind",
            "record_count",
            "share",
            "first_seen",
            "last_seen",
        )
    )


def release_day_gaps(
    game_pages: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each run of consecutive days in the range for which no valid first page has landed."""
    pages_in_range = game_pages.where(F.col("release_day").between(first_day, last_day))
    fetched_days = (
        parse_pages(pages_in_range, only=F.col("page_no") == 1)
        .groupBy("release_day")
        .agg(
            F.bool_or("is_good").alias("is_covered"),
            F.count_distinct("fetch_id").alias("fetches"),
        )
    )
    # Gaps and islands: consecutive uncovered days share the same running count of covered days.
    # The unpartitioned window holds only one row per calendar day, regardless of the page count.
    gap_id = F.count_if(F.col("is_covered")).over(Window.orderBy("release_day"))
    return (
        build_date_spine(game_pages.sparkSession, first_day, last_day, "release_day")
        .join(fetched_days, "release_day", "left")
        .fillna({"is_covered": False, "fetches": 0})
        .withColumn("stretch", gap_id)
        .where(~F.col("is_covered"))
        .groupBy("stretch")
        .agg(
            F.min("release_day").alias("first_day"),
            F.max("release_day").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("fetches").alias("fetch_count"),
        )
        .drop("stretch")
    )


def find_unlisted_games(games: DataFrame, game_pages: DataFrame) -> DataFrame:
    """Return stored games that appear on no page even though their release day was fetched successfully."""
    listings = parse_pages(game_pages).select(
        "release_day",
        "fetch_id",
        "fetched_at",
        "is_good",
        F.transform("results", record_id).alias("ids"),
    )
    valid_listings = materialize(listings, "listed-ids").where("is_good")
    fetched_days = valid_listings.groupBy(F.col("release_day").alias("released")).agg(
        F.count_distinct("fetch_id").alias("fetch_count"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    listed_ids = valid_listings.select(F.explode("ids").alias("game_id")).distinct()
    return (
        games.join(fetched_days, "released")
        .join(listed_ids, "game_id", "left_anti")
        .select("game_id", "name", "released", "fetch_count", "last_fetched_at")
    )
