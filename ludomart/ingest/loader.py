"""Loading landed pages into the operational store.

Each fetch is loaded in full or not at all, and a rejected fetch never blocks the others. All fetches
are processed together in three passes. The first parses and casts every record once, without a
shuffle, and stages it in scratch storage. The second validates each fetch using a few narrow columns
of the staged data. The third upserts the latest accepted record for each key.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.entities import (
    ENTITIES,
    FETCH_ORDER,
    GAMES,
    LOOKUPS,
    TAGS,
    Entity,
    Field,
    build_alias_exprs,
)
from ludomart.functions.expressions import nested_lit
from ludomart.ingest.store import COMPACT_COLUMNS, OperationalStore
from ludomart.operators import paging
from ludomart.operators.conform import (
    missing_fields_mask,
    get_boolean_fields,
    conform_to_schema,
    decode_field_mask,
)
from ludomart.session import run_concurrently
from ludomart.sources.pages import (
    FETCH_KEY,
    as_fields,
    explode_page_records,
    parse_pages,
)
from ludomart.storage.scratch import materialize, scratch_scope

log = logging.getLogger(__name__)

DEFAULT_PAGE_CAP = 20
COMPACT_PAGE_CAP = 5

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
BAD_VALUE = "bad_value"


@dataclass(frozen=True)
class Load:
    """Configuration of what a load reads and writes. `name` identifies its fetch log.

    Entities in the same load must use the same type for source fields with the same name. An entity
    without an entry in `page_caps` has no page limit. If `columns` is set, only those columns are
    validated and written, and the table's other columns keep their values.
    """

    name: str
    entities: tuple[Entity, ...]
    page_caps: Mapping[str, int | None] = field(default_factory=dict)
    stop_at_empty_page: bool = True
    columns: tuple[str, ...] | None = None

    @classmethod
    def of(cls, entity: Entity, max_pages: int | None = None) -> "Load":
        """Create a load for all columns of a single entity."""
        return cls(entity.name, (entity,), {entity.name: max_pages})

    def capped_at(self, max_pages: int | None) -> "Load":
        """Return a copy with every entry in `page_caps` set to `max_pages`; None removes the limit."""
        return replace(self, page_caps=dict.fromkeys(self.page_caps, max_pages))

    def fields(self, entity: Entity) -> list[Field]:
        """Return the entity's fields that this load writes."""
        return [
            f for f in entity.fields if self.columns is None or f.name in self.columns
        ]

    def page_cap(self) -> Column:
        """Return the last page to read for each row's entity, or null if there is no limit."""
        return nested_lit(dict(self.page_caps), "map<string, int>")[F.col("entity")]

    def expected_fields(self) -> Column:
        """Return the expected source field names for each row's entity."""
        fields_by_entity = {
            entity.name: (
                entity.expected_fields
                if self.columns is None
                else [f.source for f in self.fields(entity)]
            )
            for entity in self.entities
        }
        return nested_lit(fields_by_entity, "map<string, array<string>>")[
            F.col("entity")
        ]


GAMES_LOAD = Load.of(GAMES, DEFAULT_PAGE_CAP)
LOOKUPS_LOAD = Load("lookups", LOOKUPS, {TAGS.name: DEFAULT_PAGE_CAP})
ALL_ENTITIES_LOAD = Load(
    "everything", ENTITIES, {**GAMES_LOAD.page_caps, **LOOKUPS_LOAD.page_caps}
)
COMPACT_GAMES_LOAD = Load(
    "games_compact",
    (GAMES,),
    {GAMES.name: COMPACT_PAGE_CAP},
    stop_at_empty_page=False,
    columns=COMPACT_COLUMNS,
)


def load_pages(
    pages: DataFrame,
    load: Load,
    store: OperationalStore,
    initial: Mapping[Entity, DataFrame] | None = None,
) -> DataFrame:
    """Upsert the records of all valid fetches in `pages`, which must contain complete fetches.

    Missing tables are created first, seeded from `initial` if given. The load is idempotent.
    Returns the results of `validate_fetches`. These are also written to the load's fetch log,
    where they become visible only after the records have been upserted.
    """

    def upsert_accepted(validation_results: DataFrame) -> None:
        entities_to_load = _report_validation_results(validation_results)
        accepted = {
            e: select_accepted_records(staged, validation_results, load, e)
            for e in load.entities
            if e.name in entities_to_load
        }
        run_concurrently(
            spark, (partial(store.upsert, *item) for item in accepted.items())
        )

    spark = pages.sparkSession
    create_tasks = [
        partial(store.create_if_absent, entity, (initial or {}).get(entity))
        for entity in load.entities
    ]
    with scratch_scope(spark):
        staged, *_ = run_concurrently(
            spark, [partial(stage_records, pages, load), *create_tasks]
        )
        return store.fetch_log(load.name).delete_insert(
            validate_fetches(staged, load), audit=upsert_accepted
        )


def stage_records(pages: DataFrame, load: Load) -> DataFrame:
    """Stage one typed row per record in scratch storage, plus a row with null `pos` per page without records."""
    field_types = {
        f.source: f.type for entity in load.entities for f in load.fields(entity)
    }
    entity_pages = pages.where(
        F.col("entity").isin([entity.name for entity in load.entities])
    )
    if "release_day" not in pages.columns:
        entity_pages = entity_pages.withColumn("release_day", F.lit(None).cast("date"))
    parsed = parse_pages(
        entity_pages,
        as_fields(get_boolean_fields(field_types)),
        only=paging.is_within_page_cap(load.page_cap()),
    )
    records = explode_page_records(parsed, keep_empty_pages=True)
    typed = conform_to_schema(
        records.withColumn("absent", missing_fields_mask(load.expected_fields())),
        field_types,
    )
    return materialize(typed, "staged-records")


def validate_fetches(staged: DataFrame, load: Load) -> DataFrame:
    """Validate the staged records and return one result row per fetch.

    Each row holds where the fetch stopped, the rejection reason in `failure` and `detail` (both null
    for a valid fetch), `records_loaded`, and the `missing_fields` absent from all of its records.
    """
    one_row_per_page = staged.where("pos IS NULL OR pos = 1")
    fetch_columns = [*FETCH_KEY, "fetched_at", "release_day"]
    stop_pages = paging.find_stop_pages(
        one_row_per_page, fetch_columns, load.page_cap(), load.stop_at_empty_page
    )
    stop_pages = materialize(stop_pages, "fetch-ends")

    # Duplicate pages repeat an id at the same position, so only a true duplicate key has distinct positions.
    position = F.expr("shiftleft(bigint(page_no), 32) + pos")
    record_checks = (
        paging.filter_to_read_pages(
            staged.where("pos IS NOT NULL"), stop_pages, FETCH_KEY
        )
        .groupBy(*FETCH_KEY, "id", F.get("violations.field_name", 0).alias("bad_field"))
        .agg(
            (F.min(position) < F.max(position)).alias("repeats"),
            F.bit_and("absent").alias("absent"),
        )
        .groupBy(*FETCH_KEY)
        .agg(
            F.count("*").alias("ids"),
            F.expr("bool_or(id IS NULL) AS lacks_id"),
            F.expr("min(id) FILTER (WHERE repeats) AS repeated_id"),
            F.min("bad_field").alias("bad_field"),
            F.bit_and("absent").alias("absent"),
        )
    )

    failure_sql = f"""CASE
        WHEN stop_reason = '{paging.BAD_PAGE}' THEN array('{paging.BAD_PAGE}', 'page ' || stop_page)
        WHEN bad_field IS NOT NULL THEN array('{BAD_VALUE}', 'field ' || bad_field)
        WHEN lacks_id THEN array('{NULL_KEY}', 'field id')
        WHEN repeated_id IS NOT NULL THEN array('{REPEATED_KEY}', 'id ' || repeated_id) END"""
    validated = stop_pages.join(record_checks, list(FETCH_KEY), "left").withColumn(
        "verdict", F.expr(failure_sql)
    )
    return validated.select(
        *stop_pages.columns,
        F.expr("verdict[0] AS failure"),
        F.expr("verdict[1] AS detail"),
        F.expr("IF(verdict IS NULL, coalesce(ids, 0), 0) AS records_loaded"),
        decode_field_mask(load.expected_fields(), F.col("absent")).alias(
            "missing_fields"
        ),
    )


def select_accepted_records(
    staged: DataFrame, validation_results: DataFrame, load: Load, entity: Entity
) -> DataFrame:
    """Return the records read by the entity's accepted fetches, with target column names and duplicates kept."""
    records = staged.where((F.col("entity") == entity.name) & F.col("pos").isNotNull())
    accepted = paging.filter_to_read_pages(
        records, validation_results.where("failure IS NULL"), FETCH_KEY
    )
    return accepted.selectExpr(*build_alias_exprs(load.fields(entity)), *FETCH_ORDER)


def _report_validation_results(validation_results: DataFrame) -> set[str]:
    """Log one warning per entity and issue type, and return the names of entities with records to load.

    Per-fetch details are available in the fetch log.
    """
    has_records_status = "bring records"
    statuses = F.array(
        F.when(F.col("records_loaded") > 0, has_records_status),
        F.concat(F.lit("were rejected for "), "failure"),
        F.when(
            F.col("stop_reason") == paging.PAGE_CAP,
            F.concat(F.lit("were cut off after page "), "stop_page"),
        ),
    )
    missing_field_statuses = F.transform(
        "missing_fields",
        lambda name: F.concat(F.lit("have no record with field "), name),
    )
    counts = (
        validation_results.select(
            "entity",
            "fetch_id",
            F.explode(F.array_compact(F.concat(statuses, missing_field_statuses))),
        )
        .groupBy("entity", "col")
        .agg(F.count("*"), F.min("fetch_id"))
        .collect()
    )
    for entity, status, fetch_count, example_fetch_id in sorted(counts):
        if status != has_records_status:
            log.warning(
                "%d fetches of %s %s, such as fetch %d",
                fetch_count,
                entity,
                status,
                example_fetch_id,
            )
    return {entity for entity, status, _, _ in counts if status == has_records_status}
