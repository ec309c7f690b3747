"""Parse raw API responses of the form `{"count": n, "next": url or null, "results": [record, ...]}`.

Parsing dominates the cost of jobs that read pages, so each body is parsed once, directly into the
record format the job needs. The rare body that cannot be parsed losslessly this way, such as one with
a number among its records, falls back to a second parse as variants, which can represent any JSON.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.functions.coercion import coerce
from ludomart.functions.expressions import let, coalesce_array
from ludomart.functions.json_values import (
    variant_to_array,
    variant_to_map,
    variant_to_long,
    parse_json_strict,
    get_variant_string,
    variant_to_text,
)
from ludomart.operators.merge import get_latest_records

FETCH_KEY = ("entity", "fetch_id")
PAGE_KEY = (*FETCH_KEY, "page_no")
MIN_HTTP_ERROR_STATUS = 400


@dataclass(frozen=True)
class RecordFormat:
    """A parsed record's Spark `type`, and the `from_variant` function that converts a variant to it.

    When parsed as text, a JSON string loses its quotes and can be mistaken for another type. A body that
    contains any substring in `warning_signs` may hold such a string, so it falls back to variant parsing.
    The same applies to a body with a record for which `is_exact` is false.
    """

    type: str
    from_variant: Callable[[Column], Column]
    warning_signs: tuple[str, ...] = ()
    is_exact: Callable[[Column], Column] | None = None


# Parses only `id`, for `record_id`. Other fields are skipped, so this is also the fastest format for counting.
AS_ID = RecordFormat(
    "struct<id: string>",
    lambda record: F.struct(
        variant_to_long(F.try_variant_get(record, "$.id", "variant"))
        .cast("string")
        .alias("id")
    ),
)

# A map of field names with null values, or null if the record is not an object.
AS_NAMES = RecordFormat(
    "map<string, void>",
    lambda record: F.transform_values(
        variant_to_map(record), lambda _name, _value: F.lit(None)
    ),
)

AS_VARIANT = RecordFormat("variant", lambda record: record)

# JSON text, or null for a JSON null. Only a string that starts with a brace can be mistaken for an object.
AS_TEXT = RecordFormat(
    "string",
    lambda record: F.nullif(F.to_json(record), F.lit("null")),
    warning_signs=('"{', "\\u007"),
    is_exact=lambda text: text.isNull() | text.startswith("{"),
)


@cache
def as_fields(
    booleans: tuple[str, ...] = (), only: tuple[str, ...] = ()
) -> RecordFormat:
    """Return a format that maps field names to text, with nested values as JSON and non-object records as null.

    In the fields listed in `booleans`, a quoted `"true"` or `"false"` keeps its quotes. If `only` is
    given, records are parsed into a struct of those fields instead of a map, and other fields are skipped.
    """

    def field_to_text(name: Column, value: Column) -> Column:
        is_quoted_boolean = name.isin(list(booleans)) & get_variant_string(value).isin(
            "true", "false"
        )
        # Variants drop the fractional part of 2.0. Restore it so this path does not treat it as an integer either.
        is_decimal = F.schema_of_variant(value).startswith("DECIMAL")
        is_whole_decimal = (
            is_decimal & coerce(variant_to_text(value), "bigint").isNotNull()
        )
        return (
            F.when(is_quoted_boolean, F.to_json(value))
            .when(is_whole_decimal, F.concat(variant_to_text(value), F.lit(".0")))
            .otherwise(variant_to_text(value))
        )

    def to_field_map(record: Column) -> Column:
        return F.transform_values(variant_to_map(record), field_to_text)

    def to_field_struct(record: Column) -> Column:
        return let(
            to_field_map(record),
            lambda fields: F.struct(*(fields[name].alias(name) for name in only)),
        )

    # The last two markers match Unicode escapes that could encode a letter of "true" or "false".
    fallback_markers = ('true"', 'false"', "\\u006", "\\u007") if booleans else ()
    if only:
        return RecordFormat(
            f"struct<{', '.join(f'{name}: string' for name in only)}>",
            to_field_struct,
            fallback_markers,
        )
    return RecordFormat("map<string, string>", to_field_map, fallback_markers)


def deduplicate_pages(pages_df: DataFrame) -> DataFrame:
    """Return the most recently fetched row for each page key.

    This shuffles the response bodies. Jobs that reduce pages to a few columns should deduplicate
    after that projection instead.
    """
    return get_latest_records(pages_df, PAGE_KEY, ["fetched_at"])


def parse_pages(
    pages_df: DataFrame, form: RecordFormat = AS_ID, only: Column | None = None
) -> DataFrame:
    """Add `is_good`, `has_next`, `listed_count`, `record_count` and `results` to raw pages.

    A page is valid (`is_good`) if it has a non-error status and its body is one complete JSON object; the
    other new columns are null for invalid pages. `results` holds the records in the format `form`, and is
    empty if the response has no such array. Pages that fail the `only` condition are invalid and not parsed.

    Spark re-evaluates the parse for every filter on these columns, so use conditional aggregation or
    `explode_page_records` instead of filtering.
    """
    should_parse = F.col("http_status") < MIN_HTTP_ERROR_STATUS
    if only is not None:
        should_parse &= only
    return (
        pages_df.withColumn("_page", F.when(should_parse, _parse_envelope(form)))
        .withColumns(_page_metadata_columns())
        .drop("_page")
    )


def explode_page_records(
    parsed_df: DataFrame, keep_empty_pages: bool = False
) -> DataFrame:
    """Explode `results` into one row per `record`, with its 1-based position in `pos`.

    With `keep_empty_pages`, an invalid or empty page produces one row in which both columns are null.
    """
    exploded_df = parsed_df.selectExpr(
        "*", "posexplode_outer(results) AS (pos, record)"
    ).drop("body", "results")
    return (
        exploded_df if keep_empty_pages else exploded_df.where("pos IS NOT NULL")
    ).withColumn("pos", F.expr("pos + 1"))


def record_id(record: Column) -> Column:
    """Return the `id` of an `AS_ID` or `as_fields` record if it is an integer, quoted or not."""
    return coerce(record["id"], "bigint")


@cache
def _parse_envelope(form: RecordFormat) -> Column:
    body = F.col("body")
    schema_template = "struct<count: variant, next: variant, results: {}>"
    direct_parse = parse_json_strict(
        body, schema_template.format(f"array<{form.type}>")
    )
    if form.warning_signs:
        direct_parse = F.when(
            ~reduce(or_, map(body.contains, form.warning_signs)), direct_parse
        )
    if form.is_exact:
        direct_parse = let(
            direct_parse,
            lambda page: F.when(F.forall(page["results"], form.is_exact), page),
        )
    variant_fallback = let(
        parse_json_strict(body, schema_template.format("variant")),
        lambda page: page.withField(
            "results", F.transform(variant_to_array(page["results"]), form.from_variant)
        ),
    )
    return F.coalesce(direct_parse, variant_fallback)


@cache
def _page_metadata_columns() -> dict[str, Column]:
    page = F.col("_page")
    is_good = page.isNotNull()
    results = F.when(is_good, coalesce_array(page["results"]))
    return {
        "is_good": is_good,
        "has_next": F.when(
            is_good, F.coalesce(get_variant_string(page["next"]) != "", F.lit(False))
        ),
        "listed_count": variant_to_long(page["count"]),
        "record_count": F.array_size(results),
        "results": results,
    }
