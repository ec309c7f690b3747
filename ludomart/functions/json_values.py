"""Helpers for parsing untrusted JSON text. Malformed or mistyped input yields null instead of raising."""

import secrets
from functools import cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludomart.functions.coercion import coerce
from ludomart.functions.expressions import let, coalesce_array

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_OPENING_KEY = secrets.token_hex(8)
_CLOSING_KEY = secrets.token_hex(8)


def parse_json_strict(text: Column, data_type: str) -> Column:
    """Parse `text` as `data_type`, or return null unless it is exactly one valid JSON value of that type.

    Spark's parsers ignore trailing content and return partial results for malformed input.
    To detect both, the text is wrapped as the first value of a two-entry map with random keys.
    Input that ends the value early or closes the map produces a different set of keys.
    """
    wrapped = F.concat(
        F.lit(f'{{"entries":{{"{_OPENING_KEY}":'),
        text,
        F.lit(f',"{_CLOSING_KEY}":null}}}}'),
    )
    expected_keys = F.array(F.lit(_OPENING_KEY), F.lit(_CLOSING_KEY))

    def unwrap(parsed: Column) -> Column:
        entries = parsed["entries"]
        return F.when(
            parsed["error"].isNull() & (F.map_keys(entries) == expected_keys),
            F.map_values(entries)[0],
        )

    return let(
        F.from_json(
            wrapped,
            f"entries map<string, {data_type}>, error string",
            _STRICT_JSON_OPTIONS,
        ),
        unwrap,
    )


def variant_to_map(value: Column) -> Column:
    """Convert a variant object to a map of field name to variant; null for any other type."""
    return F.try_variant_get(value, "$", "map<string, variant>")


def variant_to_array(value: Column) -> Column:
    """Convert a variant array to an array of variants; null for any other type."""
    return F.try_variant_get(value, "$", "array<variant>")


def variant_array_size(value: Column) -> Column:
    """Return the size of a variant array without copying its elements; null for any other type."""
    return F.array_size(F.try_variant_get(value, "$", "array<struct<>>"))


def is_object(value: Column) -> Column:
    """Return whether a variant is a JSON object."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def get_json_type(value: Column) -> Column:
    """Return the JSON type of a variant: `null`, `boolean`, `number`, `string`, `array` or `object`."""
    scalar_types = F.expr(
        "map('VOID', 'null', 'BOOLEAN', 'boolean', 'STRING', 'string')"
    )
    # Check for objects and arrays first, because `schema_of_variant` would traverse all their contents.
    return (
        F.when(value.isNull(), "null")
        .when(is_object(value), "object")
        .when(variant_array_size(value).isNotNull(), "array")
        .otherwise(
            F.coalesce(scalar_types[F.schema_of_variant(value)], F.lit("number"))
        )
    )


def variant_to_text(value: Column) -> Column:
    """Convert a variant to text: strings are decoded, JSON null becomes null, and other values become JSON."""
    return F.try_variant_get(value, "$", "string")


def get_variant_string(value: Column) -> Column:
    """Return the decoded value of a variant string; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", variant_to_text(value))


def variant_to_long(value: Column) -> Column:
    """Convert a variant holding a quoted or unquoted 64-bit integer to bigint; null for anything else."""
    return F.when(
        F.schema_of_variant(value).isin("BIGINT", "STRING"),
        coerce(variant_to_text(value), "bigint"),
    )


@cache
def integers_at(column: str, path: tuple[str, ...]) -> Column:
    """Extract the integer at `path` from each element of a JSON array column, keeping order and duplicates.

    Elements without an integer there are skipped, and non-array input yields an empty array. Arrays
    matching the expected schema take a fast path that skips all other fields. The rest, such as
    those with a quoted id or a number among the objects, fall back to slower variant parsing.
    """
    text = F.col(column)
    element_type = reduce(
        lambda inner, name: f"struct<{name}: {inner}>", reversed(path), "bigint"
    )
    fast_path = reduce(
        lambda values, name: values[name],
        path,
        parse_json_strict(text, f"array<{element_type}>"),
    )
    fallback = F.transform(
        parse_json_strict(text, "array<variant>"),
        lambda element: variant_to_long(
            F.try_variant_get(element, "$." + ".".join(path), "variant")
        ),
    )
    return coalesce_array(F.array_compact(F.coalesce(fast_path, fallback)))
