"""Conform raw records to a schema by extracting, cleaning, casting and validating their fields.

Records are maps from field name to string value, stored in a column named `record`. `field_types`
maps field names to their target Spark types.
"""

from collections.abc import Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.functions.coercion import coerce, null_if_missing


def extract_fields(records_df: DataFrame, field_names: Iterable[str]) -> DataFrame:
    """Replace `record` with one string column per field, null where the field is missing."""
    return records_df.selectExpr(
        "* EXCEPT (record)", *(f"record['{name}'] AS `{name}`" for name in field_names)
    )


def normalize_missing_values(
    df: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Replace NaN and the exact string `NaT` with null in the given columns (all columns by default)."""
    column_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: _clean_column(name, column_types[name])
            for name in columns or column_types
        }
    )


def enforce_types(df: DataFrame, field_types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their target types and record failed casts in `violations`.

    `violations` is an array of `(field_name, raw_value)`, and the invalid values become null.
    Failed casts never raise, so a bad value affects only the batch that the caller assigns it to.
    """
    fields_to_cast = [name for name in field_types if field_types[name] != "string"]
    cast_df = df.withColumns(
        {
            f"_typed_{name}": _coerce_column(name, field_types[name])
            for name in fields_to_cast
        }
    )
    violations_sql = ", ".join(
        f"IF(`{name}` IS NOT NULL AND `_typed_{name}` IS NULL,"
        f" struct('{name}' AS field_name, `{name}` AS raw_value), NULL)"
        for name in fields_to_cast
    )
    return cast_df.selectExpr(
        *(
            f"`_typed_{name}` AS `{name}`" if name in fields_to_cast else f"`{name}`"
            for name in df.columns
        ),
        f"array_compact(array({violations_sql})) AS violations",
    )


def conform_to_schema(
    records_df: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Replace `record` with one cleaned, typed column per field and add `violations`."""
    return enforce_types(
        normalize_missing_values(extract_fields(records_df, field_types), field_types),
        field_types,
    )


def get_boolean_fields(field_types: Mapping[str, str]) -> tuple[str, ...]:
    """Return the boolean fields, where quoted and unquoted values must be distinguished. Numbers accept both."""
    return tuple(name for name in field_types if field_types[name] == "boolean")


def missing_fields_mask(expected_fields: Column) -> Column:
    """Return a bitmask of the names in the array `expected_fields` (at most 64) that are missing from the record.

    A field with an explicit null is not missing. The mask is null if the record is not an object.
    Aggregating with `bit_and` gives the fields that are missing from every record in a group.
    """

    def get_field_bit(name: Column) -> Column:
        return F.call_function(
            "shiftleft",
            F.expr("1L"),
            (F.array_position(expected_fields, name) - 1).cast("int"),
        )

    missing_fields = F.array_except(expected_fields, F.map_keys("record"))
    return F.aggregate(
        missing_fields,
        F.expr("0L"),
        lambda mask, name: mask.bitwiseOR(get_field_bit(name)),
    )


def decode_field_mask(expected_fields: Column, mask: Column) -> Column:
    """Decode a bitmask from `missing_fields_mask` into an array of field names."""
    return F.filter(expected_fields, lambda _, position: F.bit_get(mask, position) == 1)


# Cache these expressions: building one takes many JVM calls, and streaming needs them for every micro-batch.
@cache
def _clean_column(name: str, data_type: str) -> Column:
    return null_if_missing(F.col(name), data_type)


@cache
def _coerce_column(name: str, data_type: str) -> Column:
    return coerce(F.col(name), data_type)
