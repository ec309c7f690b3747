"""Flattening JSON objects of unknown shape into dotted paths."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.functions.json_values import (
    variant_to_map,
    is_object,
    get_json_type,
    variant_array_size,
    variant_to_text,
)

_FIELD_NODES_TYPE = "array<struct<field_path: string, value: variant>>"


def flatten_records(records: DataFrame) -> DataFrame:
    """Replace the variant `record` by one row per leaf field; a record that is no object gives none.

    Objects are descended to any depth and give no row themselves. Arrays are leaves. The new
    columns are `field_path`, `kind`, and `text_value`, `number_value` and `array_length`, of which
    only the one that suits the kind is set.
    """
    carried = [name for name in records.columns if name != "record"]
    value, kind = F.col("value"), F.col("kind")
    return (
        records.select(*carried, F.explode(variant_to_map(F.col("record"))))
        .select(*carried, F.inline(_extract_leaf_fields(F.col("key"), value)))
        .withColumn("kind", get_json_type(value))
        .select(
            *carried,
            "field_path",
            "kind",
            F.when(kind.isin("string", "boolean"), variant_to_text(value)).alias(
                "text_value"
            ),
            F.when(kind == "number", F.try_variant_get(value, "$", "double")).alias(
                "number_value"
            ),
            F.when(kind == "array", variant_array_size(value)).alias("array_length"),
        )
    )


def _extract_leaf_fields(name: Column, value: Column) -> Column:
    """The leaves at or below one field. Objects are opened within the row, so depth costs no job."""
    field = F.array(F.struct(name, value)).cast(_FIELD_NODES_TYPE)
    # No value is deeper than its schema has objects; spare steps find nothing left to open.
    steps = F.array_repeat(
        F.lit(0), F.regexp_count(F.schema_of_variant(value), F.lit("OBJECT<"))
    )
    opened = F.aggregate(
        steps, field, lambda nodes, _: F.flatten(F.transform(nodes, _open))
    )
    return F.when(is_object(value), opened).otherwise(field)


def _open(node: Column) -> Column:
    """The fields of a node that is an object, or else the node itself."""

    def child(entry: Column) -> Column:
        return F.struct(
            F.concat(node["field_path"], F.lit("."), entry["key"]), entry["value"]
        )

    return F.coalesce(
        F.transform(F.map_entries(variant_to_map(node["value"])), child).cast(
            _FIELD_NODES_TYPE
        ),
        F.array(node),
    )
