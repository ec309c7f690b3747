"""Tests for column expressions. The malformed JSON in these tests is intentional and synthetic."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ludomart.functions.coercion import coerce
from ludomart.functions.json_values import integers_at, get_json_type, parse_json_strict
from ludomart.functions.keys import surrogate_key
from ludomart.functions.times import floor_to_minutes, seconds_between
from ludomart.operators.conform import normalize_missing_values
from tests.builders import make_df


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(input_df.select("value", expression.alias("result")).collect()) == cases


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (
            "int",
            {
                "-12": -12,
                "2147483647": 2**31 - 1,
                "2147483648": None,
                "1.0": None,
                " 1": None,
                "1\n": None,
            },
        ),
        (
            "bigint",
            {
                "5000000001": 5_000_000_001,
                "9223372036854775808": None,
                "": None,
                None: None,
            },
        ),
        (
            "decimal(3,2)",
            {"4.005": Decimal("4.01"), "-4.005": Decimal("-4.01"), "9.995": None},
        ),
        (
            "decimal(5,2)",
            {"999.994": Decimal("999.99"), "5E-3": Decimal("0.01"), "1000": None},
        ),
        ("decimal(5,2)", {"NaN": None, "1e999999999": None}),
        (
            "boolean",
            {"true": True, "false": False, "yes": None, "1": None, '"true"': None},
        ),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024": None,
                "2024-02-29T00": None,
            },
        ),
        (
            "timestamp_ntz",
            {
                "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
                "2026-03-08T02:30:00Z": None,
            },
        ),
    ],
)
def test_coerce_casts_only_well_formed_strings(spark, data_type, cases):
    assert_expression_results(spark, coerce(F.col("value"), data_type), cases)


def test_normalize_missing_values_nulls_only_nan_and_exact_sentinel(spark):
    df = make_df(
        spark,
        "text string, number double",
        [("NaT", math.nan), ("nat", math.inf), ("", 0.0)],
    )
    assert normalize_missing_values(df).collect() == [
        (None, None),
        ("nat", math.inf),
        ("", 0.0),
    ]


def test_parse_json_strict_requires_one_complete_value(spark):
    invalid = [
        "[1",
        "[1]]",
        "[1]}",
        "[1] x",
        "[1],[2]",
        "['1']",
        "[NaN]",
        '{"a":1}',
        "",
        "null",
        None,
    ]
    assert_expression_results(
        spark,
        parse_json_strict(F.col("value"), "array<string>"),
        {" [1] ": ["1"], **dict.fromkeys(invalid)},
    )


def test_integers_at_rejects_json_wrapper_injection(spark):
    suffixes = [
        '],"x":[1',
        ',"x":null',
        '},"x":{"y":1',
        '},"entries":{"y":[]',
        "}}",
        '],"closed":true}',
    ]
    assert_expression_results(
        spark,
        integers_at("value", ("id",)),
        {'[{"id":4}]' + suffix: [] for suffix in suffixes},
    )


def test_integers_at_extracts_ids_from_mixed_content(spark):
    cases = {
        '[{"store":{"id":4}},{"id":9,"store":{"id":"5"}},{"store":{"id":4}}]': [
            4,
            5,
            4,
        ],
        '[1,"x",null,[{"store":{"id":3}}],{"store":7},{"store":{"id":6}}]': [6],
        '[{"store":{"id":1.0}},{"store":{"id":true}},{"store":{"ID":2}},{"Store":{"id":2}}]': [],
        '{"store":{"id":4}}': [],
        None: [],
    }
    assert_expression_results(spark, integers_at("value", ("store", "id")), cases)


def test_get_json_type_identifies_each_type(spark):
    cases = {
        "null": "null",
        "true": "boolean",
        "1e3": "number",
        '"1"': "string",
        "[]": "array",
        "{}": "object",
    }
    assert_expression_results(spark, get_json_type(F.parse_json("value")), cases)


def test_surrogate_key_is_the_md5_of_the_id(spark):
    assert_expression_results(
        spark, surrogate_key("value"), {7: "8f14e45fceea167a5a36dedd4bea2543"}, "bigint"
    )


def test_surrogate_key_distinguishes_null_from_empty_string(spark):
    df = make_df(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    assert df.select(surrogate_key("a", "b")).distinct().count() == 4


def test_timestamp_ntz_functions_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 45, 1, 500000)
    midnight = F.expr("TIMESTAMP_NTZ '2026-03-08 00:00:00'")
    assert_expression_results(
        spark,
        floor_to_minutes(F.col("value"), 30),
        {dst_gap_time: datetime(2026, 3, 8, 2, 30)},
        "timestamp_ntz",
    )
    assert_expression_results(
        spark,
        seconds_between(midnight, F.col("value")),
        {dst_gap_time: 9901.5},
        "timestamp_ntz",
    )
