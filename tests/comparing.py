"""Helpers for comparing job output with reference SQL or expected rows."""

import json
import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from ludomart.plans.sql import expand_macros
from ludomart.sources.inputs import SCHEMAS


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Expand macros in `sql`, run it in DuckDB over `data_dir`, and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.execute(expand_macros(sql))
        return [column[0] for column in result.description], result.fetchall()


def collect_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return sort_rows(run_sql(sql, data_dir)[1])


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, any_json_spelling: bool = False
) -> None:
    """Assert that columns and rows, including duplicates, match the query. Doubles are compared with a tolerance."""
    columns, expected = run_sql(sql, data_dir)
    assert df.columns == columns
    actual = df.collect()
    if any_json_spelling:
        actual, expected = (
            [tuple(map(_normalize_json, row)) for row in rows]
            for rows in (actual, expected)
        )
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(columns, actual_row, expected_row)
            if not _values_match(a, b)
        }
        assert (
            not mismatches
        ), f"(got, wanted) {mismatches} in the row that starts {expected_row[:3]}"
    assert len(actual) == len(expected)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-13)
    return actual == expected and type(actual) is type(expected)


def _normalize_json(value):
    if isinstance(value, str) and value.startswith(("[", "{", '"')):
        try:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        except ValueError:
            return value
    return value
