"""Builders for small test datasets. All titles, URLs and responses are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ludomart.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(3,2)": pa.decimal128(3, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write one Parquet file with the given table's schema; missing columns are null."""
    columns = (column.split() for column in SCHEMAS[table].split(", "))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder`; omitted tables are empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_page(
    fetch_id: int,
    page_no: int,
    results,
    has_next: bool = False,
    hour: int = 0,
    **columns,
) -> dict:
    body = {
        "count": 100,
        "next": "https://catalog.example/next" if has_next else None,
        "results": results,
    }
    return {
        "fetch_id": fetch_id,
        "page_no": page_no,
        "release_day": date(2024, 1, 1),
        "fetched_at": datetime(2026, 1, 1, hour),
        "http_status": 200,
        "body": json.dumps(body),
        **columns,
    }


def make_game(game_id: int, rating: str | None = None, **columns) -> dict:
    """Build a game row. Lists of ids passed for the four link columns are serialized to their JSON format."""
    element_builders = {
        "genres": lambda id_: {"id": id_},
        "tags": lambda id_: {"id": id_},
        "platforms": lambda id_: {"platform": {"id": id_}},
        "stores": lambda id_: {"id": 7, "store": {"id": id_}},
    }
    for name, build_element in element_builders.items():
        if isinstance(columns.get(name), list):
            columns[name] = json.dumps([build_element(id_) for id_ in columns[name]])
    return {
        "game_id": game_id,
        "name": f"Game {game_id}",
        "rating": rating and Decimal(rating),
        **columns,
    }


def make_change(
    change_id: int, synced_at: str, game_id: int, rating: str | None = None, **columns
) -> dict:
    return {
        "change_id": change_id,
        "synced_at": datetime.fromisoformat(synced_at),
        **make_game(game_id, rating, **columns),
    }


def entries(key: str, *ids: int) -> list[dict]:
    return [{key: id_, "name": f"{key.removesuffix('_id')} {id_}"} for id_ in ids]


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema)


def with_write_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema that fails during the write job."""
    return df.repartition(2).where(F.assert_true(F.rand() < 0, "made to fail").isNull())
