"""Register the models in the Spark catalog so that any session or tool can query them with SQL.

Each model is an external Parquet table pointing to a complete snapshot. Republishing only changes the
table location, so readers see either the old or the new rows, and a failure leaves the old ones in place.
As with any table, a session that has already read it needs `REFRESH TABLE` to see the change.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.session import run_concurrently
from ludomart.warehouse.build import MODELS
from ludomart.warehouse.layers import Warehouse


def register_tables(
    warehouse: Warehouse, namespaces: Mapping[str, str | None]
) -> dict[tuple[str, str], str]:
    """Register the current snapshot of all nineteen models as `<namespace>.<model>` and return the quoted names.

    `namespaces` maps each layer to a namespace. Values are trimmed; missing or blank ones use the session default.
    """
    spark = warehouse.spark
    # Write all snapshots before changing any table location.
    folders = run_concurrently(
        spark, (warehouse.table(*model).snapshot_folder for model in MODELS)
    )
    names = {}
    for layer, model in MODELS:
        namespace = _quote_identifier(
            (namespaces.get(layer) or "").strip() or spark.catalog.currentDatabase()
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}")
        names[layer, model] = f"{namespace}.{model}"
    run_concurrently(
        spark,
        (
            partial(_set_table_location, spark, names[model], folder)
            for model, folder in zip(MODELS, folders)
        ),
    )
    return names


def describe_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the data type, row count and null count for each column of each model."""

    def describe_table(model: str, df: DataFrame) -> DataFrame:
        stat_exprs = (
            f"struct('{name}' AS column_name, '{data_type}' AS data_type,"
            f" count(*) AS row_count, count(*) - count({name}) AS null_count)"
            for name, data_type in df.dtypes
        )
        stats = df.selectExpr(f"array({', '.join(stat_exprs)}) AS figures")
        return stats.select(F.lit(model).alias("model"), F.inline("figures"))

    return reduce(
        lambda left, right: left.union(right),
        (describe_table(*table) for table in tables.items()),
    )


def _set_table_location(spark: SparkSession, name: str, folder: str) -> None:
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, folder, "parquet")
        return
    # Dropping a managed table deletes its files, so never point a managed table at a snapshot.
    is_external = spark.catalog.getTable(name).tableType == "EXTERNAL"
    if not is_external or spark.table(name).dtypes != spark.read.parquet(folder).dtypes:
        raise ValueError(
            f"{name} is taken by a different table; drop it or choose another namespace"
        )
    location = folder.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
