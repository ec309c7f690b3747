"""Read entity tables over JDBC for replication into the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludomart.entities import Entity

DEFAULT_CONNECTIONS = 16


def read_entity(
    spark: SparkSession,
    url: str,
    entity: Entity,
    connections: int = DEFAULT_CONNECTIONS,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the entity's table in parallel, partitioned by key range, and cast it to the declared schema.

    `properties` are passed to the JDBC connection, for example `user` and `fetchsize`.
    """
    properties = dict(properties or {})
    bounds_query = f"(SELECT MIN({entity.key}) AS low, MAX({entity.key}) AS high FROM {entity.name}) key_range"
    min_key, max_key = spark.read.jdbc(url, bounds_query, properties=properties).first()
    df = spark.read.jdbc(
        url,
        entity.name,
        column=entity.key,
        lowerBound=min_key or 0,
        upperBound=max_key or 0,
        numPartitions=connections,
        properties=properties,
    )
    return df.select(
        *(
            F.col(field.name).cast(field.type).alias(field.name)
            for field in entity.fields
        )
    )
