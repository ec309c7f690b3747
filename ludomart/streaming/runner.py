"""Read incoming files as a stream and pass each micro-batch to a batch writer."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ludomart.session import (
    SHUFFLE_PARTITIONS_KEY,
    changed_settings,
    get_full_parallelism,
)
from ludomart.storage.scratch import scratch_scope

BATCH_BYTES_PER_CORE = 256 << 20

# Use RocksDB because Spark's default state store keeps all state on the executor heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def default_batch_bytes(spark: SparkSession) -> int:
    """Return a micro-batch size in bytes that gives every core in the cluster a few tasks."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `folder` or any of its subfolders.

    A backlog is read in micro-batches of whole files, capped at `bytes_per_batch` unless a single file is larger.
    """
    bytes_per_batch = bytes_per_batch or default_batch_bytes(spark)
    # Moved files keep their original modification time, so raise maxFileAge to avoid skipping them.
    options = {
        "recursiveFileLookup": "true",
        "maxFileAge": "36500d",
        "maxBytesPerTrigger": bytes_per_batch,
    }
    return spark.readStream.schema(schema).options(**options).parquet(folder)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    checkpoint_path: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run `write_batch` on the new or updated rows of each micro-batch, resuming from `checkpoint_path`.

    With a `trigger_interval` such as `1 minute`, the query runs until stopped; otherwise it stops once it
    has caught up. Spark retries the last batch after a crash, so `write_batch` must be idempotent.
    A new query always uses the RocksDB state store, regardless of the session configuration.
    """

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(write_batch_with_cleanup)
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    num_partitions = min(
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), get_full_parallelism(spark)
    )
    # A query copies the session configuration at startup and keeps one state store per shuffle partition.
    with changed_settings(
        spark, {**_ROCKSDB_STATE_STORE_CONF, SHUFFLE_PARTITIONS_KEY: num_partitions}
    ):
        return writer.option("checkpointLocation", checkpoint_path).start()
