"""Replay stored tables through a streaming job to rebuild its tables and state from historical data."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ludomart.session import run_concurrently
from ludomart.storage.files import HadoopFileSystem
from ludomart.storage.scratch import new_scoped_folder, scratch_scope
from ludomart.streaming.runner import default_batch_bytes, read_parquet_stream

NUM_DELIVERIES = 3


def replay(
    dfs: Sequence[DataFrame],
    partition_key: str,
    start_query: Callable[..., StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay every row of `dfs`, unchanged, through `start_query`, which takes one stream per DataFrame.

    Rows are hash-partitioned into deliveries by `partition_key`, so they arrive out of order but rows
    with the same key arrive together. After each delivery the query is started, resumes from its
    checkpoint, and stops once it has caught up. The staged copy is deleted afterwards.
    """
    with scratch_scope(dfs[0].sparkSession):
        _replay_deliveries(dfs, partition_key, start_query, num_deliveries)


def replay_folder(
    df: DataFrame,
    folder: str,
    partition_key: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = NUM_DELIVERIES,
) -> None:
    """Replay `df`, a projection of the Parquet data in `folder`, through `start_query` in arbitrary order.

    Files are streamed in place. With fewer than `num_batches` files, rows are first partitioned by `partition_key`.
    """
    spark = df.sparkSession
    if len(df.inputFiles()) < num_batches:
        replay([df], partition_key, start_query, num_batches)
        return
    bytes_per_batch = min(
        HadoopFileSystem(spark, folder).size(folder) // num_batches,
        default_batch_bytes(spark),
    )
    start_query(
        read_parquet_stream(spark, folder, df.schema, bytes_per_batch)
    ).awaitTermination()


def _replay_deliveries(
    dfs: Sequence[DataFrame],
    partition_key: str,
    start_query: Callable[..., StreamingQuery],
    num_deliveries: int,
) -> None:
    spark = dfs[0].sparkSession
    folders = [new_scoped_folder(spark, "replay") for _ in dfs]
    fs = HadoopFileSystem(spark, folders[0])

    def stage_deliveries(df: DataFrame, folder: str) -> DataFrame:
        fs.make_folder(f"{folder}/inbox")
        partitioned_df = df.withColumn(
            "delivery", F.pmod(F.xxhash64(partition_key), F.lit(num_deliveries))
        )
        partitioned_df.write.partitionBy("delivery").parquet(f"{folder}/waiting")
        if not any(
            name.startswith("delivery=") for name in fs.names(f"{folder}/waiting")
        ):
            # For empty input, write an empty file so that the query still runs and creates its tables.
            df.write.parquet(f"{folder}/inbox/empty")
        return read_parquet_stream(spark, f"{folder}/inbox", df.schema)

    streams = run_concurrently(
        spark, (partial(stage_deliveries, *pair) for pair in zip(dfs, folders))
    )
    for delivery in range(num_deliveries):
        for folder in folders:
            if fs.exists(f"{folder}/waiting/delivery={delivery}"):
                fs.rename(
                    f"{folder}/waiting/delivery={delivery}",
                    f"{folder}/inbox/{delivery}",
                )
        start_query(*streams).awaitTermination()
