"""Scratch space in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ludomart.session import get_full_parallelism, is_local
from ludomart.storage.files import HadoopFileSystem

_PARTITIONS_PER_SUMMARY_FILE = 32

_scoped_paths: ContextVar[list[str]] = ContextVar("written_in_scope")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access and that survives executor loss."""
    return (
        f"{_get_scratch_root(spark).rstrip('/')}/ludomart/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to scratch space and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream reads benefit from
    column pruning, and Spark chooses broadcast joins based on the actual file sizes.
    """
    return _write_and_read(df, new_scoped_folder(df.sparkSession, prefix))


def materialize_summary(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a result much smaller than its input, coalescing to fewer files while still using every core."""
    spark = df.sparkSession
    num_files = max(
        spark.sparkContext.defaultParallelism,
        get_full_parallelism(spark) // _PARTITIONS_PER_SUMMARY_FILE,
    )
    return materialize(df.coalesce(num_files), prefix)


def materialize_result(
    spark: SparkSession, prefix: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete the intermediate scratch tables it wrote."""
    path = new_scoped_folder(spark, prefix)
    with scratch_scope(spark):
        return _write_and_read(compute(), path)


def new_scoped_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is deleted when the enclosing `scratch_scope`, if any, exits."""
    path = new_scratch_folder(spark, prefix)
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders that `new_scoped_folder` allocated within this scope.

    Use this for work that publishes all its results, since a lazy DataFrame would still need those folders.
    """
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            HadoopFileSystem(spark, path).remove_folder(path)


def _write_and_read(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ludomart-"))
    return sc.getCheckpointDir()
