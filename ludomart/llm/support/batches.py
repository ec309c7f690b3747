"""Helpers for processing Arrow batches of text in bounded memory."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_CHUNK_BYTES = 2 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already configures it.

    Text processing uses many times the memory of its input, and Spark's default batch size is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def text_or_empty(column: str) -> Column:
    """Return the column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_chunks(texts: pa.Array, chunk_bytes: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about `chunk_bytes` bytes each, without splitting any text."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    starts = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1)]
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts.slice(start, end - start)


@dataclass(frozen=True)
class Parts:
    """Dictionary-encoded words or lines, in order: part i is `distinct[codes[i]]` and belongs to text `owners[i]`."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    @classmethod
    def words(cls, texts: pa.Array) -> "Parts":
        """Split texts on ASCII whitespace, lowercasing ASCII letters only."""
        return cls._of(pc.ascii_split_whitespace(pc.ascii_lower(texts)))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Parts":
        """Split texts into non-empty lines."""
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, lists: pa.Array) -> "Parts":
        parts = lists.flatten()
        non_empty = pc.greater(pc.binary_length(parts), 0)
        encoded = parts.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(lists).filter(non_empty).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices,
            np.bincount(text_indices, minlength=len(lists)),
        )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def list_array_to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert numeric lists to matrix rows, zero-padded to `width` (by default, the length of the longest list)."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    width = lengths.max(initial=0) if width is None else width
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
