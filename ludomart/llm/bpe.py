"""Byte-level byte-pair encoding (BPE) and decoding with a given rank table.

Texts are pre-tokenized into pieces. The distinct pieces of a batch are bucketed by length, and each
bucket becomes a padded matrix of token ids. At each step, every row merges its leftmost lowest-rank pair,
looked up in a hash table; the matrix then shrinks by one column and finished rows are removed.
"""

import base64
import heapq
import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludomart.llm.pieces import build_character_class_table, pretokenize
from ludomart.llm.support.batches import (
    to_list_array,
    iter_chunks,
    limit_batch_bytes,
    text_or_empty,
)

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"

# Matrix merging takes one step per merge and is quadratic in the width, so longer pieces use a heap.
_BUCKET_WIDTHS = (4, 6, 8, 12, 16, 24, 32, 64, 128, 256, 512, 1024)
_NO_MERGE = np.iinfo(np.int32).max
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class MergeRankTable:
    """An open-addressing hash table mapping a pair of token ids to the rank of the merged token."""

    def __init__(self, left_ids: np.ndarray, right_ids: np.ndarray, ranks: np.ndarray):
        self._bits = (3 * len(ranks) + 1).bit_length()
        self._keys = np.full(1 << self._bits, -1, np.int64)
        self._ranks = np.full(1 << self._bits, _NO_MERGE, np.int32)
        keys, slots = self._keys_and_slots(left_ids, right_ids)
        while len(keys):
            is_free = self._keys[slots] < 0
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def look_up(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        keys, slots = self._keys_and_slots(left_ids.ravel(), right_ids.ravel())
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[(stored_keys != keys[pending]) & (stored_keys >= 0)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left_ids.shape)

    def as_dict(self) -> dict[int, int]:
        """Return the ranks keyed by `left_id << 32 | right_id`."""
        occupied = self._keys >= 0
        return dict(zip(self._keys[occupied].tolist(), self._ranks[occupied].tolist()))

    def _keys_and_slots(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left_ids.astype(np.int64) << 32 | right_ids
        return keys, (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)


class Tokenizer:
    """A byte-level BPE tokenizer in which a token's id is its rank. There are no special tokens."""

    def __init__(self, tokens: Sequence[bytes | None]):
        """`tokens` must be in rank order, with None for unused ids, and include all 256 single bytes."""
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = MergeRankTable(*np.array(merges, np.int32).reshape(-1, 3).T)
        self._padding = len(tokens)
        self._kinds = build_character_class_table()

    @classmethod
    def read(cls, path: str | None = None) -> "Tokenizer":
        """Load a file with one base64 token and rank per line; defaults to `DEFAULT_RANKS_FILE` in $TOKENIZER_DIR."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
        )
        lines = (line.split() for line in file.read_bytes().splitlines() if line)
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        return pa.concat_arrays(
            [self._encode_chunk(chunk) for chunk in iter_chunks(texts)]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if the list is null or contains a null or unknown id."""
        ids = id_lists.flatten()
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        return pc.if_else(
            id_lists.is_valid(),
            pc.binary_join(to_list_array(tokens, lengths), b""),
            None,
        )

    def _encode_chunk(self, texts: pa.Array) -> pa.ListArray:
        pieces = pretokenize(texts, self._kinds)
        encoded = pieces.flatten().dictionary_encode()
        ids_by_piece = self._encode_pieces(encoded.dictionary).take(encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(pieces.offsets), ids_by_piece.values
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. An exact vocabulary match is used as is, even if merging would give other ids."""
        vocab_ids = pc.index_in(pieces, value_set=self._tokens).fill_null(-1).to_numpy()
        buckets = np.where(
            vocab_ids >= 0,
            -1,
            np.searchsorted(_BUCKET_WIDTHS, pc.binary_length(pieces).to_numpy()),
        )
        results = [
            to_list_array(
                vocab_ids[vocab_ids >= 0],
                np.ones(np.count_nonzero(vocab_ids >= 0), int),
            )
        ]
        for bucket in np.unique(buckets[buckets >= 0]):
            merge_fn = (
                self._merge_in_matrix
                if bucket < len(_BUCKET_WIDTHS)
                else self._merge_by_heap
            )
            results.append(merge_fn(pieces.filter(buckets == bucket)))
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(buckets, kind="stable"))
        )

    def _merge_in_matrix(self, pieces: pa.Array) -> pa.ListArray:
        lengths = pc.binary_length(pieces).to_numpy()
        # The last column is always padding, so the neighbors of a merged pair need no bounds check.
        ids = np.full((len(pieces), lengths.max() + 1), self._padding, np.int32)
        piece_bytes = np.frombuffer(pieces.buffers()[2], np.uint8, lengths.sum())
        ids[np.arange(ids.shape[1]) < lengths[:, None]] = self._byte_ids[piece_bytes]
        ranks = self._pairs.look_up(ids, np.roll(ids, -1, axis=1))
        result = np.full_like(ids, self._padding)
        row_ids = np.arange(len(ids))
        while len(row_ids):
            pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(pos)), pos]
            active = merged != _NO_MERGE
            result[row_ids[~active], : ids.shape[1]] = ids[~active]
            row_ids = row_ids[active]
            ids = ids[active]
            ranks = ranks[active]
            pos = pos[active]
            merged = merged[active]

            shift_mask = np.arange(ids.shape[1] - 1) > pos[:, None]
            ids = np.where(shift_mask, ids[:, 1:], ids[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            rows = np.arange(len(pos))
            ids[rows, pos] = merged
            ranks[rows, pos] = self._pairs.look_up(merged, ids[rows, pos + 1])
            ranks[rows, pos - 1] = self._pairs.look_up(ids[rows, pos - 1], merged)
        token_mask = result != self._padding
        return to_list_array(result[token_mask], token_mask.sum(axis=1))

    def _merge_by_heap(self, pieces: pa.Array) -> pa.ListArray:
        ranks = self._pairs.as_dict()
        rows = (
            self._byte_ids[np.frombuffer(piece, np.uint8)].tolist()
            for piece in pieces.to_pylist()
        )
        return pa.array(
            [_merge_long_piece(row, ranks, self._padding) for row in rows],
            pa.list_(pa.int32()),
        )


def encode_texts(
    df: DataFrame,
    tokenizer: Tokenizer,
    text_col: str = "text",
    output_col: str = "token_ids",
    verify: bool = False,
) -> DataFrame:
    """Add or replace `output_col` with the token ids of each text, without truncation or a shuffle.

    With `verify`, the ids are immediately decoded, and the job fails if they do not round-trip to the text.

    Null or empty text yields an empty array. Ties between pairs are broken by merging the leftmost first.
    Rows are encoded independently, so duplicates are preserved and empty input gives empty output.
    """

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts)
        if verify and not tokenizer.decode(ids).equals(texts.cast(pa.binary())):
            raise ValueError("some token ids do not decode to their text")
        return ids

    limit_batch_bytes(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not inline it and re-encode the text for each use of the ids.
    return df.withColumn(
        output_col, token_ids.asNondeterministic()(text_or_empty(text_col))
    )


def decode_tokens(
    df: DataFrame,
    tokenizer: Tokenizer,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the decoded bytes of each id array; null if the array is null or contains a null or unknown id."""

    @F.arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    limit_batch_bytes(df.sparkSession)
    return df.withColumn(output_col, decoded(ids_col))


def pack_token_ids(ids: Column | str) -> Column:
    """Serialize an id array as little-endian unsigned 32-bit integers, the format used by token files."""

    @F.arrow_udf("binary")
    def packed(id_lists: pa.Array) -> pa.Array:
        rows = (
            row.values.to_numpy().astype("<u4").tobytes() if row.is_valid else None
            for row in id_lists
        )
        return pa.array(rows, pa.binary())

    return packed(ids)


def _merge_long_piece(ids: list[int], ranks: dict[int, int], pad_id: int) -> list[int]:
    """Apply the same merges as `_merge_in_matrix`, using a linked list and a min-heap of (rank, position)."""
    ids = [pad_id, *ids, pad_id]
    prev_pos = list(range(-1, len(ids) - 1))
    next_pos = list(range(1, len(ids) + 1))

    def rank_at(position: int) -> int | None:
        return ranks.get(ids[position] << 32 | ids[next_pos[position]])

    heap = [
        (rank, position)
        for position in range(1, len(ids) - 1)
        if (rank := rank_at(position)) is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, position = heapq.heappop(heap)
        if rank_at(position) != rank:
            continue
        right_pos = next_pos[position]
        ids[position], ids[right_pos] = rank, pad_id
        next_pos[position], prev_pos[next_pos[right_pos]] = (
            next_pos[right_pos],
            position,
        )
        for changed_pos in (prev_pos[position], position):
            if (rank := rank_at(changed_pos)) is not None:
                heapq.heappush(heap, (rank, changed_pos))
    return [token for token in ids if token != pad_id]
