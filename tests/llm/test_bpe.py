"""Tests for byte-level BPE, using tiktoken as the reference. The garbled texts are synthetic."""

import base64
import os
import random
import struct
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ludomart.llm import jobs
from ludomart.llm.bpe import DEFAULT_RANKS_FILE, Tokenizer, decode_tokens, encode_texts
from ludomart.llm.pieces import SPLIT_PATTERN, build_character_class_table, pretokenize
from tests.builders import make_df
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpus import get_physical_plan

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.read()


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE).read_bytes().splitlines()
    )
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text() | st.text("ab '\n\t1s.é"), max_size=8))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pretokenize_matches_split_pattern():
    rng = random.Random(21)
    fragments = [
        *"' " * 4,
        *"stremldvS1²!é語😀\n\t\x1c\x85\xa0\u2003\0",
        "re",
        "ll",
        "ve",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 9))) for _ in range(50_000)
    ]
    pretokens = pretokenize(pa.array(texts), build_character_class_table()).cast(
        pa.list_(pa.string())
    )
    assert pretokens.to_pylist() == [
        regex.findall(SPLIT_PATTERN, text) for text in texts
    ]


def test_merges_match_tiktoken_across_pretoken_lengths(tokenizer, library):
    rng = random.Random(3)
    lengths = [*range(1, 70), 127, 128, 129, 1023, 1024, 1025, 30_000]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "theing", "=-", "語本")
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_splitting_matches_tiktoken_across_unicode_code_points(tokenizer, library):
    texts = [
        f"a{chr(code)}'s 1{chr(code)}2"
        for code in range(0, 0x40000, 23)
        if not 0xD800 <= code < 0xE000
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode_ordinary(text) for text in texts
    ]


def test_ties_merge_leftmost_pair_and_exact_vocabulary_match_skips_merges():
    tokens = [*BYTE_TOKENS, b"aa", b"xyz", None, b"aab"]
    texts = ["aaa", "aaab", "xyz", "xyzx"]
    reference_encoding = make_tiktoken_encoding(
        {token: rank for rank, token in enumerate(tokens) if token}
    )
    ids = Tokenizer(tokens).encode(pa.array(texts)).to_pylist()
    assert ids == [reference_encoding.encode_ordinary(text) for text in texts]
    assert ids[0] == [256, ord("a")] and ids[2] == [257]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Tokenizer(BYTE_TOKENS[:-1])


def test_handles_nulls_long_texts_duplicates_and_column_name_collisions(
    spark, tokenizer, library
):
    texts = [
        None,
        "",
        "<|endoftext|>",
        "twice",
        "twice",
        "A long text, 12 times.\n" * 150_000,
    ]
    df = make_df(
        spark,
        "text string, token_ids string, decoded int",
        [(text, "x", 1) for text in texts],
    )
    result_df = decode_tokens(encode_texts(df, tokenizer, verify=True), tokenizer)
    expected = [
        (text, library.encode_ordinary(text or ""), (text or "").encode())
        for text in texts
    ]
    assert collect_rows(result_df) == sort_rows(expected)
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("token_ids(") == 1
    )
    assert encode_texts(df.limit(0), tokenizer).isEmpty()


def test_invalid_token_ids_decode_to_null(spark, tokenizer):
    df = make_df(
        spark,
        "token_ids array<int>",
        [(None,), ([64, None],), ([-1],), ([50_256],), ([],), ([64],)],
    )
    assert collect_rows(decode_tokens(df, tokenizer), "decoded") == [(None,)] * 4 + [
        (b"",),
        (b"a",),
    ]


def test_token_digests_job_matches_tiktoken(spark, sample_dir, library):
    expected = []
    for document in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = library.encode_ordinary(document["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode_bytes(ids)
        expected.append(
            (
                document["doc_id"],
                len(ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert collect_rows(jobs.token_digests(spark, sample_dir)) == sort_rows(expected)
