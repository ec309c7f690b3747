"""Tests for MinHash near-duplicate detection against a brute-force reference. All texts and edits are synthetic."""

import math
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ludomart.llm.minhash.near_duplicates import (
    BlockSize,
    drop_near_duplicates,
    find_near_duplicate_documents,
)
from ludomart.llm.minhash.signatures import MinHash
from ludomart.llm.support.batches import list_array_to_matrix
from tests.builders import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import reference_connected_components, words

TEXTS_SCHEMA = "doc_id bigint, text string"


def brute_force_duplicates(texts: list[str], similarity: Fraction) -> list[tuple]:
    tokenized = [text.split() for text in texts]
    shingles = [
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        for tokens in tokenized
    ]
    pairs = combinations(range(len(shingles)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b]) >= similarity * len(shingles[a] | shingles[b])
    ]
    component_ids = reference_connected_components(range(len(shingles)), edges)
    return [
        (id_, len(shingles[id_]), component_ids[id_], id_ == component_ids[id_])
        for id_ in component_ids
    ]


def apply_random_edits(
    rng: random.Random, original: list[str], num_edits: int
) -> list[str]:
    edited = list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        (edited[position],) = words(rng, 1)
    return edited


@pytest.fixture(scope="module")
def tangled_texts() -> list[str]:
    """Build a large cluster straddling the threshold, an edit chain, small groups, exact duplicates and shared boilerplate."""
    rng = random.Random(11)
    cluster_center = words(rng, 120)
    boilerplate = words(rng, 80)
    chain = [words(rng, 100)]
    for _ in range(60):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        chain
        + [
            apply_random_edits(rng, cluster_center, rng.randint(1, 4))
            for _ in range(250)
        ]
        + [words(rng, 9)] * 100
    )
    texts += [boilerplate + words(rng, rng.randint(3, 40)) for _ in range(150)]
    for original in (words(rng, rng.randint(40, 150)) for _ in range(60)):
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 2)) for _ in range(3)
        ]
    return [" ".join(text) for text in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    ("similarity", "size"), [("0.85", BlockSize()), ("0.8", BlockSize(documents=40))]
)
def test_duplicate_groups_match_brute_force_across_block_sizes(
    spark, tangled_texts, similarity, size
):
    documents = make_df(spark, TEXTS_SCHEMA, list(enumerate(tangled_texts)))
    result_df = find_near_duplicate_documents(
        documents, MinHash(float(similarity)), block_size=size
    )
    assert collect_rows(result_df) == brute_force_duplicates(
        tangled_texts, Fraction(similarity)
    )


def test_signature_collision_rate_matches_jaccard_similarity():
    rng, minhash = random.Random(12), MinHash(0.8)
    texts = [words(rng, 104) for _ in range(1000)]
    full_signatures, truncated_signatures = (
        list_array_to_matrix(
            minhash.sketch(pa.array([" ".join(text[:length]) for text in texts])).field(
                "signature"
            )
        )
        for length in (104, 84)
    )
    collisions = (full_signatures == truncated_signatures).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8 * 64, rel=0.01)
    assert collisions.std() == pytest.approx(math.sqrt(0.8 * 0.2 * 64), rel=0.1)
    assert collisions.min() >= minhash.least_matches()
    assert len(np.unique(full_signatures)) == full_signatures.size


def test_handles_edge_case_texts_threshold_ties_duplicates_and_column_conflicts(spark):
    rng = random.Random(13)
    at_threshold = words(rng, 24)
    below_threshold = words(rng, 104)
    long_text = [f"w{number}" for number in range(200_000)]
    rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One\x0btwo"),
        (5, "one  TWO "),
        (5, "one  TWO "),
        (6, "one two É"),
    ]
    rows += [
        (7, "one two é"),
        (None, "one two"),
        (None, "one two"),
        (8, "alone"),
        (8, "alone"),
    ]
    rows += enumerate(
        map(
            " ".join,
            [
                at_threshold,
                at_threshold[:21],
                below_threshold,
                below_threshold[:88],
                long_text,
                long_text[:-9] + ["end"],
            ],
        ),
        10,
    )
    documents = make_df(spark, TEXTS_SCHEMA, rows).withColumns(
        {name: F.lit(0) for name in ("id", "kept", "document")}
    )
    assert collect_rows(
        find_near_duplicate_documents(documents, MinHash(0.85)),
        "doc_id",
        "n_shingles",
        "component_id",
    ) == [
        *[
            (1, 0, 1),
            (2, 0, 2),
            (3, 0, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 1, 6),
            (7, 1, 7),
            (8, 1, 8),
        ],
        *[
            (10, 20, 10),
            (11, 17, 10),
            (12, 100, 12),
            (13, 84, 13),
            (14, 199_996, 14),
            (15, 199_988, 14),
        ],
    ]
    deduplicated_df = drop_near_duplicates(documents, MinHash(0.85))
    assert deduplicated_df.columns == documents.columns
    assert [id_ for id_, in collect_rows(deduplicated_df, "doc_id")] == [
        None,
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        12,
        13,
        14,
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_documents(make_df(spark, TEXTS_SCHEMA, [])).isEmpty()


def test_rejects_too_few_coordinates_for_similarity_threshold():
    with pytest.raises(ValueError, match="more coordinates"):
        MinHash(similarity=0.1, coordinates=16)
