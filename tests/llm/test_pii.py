"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ludomart.llm import jobs
from ludomart.llm.pii.boosting import BoostedTrees, Sample
from ludomart.llm.pii.candidates import PII_TYPES
from ludomart.llm.pii.detector import Detector
from ludomart.llm.pii.examples import generate_synthetic_examples
from tests.builders import make_df
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpus import get_physical_plan

TEXTS_SCHEMA = "doc_id bigint, text string"

# Simple reference versions of the base regex patterns.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(pii_type: str, value: str) -> bool:
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        if pii_type == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return pii_type == "email" or 10 <= len(digits) <= 15

    matches = [
        (pii_type, match)
        for pii_type, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (pii_type, *match.span())
        for pii_type, match in matches
        if is_valid(pii_type, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_TYPES.index(span[0])))


@pytest.fixture(scope="module")
def detector(spark):
    return Detector.fit(generate_synthetic_examples(spark))


def redact_texts(spark, detector, texts: list[str | None]) -> list[str | None]:
    return [
        text
        for _, text in collect_rows(
            detector.redact(make_df(spark, TEXTS_SCHEMA, list(enumerate(texts))))
        )
    ]


def test_base_spans_match_reference_patterns_on_fuzzed_text(spark, detector):
    rng = random.Random(17)
    fragments = "a b.c @ @x.y . - + +1 ( ) 0 7 25 255 256 007 1.2.3 .4 4111111111111111 5500-0000-0000-0004 555 😀 é".split()
    texts = [
        "".join(rng.choices([*fragments, " ", "\n"], k=rng.randint(0, 40)))
        for _ in range(1500)
    ]
    detected_df = detector.detect(make_df(spark, TEXTS_SCHEMA, list(enumerate(texts))))
    spans_by_doc = {
        row.doc_id: [span[:3] for span in row.spans if span.base]
        for row in detected_df.collect()
    }
    assert spans_by_doc == {
        id_: find_reference_spans(text) for id_, text in enumerate(texts)
    }
    assert {
        pii_type for spans in spans_by_doc.values() for pii_type, _, _ in spans
    } == set(PII_TYPES)


def test_classifier_detects_alternate_formats_and_ignores_non_pii(spark, detector):
    expected_redactions = {
        "Ask jane.doe [at] example [dot] org today": "Ask <EMAIL> today",
        "Schreib an jürgen@beispiel.de!": "Schreib an <EMAIL>!",
        "We open at nine, (202) 555-0143.": "We open at nine, <PHONE>.",
        "Her phone is 2025550143": "Her phone is <PHONE>",
        "It came from 2001:db8:85a3::8a2e:370:7334 again": "It came from <IP> again",
        "Block 203[.]0[.]113[.]7 now": "Block <IP> now",
        "Paid with 4111 1111 1111 1111 12 27": "Paid with <CARD> 12 27",
        "Visa 4111111111111112 was refused": "Visa <CARD> was refused",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "Released on 2024-03-15 at 10:42:07, updated 01.02.2025",
        "ISBN 978-3-161-48410-0 sold 1 250 000 units in 1999-2004",
        "The string 4111111111111112 is just a number, like 3.14159265",
        "Look at this dot and at std::vector",
    ]
    assert redact_texts(spark, detector, [*expected_redactions, *non_pii_texts]) == [
        *expected_redactions.values(),
        *non_pii_texts,
    ]


def test_recall_and_false_positive_rate_on_held_out_examples(spark, detector):
    examples = detector.detect(
        generate_synthetic_examples(spark, 3000, seed=1), output="found"
    )
    detection_rates = examples.groupBy(F.size("spans") > 0).agg(
        F.avg((F.size("found") > 0).cast("int"))
    )
    (_, false_positive_rate), (_, recall) = collect_rows(detection_rates)
    assert recall > 0.97 and false_positive_rate < 0.05


def test_probabilities_are_calibrated_and_match_between_numpy_and_spark(spark):
    rng = np.random.default_rng(18)

    def generate_sample() -> Sample:
        features = rng.integers(4, size=(6000, 3))
        true_probability = np.where(
            (features[:, 0] > 1) ^ (features[:, 1] > 0), 0.8, 0.1
        )
        return Sample(
            features, (rng.random(6000) < true_probability).astype(int), np.ones(6000)
        )

    model = BoostedTrees.fit(generate_sample(), rounds=5, depth=2).calibrated(
        generate_sample()
    )
    rows = [[0, 0, 0], [0, 3, 1]]
    predictions_df = make_df(spark, "row array<int>", [(row,) for row in rows]).select(
        model.probability(F.col("row"))
    )
    assert [
        probability for probability, in collect_rows(predictions_df)
    ] == pytest.approx(model.probabilities(np.array(rows)))
    assert model.probabilities(np.array(rows)) == pytest.approx([0.1, 0.8], abs=0.04)


def test_redaction_uses_code_point_offsets_and_merges_overlapping_spans(
    spark, detector
):
    texts = ["\ufeff😀 a@b.co\ufeff😀 +1.22.33.44.555 1.2.3.4", "x@10.0.0.1", "", None]
    assert redact_texts(spark, detector, texts) == [
        "\ufeff😀 <EMAIL>\ufeff😀 <PHONE>",
        "<EMAIL>",
        "",
        None,
    ]


def test_redacts_very_long_texts_in_linear_time(spark, detector):
    long_texts = [
        "a" * 500_000 + " @",
        "7" * 500_000,
        "1 " * 100_000,
        "a@" + "b." * 200_000 + "c",
        "mail a@b.co é " * 20_000,
    ]
    assert redact_texts(spark, detector, long_texts) == [
        *long_texts[:3],
        "<EMAIL>",
        "mail <EMAIL> é " * 20_000,
    ]


def test_handles_duplicates_column_conflicts_and_empty_input_without_shuffle_or_python_udfs(
    spark, detector
):
    documents = make_df(spark, TEXTS_SCHEMA, [(None, "a@b.co")] * 2).withColumn(
        "spans", F.lit(1)
    )
    assert collect_rows(detector.redact(documents)) == [(None, "<EMAIL>", 1)] * 2
    assert (
        collect_rows(detector.detect(documents), "spans")
        == [([("email", 0, 6, True, 1.0)],)] * 2
    )
    assert detector.detect(documents.limit(0)).isEmpty()
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", get_physical_plan(detector.redact(documents))
    )


def test_job_counts_and_hashes_base_spans(spark, sample_dir):
    expected = []
    for document in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        spans = find_reference_spans(document["text"])
        serialized_spans = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        counts = (sum(span[0] == pii_type for span in spans) for pii_type in PII_TYPES)
        expected.append(
            (document["doc_id"], *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert collect_rows(
        jobs.personal_data(spark, sample_dir).drop("spans")
    ) == sort_rows(expected)
