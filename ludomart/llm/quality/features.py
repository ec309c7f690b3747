"""Document-level features that separate prose from low-quality text in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ludomart.llm.support.batches import Parts, iter_chunks

# Each group yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_GROUPS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
)
_SENTENCE_END_PATTERN = r"""[.!?。]["')]?\s*$"""
_SHORT_WORD, _LONG_WORD = 3, 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text. Texts must not be null; empty texts yield all zeros."""
    chunk_features = [
        np.column_stack(
            [
                *_extract_byte_features(chunk),
                *_extract_word_features(chunk),
                *_extract_line_features(chunk),
            ]
        )
        for chunk in iter_chunks(texts)
    ]
    return np.concatenate(chunk_features).astype(np.float32)


def _extract_byte_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute the log length, the byte entropy and the fraction of bytes in each byte group."""
    counts = np.zeros((len(texts), 256))
    for row, text in zip(counts, texts.cast(pa.binary()).to_pylist()):
        row += np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lengths = counts.sum(axis=1)
    freqs = counts / np.maximum(lengths, 1)[:, None]
    entropy = -(freqs * np.log2(freqs, where=freqs > 0, out=np.zeros_like(freqs))).sum(
        axis=1
    )
    return [
        np.log1p(lengths),
        entropy,
        *(freqs[:, list(group)].sum(axis=1) for group in _BYTE_GROUPS),
    ]


def _extract_word_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute word length statistics and rates of non-alphabetic words, adjacent repeats and duplicate 1/3-grams."""
    words = Parts.words(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.codes]
    is_non_alpha = pc.equal(pc.utf8_upper(words.distinct), words.distinct).to_numpy(
        zero_copy_only=False
    )[words.codes]
    repeats_previous = np.zeros(len(lengths), bool)
    repeats_previous[1:] = (words.codes[1:] == words.codes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )
    codes = words.codes.astype(np.uint64)
    in_same_text = words.owners[2:] == words.owners[:-2]
    trigram_hashes = (codes[:-2] * _GOLDEN_RATIO + codes[1:-1]) * _GOLDEN_RATIO + codes[
        2:
    ]
    return [
        _mean_per_text(words, np.minimum(lengths, _LONG_WORD)),
        _mean_per_text(words, lengths <= _SHORT_WORD),
        _mean_per_text(words, lengths > _LONG_WORD),
        _mean_per_text(words, is_non_alpha),
        _mean_per_text(words, repeats_previous),
        _duplicate_fraction(codes, words.owners, len(texts)),
        _duplicate_fraction(
            trigram_hashes[in_same_text], words.owners[2:][in_same_text], len(texts)
        ),
    ]


def _extract_line_features(texts: pa.Array) -> list[np.ndarray]:
    """Compute the log mean line length and the fractions of sentence-ending lines and duplicate lines."""
    lines = Parts.lines(texts)
    lengths = pc.binary_length(lines.distinct).to_numpy()[lines.codes]
    ends_sentence = pc.match_substring_regex(
        lines.distinct, _SENTENCE_END_PATTERN
    ).to_numpy(zero_copy_only=False)[lines.codes]
    duplicate_fraction = _duplicate_fraction(lines.codes, lines.owners, len(texts))
    return [
        np.log1p(_mean_per_text(lines, lengths)),
        _mean_per_text(lines, ends_sentence),
        duplicate_fraction,
    ]


def _mean_per_text(parts: Parts, values: np.ndarray) -> np.ndarray:
    return np.bincount(parts.owners, values, len(parts.per_text)) / np.maximum(
        parts.per_text, 1
    )


def _duplicate_fraction(
    values: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return the fraction of each text's values that duplicate an earlier one. `text_indices` must be ascending."""
    ends = np.cumsum(np.bincount(text_indices, minlength=num_texts)).tolist()
    fractions = np.zeros(num_texts)
    for text_index, (start, end) in enumerate(zip([0, *ends], ends)):
        sorted_values = np.sort(values[start:end])
        fractions[text_index] = np.count_nonzero(
            sorted_values[1:] == sorted_values[:-1]
        ) / max(end - start, 1)
    return fractions
