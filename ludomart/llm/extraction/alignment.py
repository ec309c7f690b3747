"""Longest common subsequence (LCS) of two lists of lines, in linear memory (Hirschberg, 1975)."""

from collections.abc import Sequence

import numpy as np


def find_lcs_indices(lines: Sequence[str], other_lines: Sequence[str]) -> set[int]:
    """Return the indices in `lines` of a longest common subsequence with `other_lines`."""
    other_set = set(other_lines)
    positions = [position for position, line in enumerate(lines) if line in other_set]
    codes = {lines[position]: position for position in positions}
    left = [codes[lines[position]] for position in positions]
    right = [codes[line] for line in other_lines if line in codes]
    return {positions[index] for index in _hirschberg_align(left, right)}


def _hirschberg_align(left: list[int], right: list[int]) -> list[int]:
    """Split `left` in half, find the optimal split point in `right`, and align both halves recursively."""
    remaining = iter(right)
    if all(code in remaining for code in left):
        return list(range(len(left)))
    if len(left) == 1 or not right:
        return []
    mid = len(left) // 2
    split = int(
        np.argmax(
            _compute_lcs_lengths(left[:mid], right)
            + _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
        )
    )
    return _hirschberg_align(left[:mid], right[:split]) + [
        mid + index for index in _hirschberg_align(left[mid:], right[split:])
    ]


def _compute_lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of `left` and each prefix of `right`."""
    codes = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for code in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (codes == code)), out=lengths[1:]
        )
    return lengths
