"""Pre-tokenization for byte-level BPE: split texts into pieces that are encoded independently.

The pieces are the matches of `SPLIT_PATTERN`. A piece boundary depends only on the neighbouring
characters, so a whole batch is split with a few vectorized comparisons, without a string per piece.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matches contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Arrow treats these four separators as whitespace, but Unicode does not.
_ASCII_SEPARATOR_RANGE = slice(0x1C, 0x20)


def build_character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class, using Arrow's Unicode tables."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    encoded = code_points.tobytes().decode("utf-32-le").encode()
    characters = _split_at_offsets(encoded, _find_character_offsets(encoded)).cast(
        pa.string()
    )
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        class_table[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    class_table[_ASCII_SEPARATOR_RANGE] = _OTHER
    return class_table


def pretokenize(texts: pa.Array, class_table: np.ndarray) -> pa.ListArray:
    """Split each text into byte pieces, using the table from `build_character_class_table`. Texts must not be null."""
    encoded = b"".join(texts.cast(pa.binary()).to_pylist())
    byte_offsets = _find_character_offsets(encoded)
    text_starts = np.searchsorted(
        byte_offsets, np.cumsum([0, *pc.binary_length(texts).to_pylist()])
    )
    code_points = np.frombuffer(encoded.decode().encode("utf-32-le"), "<u4")
    piece_starts = np.flatnonzero(
        _find_piece_boundaries(code_points, class_table.take(code_points), text_starts)
    )
    list_offsets = pa.array(np.searchsorted(piece_starts, text_starts), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, _split_at_offsets(encoded, byte_offsets[piece_starts])
    )


def _find_piece_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return a boolean mask that marks the start of each piece and the end of the last text."""
    text_boundaries = np.zeros(len(code_points) + 1, bool)
    text_boundaries[text_starts] = True
    boundaries = text_boundaries.copy()
    boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split the last character off a whitespace run that precedes more text. Only a plain space joins the next piece.
    last_spaces = np.flatnonzero(
        (char_classes == _SPACE) & boundaries[1:] & ~text_boundaries[1:]
    )
    boundaries[last_spaces] = True
    boundaries[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & boundaries[:-1])
    for suffix in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            match_starts = match_starts[~text_boundaries[match_starts + offset]]
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        boundaries[match_starts + 1], boundaries[match_starts + 1 + len(suffix)] = (
            False,
            True,
        )
    return boundaries


def _find_character_offsets(encoded: bytes) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset."""
    return np.flatnonzero(np.frombuffer(encoded + b"\0", np.uint8) & 0xC0 != 0x80)


def _split_at_offsets(encoded: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(encoded)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
