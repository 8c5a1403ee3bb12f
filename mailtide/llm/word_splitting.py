r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

The splits match the standard pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but are computed from the classes of adjacent characters, vectorized over a whole batch.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from mailtide.llm.batches import (
    binary_array,
    lengths_to_offsets,
    get_string_buffers,
    concat_ranges,
)

OTHER, LETTER, NUMBER, SPACE = range(4)
CHAR_CLASS_PATTERNS = {LETTER: r"\p{L}+", NUMBER: r"\p{N}+", SPACE: r"\p{White_Space}+"}
CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")


class WordSplitter:
    """Splits texts into words, treating each of the ``reserved_tokens`` as a single word."""

    def __init__(self, reserved_tokens: Sequence[str] = ()) -> None:
        longest_first = sorted(reserved_tokens, key=len, reverse=True)
        self._reserved = (
            re.compile("|".join(map(re.escape, longest_first)))
            if reserved_tokens
            else None
        )
        self._kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
        code_points = np.arange(len(self._kinds), dtype="<u4")
        all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
        for char_class, pattern in CHAR_CLASS_PATTERNS.items():
            for match in regex.finditer(pattern, all_chars):
                self._kinds[match.start() : match.end()] = char_class

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words as a flat binary array, along with each text's offsets into it."""
        data, _ = get_string_buffers(texts)
        joined = data.tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        reserved_starts, reserved_ends = _spans(
            self._find_reserved(joined, text_offsets)
        )
        # The edges of texts and reserved tokens are hard boundaries that no rule matches across.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[np.concatenate([text_offsets, reserved_starts, reserved_ends])] = (
            True
        )

        char_classes = self._kinds.take(code_points)
        split_mask = is_boundary.copy()
        split_mask[1:-1] |= char_classes[1:] != char_classes[:-1]
        # Split off the last whitespace character before a word. If it is a space, prefix the word.
        before_word = (
            (char_classes[:-1] == SPACE)
            & (char_classes[1:] != SPACE)
            & ~is_boundary[1:-1]
        )
        split_mask[:-2] |= before_word
        split_mask[1:-1] &= ~(before_word & (code_points[:-1] == ord(" ")))

        starts, ends = _spans(CONTRACTION_PATTERN.finditer(joined))
        is_contraction = (
            split_mask[starts] & ~is_boundary[starts + 1] & ~is_boundary[ends - 1]
        )
        split_mask[starts[is_contraction] + 1] = False
        split_mask[ends[is_contraction]] = True
        split_mask[
            concat_ranges(reserved_starts + 1, reserved_ends - reserved_starts - 1)
        ] = False

        byte_split_mask = np.zeros(len(data) + 1, bool)
        byte_split_mask[np.append(data & 0xC0 != 0x80, True)] = split_mask
        word_offsets = np.flatnonzero(byte_split_mask)
        return binary_array(data, word_offsets), np.searchsorted(
            word_offsets, get_string_buffers(texts)[1]
        )

    def _find_reserved(
        self, joined: str, text_offsets: np.ndarray
    ) -> Iterable[re.Match[str]]:
        if self._reserved:
            for start, end in pairwise(text_offsets.tolist()):
                yield from self._reserved.finditer(joined, start, end)


def _spans(matches: Iterable[re.Match[str]]) -> np.ndarray:
    return np.array([match.span() for match in matches], np.int64).reshape(-1, 2).T
