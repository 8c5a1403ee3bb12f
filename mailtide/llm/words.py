"""Vectorized tokenization and word hashing for text batches, avoiding per-word Python overhead."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from mailtide.llm.batches import binary_array, get_string_buffers, list_array

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
# Words are hashed in 8-byte chunks. The rare words longer than this fall back to per-word xxHash.
LONG_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


class Words:
    """A batch of texts split on ASCII whitespace, with words indexed across the whole batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains the words from ``bounds[t]``
    up to but excluding ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.data, text_offsets = get_string_buffers(space_terminated)
        is_space = (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)
        self._edges = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.bounds = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        padded = np.pad(self.data, (0, 8))
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        first_chunks = (
            uint64_windows[self.starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(first_chunks ^ (lengths.astype(np.uint64) * GOLDEN_GAMMA))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunks = (
                uint64_windows[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[remaining > 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[i] : self.ends[i]]
            )
        return hashes

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit rolling hash of each span of words."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts])

    def joined(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the selected words with single spaces, one string per consecutive offset pair."""
        words_and_gaps = binary_array(self.data, np.append(self._edges, len(self.data)))
        selected = words_and_gaps.take(2 * word_indices).cast(pa.binary())
        return pc.binary_join(list_array(selected, offsets), b" ").view(pa.string())

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` within each text."""
        sums = np.zeros(len(self.counts))
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            values, self.bounds[:-1][has_words], dtype=np.float64
        )
        return sums

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(len(self), GOLDEN_GAMMA)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(np.full(len(self) + 1, GOLDEN_GAMMA_INVERSE))
