"""Weighted word shingles, probability Jaccard similarity and ProbMinHash signatures.

The similarity measure is from Moulton and Jiang (2018). With equal weights it reduces to the
Jaccard index of the shingle sets. Signatures use the ProbMinHash1a algorithm from Ertl (2020).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailtide.llm.batches import concat_ranges, find_run_offsets
from mailtide.llm.words import GOLDEN_GAMMA, Words, mix64

# The text index and shingle hash are packed into one 64-bit key, so a single sort groups by both.
HASH_BITS = 44
# When few shingles remain active, each draws several arrivals per pass, up to about this total.
ARRIVALS_PER_PASS = 1 << 15


class WeightedShingles:
    """The distinct lowercase word shingles of each text, as a probability distribution.

    Each shingle has weight 1 + ln(occurrences), so a heavily repeated phrase cannot dominate a
    text. A text that is empty or shorter than ``width`` words yields a single shingle. The
    ``hashes`` and ``shares`` of text ``t`` are in the slice ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array, width: int) -> None:
        self.words = words = Words(pc.utf8_lower(texts))
        counts = np.maximum(words.counts - width + 1, 1)
        starts = concat_ranges(words.bounds[:-1], counts)
        ends = starts + np.repeat(np.minimum(words.counts, width), counts)
        text_idx = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
        keys = np.sort(
            text_idx << HASH_BITS | words.span_hashes(starts, ends) >> (64 - HASH_BITS)
        )

        run_offsets = find_run_offsets(keys)
        distinct_keys = keys[run_offsets[:-1]]
        weights = 1 + np.log(np.diff(run_offsets))
        self.hashes = distinct_keys & np.uint64(2**HASH_BITS - 1)
        self.text_of = (distinct_keys >> HASH_BITS).astype(np.int64)
        self.bounds = find_run_offsets(self.text_of)
        self.shares = weights / np.bincount(self.text_of, weights)[self.text_of]

    def signatures(self, size: int) -> np.ndarray:
        """Return a signature of ``size`` shingle hashes for each text.

        Two signatures match in a given slot with probability equal to the texts' similarity.

        Each shingle is a Poisson process, seeded by its hash, with its normalised weight as the
        rate. Each arrival is assigned to a random slot, and each slot keeps its earliest arrival.
        A shingle stops drawing once its latest arrival time exceeds every slot minimum of its text.
        """
        num_texts = len(self.bounds) - 1
        min_times = np.full(num_texts * size, np.inf)
        slot_hashes = np.zeros(num_texts * size, np.uint64)
        hashes = self.hashes
        text_idx = self.text_of
        scale = -1 / self.shares
        elapsed = np.zeros(len(hashes))
        total_draws = 0
        while len(hashes):
            num_draws = max(1, min(total_draws, ARRIVALS_PER_PASS // len(hashes)))
            increments = (
                np.arange(total_draws + 1, total_draws + num_draws + 1, dtype=np.uint64)
                * GOLDEN_GAMMA
            )
            random_bits = mix64(hashes + increments[:, None]).view(np.uint32)
            times = np.log((random_bits[:, 0::2] + 0.5) / 2**32) * scale
            times[0] += elapsed
            times = np.cumsum(times, axis=0) if num_draws > 1 else times
            slots = (
                text_idx * size + (random_bits[:, 1::2] * np.int64(size) >> 32)
            ).ravel()

            np.minimum.at(min_times, slots, times.ravel())
            min_idx = np.flatnonzero(min_times[slots] == times.ravel())
            slot_hashes[slots[min_idx]] = hashes[min_idx % len(hashes)]
            active = np.flatnonzero(
                times[-1] < min_times.reshape(num_texts, size).max(axis=1)[text_idx]
            )
            hashes = hashes[active]
            text_idx = text_idx[active]
            scale = scale[active]
            elapsed = times[-1][active]
            total_draws += num_draws
        return slot_hashes.reshape(num_texts, size)


def compute_band_hashes(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one signed 64-bit hash per text and LSH band, salted with the band index."""
    by_band = signatures.reshape(len(signatures), num_bands, -1)
    band_hashes = mix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for slot in range(by_band.shape[2]):
        band_hashes = mix64(band_hashes ^ by_band[:, :, slot])
    return band_hashes.view(np.int64)


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the probability Jaccard similarity from the probabilities of the shared elements.

    The similarity is the sum over shared i of 1 / sum over all j of
    max(left_j / left_i, right_j / right_i). After sorting by left / right, the maximum is the
    right term up to i and the left term after it.
    """
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    left_suffix_sum = 1 - np.cumsum(left)
    right_prefix_sum = 1 - right.sum() + np.cumsum(right)
    return float(np.sum(1 / (left_suffix_sum / left + right_prefix_sum / right)))


def similarity_upper_bound(
    left_shared: np.ndarray, right_shared: np.ndarray
) -> np.ndarray:
    """Return the maximum possible similarity, given each side's probability mass on shared elements."""
    product = left_shared * right_shared
    return product / np.maximum(
        left_shared + right_shared - product, np.finfo(float).tiny
    )
