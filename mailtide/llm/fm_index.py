"""A compressed FM-index over one shard of passages, with search vectorised across many passages.

Matching statistics follow Ohlebusch, Gog and Kügel (2010): extend the match to the left by backward
search, and where that fails, shorten it from the right to the enclosing suffix array interval.
"""

from __future__ import annotations

import numpy as np

from mailtide.llm.batches import lengths_to_offsets

SEPARATOR = 0
LOW_BIT_MASKS = np.array([2**count - 1 for count in range(64)], np.uint64)


class BitVector:
    """A packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        ones_in_word = np.bitwise_count(
            self._words[word_idx] & LOW_BIT_MASKS[positions & 63]
        )
        return self._ones_before[word_idx] + ones_in_word


class WaveletTree:
    """Stores a sequence of symbols 0, 1, 2, ... in about its zero-order entropy in bits per symbol.

    Each node splits its symbols by total frequency rather than by alphabet size, so frequent words
    have short paths.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self.smaller = lengths_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        bits, sizes, pivots, children = [], [], [], []
        num_nodes = 0
        while len(low):
            size = self.smaller[high] - self.smaller[low]
            median = np.searchsorted(self.smaller, self.smaller[low] + size // 2)
            pivot = np.clip(median, low + 1, high - 1).astype(np.int32)
            goes_right = sequence >= np.repeat(pivot, size)
            num_nodes += len(low)

            low = np.concatenate([low, pivot])
            high = np.concatenate([pivot, high])
            is_internal = high - low > 1
            sequence = np.append(
                sequence.compress(~goes_right), sequence.compress(goes_right)
            )
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]
            bits.append(goes_right)
            sizes.append(size)
            pivots.append(pivot)
            children.append(
                np.where(
                    is_internal, num_nodes + np.cumsum(is_internal) - 1, -1
                ).reshape(2, -1)
            )

        self._bits = BitVector(np.concatenate(bits))
        self._start = lengths_to_offsets(np.concatenate(sizes))
        self._ones_before = self._bits.rank(self._start)
        self._middle = np.concatenate(pivots)
        self._children = np.hstack(children).T.astype(np.int32).ravel()

    @property
    def bit_count(self) -> int:
        """The total length of the nodes' bit vectors."""
        return int(self._start[-1])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before its corresponding position."""
        ranks = np.empty(len(symbols), np.int64)
        query_idx = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(query_idx):
            goes_right = symbols >= self._middle[node]
            ones = (
                self._bits.rank(self._start[node] + positions) - self._ones_before[node]
            )
            positions = np.where(goes_right, ones, positions - ones)
            node = self._children[2 * node + goes_right].astype(np.int64)
            active = np.flatnonzero(node >= 0)
            if len(active) < len(query_idx):
                ranks[query_idx] = positions
                query_idx, node = query_idx[active], node[active]
                symbols = symbols[active]
                positions = positions[active]
        return ranks


class MinTree:
    """A tree of block minima over an array, for finding the next value below a bound."""

    FAN_OUT = 16

    def __init__(self, values: np.ndarray) -> None:
        self._levels: list[np.ndarray] = []
        sentinel = np.iinfo(values.dtype).min
        while not self._levels or len(values) > 1:
            padding = self.FAN_OUT - len(values) % self.FAN_OUT
            padded = np.pad(values, (0, padding), constant_values=sentinel)
            self._levels.append(padded.reshape(-1, self.FAN_OUT))
            values = self._levels[-1].min(axis=1)

    def next_below(
        self, starts: np.ndarray, bounds: np.ndarray, level: int = 0
    ) -> np.ndarray:
        """Return the first index from each start with a value below its bound, or the array length."""
        blocks = self._levels[level]
        block_idx, offset = np.divmod(starts, self.FAN_OUT)
        hits = (blocks[block_idx] < bounds[:, None]) & (
            np.arange(self.FAN_OUT) >= offset[:, None]
        )
        misses = np.flatnonzero(~hits.any(axis=1))
        if len(misses):
            block_idx[misses] = self.next_below(
                block_idx[misses] + 1, bounds[misses], level + 1
            )
            hits[misses] = blocks[block_idx[misses]] < bounds[misses, None]
        return block_idx * self.FAN_OUT + hits.argmax(axis=1)


class FMIndex:
    """An index of passages that stores neither their text nor their suffix array.

    ``symbols`` holds the concatenated passages encoded as 1, 2, ..., each passage followed by
    ``SEPARATOR``. ``ages`` holds a small integer for each passage; lower is older.
    """

    def __init__(self, symbols: np.ndarray, ages: np.ndarray) -> None:
        is_separator = symbols == SEPARATOR
        passage_idx = np.cumsum(is_separator) - is_separator
        suffix_array, lcp = _build_suffix_array(
            np.where(is_separator, passage_idx, symbols + len(ages) - 1)
        )
        self.transform = WaveletTree(symbols[suffix_array - 1])
        self._size = len(symbols)
        self._ages = MinTree(_downcast(ages[passage_idx[suffix_array]]))
        self._shared = _downcast(np.concatenate([[-1], lcp, [-1]]))
        self._shared_onwards = MinTree(self._shared)
        self._shared_backwards = MinTree(self._shared[::-1])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        ages: np.ndarray,
        at_least: int = 1,
    ) -> np.ndarray:
        """Return the length of the longest match in an older passage at each position of ``symbols``.

        The query passages are delimited by ``starts`` and ``ends`` and have the given ``ages``. A
        search stops once no match of length ``at_least`` is possible, so shorter matches may be
        reported as 0.
        """
        lengths = np.zeros(len(symbols), np.int32)
        # One column per search: the match is symbols[pos:end], with suffix interval [low, high).
        state = np.stack(
            [starts, ages, ends, ends, 0 * ends, np.full(len(ends), self._size)]
        )
        while True:
            start, _, pos, end, _, _ = state
            state = state.compress((pos > start) & (end - start >= at_least), axis=1)
            if not state.size:
                return lengths
            _, age, pos, end, low, high = state

            new_low, new_high = self._prepend(symbols[pos - 1], low, high)
            can_extend = new_low < new_high
            found = np.flatnonzero(can_extend)
            can_extend[found] = (
                self._ages.next_below(new_low[found], age[found]) < new_high[found]
            )
            is_unmatched = ~can_extend & (pos == end)
            to_shorten = np.flatnonzero(~can_extend & (pos < end))

            low[can_extend], high[can_extend] = (
                new_low[can_extend],
                new_high[can_extend],
            )
            pos -= can_extend | is_unmatched
            end -= is_unmatched
            lengths[pos[can_extend]] = (end - pos)[can_extend]
            prefix_len, low[to_shorten], high[to_shorten] = self._shorten(
                low[to_shorten], high[to_shorten]
            )
            end[to_shorten] = pos[to_shorten] + prefix_len

    def _prepend(
        self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run one backward search step, returning the suffix interval of the symbol plus the match."""
        ranks = self.transform.rank(np.tile(symbols, 2), np.concatenate([low, high]))
        return self.transform.smaller[symbols] + ranks.reshape(2, -1)

    def _shorten(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the length and interval of the match's longest prefix shared by more suffixes."""
        prefix_len = np.maximum(self._shared[low], self._shared[high])
        parent_low = self._size - self._shared_backwards.next_below(
            self._size - low, prefix_len
        )
        return prefix_len, parent_low, self._shared_onwards.next_below(high, prefix_len)


def _build_suffix_array(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its longest common prefix (LCP) array.

    The symbols must be numbered without gaps, and the last must be unique.
    """
    size = len(ranks)
    ranks_by_level = []
    while ranks.max() < size - 1:
        width = 1 << len(ranks_by_level)
        ranks_by_level.append(ranks.astype(np.int32))
        pair_keys = ranks * size
        pair_keys[:-width] += ranks[width:]
        ranks = np.unique(pair_keys, return_inverse=True)[1]
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)

    left = suffix_array[:-1].copy()
    right = suffix_array[1:].copy()
    for level, level_ranks in reversed(list(enumerate(ranks_by_level))):
        step = (level_ranks[left] == level_ranks[right]) * (1 << level)
        left += step
        right += step
    return suffix_array, left - suffix_array[:-1]


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast the values to the smallest signed integer type that holds them."""
    return values.astype(np.min_scalar_type(-int(values.max()) - 2))
