"""Byte-pair encoding as a deterministic automaton (Berglund, Martens and van der Merwe, 2024).

The automaton's arcs are labelled with tokens, and it accepts exactly the token sequences that BPE
can produce. Every string, and each of its prefixes, therefore corresponds to one accepting path.
Encoding scans a word once from left to right and extends those paths using table lookups. Merges
are never applied to the input text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from mailtide.llm.batches import (
    binary_array,
    lengths_to_offsets,
    get_string_buffers,
    list_array,
)

START_STATE = 0
# Words up to this length are encoded together, vectorised one byte position at a time. The few
# longer words are encoded individually.
LOCKSTEP_BYTES = 128


class TokenAutomaton:
    """A BPE automaton built from a vocabulary's token bytes and its merges in priority order.

    Each merge is a ``(left, right, merged)`` tuple of token ids. All arcs for a token lead to the
    same state, its ``target``, so the transition table needs only one bit to record whether an arc
    exists.
    """

    def __init__(
        self, labels: Sequence[bytes], merges: Sequence[tuple[int, int, int]]
    ) -> None:
        table = _TransitionTable(
            [token for token, label in enumerate(labels) if len(label) == 1]
        )
        for merge in merges:
            table.add_gadget(*merge)
        tokens = range(len(labels))
        self.labels = pa.array(labels, pa.large_binary())
        self._lengths = np.array(list(map(len, labels)), np.int32)
        self._target = np.array(
            [table.target.get(token, START_STATE) for token in tokens], np.int32
        )
        self._column = np.array(
            [table.column.get(token, 0) for token in tokens], np.int32
        )
        self._missing = table.missing_arcs()
        self._spotter = _AhoCorasickMatcher(
            {labels[token]: token for token in table.target}, len(labels)
        )

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether a sequence of byte or merged tokens is the BPE encoding of its text."""
        path = np.array(tokens, np.int64)
        return not self._lacks_arc(
            np.append(START_STATE, self._target[path])[:-1], path
        ).any()

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word as a list of token ids. Words must be non-empty."""
        data, offsets = get_string_buffers(words)
        starts, lengths = offsets[:-1], np.diff(offsets)
        last_token = np.zeros(len(data), np.int32)
        is_token_end = np.zeros(len(data), bool)
        is_short = lengths <= LOCKSTEP_BYTES
        self._walk_together(
            data, starts[is_short], lengths[is_short], last_token, is_token_end
        )
        for start, end in zip(starts[~is_short], offsets[1:][~is_short]):
            self._walk_alone(
                data[start:end], last_token[start:end], is_token_end[start:end]
            )
        token_ends = np.flatnonzero(is_token_end)
        return list_array(last_token[token_ends], np.searchsorted(token_ends, offsets))

    def decode(self, token_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        data, offsets = get_string_buffers(self.labels.take(token_lists.flatten()))
        return binary_array(
            data, offsets[lengths_to_offsets(token_lists.value_lengths().to_numpy())]
        )

    def _lacks_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        columns = self._column.take(tokens)
        packed_bits = self._missing.take(
            states * np.int64(self._missing.shape[1]) + (columns >> 3)
        )
        return packed_bits >> (columns & 7) & 1 > 0

    def _walk_together(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        last_token: np.ndarray,
        is_token_end: np.ndarray,
    ) -> None:
        """Encode words in vectorised form, filling ``last_token`` and ``is_token_end`` in place.

        The forward pass records the last token of each prefix's encoding: of the tokens ending at a
        byte, exactly one has an arc from the preceding state. Backtracking then marks the token
        boundaries of each word.
        """
        positions, remaining = starts, lengths
        matcher_states = np.zeros(len(positions), np.int32)
        for bytes_read in range(lengths.max(initial=0)):
            matcher_states = self._spotter.step(matcher_states, data.take(positions))
            unresolved = positions
            tokens = self._spotter.longest.take(matcher_states)
            while len(unresolved):
                last_token[unresolved] = tokens
                token_lengths = self._lengths.take(tokens)
                states = self._target.take(
                    last_token.take(unresolved - token_lengths)
                ) * (token_lengths <= bytes_read)
                rejected = np.flatnonzero(self._lacks_arc(states, tokens))
                unresolved = unresolved[rejected]
                tokens = self._spotter.shorter.take(tokens[rejected])
            active = np.flatnonzero(remaining > 1)
            positions = positions[active] + 1
            remaining = remaining[active] - 1
            matcher_states = matcher_states[active]

        positions = starts + lengths - 1
        while len(positions):
            is_token_end[positions] = True
            positions = positions - self._lengths.take(last_token[positions])
            active = np.flatnonzero(positions >= starts)
            positions = positions[active]
            starts = starts[active]

    def _walk_alone(
        self, word: np.ndarray, last_token: np.ndarray, is_token_end: np.ndarray
    ) -> None:
        """Encode one word like ``_walk_together``, using scalars to avoid small-array overhead."""
        matcher = self._spotter
        rows, blocks, longest, shorter = map(
            memoryview, (matcher.rows, matcher.blocks, matcher.longest, matcher.shorter)
        )
        lengths, target, column, missing, last_token_view = map(
            memoryview,
            (self._lengths, self._target, self._column, self._missing, last_token),
        )
        matcher_state = 0
        for position, byte in enumerate(word.tobytes()):
            matcher_state = blocks[
                rows[matcher_state * 16 + (byte >> 4)] * 16 + (byte & 15)
            ]
            token = longest[matcher_state]
            while lengths[token] <= position:
                state = target[last_token_view[position - lengths[token]]]
                if not missing[state, column[token] >> 3] >> (column[token] & 7) & 1:
                    break
                token = shorter[token]
            last_token_view[position] = token
        position = len(word) - 1
        while position >= 0:
            is_token_end[position] = True
            position -= lengths[last_token_view[position]]


class _TransitionTable:
    """Builds the automaton's transitions, starting from one state with a self-loop for every byte.

    Target states and table columns are copy-on-write: tokens share them until a merge gadget
    requires them to differ.
    """

    def __init__(self, byte_tokens: Sequence[int]) -> None:
        self.target = dict.fromkeys(byte_tokens, START_STATE)
        self.column = dict.fromkeys(byte_tokens, 0)
        self._state_users = [len(byte_tokens) + 1]
        self._column_users = [len(byte_tokens)]
        self._missing = np.zeros((64, 9), np.uint8)
        self._unreachable: set[int] = set()

    def add_gadget(self, left: int, right: int, merged: int) -> None:
        """Apply a merge by replacing every ``left, right`` path with a single ``merged`` arc.

        The old path is removed by redirecting the ``left`` arcs to a copy of their target state
        that has no ``right`` arc.
        """
        is_known = [
            token in self.target or token in self._unreachable
            for token in (left, right)
        ]
        if not all(is_known) or merged in self.target:
            raise ValueError(
                "Each merge must make a new token from tokens of earlier merges"
            )
        if self._unreachable & {left, right} or self._bit(
            self.target[left], self.column[right]
        ):
            self._unreachable.add(merged)
            return
        self._own_column(right)
        self.target[merged], self.column[merged] = self.target[right], self.column[left]
        self._state_users[self.target[merged]] += 1
        self._column_users[self.column[merged]] += 1
        self._own_target(left)
        self._missing[self.target[left], self.column[right] >> 3] |= 1 << (
            self.column[right] & 7
        )

    def missing_arcs(self) -> np.ndarray:
        """Return a bitmap row per state, with bits set for token columns with no outgoing arc."""
        return self._missing[
            : len(self._state_users), : len(self._column_users) // 8 + 1
        ].copy()

    def _bit(self, states: int | slice, column: int) -> np.ndarray:
        return self._missing[states, column >> 3] >> (column & 7) & 1

    def _own_target(self, token: int) -> None:
        old_state = self.target[token]
        new_state = _detach_slot(self._state_users, self.target[token])
        if new_state == len(self._missing):
            self._missing = np.pad(self._missing, ((0, new_state), (0, 0)))
        self._missing[new_state] = self._missing[old_state]
        self.target[token] = new_state

    def _own_column(self, token: int) -> None:
        old_column = self.column[token]
        new_column = _detach_slot(self._column_users, self.column[token])
        if new_column == old_column:
            return
        if new_column >> 3 == self._missing.shape[1]:
            self._missing = np.pad(self._missing, ((0, 0), (0, new_column >> 3)))
        states = slice(len(self._state_users))
        self._missing[states, new_column >> 3] |= self._bit(states, old_column) << (
            new_column & 7
        )
        self.column[token] = new_column


def _detach_slot(ref_counts: list[int], slot: int) -> int:
    """Return ``slot`` if it is unshared, otherwise move one reference to a new slot and return it."""
    if ref_counts[slot] == 1:
        return slot
    ref_counts[slot] -= 1
    ref_counts.append(1)
    return len(ref_counts) - 1


class _AhoCorasickMatcher:
    """A byte-level Aho-Corasick automaton that finds the tokens ending at the current byte.

    Matches are enumerated by starting at ``longest[state]`` and following the ``shorter`` links.
    The transition table has two levels, indexed by a byte's high and low nibbles, so states can
    share identical 16-entry ``blocks``.
    """

    def __init__(self, tokens: Mapping[bytes, int], vocab_size: int) -> None:
        prefixes = {
            label[:length] for label in tokens for length in range(len(label) + 1)
        }
        states = {
            prefix: state
            for state, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        children = defaultdict(list)
        for prefix, state in list(states.items())[1:]:
            children[states[prefix[:-1]]].append((*divmod(prefix[-1], 16), state))

        rows = [[0] * 16] * len(states)
        blocks = [[0] * 16]
        failure_links = [0] * len(states)
        longest = [0] * len(states)
        shorter = [0] * vocab_size
        for prefix, state in states.items():
            failure_row = rows[failure_links[state]]
            rows[state] = row = failure_row.copy()
            for high, low, child in children[state]:
                failure_links[child] = blocks[failure_row[high]][low]
                if row[high] == failure_row[high]:
                    row[high] = len(blocks)
                    blocks.append(blocks[failure_row[high]].copy())
                blocks[row[high]][low] = child
            longest[state] = tokens.get(prefix, longest[failure_links[state]])
            if prefix in tokens:
                shorter[tokens[prefix]] = longest[failure_links[state]]
        self.rows, self.blocks, self.longest, self.shorter = (
            np.array(table, np.int32).ravel()
            for table in (rows, blocks, longest, shorter)
        )

    def step(self, states: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Advance each state by one input byte and return the next states."""
        return self.blocks.take(
            self.rows.take(states * 16 + (data >> 4)) * 16 + (data & 15)
        )
