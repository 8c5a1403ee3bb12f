"""Overlapping heuristic labelling functions that vote on whether a text is training-quality prose.

A labeller that checks for a single defect votes ``BAD`` or abstains, since the absence of that
defect doesn't make a text good.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailtide.llm.batches import find_run_offsets
from mailtide.llm.words import GOLDEN_GAMMA, Words

BAD, ABSTAIN, GOOD = -1, 0, 1

# Bit flags for byte classes. All bytes of non-ASCII characters count as uncased letters.
LOWER, UPPER, UNCASED, DIGIT, STOP, PAUSE, SYMBOL = (1 << bit for bit in range(7))
LETTER = LOWER | UPPER | UNCASED
ASCII_CHAR_CLASSES = {
    LOWER: string.ascii_lowercase,
    UPPER: string.ascii_uppercase,
    DIGIT: string.digits,
    STOP: ".!?",
    PAUSE: ",;:'\"()-",
}
# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for was with as be are by this from on or "
    "der die und das den von zu mit ist nicht ein eine für auf sich des im dem "
    "le la les de et un une du en est que qui dans pour sur par "
    "el los las y del por con una para es se lo"
)
# Added to the word count in the denominator of ratios, so that one unusual word can't get a short
# text labelled bad.
SMOOTHING_WORDS = 3
# Minimum word count before a text can be penalised for lacking a feature.
MIN_WORDS = 30


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.array([SYMBOL] * 128 + [UNCASED] * 128, np.uint8)
    for char_class, characters in ASCII_CHAR_CLASSES.items():
        byte_classes[list(characters.encode())] = char_class
    return byte_classes


BYTE_CLASSES = _build_byte_classes()
FUNCTION_WORD_HASHES = Words(pa.array([FUNCTION_WORDS])).hashes


class Profile(Words):
    """A word batch with the features used by the labellers and the scorer."""

    @cached_property
    def kinds(self) -> np.ndarray:
        """A bitmask of the byte classes present in each word."""
        byte_classes = BYTE_CLASSES.take(self.data) * (self.data > 0x20)
        return np.bitwise_or.reduceat(byte_classes, self.starts)

    @cached_property
    def last_kind(self) -> np.ndarray:
        """The class of each word's last byte."""
        return BYTE_CLASSES.take(self.data[self.ends - 1])

    @cached_property
    def ends_in_run(self) -> np.ndarray:
        """Whether each word ends in a repeated punctuation mark or symbol, like "!!" or "##"."""
        is_repeated = self.data[self.ends - 1] == self.data[self.ends - 2]
        return is_repeated & (self.last_kind >= STOP)

    @cached_property
    def previous(self) -> np.ndarray:
        """The hash of each word's preceding word, or 0 for the first word of a text."""
        prev_hashes = np.roll(self.hashes, 1)
        prev_hashes[self.bounds[:-1][self.counts > 0]] = 0
        return prev_hashes

    @cached_property
    def word_frequencies(self) -> tuple[np.ndarray, np.ndarray]:
        """The ``frequencies`` of the word hashes."""
        return self.frequencies(self.hashes)

    def share(self, word_mask: np.ndarray) -> np.ndarray:
        """Return the smoothed fraction of each text's words selected by the mask."""
        return self.per_word(self.sum_by_text(word_mask))

    def per_word(self, totals: np.ndarray) -> np.ndarray:
        """Divide each text's total by its word count plus ``SMOOTHING_WORDS``."""
        return totals / (self.counts + SMOOTHING_WORDS)

    def frequencies(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct (text, hash) pair."""
        keys = np.sort(self.text_of << 40 | (hashes >> 24).view(np.int64))
        run_offsets = find_run_offsets(keys)
        return keys[run_offsets[:-1]] >> 40, np.diff(run_offsets)


# A labeller returns BAD, ABSTAIN or GOOD for each text in a profile.
Labeller = Callable[[Profile], np.ndarray]


def make_votes(is_bad: np.ndarray, is_good: np.ndarray | bool = False) -> np.ndarray:
    """Convert two boolean masks to votes, abstaining where neither is true."""
    return np.where(is_bad, BAD, np.where(is_good, GOOD, ABSTAIN))


def symbols(words: Profile) -> np.ndarray:
    """Flag texts with many symbols, which are common in markup, tables and spam but not prose."""
    return make_votes(words.share(words.kinds >= SYMBOL) > 0.2)


def shouting(words: Profile) -> np.ndarray:
    """Flag texts with a high ratio of all-caps words."""
    return make_votes(words.share(words.kinds & (LOWER | UPPER) == UPPER) > 0.3)


def punctuation_runs(words: Profile) -> np.ndarray:
    """Flag texts in which many words end in repeated punctuation."""
    return make_votes(words.share(words.ends_in_run) > 0.2)


def odd_words(words: Profile) -> np.ndarray:
    """Flag texts with many tokens other than plain words with at most ordinary punctuation."""
    char_classes = words.kinds & (LETTER | DIGIT | SYMBOL)
    is_plain = (char_classes < DIGIT) & (
        (char_classes & LOWER > 0) | (char_classes == UNCASED)
    )
    return make_votes(words.share(~is_plain | words.ends_in_run) > 0.25)


def stutter(words: Profile) -> np.ndarray:
    """Flag texts with a high ratio of consecutive duplicate words."""
    return make_votes(words.share(words.hashes == words.previous) > 0.25)


def dominant_word(words: Profile) -> np.ndarray:
    """Flag texts in which the most frequent word makes up a large fraction of all words."""
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_counts, *words.word_frequencies)
    return make_votes(words.per_word(max_counts) > 0.3)


def vocabulary(words: Profile) -> np.ndarray:
    """Vote on vocabulary size, which grows sublinearly with length in natural text (Heaps' law)."""
    vocab_sizes = np.bincount(words.word_frequencies[0], minlength=len(words.counts))
    return make_votes(
        vocab_sizes < 0.5 * words.counts**0.8, vocab_sizes > words.counts**0.9
    )


def variety(words: Profile) -> np.ndarray:
    """Flag texts with a high ratio of duplicate bigrams, which is typical of generated filler."""
    text_idx, _ = words.frequencies(words.previous * GOLDEN_GAMMA + words.hashes)
    duplicate_bigrams = words.counts - np.bincount(
        text_idx, minlength=len(words.counts)
    )
    return make_votes(words.per_word(duplicate_bigrams) > 0.6)


def sentences(words: Profile) -> np.ndarray:
    """Vote on the ratio of sentence-ending words, which is neither very low nor high in prose."""
    ratio = words.share(words.last_kind == STOP)
    is_run_on = (ratio < 0.005) & (words.counts >= MIN_WORDS)
    return make_votes(is_run_on | (ratio > 0.6), (ratio > 0.02) & (ratio < 0.4))


def function_words(words: Profile) -> np.ndarray:
    """Vote on the ratio of function words, which is low in lists and keyword stuffing."""
    is_function_word = pc.is_in(pa.array(words.hashes), pa.array(FUNCTION_WORD_HASHES))
    ratio = words.share(
        is_function_word.to_numpy(zero_copy_only=False)
        & (words.hashes != words.previous)
    )
    return make_votes((ratio < 0.03) & (words.counts >= MIN_WORDS), ratio > 0.1)


LABELLERS: Mapping[str, Labeller] = {
    labeller.__name__: labeller
    for labeller in (
        symbols,
        shouting,
        punctuation_runs,
        odd_words,
        stutter,
        dominant_word,
        vocabulary,
        variety,
        sentences,
        function_words,
    )
}
