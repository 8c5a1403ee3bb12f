"""Vectorised boosted-tree inference on Arrow batches.

Planning scores every mail at 24 hours, and ``model.transform`` would traverse every tree 24 times
for rows that differ in one feature. Instead, each feature value maps to a bitmask of reachable
leaves, following Lucchese et al., "QuickScorer" (SIGIR 2015). A mail's masks are combined once,
and each tree then costs one more AND for each set of hours it distinguishes. The probabilities
match MLlib's for the same trees.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf

# Pickle this module by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A leaf's margin contribution, or [feature index, threshold, left subtree (<=), right subtree (>)].
Tree = float | list
# Word indices, their bitmasks, and a 0/1 matrix selecting the entries in each scenario's margin.
LookupTables = tuple[np.ndarray, np.ndarray, np.ndarray]

LEAVES_PER_WORD = 32
# Small enough for a chunk's bitmasks to fit in the CPU cache.
ROWS_PER_CHUNK = 256


class BoostedTrees:
    """A classifier's leaves as bitmasks. A leaf matches if ``lower < value <= upper`` for all features."""

    def __init__(self, trees: Sequence[Tree], feature_count: int) -> None:
        # Each word holds leaves from one tree, so applying all features leaves at most one bit set.
        unbounded = np.full(feature_count, np.inf)
        leaves = []
        for tree in trees:
            leaves += _iter_leaves(tree, -unbounded, unbounded)
            leaves += [(0.0, unbounded, -unbounded)] * (-len(leaves) % LEAVES_PER_WORD)
        margins, lower_bounds, upper_bounds = map(np.array, zip(*leaves))

        # Pad each word with a zero margin, used when none of its bits is set.
        margins = np.pad(margins.reshape(-1, LEAVES_PER_WORD), [(0, 0), (0, 1)])
        # Quantise margins so they sum exactly in any order and equal leaves give equal totals.
        quantization_step = 2 * np.spacing(np.abs(margins).max(axis=1).sum())
        self.margins = np.rint(margins / quantization_step) * quantization_step
        self.cuts = [np.unique(bounds) for bounds in upper_bounds.T]
        self.masks = []
        for thresholds, lower, upper in zip(self.cuts, lower_bounds.T, upper_bounds.T):
            is_reachable = (lower < thresholds[:, None]) & (
                thresholds[:, None] <= upper
            )
            self.masks.append(
                np.packbits(is_reachable, axis=1, bitorder="little").view("<u4")
            )

    def allowed_leaves(
        self, feature_values: Mapping[int, np.ndarray | float]
    ) -> np.ndarray:
        """Return bitmasks of the leaves reachable given some feature values, keyed by index."""
        leaf_masks = np.full(len(self.margins), ~np.uint32(0))
        for feature_index, value in feature_values.items():
            leaf_masks = (
                leaf_masks
                & self.masks[feature_index][
                    np.searchsorted(self.cuts[feature_index], value)
                ]
            )
        return leaf_masks

    def lookups(self, scenarios: Sequence[Mapping[int, float]]) -> LookupTables:
        """Build lookup tables of the distinct (word, bitmask) pairs and the scenarios using each."""
        word_indices = np.arange(len(self.margins))
        packed_masks = np.array(
            [
                word_indices << LEAVES_PER_WORD | self.allowed_leaves(s)
                for s in scenarios
            ]
        )
        unique_masks, inverse_indices = np.unique(packed_masks, return_inverse=True)
        scenario_matrix = np.zeros((len(scenarios), len(unique_masks)))
        np.put_along_axis(
            scenario_matrix, inverse_indices.reshape(packed_masks.shape), 1, axis=1
        )
        return (
            unique_masks >> LEAVES_PER_WORD,
            unique_masks.astype("<u4"),
            scenario_matrix,
        )

    def probabilities(self, row_masks: np.ndarray, lookups: LookupTables) -> np.ndarray:
        """Return the positive-class probability per row and scenario from the rows' leaf bitmasks."""
        word_indices, scenario_masks, scenario_matrix = lookups
        leaf_masks = row_masks.T.take(word_indices, axis=0) & scenario_masks[:, None]
        word_offsets = word_indices[:, None] * (LEAVES_PER_WORD + 1)
        leaf_margins = self.margins.take(
            word_offsets + np.bitwise_count(leaf_masks - 1)
        )
        margin = scenario_matrix @ leaf_margins
        return 1 / (1 + np.exp(-2 * margin.T))


def predict_tree_probabilities(
    classifiers: Mapping[str, BoostedTrees],
    feature_columns: Mapping[int, Column],
    scenarios: Sequence[Mapping[int, float]],
) -> Column:
    """Return a struct column with one array of per-scenario probabilities for each classifier.

    Each feature index must be supplied by either ``feature_columns`` or the scenario.
    """
    feature_indices = list(feature_columns)

    def score_batch(trees: BoostedTrees, feature_matrix: np.ndarray) -> pa.Array:
        lookups = trees.lookups(scenarios)
        probabilities = np.empty((len(feature_matrix), len(scenarios)))
        for start in range(0, len(feature_matrix), ROWS_PER_CHUNK):
            chunk = slice(start, start + ROWS_PER_CHUNK)
            row_masks = trees.allowed_leaves(
                dict(zip(feature_indices, feature_matrix[chunk].T))
            )
            probabilities[chunk] = trees.probabilities(
                np.atleast_2d(row_masks), lookups
            )
        offsets = np.arange(0, probabilities.size + 1, len(scenarios), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, probabilities.ravel())

    @arrow_udf(", ".join(f"{name} array<double>" for name in classifiers))
    def boosted_trees(batch: pa.Array) -> pa.Array:
        feature_matrix = (
            batch.flatten().to_numpy().reshape(len(batch), len(feature_indices))
        )
        scores = [score_batch(trees, feature_matrix) for trees in classifiers.values()]
        return pa.StructArray.from_arrays(scores, names=list(classifiers))

    return boosted_trees(array(*feature_columns.values()).cast("array<double>"))


def _iter_leaves(tree: Tree, lower: np.ndarray, upper: np.ndarray) -> Iterator[tuple]:
    if not isinstance(tree, list):
        yield tree, lower, upper
        return
    feature_index, threshold, left, right = tree
    right_lower = lower.copy()
    left_upper = upper.copy()
    right_lower[feature_index] = left_upper[feature_index] = threshold
    yield from _iter_leaves(left, lower, left_upper)
    yield from _iter_leaves(right, right_lower, upper)
