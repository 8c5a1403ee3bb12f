"""Tests for boosting over cells whose features are packed into a few joint bin codes."""

import numpy as np
import pytest

from mailtide.operators import boosting

BIN_COUNTS = [24, 7, 32, 32, 2, 2, 32, 32, 32, 32, 6]
NUM_CELLS = 3000


def make_random_cells(num_labels):
    rng = np.random.default_rng(0)
    bins = np.array(
        [rng.integers(size, size=NUM_CELLS) for size in BIN_COUNTS], np.uint8
    )
    weights = rng.integers(1, 4, NUM_CELLS, np.uint8)
    return bins, rng.integers(2, size=(num_labels, NUM_CELLS), dtype=np.uint8), weights


def make_random_tree(bins, depth, seed):
    """Return the splits and leaf values of a random full tree, and each cell's leaf node ID."""
    rng = np.random.default_rng(seed)
    features = rng.integers(len(BIN_COUNTS), size=2**depth)
    thresholds = rng.integers(np.take(BIN_COUNTS, features) - 1)
    node_ids = np.ones(NUM_CELLS, int)
    for _ in range(depth):
        node_ids = 2 * node_ids + (
            bins[features[node_ids], np.arange(NUM_CELLS)] > thresholds[node_ids]
        )
    splits = {
        node: (int(features[node]), int(thresholds[node]))
        for node in range(1, 2**depth)
    }
    return (
        splits,
        {node: rng.normal() for node in range(2**depth, 2 << depth)},
        node_ids,
    )


def test_eleven_features_pack_into_six_bytes_per_cell():
    groups = boosting._group_features(BIN_COUNTS, boosting.MAX_JOINT_BINS)
    _, codes, _, _ = boosting._init_block(0, groups, make_random_cells(2))
    assert codes.nbytes == 6 * NUM_CELLS


@pytest.mark.parametrize(
    ("labels", "depth", "joint_bins"),
    [(1, 0, 2**15), (2, 2, 2**15), (2, 5, 2**11), (3, 7, 32)],
)
def test_histograms_and_residuals_match_direct_tree_traversal(
    labels, depth, joint_bins
):
    bins, classes, weights = cells = make_random_cells(labels)
    groups = boosting._group_features(BIN_COUNTS, joint_bins)
    block = boosting._init_block(0, groups, cells)
    trees = [make_random_tree(bins, depth, seed) for seed in range(labels)]
    steps = [(splits, leaves) for splits, leaves, _ in trees]

    (block,) = boosting._update_residuals([steps], [groups], [block])
    margins = [[leaves[node] for node in leaf_ids] for _, leaves, leaf_ids in trees]
    residuals = weights * (2.0 * classes - 1 - np.tanh(margins))
    np.testing.assert_allclose(block[3], residuals, atol=1e-12)

    expected = np.zeros((labels, 2**depth, len(BIN_COUNTS), max(BIN_COUNTS)), complex)
    for label, feature in np.ndindex(labels, len(BIN_COUNTS)):
        indices = (trees[label][2] - 2**depth, feature, bins[feature])
        np.add.at(expected[label], indices, weights + 1j * residuals[label])
    actual = boosting._histograms(steps, groups, [block])
    np.testing.assert_allclose(actual.reshape(expected.shape), expected, atol=1e-9)
    root_histograms = boosting._compute_root_histograms(steps, groups, [block])
    np.testing.assert_allclose(
        root_histograms.imag, expected.sum(axis=1).imag, atol=1e-9
    )
