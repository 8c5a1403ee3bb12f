"""Tests for vectorized boosted tree inference across multiple scenarios."""

import math

import numpy as np
import pytest

from mailtide.operators.trees import BoostedTrees


def test_tree_is_evaluated_once_per_group_of_equivalent_hours():
    hour_tree = [0, 8.5, 0.1, [1, 50.0, 0.2, 0.3]]
    length_tree = [1, 20.0, -0.5, 0.5]
    model = BoostedTrees([hour_tree, length_tree], feature_count=2)
    lookups = model.lookups([{0: hour} for hour in range(24)])
    assert lookups[0].tolist() == [0, 0, 1]

    actual = model.probabilities(
        model.allowed_leaves({1: np.array([10.0, 60.0])}), lookups
    )
    expected_margins = np.array([[-0.4] * 9 + [-0.3] * 15, [0.6] * 9 + [0.8] * 15])
    assert actual == pytest.approx(1 / (1 + np.exp(-2 * expected_margins)))
    assert [len(set(curve)) for curve in actual] == [2, 2], "equal hours tie exactly"


def test_probabilities_are_independent_of_tree_order():
    margins = np.random.default_rng(0).normal(scale=0.1, size=(100, 2))
    trees = [
        [0, i % 12 + 0.5, *leaf_values]
        for i, leaf_values in enumerate(margins.tolist())
    ]

    def predict_by_hour(trees):
        model = BoostedTrees(trees, feature_count=1)
        lookups = model.lookups([{0: hour} for hour in range(24)])
        return model.probabilities(np.atleast_2d(model.allowed_leaves({})), lookups)[
            0
        ].tolist()

    actual = predict_by_hour(trees)
    assert actual == predict_by_hour(trees[::-1]) and len(set(actual[12:])) == 1
    expected_margins = [
        math.fsum(leaf_values[hour > threshold] for _, threshold, *leaf_values in trees)
        for hour in range(24)
    ]
    assert actual == pytest.approx(
        1 / (1 + np.exp(-2 * np.array(expected_margins))), abs=1e-13
    )
