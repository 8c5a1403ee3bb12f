"""Estimate the reliability of several labellers from their agreement, without ground truth.

This is the model of Dawid and Skene (1979): each text is good or bad, and labellers vote
independently given that class, each with its own probabilities of voting bad, abstaining and
voting good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from mailtide.llm.labellers import ABSTAIN, BAD, GOOD

VOTES = (BAD, ABSTAIN, GOOD)
# Pseudo-counts for votes on bad and on good texts. They assume that a labeller is better than
# chance, which prevents label switching and keeps every probability above 0.
PRIOR_VOTE_PROBS = np.array([[0.6, 0.3, 0.1], [0.1, 0.3, 0.6]])


@dataclass(frozen=True)
class LabelModel:
    """The class prior ``good_share`` and vote probabilities ``chances[class, labeller, vote]``."""

    good_share: float
    chances: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint_bad = self.chances[0] * (1 - self.good_share)
        joint_good = self.chances[1] * self.good_share
        correct = joint_bad[:, 0] + joint_good[:, 2]
        incorrect = joint_bad[:, 2] + joint_good[:, 0]
        return correct / (correct + incorrect)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the text is good for each row of votes."""
        log_ratios = np.log(self.chances[1] / self.chances[0])
        logits = np.einsum("plv,lv->p", _one_hot(votes), log_ratios)
        logits += np.log(self.good_share / (1 - self.good_share))
        return (1 + np.tanh(logits / 2)) / 2


def fit_label_model(
    patterns: np.ndarray,
    counts: np.ndarray,
    iterations: int = 500,
    tolerance: float = 1e-9,
) -> LabelModel:
    """Fit the model by expectation-maximisation over vote patterns weighted by ``counts``.

    A single defect makes a text bad regardless of its other qualities, so the posteriors are
    initialised from the number of ``BAD`` votes rather than by majority vote.
    """
    one_hot_votes = _one_hot(patterns)
    p_good = 0.3 ** np.count_nonzero(patterns == BAD, axis=1)
    for _ in range(iterations):
        class_counts = np.stack([1 - p_good, p_good]) * counts
        vote_counts = (
            np.einsum("cp,plv->clv", class_counts, one_hot_votes)
            + PRIOR_VOTE_PROBS[:, None, :]
        )
        good_share = float((class_counts[1].sum() + 1) / (counts.sum() + 2))
        model = LabelModel(
            good_share, vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.abs(p_good - prev_p_good).max(initial=0) < tolerance:
            break
    return model


def _one_hot(votes: np.ndarray) -> np.ndarray:
    return (votes[:, :, None] == np.array(VOTES)).astype(float)
