"""A generalised additive model with pairwise interactions, for binary classification.

It follows Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise
interactions", KDD 2013. Boosting cycles through the features and adds a shallow tree over one
feature's bins to that feature's lookup table. The pairs that best explain the residuals then get
tables of their own. The log-odds of a row are the sum of one entry from each table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]

NUM_BINS = 64

# Added to each leaf's Hessian to shrink the updates of leaves with few rows.
_L2_PENALTY = 5.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: bin `edges` per feature, and log-odds lookup `tables` per feature or feature pair."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        *,
        rounds: int = 40,
        pairs: int = 4,
        learning_rate: float = 0.1,
    ) -> AdditiveModel:
        """Fit on one row of `features` per label. With no rows, every predicted probability is 0.5."""
        num_positives = labels.sum()
        intercept = float(
            np.log((num_positives + 1) / (len(labels) - num_positives + 1))
        )
        model = cls(
            [_compute_bin_edges(column) for column in features.T], intercept, {}
        )
        bins = model._bins(features)
        log_odds = np.full(len(labels), intercept)

        def build_histogram(term: Term) -> np.ndarray:
            """Sum the log-likelihood's gradient and negative Hessian in each cell of the term's table."""
            shape = (NUM_BINS,) * len(term)
            probs = _sigmoid(log_odds)
            cells = np.ravel_multi_index(bins[list(term)], shape)
            weights = (labels - probs, probs * (1 - probs))
            return np.array(
                [
                    np.bincount(cells, w, NUM_BINS ** len(term)).reshape(shape)
                    for w in weights
                ]
            )

        def boost(
            terms: list[Term], fit_tree: Callable[[np.ndarray], np.ndarray], rounds: int
        ) -> None:
            for term in terms * rounds:
                step = learning_rate * fit_tree(build_histogram(term))
                model.tables[term] = model.tables.get(term, 0) + step
                log_odds[:] += step[tuple(bins[list(term)])]

        boost([(feature,) for feature in range(len(bins))], _fit_interval_tree, rounds)
        ranked = sorted(
            combinations(range(len(bins)), 2),
            key=lambda pair: -_pair_split_gains(build_histogram(pair)).max(),
        )
        boost(ranked[:pairs], _fit_quadrant_tree, rounds // 2)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self._bins(features)
        contributions = (
            table[tuple(bins[list(term)])] for term, table in self.tables.items()
        )
        return _sigmoid(self.intercept + sum(contributions))

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges: half are quantiles, and half are evenly spaced to resolve sparse tails and gaps."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, NUM_BINS // 2 + 1)[1:-1]
    return np.unique(
        [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _newton_step(grad_hess: np.ndarray) -> np.ndarray:
    return grad_hess[0] / (grad_hess[1] + _L2_PENALTY)


def _leaf_gain(grad_hess: np.ndarray) -> np.ndarray:
    return grad_hess[0] * _newton_step(grad_hess)


def _fit_interval_tree(histogram: np.ndarray, depth: int = 2) -> np.ndarray:
    """Return the update for each bin of one feature, piecewise constant on at most 2 ** depth intervals."""
    total = histogram.sum(axis=1, keepdims=True)
    if not depth or histogram.shape[1] == 1:
        return np.repeat(_newton_step(total), histogram.shape[1])
    left_sums = histogram.cumsum(axis=1)[:, :-1]
    split = 1 + np.argmax(_leaf_gain(left_sums) + _leaf_gain(total - left_sums))
    return np.concatenate(
        [
            _fit_interval_tree(child, depth - 1)
            for child in np.hsplit(histogram, [split])
        ]
    )


def _pair_split_gains(histogram: np.ndarray) -> np.ndarray:
    """Return the total gain of the four leaves for each way to split both features of a pair once."""
    top_left = histogram.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    return sum(
        map(
            _leaf_gain,
            (top_left, top - top_left, left - top_left, total - top - left + top_left),
        )
    )


def _fit_quadrant_tree(histogram: np.ndarray) -> np.ndarray:
    split_row, split_col = np.unravel_index(
        np.argmax(_pair_split_gains(histogram)), (NUM_BINS, NUM_BINS)
    )
    steps = np.zeros((NUM_BINS, NUM_BINS))
    for rows in (slice(split_row + 1), slice(split_row + 1, NUM_BINS)):
        for columns in (slice(split_col + 1), slice(split_col + 1, NUM_BINS)):
            steps[rows, columns] = _newton_step(
                histogram[:, rows, columns].sum(axis=(1, 2))
            )
    return steps
