"""A generalised additive model with pairwise interactions, fitted by cyclic gradient boosting.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate intelligible models with pairwise interactions" (2013).
The log-odds are a sum of table lookups: one table per binned feature, and one per selected feature pair.
Boosting cycles through the tables and adds a shallow tree, scaled by the learning rate, to each. A tree splits
only on its table's features, so it is merged into that table rather than stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

# L2 regularisation of leaf values: the weight of a zero-mean prior, added to each leaf's hessian sum.
_LEAF_PRIOR = 1.0
# Pairwise tables are coarser: this many adjacent bins of each feature share a cell.
_BINS_PER_PAIR_BIN = 4


@dataclass(frozen=True)
class BoostingConfig:
    bins: int = 64
    cycles: int = 40
    leaves: int = 3
    pairs: int = 6
    pair_cycles: int = 20
    learning_rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    edges: list[np.ndarray]
    """For each feature, the inclusive upper bound of every bin except the last."""
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]
    """Log-odds by bin, for single features and for pairs."""

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit the model to labels between 0 and 1. With no training rows, every probability is 0.5."""
        quantiles = np.arange(1, config.bins) / config.bins
        edges = [
            np.unique(np.quantile(column, quantiles)) if len(column) else column
            for column in features.T
        ]
        model = cls(
            edges,
            float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
            tables={},
        )
        bins = model._bins(features)
        log_odds = np.full(len(labels), model.intercept)

        main_effects = [(feature,) for feature in range(len(edges))]
        model._boost(main_effects, config.cycles, bins, labels, log_odds, config)
        gradients, hessians = _gradients_and_hessians(labels, log_odds)
        gains = {
            pair: _fit_pairwise_tree(
                *model._histograms(pair, model._cells(pair, bins), gradients, hessians)
            )[0]
            for pair in combinations(range(len(edges)), 2)
        }
        top_pairs = sorted(gains, key=gains.get, reverse=True)[: config.pairs]
        model._boost(top_pairs, config.pair_cycles, bins, labels, log_odds, config)
        return model

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = self._bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table.ravel()[self._cells(term, bins)]
        return _sigmoid(log_odds)

    def _boost(
        self,
        terms: list,
        cycles: int,
        bins: list,
        labels: np.ndarray,
        log_odds: np.ndarray,
        config: BoostingConfig,
    ) -> None:
        """Fit the lookup tables for ``terms``, updating ``log_odds`` in place after each boosting step."""
        cells = {term: self._cells(term, bins) for term in terms}
        for term in terms * cycles:
            histograms = self._histograms(
                term, cells[term], *_gradients_and_hessians(labels, log_odds)
            )
            tree = (
                _fit_single_feature_tree(*histograms, config.leaves)
                if len(term) == 1
                else _fit_pairwise_tree(*histograms)[1]
            )
            step = config.learning_rate * tree
            self.tables[term] = self.tables.get(term, 0) + step
            log_odds += step.ravel()[cells[term]]

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, column)
            for edges, column in zip(self.edges, features.T)
        ]

    def _shape(self, term: tuple[int, ...]) -> tuple[int, ...]:
        return tuple(
            len(self.edges[feature]) // _bin_merge_factor(term) + 1 for feature in term
        )

    def _cells(self, term: tuple[int, ...], bins: list[np.ndarray]) -> np.ndarray:
        return np.ravel_multi_index(
            [bins[feature] // _bin_merge_factor(term) for feature in term],
            self._shape(term),
        )

    def _histograms(
        self, term: tuple[int, ...], cells: np.ndarray, *weights: np.ndarray
    ) -> list[np.ndarray]:
        shape = self._shape(term)
        return [
            np.bincount(cells, weight, np.prod(shape)).reshape(shape)
            for weight in weights
        ]


def _bin_merge_factor(term: tuple[int, ...]) -> int:
    return 1 if len(term) == 1 else _BINS_PER_PAIR_BIN


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _leaf_value(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return gradient / (hessian + _LEAF_PRIOR)


def _fit_single_feature_tree(
    gradients: np.ndarray, hessians: np.ndarray, max_leaves: int
) -> np.ndarray:
    """Grow a tree greedily on one feature and return its value for each bin."""
    prefix_sums = [
        np.concatenate([[0], np.cumsum(histogram)])
        for histogram in (gradients, hessians)
    ]

    def sum_range(start: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
        return [sums[end] - sums[start] for sums in prefix_sums]

    def gain(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        gradient, hessian = sum_range(start, end)
        return gradient * _leaf_value(gradient, hessian)

    splits = np.array([0, len(gradients)])
    candidates = np.arange(len(gradients))
    for _ in range(max_leaves - 1):
        leaf = np.searchsorted(splits, candidates, "right")
        start, end = splits[leaf - 1], splits[leaf]
        splits = np.union1d(
            splits,
            np.argmax(
                gain(start, candidates) + gain(candidates, end) - gain(start, end)
            ),
        )
    return np.repeat(_leaf_value(*sum_range(splits[:-1], splits[1:])), np.diff(splits))


def _fit_pairwise_tree(
    gradients: np.ndarray, hessians: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the gain and per-cell values of the best tree that splits once on each of two features."""

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        both_low = histogram.cumsum(axis=0).cumsum(axis=1)
        first_low = both_low[:, -1:]
        second_low = both_low[-1:, :]
        total = both_low[-1, -1]
        both_high = total - first_low - second_low + both_low
        return np.array(
            [both_low, first_low - both_low, second_low - both_low, both_high]
        )

    leaf_values = _leaf_value(sum_quadrants(gradients), sum_quadrants(hessians))
    gains = (sum_quadrants(gradients) * leaf_values).sum(axis=0)
    best_row, best_column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    return (
        gains[best_row, best_column],
        leaf_values[
            2 * (rows > best_row) + (columns > best_column), best_row, best_column
        ],
    )
