"""Train a span classifier from the labelers' votes, without any labelled data.

Expectation-maximisation (Dawid and Skene, 1979) uses agreement between labelers to estimate each labeler's
accuracy, and from that the probability that each candidate is PII. A logistic regression is then trained on
these soft labels, using the votes and additional span features (``traits``).

Spark counts all candidates in the corpus by kind, votes and traits. These counts are sufficient statistics for
both fits, and the number of groups is bounded by the rules alone: a few hundred thousand at most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketline.llm.pii.formats import KINDS

# The prior on each labeler's reliability is equivalent to 8 correct votes out of 10.
_PRIOR_RELIABILITY = 0.8
_PRIOR_VOTES = 10
# Assume that no labeler is worse than chance or perfectly accurate.
_RELIABILITY_RANGE = (0.5, 0.99)
# Soft label for candidates on which all labelers abstain, as they do for most false positives.
_ABSTAIN_SOFT_LABEL = 0.25
_L2_PENALTY = 0.05
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SpanClassifier:
    reliabilities: dict[str, dict[str, float]]
    """Estimated vote accuracy, keyed by kind and labeler."""
    inputs: list[tuple[str, str]]
    """Path to each vote and trait in the candidate struct, as (field, nested field)."""
    weights: dict[str, list[float]]
    """Log-odds coefficients by kind: one per input, followed by the intercept."""

    @classmethod
    def fit(cls, candidates: DataFrame) -> SpanClassifier:
        """Fit the classifier on all candidates. Kinds with no candidates keep the prior reliabilities."""
        labelers, traits = (
            candidates.schema[name].dataType.names for name in ("votes", "traits")
        )
        pattern_counts = candidates.groupBy(
            "kind", "is_certain", "votes", "traits"
        ).count()
        rows_by_kind = {kind: [] for kind in KINDS}
        for row in sorted(pattern_counts.collect()):
            rows_by_kind[row.kind].append(
                (row["count"], row.is_certain, *row.votes, *row.traits, 1)
            )

        reliabilities, weights = {}, {}
        for kind, rows in rows_by_kind.items():
            matrix = np.array(rows, float).reshape(-1, len(labelers) + len(traits) + 3)
            counts = matrix[:, 0]
            is_certain = matrix[:, 1] > 0
            features = matrix[:, 2:]
            reliability, labels = _estimate_reliabilities(
                features[:, : len(labelers)], is_certain, counts
            )
            prior = np.concatenate(
                [
                    _log_odds(reliability),
                    np.zeros(len(traits)),
                    [_log_odds(_ABSTAIN_SOFT_LABEL)],
                ]
            )
            reliabilities[kind] = dict(zip(labelers, reliability.tolist()))
            weights[kind] = _fit_logistic_regression(
                features, labels, counts, prior
            ).tolist()
        inputs = [
            (field, name)
            for field, names in (("votes", labelers), ("traits", traits))
            for name in names
        ]
        return cls(reliabilities, inputs, weights)

    def probability(self, candidate: Column) -> Column:
        """Return the predicted probability that a candidate is PII."""
        weights_by_kind = F.create_map(
            *(F.lit(part) for entry in self.weights.items() for part in entry)
        )
        features = F.array(
            *(candidate[field][name] for field, name in self.inputs), F.lit(1)
        )
        terms = F.zip_with(
            weights_by_kind[candidate["kind"]],
            features,
            lambda weight, value: weight * value,
        )
        return 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda total, term: total + term))
        )


def _estimate_reliabilities(
    votes: np.ndarray, is_certain: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler reliabilities and per-row soft labels by EM. Spans marked certain act as known positives."""
    reliability = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        labels = np.where(is_certain, 1.0, _sigmoid(votes @ _log_odds(reliability)))
        n_correct = (counts * labels) @ (votes > 0) + (counts * (1 - labels)) @ (
            votes < 0
        )
        estimate = (n_correct + _PRIOR_VOTES * _PRIOR_RELIABILITY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        previous = reliability
        reliability = np.clip(estimate, *_RELIABILITY_RANGE)
        if np.abs(reliability - previous).max() < _TOLERANCE:
            break
    return reliability, np.where(
        is_certain | votes.any(axis=1), labels, _ABSTAIN_SOFT_LABEL
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit with damped Newton steps. A weak L2 penalty keeps weights unconstrained by the data at ``prior``."""
    weights = prior.copy()
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = (counts * (labels - predicted)) @ features - _L2_PENALTY * (
            weights - prior
        )
        hessian = features.T * (
            counts * predicted * (1 - predicted)
        ) @ features + _L2_PENALTY * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
