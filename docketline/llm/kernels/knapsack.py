"""Bounded knapsack solver that selects document counts per length to meet a word budget."""

import numpy as np

# Maximum number of words in the budget reserved for the exact search.
RESERVE = 1 << 16


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length, up to ``counts``, to select to meet the budget.

    Most of the budget is allocated proportionally across lengths, so the selection favours neither short nor
    long documents. A bounded knapsack then fills the remaining budget exactly, or as closely as possible.
    """
    allocated = _allocate_proportionally(lengths, counts, max(budget - RESERVE, 0))
    return allocated + _closest_subset_sum(
        lengths, counts - allocated, budget - int(allocated @ lengths), seed
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate the budget proportionally, rounding down and carrying the remainder to the next shorter length."""
    selected = np.zeros_like(counts)
    fraction = budget / int(lengths @ counts)
    remainder = 0.0
    for idx in np.argsort(-lengths):
        remainder += fraction * counts[idx] * lengths[idx]
        selected[idx] = min(counts[idx], remainder // lengths[idx])
        remainder -= selected[idx] * lengths[idx]
    return selected


def _closest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve closest subset sum over items of 1, 2, 4, ... equal-length documents. Ties go to the lower sum."""
    # Any sum above twice the budget is further from it than the empty selection.
    capacity = 2 * max(budget, 0) + 1
    items = [
        (length_idx, n_documents)
        for length_idx, (length, count) in enumerate(
            zip(lengths.tolist(), counts.tolist())
        )
        for n_documents in _binary_decomposition(min(count, (capacity - 1) // length))
    ]
    reachable = np.zeros(capacity, bool)
    backpointers = np.zeros(capacity, np.int32)
    reachable[0] = True
    for item_idx in np.random.default_rng(seed).permutation(len(items)):
        if reachable[budget]:
            break
        length_idx, n_documents = items[item_idx]
        weight = n_documents * lengths[length_idx]
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, item_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        length_idx, n_documents = items[backpointers[total]]
        selected[length_idx] += n_documents
        total -= n_documents * lengths[length_idx]
    return selected


def _binary_decomposition(count: int) -> list[int]:
    """Split ``count`` into powers of two plus a remainder, whose subset sums cover 0 to ``count``."""
    powers = [1 << exponent for exponent in range((count + 1).bit_length() - 1)]
    return [*powers, count - sum(powers)] if count > sum(powers) else powers
