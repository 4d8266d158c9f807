"""Difference covers: small sets of residues whose pairwise differences cover every residue modulo a period.

For any two positions, there is a common shift smaller than the period that moves both into the cover.
"""

from dataclasses import dataclass
from functools import cache, cached_property
from itertools import combinations, count

import numpy as np

# Finding a minimum cover takes about a second at this period, and the cost grows steeply beyond it.
MAX_PERIOD = 39


@dataclass(frozen=True)
class DifferenceCover:
    period: int
    residues: tuple[int, ...]

    def holds(self, positions: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(self.period), self.residues)[positions % self.period]

    @cached_property
    def shifts(self) -> np.ndarray:
        """Lookup table where ``[i, j]`` is the smallest shift that moves both residues i and j into the cover."""
        residues = np.arange(self.period)
        in_cover = self.holds(residues[:, None] + residues)
        return (in_cover[:, None, :] & in_cover[None, :, :]).argmax(axis=2)


@cache
def smallest_cover(period: int) -> DifferenceCover:
    """Return a minimum-size difference cover. Periods such as 7, 13, 21 and 31 have especially sparse covers."""
    if not 2 <= period <= MAX_PERIOD:
        raise ValueError(f"the period must be between 2 and {MAX_PERIOD}, not {period}")
    # Fixing 0 and 1 is safe: every cover has two residues that differ by one, and a shifted cover is still a cover.
    candidates = (
        (0, 1, *others)
        for size in count()
        for others in combinations(range(2, period), size)
    )
    residues = next(
        residues
        for residues in candidates
        if len(residues) ** 2 > period
        and len({(a - b) % period for a in residues for b in residues}) == period
    )
    return DifferenceCover(period, residues)
