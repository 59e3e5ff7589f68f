"""Per-station change-point detection on monthly differences from neighbouring stations."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from rimelake.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# For Gaussian noise, this quantile of absolute differences equals this many standard deviations.
NOISE_QUANTILE, SIGMAS_AT_QUANTILE = 0.8, 1.812
FULL_MONTH_DAYS = 30
# A neighbour counts towards the consensus only if the shift reaches this many of its standard errors.
MIN_VISIBLE_SCORE = 3.0
# Months adjacent to a step may mix both levels, so they are downweighted when estimating its size.
BORDER_WEIGHT = 0.1


@dataclass(frozen=True)
class StepDetectionConfig:
    """Step detection thresholds; sizes are in tenths of a degree and scores in standard errors."""

    min_shift: float = 10.0
    min_score: float = 5.0
    # Noise floor, since a short series can underestimate the noise between two stations.
    min_noise: float = 2.5
    # A single neighbour is not enough to determine which of the two stations shifted.
    min_neighbours: int = 2
    # Minimum number of months on each side of a step.
    min_months: int = 2
    # A shift that reverts in fewer months than this is treated as a transient fault.
    lasting_months: int = 12


class Step(NamedTuple):
    """A change point: the index of the first month at a new level and the supporting neighbours."""

    cut: int
    shift: float
    score: float
    witnesses: np.ndarray


def find_steps(
    months: np.ndarray,
    differences: np.ndarray,
    day_counts: np.ndarray,
    rules: StepDetectionConfig,
) -> list[Step]:
    """Find persistent steps, given ascending month numbers and one row of values per neighbour.

    Months are weighted by ``day_counts`` (0 for a missing month) and neighbours by the inverse
    variance of their difference series. Each series is compared only with itself, so neither a
    neighbour's climate nor the start or end of its record is mistaken for a step.
    """
    weights = np.array(
        [_estimate_precision(*series, rules) for series in zip(differences, day_counts)]
    )
    comparison = _NeighbourComparison(months, differences, weights, rules)
    cuts = comparison.search(0, len(months))
    while True:
        steps = list(
            map(comparison.measure, [0, *cuts], cuts, [*cuts[1:], len(months)])
        )
        weak_steps = [
            s
            for s in steps
            if s.score < rules.min_score or abs(s.shift) < rules.min_shift
        ]
        if weak_steps:
            cuts.remove(min(weak_steps, key=lambda step: step.score).cut)
        elif fault := next(filter(comparison.is_passing_fault, pairwise(steps)), None):
            cuts = [cut for cut in cuts if cut not in (fault[0].cut, fault[1].cut)]
        else:
            return steps


def _estimate_precision(
    differences: np.ndarray, day_counts: np.ndarray, rules: StepDetectionConfig
) -> np.ndarray:
    """Estimate each month's precision (inverse variance) from month-to-month changes."""
    coverage = day_counts[day_counts > 0] / FULL_MONTH_DAYS
    if len(coverage) < 2:
        return np.zeros(len(day_counts))
    changes = np.abs(np.diff(differences[day_counts > 0])) / np.sqrt(
        (1 / coverage[1:] + 1 / coverage[:-1]) / 2
    )
    noise = (
        np.quantile(changes, NOISE_QUANTILE)
        / SIGMAS_AT_QUANTILE
        * (1 + 2 / len(changes))
    )
    return day_counts / FULL_MONTH_DAYS / max(noise, rules.min_noise) ** 2


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.inf)


def _estimate_shift(
    before: np.ndarray, after: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the shift in mean and its precision from each side's weights and weighted sums."""
    shift = _safe_divide(after[1], after[0]) - _safe_divide(before[1], before[0])
    return shift, _safe_divide(before[0] * after[0], before[0] + after[0])


class _NeighbourComparison:
    def __init__(
        self,
        months: np.ndarray,
        differences: np.ndarray,
        weights: np.ndarray,
        rules: StepDetectionConfig,
    ) -> None:
        self.months, self.rules = months, rules
        self.sums = np.array([weights, weights * differences, weights > 0])

    def search(self, start: int, end: int) -> list[int]:
        """Find candidate change points by binary segmentation, splitting at the highest score."""
        if end - start < 2 * self.rules.min_months:
            return []
        cumulative = np.cumsum(self.sums[..., start:end], axis=-1)
        before = cumulative[..., :-1]
        after = cumulative[..., -1:] - cumulative[..., :-1]
        shifts, precisions = _estimate_shift(before, after)
        has_min_months = np.minimum(before[2], after[2]) >= self.rules.min_months
        _, scores, _ = self._consensus(shifts, precisions * has_min_months)
        if scores.max() < self.rules.min_score:
            return []
        cut = start + 1 + int(scores.argmax())
        return [*self.search(start, cut), cut, *self.search(cut, end)]

    def measure(self, start: int, cut: int, end: int) -> Step:
        """Estimate a step by comparing the same calendar months on both sides.

        Falls back to the months adjacent to the step when they give a more precise estimate.
        """
        positions = np.arange(start, end)
        season_mask = self.months[positions, None] % 12 == np.arange(12)
        local_mask = np.abs(positions - cut + 0.5)[:, None] < self.rules.min_months
        border_mask = np.isin(positions, [start, cut - 1, cut, end - 1])[:, None]

        def estimate_pooled_shift(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            sides = (
                groups * side[:, None] for side in (positions < cut, positions >= cut)
            )
            shifts, precisions = _estimate_shift(
                *(self.sums[..., start:end] @ side for side in sides)
            )
            return _safe_divide(
                (shifts * precisions).sum(1), precisions.sum(1)
            ), precisions.sum(1)

        damping = np.where(border_mask, BORDER_WEIGHT, 1.0)
        seasonal, local = (
            estimate_pooled_shift(groups)[1] for groups in (season_mask, local_mask)
        )
        estimates = (
            estimate_pooled_shift(groups * damping)[0]
            for groups in (season_mask, local_mask)
        )
        shifts = np.where(seasonal >= local, *estimates)
        precisions = np.maximum(seasonal, local)
        shift, score, supports_shift = self._consensus(
            shifts[:, None], precisions[:, None]
        )
        return Step(cut, shift.item(), score.item(), np.flatnonzero(supports_shift))

    def is_passing_fault(self, steps: tuple[Step, Step]) -> bool:
        """Return whether the second step reverts the first soon enough to be a transient fault."""
        first, second = steps
        is_short_lived = (
            self.months[second.cut] - self.months[first.cut] < self.rules.lasting_months
        )
        net_shift = abs(first.shift + second.shift)
        return is_short_lived and net_shift < max(
            self.rules.min_shift, abs(first.shift) / 4
        )

    def _consensus(
        self, shifts: np.ndarray, precisions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the weighted median shift, its score and its supporting neighbours per column.

        The score is the highest reached by at least ``min_neighbours`` supporting neighbours. It is
        0 unless a majority of the neighbours able to detect such a shift support it.
        """
        order = np.argsort(shifts, axis=0)
        columns = np.arange(shifts.shape[1])
        cumulative = np.cumsum(precisions[order, columns], axis=0)
        shift = shifts[
            order[np.argmax(2 * cumulative >= cumulative[-1], axis=0), columns], columns
        ]
        can_detect = np.abs(shift) * np.sqrt(precisions) >= MIN_VISIBLE_SCORE
        supports_shift = can_detect & (2 * shifts * shift > shift**2)
        scores = np.sort(supports_shift * np.abs(shifts) * np.sqrt(precisions), axis=0)
        min_support = np.maximum(can_detect.sum(0) // 2 + 1, self.rules.min_neighbours)
        score = scores[-self.rules.min_neighbours :][0] * (
            supports_shift.sum(0) >= min_support
        )
        return shift, score, supports_shift
