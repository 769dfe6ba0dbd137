"""Plan sequence packing using only the histogram of chunk lengths.

Implements non-negative least-squares histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). The size of the problem and of the plan depends on the
sequence capacity, not on the number of chunks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from tokentrail.llm import arrays

# Exact-fit patterns use only the most frequent lengths. The rest fall back to best-fit decreasing.
MAX_PATTERN_LENGTHS = 2048
SOLVER_SWEEPS = 60


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, given as ``runs`` of (length, chunk count)."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns with exactly one slot for every chunk of 1 to ``capacity`` tokens."""
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    candidates = exact_patterns(counts)
    fitted = fit_repeats(candidates, counts)
    remaining, plan = Counter(histogram), []
    for index in np.argsort(-fitted, kind="stable")[: np.count_nonzero(fitted > 0.5)]:
        runs = Counter(length for length in candidates[index].tolist() if length)
        repeats = min(
            round(fitted[index]),
            *(remaining[length] // n for length, n in runs.items()),
        )
        if repeats:
            plan.append(PackingPattern(tuple(runs.items()), repeats))
            remaining.subtract({length: n * repeats for length, n in runs.items()})
    return plan + best_fit_decreasing(+remaining, capacity)


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Enumerate combinations of up to three observed lengths that exactly fill a sequence.

    A length of 0 marks an unused slot.
    """
    capacity = len(counts) - 1
    usable = np.zeros(capacity + 1, bool)
    usable[np.argsort(-counts, kind="stable")[:MAX_PATTERN_LENGTHS]] = True
    usable &= counts > 0
    usable[0] = True
    lengths, patterns = np.flatnonzero(usable), []
    for longest in lengths:
        remaining = capacity - longest
        middle = lengths[
            (2 * lengths >= remaining) & (lengths <= min(longest, remaining))
        ]
        middle = middle[usable[remaining - middle]]
        patterns.append(
            np.column_stack([np.full(len(middle), longest), middle, remaining - middle])
        )
    return np.concatenate(patterns)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit each pattern's repeat count to ``counts`` by weighted non-negative least squares.

    Each length's residual is divided by its count, so one large group of duplicates cannot
    dominate the fit. The solver is active-set coordinate descent. Each sweep adds only the
    pattern with the steepest gradient among those sharing a longest length, which keeps the
    solution sparse enough to stay accurate after rounding.
    """
    weights = np.where(counts > 0, 1 / np.maximum(counts, 1), 0)
    occurrences = sum(patterns == patterns[:, [slot]] for slot in range(3))
    curvatures = (weights[patterns] * occurrences).sum(axis=1)
    group_offsets = np.append(arrays.run_starts(patterns[:, 0]), len(patterns))
    group_ids = arrays.run_indices(group_offsets)
    columns = patterns.T.copy()
    repeats = np.zeros(len(patterns))
    weight_by_length = weights.tolist()
    residuals = (weights * counts).tolist()
    for _ in range(SOLVER_SWEEPS if len(patterns) else 0):
        gains = np.array(residuals)[columns].sum(axis=0) / np.sqrt(curvatures)
        steepest = np.flatnonzero(
            gains == np.maximum.reduceat(gains, group_offsets[:-1])[group_ids]
        )
        steepest = steepest[arrays.run_starts(group_ids[steepest])]
        active = np.union1d(np.flatnonzero(repeats), steepest[gains[steepest] > 0])[
            ::-1
        ]
        updated = []
        for (a, b, c), current, curvature in zip(
            patterns[active].tolist(),
            repeats[active].tolist(),
            curvatures[active].tolist(),
        ):
            step = max(
                (residuals[a] + residuals[b] + residuals[c]) / curvature, -current
            )
            for length in (a, b, c):
                residuals[length] -= step * weight_by_length[length]
            updated.append(current + step)
        repeats[active] = updated
    return repeats


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Apply best-fit decreasing bin packing, processing identical sequences as one group."""
    bins: list[tuple[int, PackingPattern]] = [
        (capacity, PackingPattern((), sum(histogram.values())))
    ]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, (runs, available) = bins.pop(bisect_left(bins, (length,)))
            per_bin = min(free_space // length, remaining)
            filled = min(available, remaining // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    PackingPattern((*runs, (length, per_bin)), filled),
                ),
            )
            if filled < available:
                insort(bins, (free_space, PackingPattern(runs, available - filled)))
            remaining -= per_bin * filled
    return [pattern for _, pattern in bins if pattern.runs]
