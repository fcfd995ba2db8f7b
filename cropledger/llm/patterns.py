"""Plan sequence packing from a length histogram, following Krell et al. (arXiv:2107.02027).

A pattern is a list of chunk lengths packed into one sequence. The size of every data structure
here depends on the sequence length, not on the number of chunks.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np

PackingPlan = list[tuple[tuple[int, ...], int]]

# Stop fitting once what remains is rounding error below this fraction of the largest count.
_TOLERANCE = 1e-9

# Margins subtracted from the fitted count of a three-chunk pattern before rounding.
_ROUNDING_MARGINS = (0, 0.25, 0.5, 1, 2, 4)


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Return (pattern, count) pairs that use exactly ``histogram[n]`` chunks of each length ``n``.

    The histogram's last index is the sequence length. Counts for patterns that exactly fill a
    sequence with up to three chunks are fitted by non-negative least squares, then rounded. The
    remaining chunks are packed with best-fit decreasing.

    Rounding up a rare triple can consume short chunks needed to pair with long ones. Triples are
    therefore rounded with increasing margins, and the plan with the fewest sequences is returned.
    """
    patterns = enumerate_full_patterns(histogram > 0)
    fitted_counts = fit_pattern_counts(patterns, histogram)
    is_triple = patterns[:, -1] > 0
    rounded_counts = (
        np.floor(fitted_counts + 0.5 - margin * is_triple)
        for margin in _ROUNDING_MARGINS
    )
    plans = (_complete_plan(patterns, counts, histogram) for counts in rounded_counts)
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def _complete_plan(
    patterns: np.ndarray, target_counts: np.ndarray, histogram: np.ndarray
) -> PackingPlan:
    """Allocate ``target_counts`` as far as the available chunks allow; pack the rest by best fit."""
    remaining = histogram.astype(np.int64)
    plan = []
    selected = np.flatnonzero(target_counts > 0)
    # Long chunks have the fewest alternative placements, so allocate their patterns first.
    for pattern_idx in selected[np.argsort(-patterns[selected, 0], kind="stable")]:
        pattern = patterns[pattern_idx][patterns[pattern_idx] > 0]
        lengths, occurrences = np.unique(pattern, return_counts=True)
        count = int(
            min(target_counts[pattern_idx], (remaining[lengths] // occurrences).min())
        )
        if count:
            remaining[lengths] -= count * occurrences
            plan.append((tuple(pattern.tolist()), count))
    return plan + best_fit_decreasing(remaining)


def enumerate_full_patterns(is_present: np.ndarray) -> np.ndarray:
    """Return all descending triples of present lengths that fill a sequence; 0 means no chunk."""
    capacity = len(is_present) - 1
    is_present = np.append(True, is_present[1:])
    middle, shortest = np.meshgrid(
        np.arange(capacity // 2 + 1), np.arange(capacity // 3 + 1)
    )
    triples = np.stack(
        (capacity - middle - shortest, middle, shortest), axis=-1
    ).reshape(-1, 3)
    return triples[
        (np.diff(triples) <= 0).all(axis=1) & is_present[triples].all(axis=1)
    ]


def fit_pattern_counts(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern counts to the histogram by non-negative least squares (NNLS).

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are lengths,
    so rounding leaves few chunks unassigned.
    """
    target = np.append(0.0, histogram[1:])
    columns = np.ascontiguousarray(patterns.T)
    active_set = _ActiveSet(patterns, target)
    counts = np.zeros(0)
    # Safety limit only: in exact arithmetic the method converges much sooner.
    for _ in range(30 * len(target)):
        gains = (target - active_set.pieces(counts))[columns].sum(axis=0)
        gains[active_set.numbers] = 0
        if gains.max(initial=0) <= _TOLERANCE * target.max() or not active_set.add(
            gains.argmax()
        ):
            break
        counts = np.append(counts, 0.0)
        solution = active_set.solve()
        while (solution < 0).any():
            negative_idx = np.flatnonzero(solution < 0)
            step_sizes = counts[negative_idx] / (
                counts[negative_idx] - solution[negative_idx]
            )
            counts += step_sizes.min() * (solution - counts)
            leaving_idx = negative_idx[step_sizes.argmin()]
            counts[leaving_idx] = counts[-1]
            active_set.remove(leaving_idx)
            counts = np.maximum(counts[:-1], 0)
            solution = active_set.solve()
        counts = solution
    fitted_counts = np.zeros(len(patterns))
    fitted_counts[active_set.numbers] = counts
    return fitted_counts


def best_fit_decreasing(histogram: np.ndarray) -> PackingPlan:
    """Run best-fit decreasing bin packing, updating sequences that share a pattern in bulk."""
    capacity = len(histogram) - 1
    by_free_space: dict[int, PackingPlan] = defaultdict(
        list, {capacity: [((), int(histogram.sum()))]}
    )
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        free_space = length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            pattern, n_sequences = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            n_filled = min(n_sequences, remaining // per_sequence)
            if n_filled < n_sequences:
                by_free_space[free_space].append((pattern, n_sequences - n_filled))
            by_free_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_filled)
            )
            remaining -= per_sequence * n_filled
    return [
        entry for entries in by_free_space.values() for entry in entries if entry[0]
    ]


class _ActiveSet:
    """The active patterns and the incrementally updated inverse of their Gram matrix."""

    def __init__(self, patterns: np.ndarray, target: np.ndarray):
        self.patterns, self.target = patterns, target
        self.numbers = np.zeros(0, np.intp)
        self._inverse = np.zeros((len(target), len(target)))

    @property
    def inverse(self) -> np.ndarray:
        return self._inverse[: len(self.numbers), : len(self.numbers)]

    def pieces(
        self, counts: np.ndarray, indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the length histogram for ``counts`` of the given patterns (default: active ones)."""
        lengths = self.patterns[self.numbers if indices is None else indices]
        histogram = np.bincount(lengths.ravel(), counts.repeat(3), len(self.target))
        histogram[0] = 0
        return histogram

    def solve(self) -> np.ndarray:
        """Solve for the active patterns' unconstrained counts, with one iterative refinement step."""
        counts = self._closest(self.target)
        return counts + self._closest(self.target - self.pieces(counts))

    def add(self, pattern_idx: int) -> bool:
        """Activate a pattern, or return False if it is linearly dependent on the active ones."""
        column = self.pieces(np.ones(1), np.array([pattern_idx]))
        coefficients = self._closest(column)
        squared_residual = np.square(column - self.pieces(coefficients)).sum()
        if squared_residual < _TOLERANCE:
            return False
        self.numbers, coefficients = np.append(self.numbers, pattern_idx), np.append(
            coefficients, -1
        )
        self.inverse[-1] = self.inverse[:, -1] = 0
        self.inverse[:] += np.outer(coefficients / squared_residual, coefficients)
        return True

    def remove(self, position: int) -> None:
        """Remove the active pattern at ``position``, replacing it with the last one."""
        inverse = self.inverse
        column = self.inverse[position].copy()
        inverse -= np.outer(column / column[position], column)
        inverse[position] = inverse[-1]
        inverse[:, position] = inverse[:, -1]
        self.numbers[position] = self.numbers[-1]
        self.numbers = self.numbers[:-1]

    def _closest(self, histogram: np.ndarray) -> np.ndarray:
        return self.inverse @ histogram[self.patterns[self.numbers]].sum(axis=1)
