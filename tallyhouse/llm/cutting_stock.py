"""Column generation solver for the cutting-stock problem on a histogram of lengths (Gilmore and Gomory, 1961).

A *pattern* specifies how many items of each length share a bin. A linear program chooses how often to use each pattern,
and a knapsack over its dual prices generates better ones. Runtime depends on the capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[tuple[int, int], ...]
"""``(length, count)`` pairs in descending order of length."""

_EPSILON = 1e-7
_COLUMNS_PER_PRICING = 64


def solve_cutting_stock(
    histogram: Mapping[int, int],
    capacity: int,
    tolerance: float = 1e-4,
    pricings: int = 200,
) -> Counter:
    """Return the number of bins to fill with each :data:`Pattern` to pack exactly the items in the histogram.

    Columns are generated until the LP is provably within one bin or a relative gap of ``tolerance`` of its optimum, for
    at most ``pricings`` pricing rounds. Stopping early may use more bins but never drops an item. The LP solution is
    then rounded down, and the remaining items, about one bin's worth per pattern, are packed greedily, longest first.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    if not histogram:
        return Counter()
    lengths = np.array(sorted(histogram, reverse=True))
    demand = np.array([histogram[length] for length in lengths])

    solver = _SimplexSolver(lengths, demand, capacity)
    lower_bound = demand @ lengths / capacity
    for _ in range(pricings):
        best_value, candidates = _solve_pricing_problem(
            lengths, solver.prices, capacity
        )
        lower_bound = max(lower_bound, solver.bins / best_value)
        if solver.bins - lower_bound < max(1, tolerance * lower_bound):
            break
        for pattern in candidates:
            solver.offer(pattern)

    plan, remaining = Counter(), demand.copy()

    def add_to_plan(pattern: np.ndarray, max_bins: float) -> None:
        nonzero = np.flatnonzero(pattern)
        if n_bins := int(min(max_bins, *remaining[nonzero] // pattern[nonzero])):
            plan[
                tuple(zip(lengths[nonzero].tolist(), pattern[nonzero].tolist()))
            ] += n_bins
            remaining[nonzero] -= n_bins * pattern[nonzero].astype(np.int64)

    for pattern, fractional_bins in zip(solver.patterns, solver.uses):
        add_to_plan(pattern, fractional_bins + _EPSILON)
    while remaining.any():
        add_to_plan(_build_greedy_pattern(lengths, remaining, capacity), np.inf)
    return plan


def filled(pattern: Pattern) -> int:
    """Return the total length of the items in a pattern."""
    return sum(length * count for length, count in pattern)


def select_bins_to_repack(plan: Counter, capacity: int, max_excess: float) -> Counter:
    """Select the fewest bins, emptiest first, to concatenate and re-split so that the plan meets its bin budget.

    The budget is the number of bins the items would fill with no padding, plus the fraction ``max_excess`` of that.
    """
    min_bins = -(
        -sum(filled(pattern) * n_bins for pattern, n_bins in plan.items()) // capacity
    )
    to_repack = Counter()
    excess_space = (plan.total() - min_bins - int(max_excess * min_bins)) * capacity
    for pattern in sorted(plan, key=filled):
        if excess_space <= 0:
            break
        free_space = capacity - filled(pattern)
        to_repack[pattern] = min(plan[pattern], -(-excess_space // free_space))
        excess_space -= to_repack[pattern] * free_space
    return to_repack


class _SimplexSolver:
    """Revised simplex solver for the master problem: minimize the number of bins while exactly meeting the demand."""

    def __init__(self, lengths: np.ndarray, demand: np.ndarray, capacity: int):
        # Each initial pattern is used until the demand for one of its lengths is met, which makes the basis triangular.
        self.patterns = np.eye(len(lengths), dtype=np.int32)
        self.uses = np.zeros(len(lengths))
        remaining = demand.astype(float)
        while remaining.any():
            pattern = _build_greedy_pattern(lengths, remaining, capacity)
            nonzero = np.flatnonzero(pattern)
            bottleneck = nonzero[np.argmin(remaining[nonzero] / pattern[nonzero])]
            self.patterns[bottleneck], self.uses[bottleneck] = (
                pattern,
                remaining[bottleneck] / pattern[bottleneck],
            )
            remaining -= self.uses[bottleneck] * pattern
            remaining[bottleneck] = remaining[remaining < _EPSILON] = 0
        self._inverse = np.linalg.inv(self.patterns.astype(float))
        self.prices = self._inverse.sum(axis=1)

    @property
    def bins(self) -> float:
        return self.uses.sum()

    def offer(self, pattern: np.ndarray) -> None:
        """Pivot a pattern into the basis if its reduced cost is negative, i.e. its dual value exceeds one bin."""
        nonzero = np.flatnonzero(pattern)
        gain = self.prices[nonzero] @ pattern[nonzero] - 1
        if gain < _EPSILON:
            return
        direction = pattern[nonzero] @ self._inverse[nonzero]
        candidates = np.flatnonzero(direction > _EPSILON)
        # Break ties in the ratio test by the largest pivot element, for numerical stability.
        leaving = candidates[
            np.argmin((self.uses[candidates] + _EPSILON) / direction[candidates])
        ]
        step = self.uses[leaving] / direction[leaving]
        pivot_column = self._inverse[:, leaving] / direction[leaving]
        self.uses = np.maximum(self.uses - step * direction, 0)
        self.patterns[leaving], self.uses[leaving] = pattern, step
        self.prices = self.prices - gain * pivot_column
        for row in np.flatnonzero(np.abs(pivot_column) > 1e-14):
            self._inverse[row] -= pivot_column[row] * direction
        self._inverse[:, leaving] = pivot_column


def _solve_pricing_problem(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, Iterator[np.ndarray]]:
    """Solve the unbounded knapsack problem at the given dual prices.

    Returns the optimal value and, for each of the top-scoring items, the best pattern that contains it.
    """
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for free_space in range(lengths[-1], capacity + 1):
        first_fitting = np.searchsorted(-lengths, -free_space)
        values = (
            prices[first_fitting:] + best_value[free_space - lengths[first_fitting:]]
        )
        best_index = np.argmax(values)
        if values[best_index] > 0:
            best_value[free_space], last_item[free_space] = (
                values[best_index],
                first_fitting + best_index,
            )

    def backtrack_pattern(item: int) -> np.ndarray:
        pattern = np.zeros(len(lengths), np.int32)
        free_space = capacity
        while item >= 0:
            pattern[item] += 1
            free_space -= lengths[item]
            item = last_item[free_space]
        return pattern

    item_scores = prices + best_value[capacity - lengths]
    return best_value[capacity], map(
        backtrack_pattern,
        np.argsort(-item_scores, kind="stable")[:_COLUMNS_PER_PRICING],
    )


def _build_greedy_pattern(
    lengths: np.ndarray, remaining: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a pattern by repeatedly adding the longest remaining item that fits."""
    pattern = np.zeros(len(lengths), np.int32)
    free_space = capacity
    while (
        candidates := np.flatnonzero((lengths <= free_space) & (pattern < remaining))
    ).size:
        item = candidates[0]
        pattern[item] = min(free_space // lengths[item], np.ceil(remaining[item]))
        free_space -= pattern[item] * lengths[item]
    return pattern
