"""Gilmore-Gomory column generation for the cutting stock problem on a length histogram.

The problem has one row per length bucket regardless of the document count, so it is solved in memory.
"""

import logging
from collections import Counter
from collections.abc import Mapping

import numpy as np

Pattern = tuple[int, ...]

_EPSILON = 1e-9
_SMOOTHING = (0.0, 0.9, 0.999)
_MAX_CANDIDATE_COLUMNS = 16
_MAX_PASSES = 200


def plan_patterns(
    demand: Mapping[int, int], capacity: int, tolerance: float = 1e-4
) -> Counter[Pattern]:
    """Return the usage count of each cutting pattern, giving exactly one slot per item in ``demand``.

    The LP solution is rounded down, then patterns are rounded up by largest fractional part while
    demand remains. The few leftover items are packed greedily into additional patterns, longest first.
    """
    plan: Counter[Pattern] = Counter()
    if not demand:
        return plan
    sizes = np.array(sorted(demand, reverse=True))
    remaining_demand = np.array([demand[size] for size in sizes])
    patterns, solution = solve_relaxation(sizes, remaining_demand, capacity, tolerance)

    def add_pattern(pattern: np.ndarray, max_count: int) -> None:
        support = pattern > 0
        if count := min(
            max_count, int((remaining_demand[support] // pattern[support]).min())
        ):
            plan[tuple(np.repeat(sizes, pattern).tolist())] += count
            remaining_demand[:] -= count * pattern

    floor_counts = np.floor(solution + 1e-6)
    for pattern, count in zip(patterns, floor_counts):
        add_pattern(pattern, int(count))
    for index in np.argsort(floor_counts - solution, kind="stable")[
        : np.count_nonzero(solution - floor_counts >= 0.5)
    ]:
        add_pattern(patterns[index], 1)
    while remaining_demand.any():
        add_pattern(
            _fill_longest_first(sizes, remaining_demand, capacity),
            int(remaining_demand.max()),
        )
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for descending ``sizes``, returning patterns (one per row) and fractional counts.

    The objective is to meet demand with minimal stock. Each iteration solves the knapsack pricing problem,
    then uses revised simplex pivots to add columns whose dual value exceeds their unit cost. It stops when
    Farley's bound proves the relative optimality gap is within ``tolerance``. Wentges smoothing toward the
    duals of the best bound so far dampens oscillation. Every basis is feasible, so stopping early only adds padding.
    """
    # Perturb the demand to break ties in the ratio test and prevent simplex cycling.
    perturbed_demand = demand + np.random.default_rng(0).uniform(1e-5, 2e-5, len(sizes))
    basis = _build_initial_basis(sizes, perturbed_demand, capacity)
    stability_center = sizes / capacity
    for _ in range(_MAX_PASSES):
        inverse = _invert_matrix(basis.T)
        solution = np.maximum(inverse @ perturbed_demand, 0)
        duals = inverse.sum(axis=0)
        column_pool = []
        for smoothing in _SMOOTHING:
            smoothed_duals = smoothing * stability_center + (1 - smoothing) * duals
            column_pool.append(find_best_patterns(sizes, smoothed_duals, capacity))
            stability_center = max(
                stability_center,
                smoothed_duals / (column_pool[-1] @ smoothed_duals).max(),
                key=perturbed_demand.dot,
            )
        gap = solution.sum() / (stability_center @ perturbed_demand) - 1
        if gap <= max(tolerance, 10 * _EPSILON):
            return basis, solution
        solution = _pivot_into_basis(
            np.concatenate(column_pool), basis, inverse, solution
        )
    logging.getLogger(__name__).warning(
        "The patterns did not converge and may use %.3f%% too much.", 100 * gap
    )
    return basis, solution


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a basis of greedy patterns. Each exhausts the demand for one size, which ensures linear independence."""
    remaining_demand, basis = demand.copy(), []
    for _ in sizes:
        basis.append(
            pattern := _fill_longest_first(
                sizes, np.where(remaining_demand >= 0, capacity, 0), capacity
            )
        )
        support = pattern.nonzero()[0]
        limiting_index = support[
            (remaining_demand[support] / pattern[support]).argmin()
        ]
        remaining_demand[support] = np.maximum(
            remaining_demand[support]
            - remaining_demand[limiting_index]
            / pattern[limiting_index]
            * pattern[support],
            0,
        )
        remaining_demand[limiting_index] = -1
    return np.array(basis)


def _invert_matrix(matrix: np.ndarray) -> np.ndarray:
    """Invert a matrix by Gauss-Jordan elimination, sparsest columns first, updating only the affected rows.

    ``np.linalg.inv`` can hang with OpenBLAS 0.3.30 after the process forks, which happens when Spark starts.
    """
    size = len(matrix)
    column_order = np.argsort(np.count_nonzero(matrix, axis=0), kind="stable")
    augmented = np.hstack([matrix[:, column_order], np.eye(size)])
    for step in range(size):
        pivot = step + np.abs(augmented[step:, step]).argmax()
        augmented[[step, pivot]] = augmented[[pivot, step]]
        pivot_row = augmented[step, step:] / augmented[step, step]
        affected_rows = augmented[:, step].nonzero()[0]
        augmented[affected_rows, step:] -= np.outer(
            augmented[affected_rows, step], pivot_row
        )
        augmented[step, step:] = pivot_row
    return augmented[np.argsort(column_order), size:]


def _pivot_into_basis(
    columns: np.ndarray, basis: np.ndarray, inverse: np.ndarray, solution: np.ndarray
) -> np.ndarray:
    """Pivot ``basis`` and ``inverse`` in place, each time on the candidate column that most improves the objective."""
    duals = inverse.sum(axis=0)
    columns = columns[columns @ duals > 1 + _EPSILON]
    for _ in range(min(len(columns), len(basis))):
        gains = columns @ duals - 1
        if not len(candidates := np.flatnonzero(gains > _EPSILON)):
            break
        candidates = candidates[:: -(-len(candidates) // _MAX_CANDIDATE_COLUMNS)]
        support = columns[candidates].any(axis=0)
        directions = columns[candidates][:, support] @ inverse[:, support].T
        ratios = np.divide(
            solution,
            directions,
            out=np.full(directions.shape, np.inf),
            where=directions > 1e-7,
        )
        best = (gains[candidates] * ratios.min(axis=1)).argmax()
        entering = candidates[best]
        direction = directions[best]
        leaving = ratios[best].argmin()
        step_size = ratios[best, leaving]
        pivot_row = inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > 1e-12)
        inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        solution = np.maximum(solution - step_size * direction, 0)
        duals = duals - gains[entering] * pivot_row
        basis[leaving], inverse[leaving], solution[leaving] = (
            columns[entering],
            pivot_row,
            step_size,
        )
    return solution


def find_best_patterns(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each size, using a single unbounded knapsack DP table."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(int(sizes.min()), capacity + 1):
        candidate_values = np.where(
            sizes <= subcapacity, duals + best_values[subcapacity - sizes], 0
        )
        if candidate_values[best := candidate_values.argmax()] > 0:
            best_values[subcapacity], best_patterns[subcapacity] = (
                candidate_values[best],
                best_patterns[subcapacity - sizes[best]],
            )
            best_patterns[subcapacity, best] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _fill_longest_first(
    sizes: np.ndarray, remaining_demand: np.ndarray, remaining_capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(remaining_demand)
    for index in remaining_demand.nonzero()[0]:
        pattern[index] = min(
            remaining_demand[index], remaining_capacity // sizes[index]
        )
        remaining_capacity -= pattern[index] * sizes[index]
    return pattern
