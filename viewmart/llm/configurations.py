"""The linear programming (LP) relaxation of bin packing, for items with few distinct sizes.

A *configuration* is the number of items of each size in one bin. There are too many to enumerate,
so the simplex method solves a knapsack problem to find the most improving one. This is the column
generation of Gilmore and Gomory, "A Linear Programming Approach to the Cutting-Stock Problem" (1961).
"""

import numpy as np

_EPSILON = 1e-9
# At termination, no packing, even a fractional one, saves more than this fraction of the bins.
_OPTIMALITY_GAP = 1e-4


def solve_configuration_lp(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the configurations (one per row) and fractional bin counts that pack all items."""
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    # Perturb each count by a different amount to break pivot ties and prevent cycling.
    bin_counts = basis_inv @ (counts + 1e-4 * np.sqrt(np.arange(2, len(sizes) + 2)))
    while True:
        configuration, total_price = _solve_pricing_problem(
            sizes, basis_inv.sum(axis=0), capacity
        )
        if total_price <= 1 + _OPTIMALITY_GAP:
            return basis, bin_counts
        direction = basis_inv @ configuration
        ratios = np.divide(
            bin_counts,
            direction,
            out=np.full(len(bin_counts), np.inf),
            where=direction > _EPSILON,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inv[leaving] / direction[leaving]
        basis_inv -= np.outer(direction, pivot_row)
        bin_counts -= direction * ratios[leaving]
        basis[leaving], basis_inv[leaving], bin_counts[leaving] = (
            configuration,
            pivot_row,
            ratios[leaving],
        )


def _solve_pricing_problem(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Solve the unbounded knapsack problem, returning the best configuration and its total price."""
    # Negative capacities wrap around to the -inf half, which rules out items that don't fit.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    min_size = sizes.min()
    for start in range(min_size, capacity + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        best_value[capacities] = np.maximum(
            (best_value[capacities - sizes[:, None]] + prices[:, None]).max(axis=0), 0
        )
    configuration = np.zeros(len(sizes), np.int64)
    remaining_capacity = capacity
    while best_value[remaining_capacity] > 0:
        best_item = (best_value[remaining_capacity - sizes] + prices).argmax()
        configuration[best_item] += 1
        remaining_capacity -= sizes[best_item]
    return configuration, float(best_value[capacity])
