"""The configuration linear program (LP) for bin packing documents into sequences.

There is one constraint per distinct size, regardless of the number of documents. The LP is solved
by column generation, with a knapsack subproblem over the current dual prices (Gilmore and Gomory).
"""

import numpy as np

_EPSILON = 1e-9
# Stop once the sequence count is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4
# Every round ends with a feasible solution, so this limit may waste space but never drops a document.
MAX_PRICING_ROUNDS = 200


def solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> list[tuple[list[int], float]]:
    """Return configurations, as lists of indices into ``sizes``, with their fractional counts.

    The solution packs ``demands[i]`` items of ``sizes[i]`` into as few sequences as possible.
    """
    num_sizes = len(sizes)
    max_copies = capacity // sizes
    basis = [[size_index] * int(count) for size_index, count in enumerate(max_copies)]
    basis_inv = np.diag(1.0 / max_copies)
    # Perturb the demands so that degeneracy from equal values does not stall the simplex method.
    perturbed_demands = demands * (
        1 + 1e-6 * np.random.default_rng(0).random(num_sizes)
    )
    solution = basis_inv @ perturbed_demands
    lower_bound = sizes @ perturbed_demands / capacity

    for _ in range(MAX_PRICING_ROUNDS):
        duals = np.append(basis_inv.sum(axis=0), 0.0)
        candidates = _price_configurations(sizes, duals[:num_sizes], capacity)
        lower_bound = max(
            lower_bound, solution.sum() / duals[candidates].sum(axis=1).max()
        )
        if solution.sum() - lower_bound <= max(OPTIMALITY_GAP * lower_bound, 0.25):
            break
        for _ in range(num_sizes):
            gains = duals[candidates].sum(axis=1) - 1
            best = gains.argmax()
            if gains[best] < OPTIMALITY_GAP / 10:
                break
            entering = candidates[best][candidates[best] != num_sizes]
            direction = basis_inv[:, entering].sum(axis=1)
            eligible_rows = np.flatnonzero(direction > 100 * _EPSILON)
            leaving = eligible_rows[
                (solution[eligible_rows] / direction[eligible_rows]).argmin()
            ]
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = solution[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
            basis_inv[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            solution = np.maximum(solution - step * direction, 0)
            basis_inv[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                step,
                entering.tolist(),
            )
            duals[:num_sizes] -= gains[best] * pivot_row
    return [
        (config, count)
        for config, count in zip(basis, basis_inv @ demands)
        if count > _EPSILON
    ]


def _price_configurations(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, padded with ``len(sizes)``."""
    num_sizes, min_size = len(sizes), int(sizes.min())
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, num_sizes)
    # Capacities that differ by less than min_size are independent, so compute them together.
    for start in range(min_size, capacity - min_size + 1, min_size):
        capacities = np.arange(start, min(start + min_size, capacity + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(remaining >= 0, duals + best_value[remaining], 0)
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        best_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), num_sizes
        )

    padded_sizes = np.append(sizes, 0)
    items = [np.arange(num_sizes)]
    capacities = capacity - sizes
    while (best_item[capacities] != num_sizes).any():
        items.append(best_item[capacities])
        capacities = capacities - padded_sizes[items[-1]]
    return np.column_stack(items)
