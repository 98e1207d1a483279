"""Bin packing on a histogram of lengths, with a running time independent of the number of pieces.

A configuration is a multiset of lengths that fit into one sequence. The linear program that covers the histogram
with the fewest configurations (Gilmore and Gomory, 1961) is solved by multiplicative weights (Garg and Könemann,
1998). Each length has a dual price. Each iteration uses a knapsack to find the highest-priced configuration, adds a
fractional amount of it to the solution and lowers the prices of its lengths. The fractional solution is then rounded,
and the remaining pieces are packed with best-fit decreasing.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from itertools import product

import numpy as np

Configuration = tuple[int, ...]
Plan = Counter[Configuration]

# Scale factors tried in order when rounding the fractional solution. Smaller ones give best fit more flexibility.
_ROUNDING_SHARES = (1.0, 0.8, 0.5)
_FEW_LENGTHS = 100


def plan_sequences(
    histogram: np.ndarray, epsilon: float = 0.05, iterations: int = 20_000
) -> Plan:
    """Return configuration counts that hold exactly ``histogram[length]`` pieces of each length.

    A sequence holds ``len(histogram) - 1`` tokens. The linear program is solved in roughly ``iterations`` steps.
    Roundings are tried until one is within 0.01% of the lower bound (total tokens divided by capacity), and the plan
    with the fewest sequences is returned.
    """
    passes = iterations // max(np.count_nonzero(histogram), _FEW_LENGTHS)
    fractional = solve_configurations(histogram, epsilon, max(passes, 2))
    capacity = len(histogram) - 1
    exact_fits = {
        lengths: amount
        for lengths, amount in fractional.items()
        if sum(lengths) == capacity
    }
    lower_bound = math.ceil(histogram @ np.arange(capacity + 1) / capacity)
    plans = []
    for scale, solution in product(_ROUNDING_SHARES, (fractional, exact_fits)):
        plans.append(_round_plan(solution, scale, histogram))
        if plans[-1].total() <= lower_bound * 1.0001:
            break
    return min(plans, key=Counter.total)


def solve_knapsack(prices: np.ndarray) -> np.ndarray:
    """Solve the unbounded knapsack problem, returning the highest total price for each capacity up to the maximum."""
    best = np.zeros(len(prices))
    for capacity in range(1, len(prices)):
        best[capacity] = (prices[capacity:0:-1] + best[:capacity]).max()
    return best


def solve_configurations(
    histogram: np.ndarray, epsilon: float, passes: int
) -> dict[Configuration, float]:
    """Return fractional configuration counts that together cover the histogram.

    Covering a length's full demand multiplies its price by ``1 - epsilon``, and covering it ``passes`` times sets the
    price to zero. Prices only decrease, so a knapsack table remains an upper bound. It is reused until the price of
    the configuration it yields falls below ``1 - epsilon`` times that bound.
    """
    sizes = np.arange(len(histogram))
    demands = histogram.tolist()
    prices = np.where(histogram > 0, (sizes / sizes[-1]) ** (1 + epsilon), 0)
    coverage = [0.0] * len(demands)
    solution: dict[Configuration, float] = defaultdict(float)
    while prices.any():
        best = solve_knapsack(prices)
        while (
            prices[list(lengths := _backtrack_knapsack(prices, best))].sum()
            >= (1 - epsilon) * best[-1]
        ):
            counts = Counter(lengths)
            amount = min(demands[length] / count for length, count in counts.items())
            solution[lengths] += amount / passes
            for length, count in counts.items():
                coverage[length] += (fraction := amount * count / demands[length])
                prices[length] *= (
                    (1 - epsilon) ** fraction if coverage[length] < passes else 0
                )
    return solution


def pack_best_fit(plan: Plan, histogram: np.ndarray) -> Plan:
    """Add pieces to a plan using best-fit decreasing. Pieces of equal length are placed in bulk."""
    capacity = len(histogram) - 1
    open_bins = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in plan.items()
    )
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            idx = bisect_left(open_bins, (length,))
            free_space, lengths, count = (
                open_bins.pop(idx)
                if idx < len(open_bins)
                else (capacity, (), remaining)
            )
            per_bin = min(free_space // length, remaining)
            num_bins = min(count, remaining // per_bin)
            insort(
                open_bins,
                (
                    free_space - per_bin * length,
                    lengths + (length,) * per_bin,
                    num_bins,
                ),
            )
            if lengths and num_bins < count:
                insort(open_bins, (free_space, lengths, count - num_bins))
            remaining -= per_bin * num_bins
    packed_plan: Plan = Counter()
    for _, lengths, count in open_bins:
        packed_plan[tuple(sorted(lengths, reverse=True))] += count
    return packed_plan


def _backtrack_knapsack(prices: np.ndarray, best: np.ndarray) -> Configuration:
    """Reconstruct a configuration from a knapsack table using the current prices."""
    lengths, free_space = [], len(prices) - 1
    while free_space:
        candidate_prices = prices[free_space:0:-1]
        length = free_space - int(
            ((candidate_prices + best[:free_space]) * (candidate_prices > 0)).argmax()
        )
        if prices[length] == 0:
            break
        lengths.append(length)
        free_space -= length
    return tuple(sorted(lengths, reverse=True))


def _round_plan(
    fractional: dict[Configuration, float], scale: float, histogram: np.ndarray
) -> Plan:
    """Round the scaled configuration counts to integers and pack the remaining pieces with best fit.

    Counts are capped by the available pieces, and each rounding remainder carries over to the next configuration.
    """
    remaining = histogram.tolist()
    plan = Counter()
    carry = 0.5
    for lengths in sorted(fractional, reverse=True):
        target, carry = divmod(carry + scale * fractional[lengths], 1)
        if target:
            counts = Counter(lengths)
            plan[lengths] = min(
                int(target),
                *(remaining[length] // count for length, count in counts.items()),
            )
            for length, count in counts.items():
                remaining[length] -= plan[lengths] * count
    return pack_best_fit(+plan, np.array(remaining))
