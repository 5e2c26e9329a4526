"""Bin packing over a length histogram using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how often to use
each configuration to cover all items with the fewest sequences (Gilmore and Gomory, 1961). It is
solved by multiplicative weights: each length has a weight that increases while its demand is unmet,
and each configuration is used in proportion to the product of its weights, discounted for unused
capacity. The knapsack recurrence prices all configurations at once, and as the discount's sharpness
increases, the solution concentrates on the best-priced ones. Runtime depends on the sequence
capacity rather than the corpus size.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

# An empty sequence is discounted by exp(-sharpness). The relative optimality gap of the fractional
# solution is about 1 / final sharpness.
SHARPNESS_SCHEDULE = np.geomspace(8, 1000, 8)
UPDATES_PER_SHARPNESS = 25

# Rounding processes the longest lengths first and refreshes the weights at each stage.
ROUNDING_STAGES = 24
UPDATES_PER_STAGE = 8

# Approximate total number of configurations to sample, regardless of the item count.
NUM_DRAWS = 8192

# Item lengths in descending order.
Configuration = tuple[int, ...]


class LpRelaxation:
    """A fractional solution for ``demand``, the item counts indexed by length (0 to capacity)."""

    def __init__(self, demand: np.ndarray) -> None:
        self.pieces = demand.sum()
        self.fill = np.arange(len(demand)) / (len(demand) - 1)
        baseline = np.log(np.maximum(demand, 1) / self.pieces)
        self.log_weights = baseline
        for prev_sharpness, sharpness in pairwise(
            [SHARPNESS_SCHEDULE[0], *SHARPNESS_SCHEDULE]
        ):
            # Clip each dual price to [0, 2 * fill] and preserve it as the sharpness changes.
            price_offset = ((self.log_weights - baseline) / prev_sharpness).clip(
                -self.fill, self.fill
            )
            self.log_weights = (
                self.log_weights + (sharpness - prev_sharpness) * price_offset
            )
            self.discount = np.exp(-sharpness * self.fill)
            self.update(demand, UPDATES_PER_SHARPNESS)

    def update(self, demand: np.ndarray, steps: int) -> None:
        """Multiply each length's weight by a power of its demand-to-coverage ratio.

        Using length / capacity as the exponent ensures that a step never lowers the dual objective.
        Momentum speeds up convergence and is reset whenever it overshoots.
        """
        demand_shares = demand / self.pieces
        has_demand = demand > 0
        accepted = self.log_weights
        best_objective = -np.inf
        momentum_steps = 0
        for _ in range(steps):
            with np.errstate(all="ignore"):
                sequences, coverage = self._price(self.weights(has_demand))
                objective = demand_shares @ self.log_weights - sequences
                log_ratio = np.nan_to_num(
                    np.log(demand_shares / coverage), nan=-50.0
                ).clip(-50, 50)
            if momentum_steps and not objective >= best_objective:
                self.log_weights, momentum_steps = accepted, 0
                continue
            previous = accepted
            accepted = self.log_weights + self.fill * log_ratio * has_demand
            self.log_weights = accepted + momentum_steps / (momentum_steps + 3) * (
                accepted - previous
            )
            self.sequences, best_objective, momentum_steps = (
                sequences * self.pieces,
                objective,
                momentum_steps + 1,
            )
        self.log_weights = accepted

    def weights(self, has_demand: np.ndarray) -> np.ndarray:
        return np.exp(np.where(has_demand, self.log_weights, -np.inf))

    def completions(self, weights: np.ndarray) -> np.ndarray:
        """Return the total discounted weight of all packings for each remaining capacity."""
        return _convolve(_knapsack(weights), self.discount)

    def _price(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the sequence count and per-length coverage, both normalized by the item count."""
        exact_fit_weights = _knapsack(weights)
        completions = _convolve(exact_fit_weights, self.discount)
        return (
            completions[-1],
            weights * _convolve(exact_fit_weights, completions)[::-1],
        )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly the items in the histogram.

    The fractional solution is rounded by sampling configurations for the longest remaining items
    and re-solving for the rest. Sampling uses a fixed seed, so the plan is deterministic for a
    given histogram.
    """
    plan: Counter[Configuration] = Counter()
    if not histogram:
        return plan
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    relaxation = LpRelaxation(remaining)
    rng = np.random.default_rng(0)
    draws_per_length = max(1, NUM_DRAWS // max(len(histogram), 64))

    for stage in np.array_split(
        sorted(histogram)[::-1], min(ROUNDING_STAGES, len(histogram))
    ):
        if not remaining[stage].any():
            continue
        relaxation.update(remaining, UPDATES_PER_STAGE)
        weights = relaxation.weights(remaining > 0)
        completions = relaxation.completions(weights)
        item_weights = weights / remaining.clip(1)
        for longest in stage.tolist():
            quota = -(-remaining[longest] // draws_per_length)
            while remaining[longest]:
                sample = Counter(
                    _sample_configuration(
                        longest, remaining.copy(), item_weights, completions, rng
                    )
                )
                max_repeats = min(
                    remaining[length] // copies for length, copies in sample.items()
                )
                count = int(min(max_repeats, -(-quota // sample[longest])))
                plan[tuple(sorted(sample.elements(), reverse=True))] += count
                remaining[list(sample)] -= count * np.array(list(sample.values()))
    return plan


def _sample_configuration(
    first_length: int,
    remaining: np.ndarray,
    item_weights: np.ndarray,
    completions: np.ndarray,
    rng: np.random.Generator,
) -> list[int]:
    """Sample items until no more fit in the sequence, then replace the last with the best fit."""
    lengths = [first_length]
    slack = len(remaining) - 1 - first_length
    remaining[first_length] -= 1
    while len(feasible := np.flatnonzero(remaining[: slack + 1])):
        cum_weights = (
            remaining[feasible] * item_weights[feasible] * completions[slack - feasible]
        ).cumsum()
        index = cum_weights.searchsorted(rng.random() * cum_weights[-1], side="right")
        lengths.append(int(feasible[min(index, len(feasible) - 1)]))
        remaining[lengths[-1]] -= 1
        slack -= lengths[-1]
    remaining[lengths[-1]] += 1
    lengths[-1] = int(np.flatnonzero(remaining[: lengths[-1] + slack + 1])[-1])
    return lengths


def _knapsack(weights: np.ndarray) -> np.ndarray:
    """For each capacity, sum the products of item weights over all packings that fill it exactly."""
    totals = np.zeros(len(weights))
    reversed_weights = weights[:0:-1].copy()
    totals[0] = 1
    for capacity in range(1, len(weights)):
        totals[capacity] = reversed_weights[-capacity:].dot(totals[:capacity])
    return totals


def _convolve(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.convolve(left, right)[: len(left)]
