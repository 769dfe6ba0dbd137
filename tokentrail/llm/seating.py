"""Sample table counts in the Chinese restaurant representation of a Pitman-Yor process.

A restaurant's predictive distribution depends on its seating arrangement only through the number
of tables per dish. Given a dish's new-table ``rate``, the probability that its ``c`` customers
occupy ``t`` tables is proportional to ``S(c, t) * rate ** t``, where ``S`` are the generalized
Stirling numbers (Teh, "A Bayesian Interpretation of Interpolated Kneser-Ney", 2006). Sampling from
this distribution updates all of a dish's customers in one Gibbs step, regardless of their number.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

# Sampling is exact up to this many customers and uses an asymptotic approximation above it.
EXACT_CUSTOMERS = 128


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor hyperparameters shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def own_share(
        self, customers: np.ndarray, tables: np.ndarray, total_customers: np.ndarray
    ) -> np.ndarray:
        """Return the probability that the next customer joins one of a dish's existing tables."""
        return (customers - self.discount * tables) / (self.strength + total_customers)

    def parent_share(
        self, total_customers: np.ndarray, total_tables: np.ndarray
    ) -> np.ndarray:
        """Return the backoff weight: the probability of a new table with a dish from the parent."""
        return (self.strength + self.discount * total_tables) / (
            self.strength + total_customers
        )

    def draw_opening_rate(
        self, total_tables: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the auxiliary variable that makes a restaurant's dishes conditionally independent.

        A dish's rate is this value times its probability under the parent distribution.
        """
        return rng.gamma(self.strength / self.discount + total_tables, self.discount)

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count for each dish."""
        tables = np.minimum(customers, 1)
        dishes_to_sample = np.flatnonzero(customers > 1)
        sizes = np.minimum(customers[dishes_to_sample], EXACT_CUSTOMERS + 1)
        for size in np.flatnonzero(np.bincount(sizes)):
            dishes = dishes_to_sample[sizes == size]
            rate = np.maximum(rates[dishes], 1e-30, dtype=float)
            if size > EXACT_CUSTOMERS:
                tables[dishes] = self._draw_many(customers[dishes], rate, rng)
                continue
            log_weights = log_stirling(EXACT_CUSTOMERS, self.discount)[
                size, 1 : size + 1
            ]
            log_weights = log_weights[:, None] + np.arange(size)[:, None] * np.log(rate)
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (
                cumulative < rng.random(len(dishes)) * cumulative[-1]
            ).sum(axis=0)
        return tables

    def _draw_many(
        self, customers: np.ndarray, rates: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample table counts as 1 plus a binomial moment-matched to the saddle-point limit."""
        other_customers = customers - 1
        discount = self.discount
        # The saddle point x solves rate * x * (1 - x) ** (discount - 1) = other_customers.
        # Find its log-odds by bisection.
        log_odds = np.zeros(len(other_customers))
        for step in 32 / 2 ** np.arange(48):
            log_implied = (
                np.log(rates) + log_odds - discount * np.logaddexp(0, log_odds)
            )
            log_odds += np.where(log_implied < np.log(other_customers), step, -step)
        mean = -rates * np.expm1(-discount * np.logaddexp(0, log_odds)) / discount
        mean_minus_variance = other_customers / (1 + (1 - discount) * np.exp(log_odds))
        trials = np.clip(
            np.rint(mean**2 / mean_minus_variance), np.ceil(mean), 2**50
        ).astype(np.int64)
        return 1 + np.minimum(rng.binomial(trials, mean / trials), other_customers)


@cache
def log_stirling(size: int, discount: float) -> np.ndarray:
    """Compute the generalized Stirling numbers in log space.

    Entry ``[c, t]`` is the log of the total weight of all arrangements of c customers at t tables.
    """
    log_weights = np.full((size + 1, size + 1), -np.inf)
    log_weights[0, 0] = 0
    for c in range(size):
        tables = np.arange(1, c + 1)
        log_weights[c + 1, tables] = log_weights[c, tables] + np.log(
            c - discount * tables
        )
        log_weights[c + 1, 1:] = np.logaddexp(
            log_weights[c + 1, 1:], log_weights[c, :-1]
        )
    return log_weights
