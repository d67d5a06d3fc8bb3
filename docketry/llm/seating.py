"""Gibbs sampling steps for a hierarchical Pitman-Yor language model (Teh, 2006).

In Chinese restaurant process terms, each context word has a restaurant. Its customers are the tokens that follow the
context, and its dishes are their word types. Each table contributes one customer to the root restaurant, the shared
parent of all contexts, whose base distribution is uniform over the vocabulary plus one unknown word.

Predictions depend on a seating arrangement only through the table count of each dish, so only those counts are
sampled. Given one auxiliary gamma variable per restaurant and the parent's word probabilities, the dishes are
independent: ``c`` customers occupy ``t`` tables with probability proportional to ``S(c, t) * weight**t``, where ``S``
is the generalised Stirling number that sums over all such arrangements (Buntine and Hutter, 2012). All dishes can
therefore be resampled in parallel, on any number of machines.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from docketry.llm.words import run_starts

TABULATED_CUSTOMERS = 256

# Per-word counts: tables in the word's own restaurant, and its customers and tables in the root restaurant.
TOTALS_DTYPE = np.dtype(
    [("tables", "<i8"), ("root_customers", "<i8"), ("root_tables", "<i8")]
)


@dataclass(frozen=True)
class PitmanYorPrior:
    """Pitman-Yor parameters shared by the restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def new_table_mass(self, tables: np.ndarray | int) -> np.ndarray | float:
        """Return the unnormalised probability of opening a new table, given the current table count."""
        return self.strength + self.discount * tables

    def draw_new_table_mass(
        self, tables: np.ndarray | int, rng: np.random.Generator
    ) -> np.ndarray | float:
        """Sample the auxiliary gamma variable, with mean ``new_table_mass``, that makes the dishes independent."""
        return self.discount * rng.standard_gamma(
            self.new_table_mass(tables) / self.discount
        )

    def draw_tables(
        self, customers: np.ndarray, weights: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample the table count of each dish, given its customer count.

        Counts above ``TABULATED_CUSTOMERS`` use a saddle-point approximation of the same distribution, which
        takes constant time regardless of the dish's frequency.
        """
        tables = np.minimum(customers, 1)
        weights = np.maximum(weights, 1e-300)
        stirling = log_stirling(TABULATED_CUSTOMERS, self.discount)
        exact_idx = np.flatnonzero((customers > 1) & (customers <= TABULATED_CUSTOMERS))
        exact_idx = exact_idx[
            np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
        ]
        for start, stop in pairwise(
            [*run_starts(customers[exact_idx]), len(exact_idx)]
        ):
            dish_idx = exact_idx[start:stop]
            support = np.arange(1, customers[dish_idx[0]] + 1)
            logits = stirling[len(support), support, None] + np.outer(
                support, np.log(weights[dish_idx])
            )
            cumulative = np.exp(logits - logits.max(axis=0)).cumsum(axis=0)
            tables[dish_idx] = 1 + (
                cumulative < rng.random(len(dish_idx)) * cumulative[-1]
            ).sum(axis=0)
        use_approx = customers > TABULATED_CUSTOMERS
        tables[use_approx] = 1 + _sample_additional_tables(
            customers[use_approx] - 1, weights[use_approx], self.discount, rng
        )
        return tables


@dataclass(frozen=True)
class RootRestaurant:
    """Aggregate state of the root restaurant for one seating arrangement."""

    prior: PitmanYorPrior
    vocabulary: int
    customers: int
    tables: int

    def probabilities(
        self, word_totals: np.ndarray, rng: np.random.Generator | None = None
    ) -> np.ndarray:
        """Return predictive probabilities for ``TOTALS_DTYPE`` records. With ``rng``, sample the occupied-table mass."""
        occupied_mass = (
            word_totals["root_customers"]
            - self.prior.discount * word_totals["root_tables"]
        )
        if rng is not None:
            occupied_mass = rng.standard_gamma(occupied_mass)
        base_mass = self.prior.new_table_mass(self.tables) / (self.vocabulary + 1)
        return (occupied_mass + base_mass) / (self.prior.strength + self.customers)


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Tabulate ``log S(c, t)`` up to ``max_customers`` by recurrence: each customer opens a table or joins one."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = 0
    for customers in range(max_customers):
        log_s[customers + 1, 1:] = log_s[customers, :-1]
        tables = np.arange(1, customers + 1)
        existing_table_term = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers + 1, tables], existing_table_term
        )
    return log_s


def _sample_additional_tables(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a binomial with the mean and variance at the saddle point ``y``: customers = weight (1 - y) y**(d - 1)."""
    low = np.full(len(customers), -600.0)
    high = np.zeros(len(customers))
    for _ in range(64):
        log_y = (low + high) / 2
        below_saddle = np.log(weights) + np.log(-np.expm1(log_y)) + (
            discount - 1
        ) * log_y > np.log(customers)
        low = np.where(below_saddle, log_y, low)
        high = np.where(below_saddle, high, log_y)
    mean = -weights / discount * np.expm1(discount * log_y)
    mean_minus_variance = (
        weights * np.exp(discount * log_y) / (1 / np.expm1(-log_y) + 1 - discount)
    )
    trials = np.ceil(mean / np.clip(mean_minus_variance / mean, 1e-3, 1))
    return np.minimum(rng.binomial(trials.astype(np.int64), mean / trials), customers)
