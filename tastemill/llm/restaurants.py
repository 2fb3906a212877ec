"""Chinese restaurant franchise sampler for a hierarchical Pitman-Yor model (Teh, 2006).

In the standard terminology, a context is a restaurant, a token is a customer, and a word type is a dish.
Each table counts as one customer in the parent restaurant, which all contexts share. Predictions depend
on a seating arrangement only through its table count per restaurant and dish, so the sampler draws that
count directly, which resamples all customers of the dish in one blocked Gibbs step.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tastemill.llm.batches import positions_within_runs, run_starts

_TABULATED_CUSTOMERS = 512


class DishCounts(NamedTuple):
    """Customer and table counts per dish."""

    customers: np.ndarray
    tables: np.ndarray


class ParentRestaurant(NamedTuple):
    """Totals for the parent restaurant. Its base distribution is uniform over the vocabulary plus an unknown word."""

    customers: int
    tables: int
    n_words: int


def initial_table_counts(customers: np.ndarray) -> np.ndarray:
    """Initialise each table count to the square root of the customer count, rounded down."""
    return np.sqrt(customers).astype(np.int64)


@dataclass(frozen=True)
class PitmanYorPrior:
    """Discount and strength hyperparameters shared by all restaurants."""

    discount: float = 0.8
    strength: float = 10.0

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength must be positive"
            )

    def joining(self, dishes: DishCounts) -> np.ndarray:
        """Return the unnormalised probability that the next customer joins an existing table of each dish."""
        return dishes.customers - self.discount * dishes.tables

    def opening(self, n_tables: np.ndarray | int) -> np.ndarray:
        """Return the unnormalised probability of a new table in a restaurant with ``n_tables`` tables."""
        return self.strength + self.discount * n_tables

    def in_parent(self, dishes: DishCounts, parent: ParentRestaurant) -> np.ndarray:
        """Return the predictive probability of each of ``dishes`` in the parent restaurant."""
        new_table_weight = self.opening(parent.tables) / (parent.n_words + 1)
        return (self.joining(dishes) + new_table_weight) / (
            self.strength + parent.customers
        )

    def context_tables(
        self,
        dishes: DishCounts,
        total_tables: np.ndarray,
        parent_dishes: DishCounts,
        parent: ParentRestaurant,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample table counts for ``dishes``, given their contexts' ``total_tables`` and their parent counts."""

        def new_table_weight(
            dish_indices: np.ndarray, extra_tables: np.ndarray | int
        ) -> np.ndarray:
            parent_customers = parent_dishes.customers[dish_indices] + extra_tables
            updated_parent = parent._replace(customers=parent.customers + extra_tables)
            parent_prob = self.in_parent(
                DishCounts(
                    parent_customers,
                    np.minimum(parent_dishes.tables[dish_indices], parent_customers),
                ),
                updated_parent,
            )
            return self.opening(total_tables[dish_indices] + extra_tables) * parent_prob

        return self._drawn(dishes, new_table_weight, rng)

    def parent_tables(
        self, dishes: DishCounts, parent: ParentRestaurant, rng: np.random.Generator
    ) -> np.ndarray:
        """Resample table counts for ``dishes`` in the parent restaurant."""
        return self._drawn(
            dishes,
            lambda dish_indices, extra_tables: self.opening(
                parent.tables + extra_tables
            )
            / (parent.n_words + 1),
            rng,
        )

    def _drawn(
        self, dishes: DishCounts, new_table_weight: Callable, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample each dish's table count, conditional on the rest of the seating arrangement.

        ``new_table_weight(dish_indices, extra_tables)`` is the weight of one more table after adding ``extra_tables``.
        """
        multi_customer_indices = np.flatnonzero(dishes.customers > 1)
        # The weights decay faster than a Poisson distribution with this mean, so the far tail is truncated.
        mean = new_table_weight(multi_customer_indices, 0) / self.discount
        tail_cutoff = (
            np.maximum(mean, dishes.tables[multi_customer_indices]) + 8 * np.sqrt(mean)
        ).astype(np.int64) + 16
        n_candidates = np.minimum(dishes.customers[multi_customer_indices], tail_cutoff)
        dish_indices = np.repeat(multi_customer_indices, n_candidates)
        candidate_counts = positions_within_runs(n_candidates) + 1
        previous_counts = np.maximum(candidate_counts - 1, 1)
        ratios = new_table_weight(
            dish_indices, previous_counts - dishes.tables[dish_indices]
        ) * stirling_ratios(
            dishes.customers[dish_indices], previous_counts, self.discount
        )

        # Gumbel-max trick: per dish, the argmax of log weight plus Gumbel noise samples in proportion to the weights.
        perturbed_log_weights = np.cumsum(np.log(ratios)) - np.log(
            rng.standard_exponential(len(ratios))
        )
        is_selected = perturbed_log_weights == np.repeat(
            np.maximum.reduceat(perturbed_log_weights, run_starts(dish_indices)),
            n_candidates,
        )
        tables = np.ones(len(dishes.customers), np.int64)
        tables[dish_indices[is_selected]] = candidate_counts[is_selected]
        return tables


def stirling_ratios(
    customers: np.ndarray, tables: np.ndarray, discount: float
) -> np.ndarray:
    """Return the generalised Stirling number ratio ``S(c, t + 1) / S(c, t)`` for c customers at ``t < c`` tables.

    For large ``c``, ``t`` times this ratio depends almost only on ``t / c``, so the last tabulated row is interpolated.
    """
    max_customers = min(int(customers.max(initial=2)), _TABULATED_CUSTOMERS)
    log_stirling = np.full((max_customers + 1, max_customers + 2), -np.inf)
    table_counts = np.arange(1, max_customers + 1)
    log_stirling[1, 1] = 0
    for n in range(1, max_customers):
        log_join_weights = log_stirling[n, 1 : n + 1] + np.log(
            n - discount * table_counts[:n]
        )
        log_stirling[n + 1, 1 : n + 2] = np.logaddexp(
            log_stirling[n, : n + 1], np.append(log_join_weights, -np.inf)
        )

    ratios = np.empty(len(tables))
    needs_interpolation = customers > max_customers
    c = customers[~needs_interpolation]
    t = tables[~needs_interpolation]
    ratios[~needs_interpolation] = np.exp(log_stirling[c, t + 1] - log_stirling[c, t])
    c = customers[needs_interpolation]
    t = tables[needs_interpolation]
    ratios[needs_interpolation] = (
        np.interp(
            1 + (t - 1) * (max_customers - 1) / (c - 1),
            table_counts,
            table_counts * np.exp(np.diff(log_stirling[max_customers, 1:])),
        )
        / t
    )
    return ratios
