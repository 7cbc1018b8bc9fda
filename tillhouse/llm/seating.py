"""Sample per-dish table counts in the Pitman-Yor Chinese restaurant process.

Given a new-table weight ``a``, the probability that ``c`` customers occupy ``t`` tables is
proportional to ``S(c, t) * a ** t``. ``S`` denotes the generalized Stirling numbers for the
discount, which sum over all such seating arrangements. Predictions depend on the arrangement only
through ``t``.
"""

from __future__ import annotations

from functools import cache

import numpy as np

from tillhouse.llm.arrays import is_run_start

# The exact distribution is tabulated up to this customer count. Above it, it is very nearly normal.
MAX_TABULATED_CUSTOMERS = 256


@cache
def log_stirling(
    discount: float, customers: int = MAX_TABULATED_CUSTOMERS
) -> np.ndarray:
    """Return a lookup table of ``log S(c, t)`` for ``c`` up to ``customers``."""
    log_s = np.full((customers + 1, customers + 1), -np.inf)
    log_s[1, 1] = 0
    for c in range(1, customers):
        existing_table_term = log_s[c, 1 : c + 1] + np.log(
            c - discount * np.arange(1, c + 1)
        )
        new_table_term = log_s[c, : c + 1]
        log_s[c + 1, 1 : c + 2] = np.logaddexp(
            new_table_term, np.append(existing_table_term, -np.inf)
        )
    return log_s


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a table count for each dish, given its customer count and new-table weight."""
    tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_TABULATED_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.int16), kind="stable")
    ]
    for dishes in np.split(
        exact_idx, np.flatnonzero(is_run_start(customers[exact_idx]))
    )[1:]:
        count = customers[dishes[0]]
        log_probs = np.outer(
            np.arange(count), np.log(np.maximum(weights[dishes], 1e-300))
        )
        log_probs += log_stirling(discount)[count, 1 : count + 1, None]
        cumulative = np.cumsum(np.exp(log_probs - log_probs.max(axis=0)), axis=0)
        tables[dishes] += (cumulative < rng.random(len(dishes)) * cumulative[-1]).sum(
            axis=0
        )
    approx_idx = np.flatnonzero(customers > MAX_TABULATED_CUSTOMERS)
    mean, variance = estimate_table_count_moments(
        customers[approx_idx], weights[approx_idx], discount
    )
    tables[approx_idx] = np.clip(
        np.rint(rng.normal(mean, np.sqrt(variance))), 1, customers[approx_idx]
    )
    return tables


def estimate_table_count_moments(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the mean and variance of the table count with a saddle-point approximation.

    The distribution is that of a Poisson number of randomly sized tables, conditioned on the sizes
    summing to the customer count. The sizes are exponentially tilted by a factor ``1 - gap``, found
    by bisection so that their expected sum equals that count.
    """
    low = np.full(len(customers), -700.0)
    high = np.zeros(len(customers))
    for _ in range(60):
        mid = (low + high) / 2
        exceeds_count = -weights * np.expm1(mid) > customers * np.exp(
            (1 - discount) * mid
        )
        low = np.where(exceeds_count, mid, low)
        high = np.where(exceeds_count, high, mid)
    gap = np.exp(low)
    mean = -weights / discount * np.expm1(discount * low)
    variance = mean - customers * gap / (gap + (1 - gap) * (1 - discount))
    return mean + 1 - gap**discount, np.maximum(variance, 0)
