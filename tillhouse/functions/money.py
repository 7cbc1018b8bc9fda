"""Money arithmetic that is deterministic regardless of row order and partitioning.

Floating-point sums depend on the order of their terms, which can swap entries in a ranking or make
streaming results differ from a batch rebuild. Each amount is therefore split into whole cents and
millionths of a cent. Both parts are integers, which doubles add exactly up to 2**53 (ninety
trillion in currency), at the speed of a double sum and without decimal overflow errors. Any smaller
residual, which real prices do not have, is summed as a plain double.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STEPS_PER_CENT = 1_000_000
# Residuals below this fraction of the amount are treated as floating-point rounding error.
_FLOAT_TOLERANCE = 1e-14
MONEY_PARTS = ("cents", "cent_steps", "cent_rest")


def money_parts(amount: Column | str = "line_amount") -> dict[str, Column]:
    """Split an amount into parts whose sums, unlike a final total, can be re-aggregated exactly."""
    cents = (F.col(amount) if isinstance(amount, str) else amount) * 100
    whole_cents = F.rint(cents)
    fraction = F.nanvl(cents - whole_cents, F.lit(0.0))
    microcents = F.rint(fraction * _STEPS_PER_CENT)
    raw_residual = fraction - microcents / _STEPS_PER_CENT
    residual = F.when(
        F.abs(raw_residual) > F.abs(cents) * _FLOAT_TOLERANCE, raw_residual
    ).otherwise(0.0)
    return dict(zip(MONEY_PARTS, (whole_cents, microcents, residual)))


def _sum_in_cents(parts: Iterable[Column | str]) -> Column:
    whole_cents, microcents, residual = parts
    return F.sum(whole_cents) + F.sum(microcents) / _STEPS_PER_CENT + F.sum(residual)


def sum_money_parts() -> Column:
    """Aggregate ``money_parts`` columns, or their partial sums, into the ``money_sum`` total."""
    return _sum_in_cents(MONEY_PARTS) / 100


def money_sum(amount: Column | str = "line_amount") -> Column:
    """Sum amounts across rows, keeping fractional cents. Return null if there are no amounts."""
    return _sum_in_cents(money_parts(amount).values()) / 100


def rounded_sum(amount: Column | str = "line_amount") -> Column:
    """Sum amounts across rows and round to cents. Return null if there are no amounts."""
    return F.round(_sum_in_cents(money_parts(amount).values())) / 100


def clamp_to_finite(amount: Column) -> Column:
    """Cap an overflowed amount at the largest finite double so it can be used as model input."""
    return F.least(amount, F.lit(sys.float_info.max))


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents, rounding half away from zero."""
    return F.round(amount * 100)


def percent_of(amount: Column, total: Column) -> Column:
    """Return the percentage of ``total`` to one decimal, or null if that rounds to zero cents."""
    return F.when(to_cents(total) != 0, F.round(F.try_divide(100 * amount, total), 1))
