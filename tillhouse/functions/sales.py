"""Business logic for amounts, returns, purchases, countries and orphan order lines."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.functions.money import to_cents
from tillhouse.model import UNKNOWN, UNKNOWN_KEY

# Labels published in the orphan report.
BOTH_MISSING = "Client et produit absents"
CUSTOMER_MISSING = "Client absent"
PRODUCT_MISSING = "Produit absent"
NONE_MISSING = "Ligne valide"


def line_amount(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times unit price, signed and unrounded."""
    return quantity * unit_price


def is_credit_note(invoiceno: Column) -> Column:
    """Check whether an invoice number starts with an uppercase C."""
    return invoiceno.startswith("C")


def flag_return(quantity: Column, invoiceno: Column) -> Column:
    """Flag a negative quantity or a credit note; null if neither applies and an input is null."""
    return (quantity < 0) | is_credit_note(invoiceno)


def discounted_price(price: Column, discount_pct: Column) -> Column:
    """Apply a percentage discount (0-100 scale) to a price and round to cents."""
    return to_cents(price * (1 - discount_pct / 100)) / 100


def country_lookup_key(country: Column) -> Column:
    """Trim and uppercase a country name to match the keys of the alias table."""
    return F.upper(F.trim(country))


def normalize_country(
    country: Column, aliases: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Map a country alias to its code, or ``default``. Not idempotent: codes are not aliases."""
    if not aliases:
        return F.lit(default)
    alias_map = F.create_map(
        *(F.lit(value) for entry in aliases.items() for value in entry)
    )
    return F.coalesce(
        F.try_element_at(alias_map, country_lookup_key(country)), F.lit(default)
    )


def is_known(key: str) -> Column:
    """Check whether a foreign key references a dimension row other than the unknown member."""
    return F.col(key) != UNKNOWN_KEY


def is_returned() -> Column:
    """Check whether a line is flagged as a return. A null flag counts as a sale."""
    return F.col("is_return").eqNullSafe(True)


def is_purchase() -> Column:
    """Check whether a line has a positive quantity and is not a return."""
    return (F.col("quantity") > 0) & ~is_returned()


def months_before(months: int, as_of: date | None = None) -> Column:
    """Return the date ``months`` calendar months before ``as_of`` (default today)."""
    return F.add_months(F.current_date() if as_of is None else F.lit(as_of), -months)


def in_trailing_months(months: int, as_of: date | None = None) -> Column:
    """Check whether a fact row is dated on or after ``as_of`` (default today) minus ``months``."""
    return F.col("date_id") >= date_key(months_before(months, as_of))


def dated_between(start_date: Column | date, end_date: Column | date) -> Column:
    """Check whether a fact row is dated between ``start_date`` and ``end_date``, inclusive."""
    return F.col("date_id").between(
        date_key(F.lit(start_date)), date_key(F.lit(end_date))
    )


def classify_orphans(customer_known: Column, product_known: Column) -> Column:
    """Label a line by whether its customer, its product, both or neither is missing."""
    return (
        F.when(customer_known & product_known, NONE_MISSING)
        .when(customer_known, PRODUCT_MISSING)
        .when(product_known, CUSTOMER_MISSING)
        .otherwise(BOTH_MISSING)
    )
