"""Validation rules for rejecting parsed order rows.

Cleaning, quarantine, quality checks and profiling all share these rules to stay consistent.
A negative price with a negative quantity, a zero quantity and missing ids are all considered
valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The parsed columns that the rules depend on.
RULE_INPUT_COLUMNS = ("quantity", "unit_price", "invoice_date")


def rejection_rules() -> dict[str, Column]:
    """Map each rule name to its violation condition, in order of precedence."""
    quantity = F.col("quantity")
    price = F.col("unit_price")
    return {
        "no_ingestion_date": F.col("ingestion_date").isNull(),
        "null_quantity": quantity.isNull(),
        "null_price": price.isNull(),
        "zero_price": price == 0,
        "null_date": F.col("invoice_date").isNull(),
        "sign_conflict": (price < 0) & (quantity > 0),
    }


def rejection_reason() -> Column:
    """Return the name of the first rule a row violates, or null for a valid row."""
    return F.coalesce(
        *(F.when(is_violated, name) for name, is_violated in rejection_rules().items())
    )
