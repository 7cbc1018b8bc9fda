"""Repair and impute order fields where the intended value is unambiguous."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import is_day_first
from tillhouse.functions.rules import RULE_INPUT_COLUMNS, rejection_reason
from tillhouse.functions.sales import is_known
from tillhouse.model import ORDERS_CLEAN, ORDERS_COMPLETED, UNKNOWN
from tillhouse.operators import cleaning
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize


def repaired_fields() -> dict[str, Column]:
    """Build expressions that strip quantity units, euro signs and times in slash-separated dates.

    Year-first slash-separated dates are also converted to use hyphens.
    """
    raw_date = F.trim("invoicedate")
    date_part = F.substring_index(raw_date, " ", 1)
    date_part = F.when(
        date_part.rlike("^[0-9]{4}"), F.translate(date_part, "/", "-")
    ).otherwise(date_part)
    return {
        "quantity": F.regexp_replace(F.trim("quantity"), r"(\.0| pcs)\z", ""),
        "unitprice": F.regexp_replace(F.trim("unitprice"), r"€\z", ""),
        "invoicedate": F.when(is_day_first(raw_date), date_part).otherwise(raw_date),
    }


def recover_lines(quarantine: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """Repair quarantined rows into distinct silver lines, each with a ``source_rows`` count."""
    accepted = cleaning.filter_accepted_orders(
        quarantine.withColumns(repaired_fields()), country_aliases
    )
    lines = accepted.groupBy(cleaning.LINE_KEY_COLUMNS).agg(
        F.count("*").alias("source_rows")
    )
    return cleaning.add_derived_columns(lines).select(
        *ORDERS_CLEAN.columns, "source_rows"
    )


def beyond_repair(quarantine: DataFrame) -> DataFrame:
    """Return the rows that still fail validation after repair, with their original values."""
    repaired = quarantine.withColumns(
        {"given": F.struct(*quarantine.columns), **repaired_fields()}
    )
    parsed = cleaning.block_filter_pushdown(
        repaired.withColumns(cleaning.typed_order_columns()), *RULE_INPUT_COLUMNS
    )
    return parsed.filter(rejection_reason().isNotNull()).select("given.*")


def complete_invoice_lines(orders_clean: DataFrame) -> DataFrame:
    """Impute a line's missing country or customer when its invoice has exactly one known value.

    Lines without an invoice number are unchanged. The lookup holds only invoices with a value to
    impute. Uniqueness is checked by comparing min and max, which scales to any invoice size.
    """
    is_present = {
        "country": F.col("country") != UNKNOWN,
        "customer_id": is_known("customer_id").eqNullSafe(True),
    }

    def build_fill_value(name: str) -> Column:
        value = F.when(is_present[name], F.col(name))
        should_impute = F.bool_or(~is_present[name]) & (F.min(value) == F.max(value))
        return F.when(should_impute, F.min(value)).alias(f"only_{name}")

    invoices = orders_clean.filter(F.col("invoiceno") != "").groupBy("invoiceno")
    fill_values = invoices.agg(*map(build_fill_value, is_present))
    fill_values = materialize(
        fill_values.dropna("all", subset=[f"only_{name}" for name in is_present])
    )
    updates = {}
    for name, flag in zip(is_present, ("country_filled", "customer_filled")):
        updates[flag] = ~is_present[name] & F.col(f"only_{name}").isNotNull()
        updates[name] = F.when(updates[flag], F.col(f"only_{name}")).otherwise(
            F.col(name)
        )
    imputed = join_lookup(orders_clean, fill_values, "invoiceno").withColumns(updates)
    return imputed.select(ORDERS_COMPLETED.columns)
