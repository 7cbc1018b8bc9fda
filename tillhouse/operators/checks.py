"""Data quality checks for the silver and gold tables. Checks report issues without fixing them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, rounded_sum
from tillhouse.functions.rules import rejection_reason, rejection_rules
from tillhouse.functions.sales import is_credit_note, is_known
from tillhouse.model import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT
from tillhouse.operators.cleaning import (
    add_derived_columns,
    filter_ingested,
    parse_orders,
)
from tillhouse.operators.orphans import FOREIGN_KEYS, measure_for_key, aggregate_orphans
from tillhouse.operators.summaries import (
    labeled_structs,
    aggregate_labeled,
    alias_columns,
    union_all,
    union_labeled,
    sum_or_zero,
)

# Rejection rules that must have no violations in silver.
RESIDUAL_RULE_CHECKS = ("zero_price", "sign_conflict", "null_date", "null_quantity")
# Name of the duplicate key check for each dimension.
KEY_CHECKS = {
    DIM_DATE.name: "duplicate_date_keys",
    DIM_PRODUCT.name: "duplicate_product_keys",
    DIM_CUSTOMER.name: "duplicate_customer_keys",
}
# Name of the referential integrity check for each foreign key in silver.
ORPHAN_CHECKS = {"product_id": "orphan_products", "customer_id": "orphan_customers"}
ZERO_TOLERANCE_CHECKS = (
    *RESIDUAL_RULE_CHECKS,
    "unflagged_returns",
    *KEY_CHECKS.values(),
)


class ReconciliationError(RuntimeError):
    """Raised when sales do not reconcile between two layers."""


def _evaluate_checks(rows: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    aggs_by_check = {
        name: {"measured": value.cast("double")} for name, value in checks.items()
    }
    passed = F.when(
        F.col("check_name").isin(*ZERO_TOLERANCE_CHECKS), F.col("measured") == 0
    )
    return aggregate_labeled(rows, "check_name", aggs_by_check).withColumn(
        "passed", passed
    )


def _count_rule_violations() -> dict[str, Column]:
    rules = rejection_rules()
    return {name: F.count_if(rules[name]) for name in RESIDUAL_RULE_CHECKS}


def check_row_counts(orders_raw: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Count order rows before and after cleaning."""
    raw_count = _evaluate_checks(
        filter_ingested(orders_raw), {"raw_rows": F.count("*")}
    )
    return raw_count.unionByName(
        _evaluate_checks(orders_clean, {"clean_rows": F.count("*")})
    )


def check_residual_anomalies(
    orders_raw: DataFrame, orders_clean: DataFrame
) -> DataFrame:
    """Count violations of each rule before and after cleaning. None should remain afterwards."""
    layers = {
        "raw_count": parse_orders(filter_ingested(orders_raw)),
        "clean_count": orders_clean,
    }
    raw_counts, clean_counts = (
        aggregate_labeled(
            df,
            "rule_name",
            {rule: {layer: n} for rule, n in _count_rule_violations().items()},
        )
        for layer, df in layers.items()
    )
    return raw_counts.join(clean_counts, "rule_name")


def _count_unflagged_returns() -> dict[str, Column]:
    is_unflagged = is_credit_note(F.col("invoiceno")) & ~F.col("is_return")
    return {"unflagged_returns": F.count_if(is_unflagged)}


def check_return_flag(orders_clean: DataFrame) -> DataFrame:
    """Count credit note lines that are not flagged as returns."""
    return _evaluate_checks(orders_clean, _count_unflagged_returns())


def check_return_signs(orders_clean: DataFrame) -> DataFrame:
    """Summarize return lines and their revenue impact by sign convention.

    Reports sum signed amounts, so a credit note with a positive quantity, or a negative quantity at
    a negative price, increases revenue even though it is a return.
    """
    sign_flags = {
        "credit_note": is_credit_note(F.col("invoiceno")).eqNullSafe(True),
        "negative_quantity": F.col("quantity") < 0,
        "negative_price": F.col("unit_price") < 0,
    }
    grouped_returns = orders_clean.filter("is_return").groupBy(
        alias_columns(sign_flags)
    )
    return grouped_returns.agg(
        F.count("*").alias("line_count"), rounded_sum().alias("amount")
    )


def check_country_domain(orders_clean: DataFrame) -> DataFrame:
    """Count lines per country code, sorted by code."""
    return (
        orders_clean.groupBy("country")
        .agg(F.count("*").alias("line_count"))
        .orderBy("country")
    )


def check_orphan_lines(
    orders_clean: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Count silver lines whose foreign key is null or missing from the parent table."""
    key_counts = orders_clean.groupBy(key).count()
    orphans = key_counts.join(parent.select(key).distinct(), key, "left_anti")
    return _evaluate_checks(orphans, {ORPHAN_CHECKS[key]: sum_or_zero("count")})


def check_unknown_member_impact(fact: DataFrame) -> DataFrame:
    """Aggregate lines, revenue and units per unknown member. A line can count under both members.

    The other lines are removed by a filter that Spark applies as soon as the ids are resolved.
    If the fact is not yet materialized, this avoids shuffling and buffering them for deduplication.
    """
    orphans = fact.filter(~is_known("product_id") | ~is_known("customer_id"))
    aggs_by_key = {
        key: {
            "line_count": F.count_if(~is_known(key)),
            "revenue": rounded_sum(F.when(~is_known(key), F.col("line_amount"))),
            "units": F.sum(F.when(~is_known(key), F.col("quantity"))),
        }
        for key in FOREIGN_KEYS
    }
    return aggregate_labeled(orphans, "key_name", aggs_by_key)


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return duplicate key values, including null, with their row counts."""
    counts = rows.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )
    return counts.filter(F.col("row_count") > 1)


def check_primary_keys(
    dim_date: DataFrame, dim_product: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Return duplicate keys in the three dimensions. The result is empty if all are unique."""
    duplicates = {
        DIM_DATE.name: find_duplicate_keys(dim_date, "date_id"),
        DIM_PRODUCT.name: find_duplicate_keys(dim_product, "product_id"),
        DIM_CUSTOMER.name: find_duplicate_keys(dim_customer, "customer_id"),
    }
    return union_labeled("table_name", duplicates)


def check_fact_joins(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
) -> DataFrame:
    """Measure the lines and revenue lost or added by joining the fact to each dimension.

    Missing dimension keys drop lines and duplicate keys cause fan-out, which affects every report
    and dashboard that uses the join.
    """
    dimensions = {
        "date_id": dim_date,
        "product_id": dim_product,
        "customer_id": dim_customer,
    }
    key_values = {key: {"key_value": F.col(key).cast("bigint")} for key in dimensions}
    join_keys = ["key_name", "key_value"]
    sales = (
        fact.select("line_amount", F.inline(labeled_structs("key_name", key_values)))
        .groupBy(join_keys)
        .agg(F.count("*").alias("lines"), money_sum().alias("revenue"))
    )
    dimension_keys = {
        key: df.select(alias_columns(key_values[key])) for key, df in dimensions.items()
    }
    match_counts = union_labeled("key_name", dimension_keys).groupBy(join_keys).count()

    def impact_aggs(key: str, prefix: str, multiplier: Column) -> dict[str, Column]:
        revenue = rounded_sum(measure_for_key(key, "revenue") * multiplier)
        return {
            f"{prefix}_lines": sum_or_zero(measure_for_key(key, "lines") * multiplier),
            f"{prefix}_revenue": F.coalesce(revenue, F.lit(0.0)),
        }

    lost = F.when(F.col("count").isNull(), 1)
    added = F.col("count") - 1
    aggs_by_key = {
        key: impact_aggs(key, "lost", lost) | impact_aggs(key, "added", added)
        for key in dimensions
    }
    return aggregate_labeled(
        sales.join(match_counts, join_keys, "left"), "key_name", aggs_by_key
    )


def check_total_revenue(fact: DataFrame) -> DataFrame:
    """Compute the revenue control total that reports must reconcile to."""
    return _evaluate_checks(fact, {"total_revenue": rounded_sum()})


def check_silver(
    orders_raw: DataFrame,
    orders_clean: DataFrame,
    products_clean: DataFrame,
    users_clean: DataFrame,
) -> DataFrame:
    """Run all silver checks, returning ``check_name``, ``measured`` and ``passed``."""
    line_checks = {
        "clean_rows": F.count("*"),
        **_count_rule_violations(),
        "countries": F.count_distinct("country"),
        **_count_unflagged_returns(),
    }
    orphans = aggregate_orphans(
        orders_clean, products_clean, users_clean, {"lines": F.count("*")}
    )
    orphan_checks = {
        name: sum_or_zero(measure_for_key(key, "lines"))
        for key, name in ORPHAN_CHECKS.items()
    }
    raw_count = _evaluate_checks(
        filter_ingested(orders_raw), {"raw_rows": F.count("*")}
    )
    return union_all(
        [
            raw_count,
            _evaluate_checks(orders_clean, line_checks),
            _evaluate_checks(orphans, orphan_checks),
        ]
    )


def check_gold(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
) -> DataFrame:
    """Run all star schema checks, returning ``check_name``, ``measured`` and ``passed``."""
    unknown_member_checks = {
        "unknown_product_lines": F.count_if(~is_known("product_id")),
        "unknown_customer_lines": F.count_if(~is_known("customer_id")),
    }
    duplicate_key_checks = {
        name: F.count_if(F.col("table_name") == dim) for dim, name in KEY_CHECKS.items()
    }
    return union_all(
        [
            _evaluate_checks(fact, unknown_member_checks),
            check_total_revenue(fact),
            _evaluate_checks(
                check_primary_keys(dim_date, dim_product, dim_customer),
                duplicate_key_checks,
            ),
        ]
    )


def reconcile_layers(
    orders_clean: DataFrame, products: DataFrame, customers: DataFrame, fact: DataFrame
) -> DataFrame:
    """Compare silver and gold line counts and amounts, overall and for each key's orphans."""

    def layer_aggs(layer: str, lines: Column, amount: Column) -> dict[str, Column]:
        return {
            f"{layer}_lines": sum_or_zero(lines),
            f"{layer}_amount": F.coalesce(rounded_sum(amount), F.lit(0.0)),
        }

    amount = F.col("line_amount")
    orphan_aggs = {"lines": F.count("*"), "amount": money_sum()}
    orphans = aggregate_orphans(orders_clean, products, customers, orphan_aggs)
    orphan_scopes = {
        key: layer_aggs(
            "silver", measure_for_key(key, "lines"), measure_for_key(key, "amount")
        )
        for key in FOREIGN_KEYS
    }
    silver = aggregate_labeled(
        orders_clean, "scope", {"all": layer_aggs("silver", F.lit(1), amount)}
    )
    silver = silver.unionByName(aggregate_labeled(orphans, "scope", orphan_scopes))

    scopes = {"all": F.lit(True), **{key: ~is_known(key) for key in FOREIGN_KEYS}}
    gold_scopes = {
        scope: layer_aggs("gold", F.when(in_scope, 1), F.when(in_scope, amount))
        for scope, in_scope in scopes.items()
    }
    return silver.join(aggregate_labeled(fact, "scope", gold_scopes), "scope").select(
        "scope",
        "silver_lines",
        "gold_lines",
        (F.col("silver_lines") - F.col("gold_lines")).alias("lost_lines"),
        "silver_amount",
        "gold_amount",
    )


def cleaning_funnel(
    orders_raw: DataFrame, orders_clean: DataFrame, fact: DataFrame
) -> DataFrame:
    """Report the row count and amount remaining after each step from bronze to gold, in order.

    The steps are the rejection rules, deduplication in silver, and deduplication in gold of lines
    that differed only in an unknown id. Rows with an unparseable amount add nothing to the total.
    """

    def remaining_aggs(
        step: int, is_retained: Column | None = None
    ) -> dict[str, Column]:
        is_retained = F.lit(True) if is_retained is None else is_retained
        amount = F.coalesce(
            rounded_sum(F.when(is_retained, F.col("line_amount"))), F.lit(0.0)
        )
        return {
            "step": F.lit(step),
            "rows_left": F.count_if(is_retained),
            "amount_left": amount,
        }

    rules = list(rejection_rules())
    reason = F.col("reason")
    validated = add_derived_columns(parse_orders(orders_raw)).withColumn(
        "reason", rejection_reason()
    )
    aggs_by_rule = {
        rule: remaining_aggs(step, reason.isNull() | reason.isin(rules[step:]))
        for step, rule in enumerate(["landed", *rules])
    }
    steps = union_all(
        [
            aggregate_labeled(validated, "step_name", aggs_by_rule),
            aggregate_labeled(
                orders_clean,
                "step_name",
                {"repeated_line": remaining_aggs(len(rules) + 1)},
            ),
            aggregate_labeled(
                fact, "step_name", {"merged_orphan": remaining_aggs(len(rules) + 2)}
            ),
        ]
    )
    rows_dropped = F.lag("rows_left").over(Window.orderBy("step")) - F.col("rows_left")
    return steps.withColumn("rows_dropped", F.coalesce(rows_dropped, F.lit(0))).orderBy(
        "step"
    )


def require_unique_key(dimension: DataFrame, key: str) -> None:
    """Raise ``ReconciliationError`` if the key has null or duplicate values."""
    counts = dimension.groupBy(key).count()
    violation = counts.filter(F.col(key).isNull() | (F.col("count") > 1)).first()
    if violation:
        raise ReconciliationError(
            f"{key} is no key: {violation['count']} rows have {violation[key]}"
        )


def require_same_sales(orders_clean: DataFrame, fact: DataFrame) -> None:
    """Raise ``ReconciliationError`` unless the fact's line count, units and revenue match silver."""
    totals = {
        "lines": F.count("*"),
        "units": sum_or_zero("quantity"),
        "revenue": rounded_sum(),
        "checksum": F.sum(F.xxhash64("line_amount").cast("decimal(38, 0)")),
    }
    layers = {
        "silver": orders_clean.agg(*alias_columns(totals)),
        "gold": fact.agg(*alias_columns(totals)),
    }
    totals_by_layer = {
        row.layer: row for row in union_labeled("layer", layers).collect()
    }
    silver = totals_by_layer["silver"]
    gold = totals_by_layer["gold"]
    # Fall back to the checksum of the amounts when revenue is too large to sum exactly.
    revenue_matches = silver.revenue == gold.revenue or silver.checksum == gold.checksum
    if (silver.lines, silver.units) != (gold.lines, gold.units) or not revenue_matches:
        raise ReconciliationError(
            f"the fact differs from its source: {gold} against {silver}"
        )
