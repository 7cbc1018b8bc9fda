"""Approximate aggregates from fixed-size sketches, for feeds too large to count on every run."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of_key
from tillhouse.functions.money import rounded_sum
from tillhouse.functions.sales import is_known
from tillhouse.operators.cleaning import parse_orders
from tillhouse.operators.orphans import FOREIGN_KEYS
from tillhouse.operators.summaries import aggregate_labeled, alias_columns, sum_or_zero

# 2**14 HyperLogLog buckets give a standard error of 0.8%.
HLL_BITS = 14
# The rank error of a quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000
# With this many counters, the error in a key's estimated count is below 0.1% of all rows.
TRACKED_KEYS = 4_000
# Spark's limit on the number of counters per sketch.
MAX_TRACKED_KEYS = 1_000_000
# Partial sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return F.spark_partition_id() % MERGE_GROUPS


def _distinct_sketch(value: Column) -> Column:
    # Hash the values first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(value)), HLL_BITS)


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))


def monthly_sketches(fact: DataFrame) -> DataFrame:
    """Compute each month's line count and mergeable HLL sketches of its invoices and customers."""
    known_customer = F.when(is_known("customer_id"), F.col("customer_id"))
    return (
        fact.withColumns(
            {"month_id": month_of_key(F.col("date_id")), "group": _merge_group()}
        )
        .groupBy("month_id", "group")
        .agg(
            F.count("*").alias("line_count"),
            _distinct_sketch(F.col("invoiceno")).alias("orders"),
            _distinct_sketch(known_customer).alias("customers"),
        )
        .groupBy("month_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.hll_union_agg("orders").alias("orders"),
            F.hll_union_agg("customers").alias("customers"),
        )
    )


def approx_monthly_distincts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month from ``monthly_sketches``. Month 0 is the grand total."""
    estimates = sketches.rollup("month_id").agg(
        F.sum("line_count").alias("line_count"),
        _estimate_distinct_count("orders").alias("approx_orders"),
        _estimate_distinct_count("customers").alias("approx_customers"),
    )
    return estimates.fillna({"month_id": 0})


def approx_basket_quantiles(fact: DataFrame) -> DataFrame:
    """Compute the basket count and approximate p50, p90 and p99 basket value per country."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "total", list(percentiles.values()), QUANTILE_ACCURACY
    )
    baskets = fact.groupBy("country", "invoiceno").agg(rounded_sum().alias("total"))
    return baskets.groupBy("country").agg(
        F.count("*").alias("basket_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
    )


def approx_frequent_keys(orders_raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Find product and customer ids in at least ``share`` of the raw rows, with estimated counts.

    Ids slightly below the threshold may be included, but none below half of it. A smaller share
    uses a larger sketch, falling back to exact counts if it would exceed the maximum sketch size.
    """
    sketch_size = max(TRACKED_KEYS, math.ceil(20 / share))
    if sketch_size > MAX_TRACKED_KEYS:
        ids = parse_orders(orders_raw).unpivot(
            [], list(FOREIGN_KEYS), "key_name", "key_value"
        )
        counts = (
            ids.dropna().groupBy(ids.columns).agg(F.count("*").alias("approx_rows"))
        )
        return counts.filter(F.col("approx_rows") >= share * orders_raw.count())
    sketches = {
        key: F.expr(f"approx_top_k_accumulate({key}, {sketch_size})")
        for key in FOREIGN_KEYS
    }
    combine_sql = f"approx_top_k_combine(sketch, {sketch_size})"
    top_k = F.expr(f"approx_top_k_estimate({combine_sql}, {int(2 / share)})")
    is_frequent = F.col("approx_rows") >= 0.75 * share * F.col("rows")
    return (
        parse_orders(orders_raw)
        .select(*FOREIGN_KEYS)
        .withColumn("group", _merge_group())
        .groupBy("group")
        .agg(F.count("*").alias("rows"), *alias_columns(sketches))
        .unpivot("rows", list(FOREIGN_KEYS), "key_name", "sketch")
        .groupBy("key_name")
        .agg(F.sum("rows").alias("rows"), top_k.alias("top"))
        .select("key_name", "rows", F.inline("top").alias("key_value", "approx_rows"))
        .filter(F.col("key_value").isNotNull() & is_frequent)
        .drop("rows")
    )


def approx_column_cardinality(rows: DataFrame) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count of each column."""
    counts = {f"{name}_count": F.count(name) for name in rows.columns}
    sketches = {
        f"{name}_sketch": _distinct_sketch(F.col(name)) for name in rows.columns
    }
    grouped = rows.withColumn("_group", _merge_group()).groupBy("_group")
    partial_aggs = grouped.agg(*alias_columns(counts | sketches))
    aggs_by_column = {
        name: {
            "filled_count": sum_or_zero(f"{name}_count"),
            "approx_distinct": _estimate_distinct_count(f"{name}_sketch"),
        }
        for name in rows.columns
    }
    return aggregate_labeled(partial_aggs, "column_name", aggs_by_column)
