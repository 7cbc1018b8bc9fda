"""The six business reports. Revenue is net of returns.

Where possible, reports aggregate the fact table before joining a dimension, so a hot customer or
product key enters the join as a single row. Every fact key exists in its dimension, so no join is
made just to check referential integrity. If a dimension has duplicate ids, their lines count once
per dimension row, as in a plain join. Unpartitioned windows only run on small, aggregated results:
monthly totals, the four orphan categories or the top k rows.

Reports that do not count invoices also accept ``compute_subtotals`` output, grouped by the columns
they use.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of_key
from tillhouse.functions.money import (
    MONEY_PARTS,
    money_parts,
    money_sum,
    sum_money_parts,
    percent_of,
    to_cents,
)
from tillhouse.functions.sales import classify_orphans, in_trailing_months, is_known
from tillhouse.operators.joins import join_lookup, flag_bloom_filter_matches
from tillhouse.operators.ranking import rank_by, top_k
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import fits_broadcast, materialize_if_large

MEASURES = ("lines", "quantity", *MONEY_PARTS)


def _has_measures(sales: DataFrame) -> bool:
    return set(MONEY_PARTS) <= set(sales.columns)


def with_measures(sales: DataFrame) -> DataFrame:
    """Add the additive measures to fact lines. Subtotals already have them and are unchanged."""
    if _has_measures(sales):
        return sales
    return sales.withColumns({"lines": F.lit(1), **money_parts()})


def compute_subtotals(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures of fact lines, grouped by ``keys``."""
    return (
        with_measures(sales)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in MEASURES))
    )


def append_lines_to_subtotals(subtotals: DataFrame, lines: DataFrame) -> DataFrame:
    """Append fact lines to existing subtotals, one row per line, without re-aggregating."""
    return subtotals.unionByName(with_measures(lines).select(subtotals.columns))


def revenue_by_country(
    fact: DataFrame, months: int = 3, as_of: date | None = None
) -> DataFrame:
    """Return trailing revenue per delivery country, plus a total row with a null country."""
    recent_sales = with_measures(fact).filter(in_trailing_months(months, as_of))
    country_totals = recent_sales.groupBy("country").agg(
        sum_money_parts().alias("revenue")
    )
    # A rollup would omit the total row for a period with no sales.
    grand_total = country_totals.agg(money_sum("revenue").alias("revenue"))
    report = country_totals.unionByName(grand_total, allowMissingColumns=True)
    return report.orderBy(F.desc("revenue"), "country")


def _aggregate_by_dimension(
    fact: DataFrame, dimension: DataFrame, key: str, *labels: str
) -> DataFrame:
    totals = (
        with_measures(fact)
        .filter(is_known(key))
        .groupBy(key)
        .agg(sum_money_parts().alias("revenue"), F.sum("quantity").alias("quantity"))
    )
    members = dimension.groupBy(key, *labels).agg(F.count("*").alias("copies"))
    return join_lookup(members, totals, key, "inner", keys_from=dimension).select(
        key,
        *labels,
        (F.col("revenue") * F.col("copies")).alias("revenue"),
        (F.col("quantity") * F.col("copies")).alias("quantity"),
    )


def compare_rankings(
    left: DataFrame, right: DataFrame, key: str, label: str
) -> DataFrame:
    """Full outer join two rankings. An entry in only one has nulls for the other's columns."""
    joined = left.join(right.withColumnRenamed(label, "_right_label"), key, "full")
    return joined.withColumn(label, F.coalesce(label, "_right_label")).drop(
        "_right_label"
    )


def top_products(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k known products by revenue alongside the top k by units."""
    product_columns = ["product_id", "title"]
    totals = materialize(_aggregate_by_dimension(fact, dim_product, *product_columns))
    measures = {"revenue": to_cents(F.col("revenue")), "quantity": F.col("quantity")}
    by_revenue, by_quantity = (
        rank_by(
            top_k(totals.select(*product_columns, name), measure, k, product_columns),
            measure,
            f"{name}_rank",
        )
        for name, measure in measures.items()
    )
    return (
        compare_rankings(by_revenue, by_quantity, *product_columns)
        .select(
            *product_columns, "revenue_rank", "revenue", "quantity_rank", "quantity"
        )
        .orderBy(
            *map(F.asc_nulls_last, ["revenue_rank", "quantity_rank", *product_columns])
        )
    )


def top_customers(fact: DataFrame, dim_customer: DataFrame, k: int = 5) -> DataFrame:
    """Return the top k known customers by lifetime revenue."""
    customer_columns = ["customer_id", "firstname", "lastname"]
    totals = _aggregate_by_dimension(fact, dim_customer, *customer_columns).drop(
        "quantity"
    )
    return top_k(totals, to_cents(F.col("revenue")), k, customer_columns)


def add_period_change(
    periods: DataFrame, order_by: list[str], measure: str
) -> DataFrame:
    """Add the absolute and percentage change from the previous period present in the data."""
    previous = F.lag(measure).over(Window.orderBy(*order_by))
    change = F.col(measure) - previous
    return periods.withColumns(
        {
            f"{measure}_change": change,
            f"{measure}_change_pct": percent_of(change, previous),
        }
    )


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Return revenue, order count and revenue change for each month with sales, oldest first."""
    monthly_totals = (
        fact.groupBy(month_of_key(F.col("date_id")).alias("month_id"))
        .agg(
            money_sum().alias("revenue"),
            F.count_distinct("invoiceno").alias("order_count"),
        )
        .select(
            (F.col("month_id") / 100).cast("int").alias("year"),
            (F.col("month_id") % 100).alias("month"),
            "revenue",
            "order_count",
        )
    )
    return add_period_change(monthly_totals, ["year", "month"], "revenue").orderBy(
        "year", "month"
    )


def average_basket(fact: DataFrame) -> DataFrame:
    """Return the average basket value per country, with one basket per invoice and country."""
    # The average basket value equals the country's revenue divided by its basket count.
    basket_count = F.count_distinct("invoiceno") + F.max(
        F.col("invoiceno").isNull().cast("int")
    )
    report = fact.groupBy("country").agg(
        (money_sum() / basket_count).alias("avg_basket")
    )
    return report.orderBy(F.desc("avg_basket"), "country")


def add_share_of_total(groups: DataFrame, measure: str) -> DataFrame:
    """Add each group's percentage of the grand total."""
    total = F.sum(measure).over(Window.partitionBy())
    return groups.withColumn(f"{measure}_pct", percent_of(F.col(measure), total))


def repeated_ids(
    dim_customer: DataFrame, dim_product: DataFrame
) -> dict[str, DataFrame]:
    """Return the duplicate ids in each foreign key's dimension, with their row counts."""
    return {
        key: materialize_if_large(
            dimension.groupBy(key).count().filter(F.col("count") > 1)
        )
        for key, dimension in {
            "customer_id": dim_customer,
            "product_id": dim_product,
        }.items()
    }


def classify_sales(
    fact: DataFrame, duplicate_ids: Mapping[str, DataFrame]
) -> DataFrame:
    """Assign fact lines an orphan ``category`` and weight their measures by the join fan-out.

    Only duplicate dimension ids cause fan-out. If there are too many to broadcast, the fact is
    pre-aggregated by category and by only those ids that a Bloom filter flags as possible matches.
    Either way the fact is scanned once, so it need not be materialized for this report.
    """
    category = classify_orphans(is_known("customer_id"), is_known("product_id"))
    lines = fact.withColumns({"category": category, "lines": F.lit(1)})
    if not all(map(fits_broadcast, duplicate_ids.values())):
        for key, ids in duplicate_ids.items():
            lines = flag_bloom_filter_matches(lines, ids, key, "suspect")
            lines = lines.withColumn(key, F.when(F.col("suspect"), F.col(key))).drop(
                "suspect"
            )
        sums = [F.sum(name).alias(name) for name in ("lines", "quantity")]
        aggregated = lines.groupBy("category", *duplicate_ids).agg(
            *sums, money_sum().alias("line_amount")
        )
        lines = materialize(aggregated)

    fan_out = F.col("times")
    weighted = lines.withColumn("times", F.lit(1))
    for key, ids in duplicate_ids.items():
        weighted = join_lookup(weighted, ids, key, keys_from=lines)
        weighted = weighted.withColumn(
            "times", fan_out * F.coalesce("count", F.lit(1))
        ).drop("count")
    counts = {name: F.col(name) * fan_out for name in ("lines", "quantity")}
    measures = {**counts, **money_parts(F.col("line_amount") * fan_out)}
    return weighted.withColumns(measures).select("category", *MEASURES)


def orphan_impact(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Report lines, units and revenue with an unknown customer, unknown product, both or neither.

    If ``fact`` holds subtotals, they must be computed from ``classify_sales`` output.
    """
    if not _has_measures(fact):
        fact = classify_sales(fact, repeated_ids(dim_customer, dim_product))
    category_totals = fact.groupBy("category").agg(
        F.sum("lines").alias("line_count"),
        F.sum("quantity").alias("units"),
        sum_money_parts().alias("revenue"),
    )
    return add_share_of_total(category_totals, "revenue").orderBy(
        F.desc("revenue"), "category"
    )
