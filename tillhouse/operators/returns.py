"""Product return rates and matching of returns to their original sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key
from tillhouse.functions.money import rounded_sum
from tillhouse.functions.sales import is_known, is_purchase, is_returned
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.summaries import sum_or_zero
from tillhouse.sources.sizing import materialize_if_large


def product_return_rates(fact: DataFrame) -> DataFrame:
    """Compute sold units, absolute returned units, return rate and revenue per known product."""
    quantity = F.col("quantity").cast("bigint")
    sold_units = sum_or_zero(F.when(~is_returned(), quantity))
    returned_units = sum_or_zero(F.when(is_returned(), F.abs(quantity)))
    return (
        fact.filter(is_known("product_id"))
        .groupBy("product_id")
        .agg(
            sold_units.alias("sold_units"),
            returned_units.alias("returned_units"),
            F.try_divide(returned_units, sold_units).alias("return_rate"),
            rounded_sum().alias("net_revenue"),
        )
    )


def match_returns_to_sales(fact: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product on or before that date.

    This is an as-of join. Each customer-product pair with a return is aggregated to one row per
    day, and the latest sale is forward-filled. Window partitions are therefore bounded by the
    number of calendar days, and each return matches at most one sale.
    """
    pair_keys = ["customer_id", "product_id"]
    daily_keys = ["customer_id", "product_id", "date_id"]
    known_lines = fact.filter(is_known("customer_id") & is_known("product_id"))
    returns = known_lines.filter(is_returned())

    returned_pairs = materialize_if_large(returns.select(pair_keys).distinct())
    candidate_lines = join_lookup(known_lines, returned_pairs, pair_keys, "left_semi")
    daily_activity = candidate_lines.groupBy(*daily_keys).agg(
        F.bool_or(is_returned()).alias("returned"),
        F.bool_or(is_purchase()).alias("bought"),
        F.max(F.when(is_purchase(), F.col("invoiceno"))).alias("sale_invoiceno"),
    )
    sale = F.when(
        F.col("bought"), F.struct("sale_invoiceno", F.col("date_id").alias("sale_key"))
    )
    latest_sale = F.last(sale, ignorenulls=True).over(
        Window.partitionBy(*pair_keys).orderBy("date_id")
    )
    matches = (
        daily_activity.withColumn("sale", latest_sale)
        .filter("returned")
        .select(*daily_keys, "sale.*")
    )

    return_date = date_from_key(F.col("date_id"))
    sale_date = date_from_key(F.col("sale_key"))
    return join_lookup(returns, materialize_if_large(matches), daily_keys).select(
        "invoiceno",
        *pair_keys,
        "quantity",
        return_date.alias("return_date"),
        "sale_invoiceno",
        sale_date.alias("sale_date"),
        F.datediff(return_date, sale_date).alias("days_to_return"),
    )
