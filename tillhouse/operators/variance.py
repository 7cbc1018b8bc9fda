"""Month-over-month revenue variance analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of_key
from tillhouse.functions.money import money_sum, to_cents
from tillhouse.functions.sales import is_known, is_purchase, is_returned
from tillhouse.operators.summaries import sum_or_zero
from tillhouse.sources.scratch import materialize


def explain_revenue_change(fact: DataFrame) -> DataFrame:
    """Decompose the revenue change since the previous month with sales into five effects.

    Products purchased in both months contribute a volume effect at the previous price and a price
    effect at the current volume. Those purchased in only one month make up the assortment effect.
    The last two effects cover returns and all other lines that are not known-product purchases.
    """
    is_known_purchase = is_purchase() & is_known("product_id")
    line_type = (
        F.when(is_known_purchase, "purchase")
        .when(is_returned(), "return")
        .otherwise("other")
    )
    monthly_totals = materialize(
        fact.groupBy(
            month_of_key(F.col("date_id")).alias("month"),
            line_type.alias("kind"),
            F.when(is_known_purchase, F.col("product_id")).alias("product"),
        ).agg(F.sum("quantity").alias("units"), money_sum().alias("amount"))
    )

    # Each month is used in its own comparison and as the baseline for the next. There are few
    # distinct months, so the unpartitioned window and the broadcast are safe.
    month_window = Window.orderBy("month")
    month = F.col("month")
    current_month = F.when(F.lag(month).over(month_window).isNotNull(), month)
    next_month = F.lead(month)
    comparison_ids = F.array(current_month, next_month.over(month_window))
    month_mapping = (
        monthly_totals.select(month).distinct().withColumn("ids", comparison_ids)
    )
    month_mapping = month_mapping.select(
        month, F.explode("ids").alias("month_id")
    ).dropna()
    is_current = month == F.col("month_id")
    comparisons = (
        monthly_totals.join(F.broadcast(month_mapping), "month")
        .groupBy("month_id", "kind", "product")
        .agg(
            *(
                sum_or_zero(F.when(is_current, F.col(name))).alias(f"new_{name}")
                for name in ("units", "amount")
            ),
            *(
                sum_or_zero(F.when(~is_current, F.col(name))).alias(f"old_{name}")
                for name in ("units", "amount")
            ),
        )
    )

    new_units = F.col("new_units")
    old_units = F.col("old_units")
    line_type = F.col("kind")
    revenue_change = F.col("new_amount") - F.col("old_amount")
    volume_effect = (new_units - old_units) * F.try_divide("old_amount", old_units)
    in_both_months = (line_type == "purchase") & (new_units > 0) & (old_units > 0)
    effects = {
        "volume_effect": F.when(in_both_months, volume_effect),
        "price_effect": F.when(in_both_months, revenue_change - volume_effect),
        "assortment_effect": F.when(
            (line_type == "purchase") & ~in_both_months, revenue_change
        ),
        "returns_effect": F.when(line_type == "return", revenue_change),
        "unknown_effect": F.when(line_type == "other", revenue_change),
        "revenue_change": revenue_change,
    }
    effect_aggs = (_sum_effect(effect).alias(name) for name, effect in effects.items())
    return comparisons.groupBy("month_id").agg(*effect_aggs).orderBy("month_id")


def _sum_effect(effect: Column) -> Column:
    return F.when(to_cents(money_sum(effect)) != 0, money_sum(effect)).otherwise(0.0)
