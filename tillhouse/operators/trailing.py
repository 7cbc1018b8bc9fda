"""Rolling metrics over trailing calendar months, without replicating lines for each window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key
from tillhouse.functions.money import money_sum, rounded_sum
from tillhouse.functions.sales import is_known


def window_exit_date(day: Column, months: int) -> Column:
    """Return the first date whose trailing window of ``months`` no longer includes ``day``."""
    candidate = F.add_months(F.date_add(day, 1), months)
    # add_months clamps to the end of a shorter month, where the window still includes the day.
    still_in_window = F.add_months(candidate, -months) <= day
    return F.when(still_in_window, F.date_add(candidate, 1)).otherwise(candidate)


def rolling_revenue_by_country(fact: DataFrame, months: int = 3) -> DataFrame:
    """Compute revenue, rolling revenue and rolling known customers per country and sales date.

    Each active date adds +1 for a customer, offset by -1 at its ``window_exit_date`` or their next
    active date, whichever comes first. The running sum of these deltas is the exact distinct
    customer count. Every window partition holds at most one row per calendar day.
    """
    day = F.col("full_date")
    next_active_date = F.lead(day).over(
        Window.partitionBy("country", "customer_id").orderBy(day)
    )
    active_intervals = (
        fact.groupBy("country", "customer_id", "date_id")
        .agg(money_sum().alias("revenue"))
        .withColumn("full_date", date_from_key(F.col("date_id")))
        .withColumn("until", F.least(next_active_date, window_exit_date(day, months)))
        .withColumn("heads", is_known("customer_id").cast("int"))
    )
    deltas_sql = "stack(2, full_date, revenue, heads, until, NULL, -heads)"
    country_window = Window.partitionBy("country").orderBy(F.unix_date(day))
    daily_totals = (
        active_intervals.selectExpr(
            "country", f"{deltas_sql} AS (full_date, revenue, heads)"
        )
        .groupBy("country", day)
        .agg(money_sum("revenue").alias("revenue"), F.sum("heads").alias("heads"))
        .withColumn("trailing_customers", F.sum("heads").over(country_window))
        .dropna(subset="revenue")
    )

    # Sum each window's revenue from its daily totals. With a running sum, one extreme amount would
    # cause a loss of cent precision on all later days.
    earlier_date = F.col("earlier")
    amount = F.col("amount")
    daily_revenues = F.collect_list(
        F.struct(day.alias("earlier"), F.col("revenue").alias("amount"))
    )
    return (
        daily_totals.withColumn(
            "nearby", daily_revenues.over(country_window.rangeBetween(-31 * months, 0))
        )
        .select("country", day, "trailing_customers", F.inline("nearby"))
        .filter(earlier_date >= F.add_months(day, -months))
        .groupBy("country", day)
        .agg(
            rounded_sum(F.when(earlier_date == day, amount)).alias("day_revenue"),
            rounded_sum(amount).alias("trailing_revenue"),
            F.max("trailing_customers").alias("trailing_customers"),
        )
    )
