"""Customer analytics: RFM scoring, cohort retention and duplicate account linking."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key, month_index, month_of_key
from tillhouse.functions.money import money_sum, rounded_sum
from tillhouse.functions.sales import dated_between, is_known, is_purchase
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.operators.summaries import labeled_structs
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import materialize_if_large


def customer_activity(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute recency, order count and net revenue per known customer for the year to ``as_of``."""
    start_date = F.date_add(F.add_months(F.lit(as_of), -12), 1)
    return (
        fact.filter(is_known("customer_id") & dated_between(start_date, as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), date_from_key(F.max("date_id"))).alias(
                "recency_days"
            ),
            F.count_distinct("invoiceno").alias("order_count"),
            rounded_sum().alias("revenue"),
        )
    )


def add_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], levels: int = 5
) -> DataFrame:
    """Add a score per metric: 1 + floor(levels * fraction of rows with a strictly lower value).

    The exact lower bound of each score is computed from a histogram. These few thresholds are
    collected and applied as literals, so scoring the rows needs no shuffle.
    """
    metrics = {name: metric.cast("double") for name, metric in metrics.items()}
    metric_structs = labeled_structs(
        "measure", {name: {"merit": metric} for name, metric in metrics.items()}
    )
    histogram = df.select(F.inline(metric_structs)).groupBy("measure", "merit").count()
    thresholds = (
        running_totals(histogram, ["merit"], {"rows": F.col("count")}, ["measure"])
        .withColumn(
            "score", F.expr(f"1 + ({levels} * (running_rows - count)) div total_rows")
        )
        .groupBy("measure", "score")
        .agg(F.min("merit"))
        .collect()
    )
    scores = dict.fromkeys(metrics, F.lit(1))
    for name, score, threshold in thresholds:
        scores[name] = F.greatest(
            scores[name], F.when(metrics[name] >= threshold, score)
        )
    return df.withColumns(scores)


def customer_rfm(fact: DataFrame, as_of: date) -> DataFrame:
    """Return ``customer_activity`` with RFM scores from 1 (worst) to 5 (best)."""
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("revenue"),
    }
    return add_quantile_scores(materialize(customer_activity(fact, as_of)), metrics)


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Group customers into cohorts by first purchase month and compute monthly retention."""
    month = F.col("month_id")
    cohort = F.col("cohort_month")
    customer_months = (
        fact.filter(is_purchase() & is_known("customer_id"))
        .groupBy("customer_id", month_of_key(F.col("date_id")).alias("month_id"))
        .agg(money_sum().alias("revenue"))
        .withColumn(
            "cohort_month", F.min(month).over(Window.partitionBy("customer_id"))
        )
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy(cohort))
    return (
        customer_months.withColumn(
            "months_since", month_index(month) - month_index(cohort)
        )
        .groupBy(cohort, "months_since")
        .agg(
            F.count("*").alias("active_customers"),
            rounded_sum("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "cohort_size": cohort_size,
                "retention": F.col("active_customers") / cohort_size,
            }
        )
    )


def extract_account_contacts(users_raw: DataFrame) -> DataFrame:
    """Return each account's usable emails and phones, normalized, as ``kind`` and ``contact``."""
    email = F.lower(F.trim("email"))
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = {
        "email": {"contact": F.when(email != "", email)},
        "phone": {"contact": F.when(phone_digits.rlike("[1-9]"), phone_digits)},
    }
    return users_raw.select("id", F.inline(labeled_structs("kind", contacts))).dropna()


def link_duplicate_customers(users_raw: DataFrame) -> DataFrame:
    """Group accounts transitively linked by email or phone, using the minimum id as group id."""
    contacts = extract_account_contacts(users_raw)
    # Linking each account to its contact's minimum id connects them without generating all pairs.
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("id").alias("least"), F.max("id").alias("greatest"))
        .filter(F.col("least") < F.col("greatest"))
        .drop("greatest")
    )
    edges = join_lookup(
        contacts, materialize_if_large(shared_contacts), ["kind", "contact"], "inner"
    )
    components = connected_components(edges.select("id", "least")).toDF(
        "customer_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )

    accounts = users_raw.select(F.col("id").alias("customer_id")).dropna().distinct()
    grouped = accounts.join(components, "customer_id", "left")
    grouped = grouped.withColumn("group_id", F.coalesce("group_id", "customer_id"))
    with_sizes = join_lookup(
        grouped, group_sizes, "group_id", keys_from=components
    ).fillna({"group_size": 1})
    return with_sizes.select("customer_id", "group_id", "group_size")
