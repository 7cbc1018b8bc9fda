"""Streaming queries that read either raw order rows or the live silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import date_from_key, month_key, month_of_key
from tillhouse.functions.money import money_sum, rounded_sum
from tillhouse.functions.sales import is_known, is_returned
from tillhouse.model import ORDERS_CLEAN, UNKNOWN, Table
from tillhouse.operators import cleaning, star
from tillhouse.operators.joins import prefilter_by_keys
from tillhouse.operators.orphans import get_known_ids
from tillhouse.operators.ranking import top_k
from tillhouse.operators.summaries import alias_columns
from tillhouse.plans.daily import insert_new_rows
from tillhouse.sources.lake import Lake, month_and_day_aggs
from tillhouse.sources.scratch import materialize
from tillhouse.streaming.sinks import RATE_LIMIT_OPTIONS, Sinks
from tillhouse.streaming.tables import (
    BASKET_PARTS,
    DAILY_REVENUE,
    LEADERBOARD,
    LIVE_DIM_DATE,
    LIVE_FACT_SALES,
    LIVE_ORDERS,
    LIVE_REJECTS,
    QUALITY_COUNTS,
    merge_batch_counts,
    update_leaderboard_candidates,
)


def clean_orders(
    sinks: Sinks, orders: DataFrame, aliases: DataFrame, table: Table = LIVE_ORDERS
) -> StreamingQuery:
    """Clean and deduplicate order lines, appending the new ones to the silver table."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        clean_df = cleaning.clean_orders(batch_df, aliases)
        clean_df = clean_df.withColumn("month_id", month_key(F.col("invoice_date")))
        date_observation = Observation()
        clean_df = materialize(
            clean_df.observe(date_observation, *month_and_day_aggs(table))
        )
        insert_new_rows(sinks.lake, table, clean_df, date_observation)

    return sinks.each_batch(table, orders, write_batch)


def rejected_orders(sinks: Sinks, orders: DataFrame) -> StreamingQuery:
    """Append rejected rows and their rejection reasons to the quarantine table."""
    return sinks.append(LIVE_REJECTS, cleaning.rejected_orders(orders))


def _materialize_lookup_ids(
    products: DataFrame, customers: DataFrame
) -> dict[str, DataFrame]:
    """Materialize the static product and customer IDs for reuse across micro-batches."""
    return {
        key: materialize(ids_df)
        for key, ids_df in get_known_ids(products, customers).items()
    }


def fact_sales(
    sinks: Sinks,
    orders: DataFrame,
    aliases: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> StreamingQuery:
    """Append new dates to the date dimension, then new lines to the sales fact table."""
    lake = sinks.lake
    known_ids = _materialize_lookup_ids(products, customers)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        sales_df = star.build_fact_with_known_ids(batch_df, aliases, known_ids)
        sales_df = materialize(
            sales_df.withColumn("month_id", month_of_key(F.col("date_id")))
        )
        dates_df = star.build_dim_date(
            sales_df.withColumn("invoice_date", date_from_key(F.col("date_id")))
        )
        lake.append(
            LIVE_DIM_DATE,
            dates_df.join(lake.read(LIVE_DIM_DATE), "date_id", "left_anti"),
        )
        insert_new_rows(lake, LIVE_FACT_SALES, sales_df)

    lake.create(LIVE_DIM_DATE)
    return sinks.each_batch(LIVE_FACT_SALES, orders, write_batch)


def quality_counts(
    sinks: Sinks,
    orders: DataFrame,
    aliases: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> StreamingQuery:
    """Count rejects and quality issues in accepted rows per ingestion date, duplicates included."""
    is_accepted = F.col("accepted")
    known_ids = _materialize_lookup_ids(products, customers)
    metrics = {
        "raw_rows": F.count("*"),
        "rejected_rows": F.count_if(~is_accepted),
        "unknown_country_rows": F.count_if(is_accepted & (F.col("country") == UNKNOWN)),
        "orphan_product_rows": F.count_if(is_accepted & F.col("product_id").isNull()),
        "orphan_customer_rows": F.count_if(is_accepted & F.col("customer_id").isNull()),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = star.nullify_unmatched_foreign_keys(
            cleaning.validate_orders(batch_df, aliases), known_ids, costly=True
        )
        counts_df = validated_df.groupBy("ingestion_date").agg(*alias_columns(metrics))
        merge_batch_counts(
            sinks.lake, QUALITY_COUNTS, counts_df, "ingestion_date", batch_id
        )

    return sinks.each_batch(QUALITY_COUNTS, orders, write_batch)


def silver_lines(lake: Lake) -> DataFrame:
    """Read the live silver table as a stream in which each line appears exactly once."""
    lake.create(LIVE_ORDERS)
    reader = lake.spark.readStream.schema(ORDERS_CLEAN.schema).option(
        "recursiveFileLookup", True
    )
    return reader.options(**RATE_LIMIT_OPTIONS).parquet(lake.path(LIVE_ORDERS))


def daily_revenue(sinks: Sinks) -> StreamingQuery:
    """Publish totals by invoice date and country; late-arriving lines update their invoice date."""
    totals_df = (
        silver_lines(sinks.lake)
        .groupBy("invoice_date", "country")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity").alias("units"),
            rounded_sum().alias("revenue"),
        )
    )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        # The row count is bounded by dates times country codes, so a single file is enough.
        sinks.lake.replace(DAILY_REVENUE, batch_df.repartition(1))

    return sinks.each_batch(DAILY_REVENUE, totals_df, write_batch, "complete")


def basket_totals(sinks: Sinks) -> StreamingQuery:
    """Maintain basket totals incrementally, including late-arriving lines and returns.

    Basket metrics are mergeable, so each batch writes partial aggregates that ``read_baskets``
    merges on read. The query is stateless and never reads or rewrites earlier batches.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partial_aggs_df = batch_df.groupBy("country", "invoiceno").agg(
            F.count("*").alias("line_count"),
            money_sum().alias("amount"),
            F.min("invoice_date").alias("first_date"),
            F.max("invoice_date").alias("last_date"),
            F.bool_or(is_returned()).alias("has_return"),
        )
        sinks.lake.write_partition(
            BASKET_PARTS, partial_aggs_df.sortWithinPartitions("invoiceno"), batch_id
        )

    return sinks.each_batch(BASKET_PARTS, silver_lines(sinks.lake), write_batch)


def materialize_customer_ids(customers: DataFrame) -> DataFrame:
    """Materialize the distinct customer IDs for reuse across a run's batches and query restarts."""
    return materialize(customers.select("customer_id").distinct())


def top_customers(sinks: Sinks, customers: DataFrame, k: int = 5) -> StreamingQuery:
    """Publish the top k known customers by net revenue.

    Returns reduce totals, so any customer can move into the top k and every total is kept in state.
    Each batch emits only its updated totals, which are merged into a short candidate list.
    Every batch reads ``customers``, so prefer passing the result of ``materialize_customer_ids``.
    """
    lake = sinks.lake
    customer_ids_df = customers.select("customer_id")
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), "customer_id"))

    def sum_revenue_by_customer(lines_df: DataFrame) -> DataFrame:
        by_customer = lines_df.filter(is_known("customer_id")).groupBy("customer_id")
        return by_customer.agg(rounded_sum().alias("revenue"))

    def compute_all_totals() -> DataFrame:
        return sum_revenue_by_customer(lake.read(LIVE_ORDERS)).join(
            customer_ids_df, "customer_id", "left_semi"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = materialize(batch_df)
        matched_df = updates_df.join(
            prefilter_by_keys(customer_ids_df, updates_df, ["customer_id"]),
            "customer_id",
            "left_semi",
        )
        # The first batch emits every total, so there is no need to re-aggregate the silver table.
        candidates_df = update_leaderboard_candidates(
            lake, matched_df, k, compute_all_totals if batch_id else lambda: matched_df
        )
        leaderboard_df = top_k(candidates_df, F.col("revenue"), k, ["customer_id"])
        lake.replace(LEADERBOARD, leaderboard_df.withColumn("place", rank))

    return sinks.each_batch(
        LEADERBOARD, sum_revenue_by_customer(silver_lines(lake)), write_batch, "update"
    )
