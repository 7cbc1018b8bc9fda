"""Live table definitions and idempotent helpers for applying micro-batches to them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import rounded_sum
from tillhouse.model import DIM_DATE, FACT_SALES, ORDERS_CLEAN, REJECTED_ORDERS, Table
from tillhouse.operators.ranking import top_k
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize

LIVE_ORDERS = ORDERS_CLEAN.by_month("live", "orders_clean")
LIVE_ORDERS_FROM_FILES = ORDERS_CLEAN.by_month("live", "orders_from_files")
LIVE_REJECTS = Table("live", "rejected_orders", REJECTED_ORDERS.fields)
LIVE_FACT_SALES = FACT_SALES.by_month("live", "fact_sales")
LIVE_DIM_DATE = Table("live", "dim_date", DIM_DATE.fields)
DAILY_REVENUE = Table(
    "live",
    "daily_revenue",
    {
        "invoice_date": "date",
        "country": "string",
        "line_count": "bigint",
        "units": "bigint",
        "revenue": "double",
    },
)
QUALITY_COUNTS = Table(
    "live",
    "quality_counts",
    {
        "ingestion_date": "string",
        "raw_rows": "bigint",
        "rejected_rows": "bigint",
        "unknown_country_rows": "bigint",
        "orphan_product_rows": "bigint",
        "orphan_customer_rows": "bigint",
        "batch_id": "bigint",
    },
)
LEADERBOARD = Table(
    "live",
    "leaderboard",
    {"customer_id": "bigint", "revenue": "double", "place": "int"},
)
# The highest-ranked customers overall, from which the leaderboard takes its top k.
LEADERBOARD_CANDIDATES = Table(
    "live", "contenders", {"customer_id": "bigint", "revenue": "double"}
)
SPARE_CONTENDERS = 1000
# Partial aggregates per basket and micro-batch.
BASKET_PARTS = Table(
    "live",
    "basket_parts",
    {
        "country": "string",
        "invoiceno": "string",
        "line_count": "bigint",
        "amount": "double",
        "first_date": "date",
        "last_date": "date",
        "has_return": "boolean",
        "batch_id": "bigint",
    },
    partition_by="batch_id",
)


def merge_batch_counts(
    lake: Lake, table: Table, counts: DataFrame, key: str, batch_id: int
) -> None:
    """Add a batch's counts to a small table. Each row tracks its last batch ID to skip replays."""
    sum_exprs = [F.sum(name).alias(name) for name in counts.columns if name != key]

    def merge_counts(existing_df: DataFrame) -> DataFrame:
        already_applied_df = existing_df.filter(F.col("batch_id") >= batch_id)
        new_counts_df = counts.join(already_applied_df, key, "left_anti").withColumn(
            "batch_id", F.lit(batch_id)
        )
        combined_df = existing_df.unionByName(new_counts_df)
        return combined_df.groupBy(key).agg(
            *sum_exprs, F.max("batch_id").alias("batch_id")
        )

    lake.update(table, merge_counts)


def read_baskets(lake: Lake) -> DataFrame:
    """Merge partial aggregates into one row per basket. Key filters are pushed down to the scan."""
    return (
        lake.read(BASKET_PARTS)
        .groupBy("country", "invoiceno")
        .agg(
            F.sum("line_count").alias("line_count"),
            rounded_sum("amount").alias("amount"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.bool_or("has_return").alias("has_return"),
        )
    )


def update_leaderboard_candidates(
    lake: Lake,
    updates_df: DataFrame,
    k: int,
    compute_all_totals: Callable[[], DataFrame],
) -> DataFrame:
    """Upsert updated totals into the candidate list, and return at least the top k customers.

    No customer outside the list outranks its last entry, the cutoff. Updated customers are added
    if they reach the cutoff and removed if they fall below it. ``compute_all_totals`` is called to
    rebuild the list only if fewer than k candidates remain.
    """

    def select_top_candidates(totals_df: DataFrame) -> DataFrame:
        return materialize(
            top_k(totals_df, F.col("revenue"), k + SPARE_CONTENDERS, ["customer_id"])
        )

    def build_rank_key(customer_id: Column, revenue: Column) -> Column:
        tiebreaker = F.bitwise_not(customer_id.cast("bigint"))
        return F.struct(revenue.alias("revenue"), tiebreaker.alias("earlier_id"))

    lake.recover(LEADERBOARD_CANDIDATES)
    candidates_df = lake.read(LEADERBOARD_CANDIDATES)
    if cutoff_row := candidates_df.orderBy("revenue", F.desc("customer_id")).first():
        merged_df = candidates_df.join(
            updates_df, "customer_id", "left_anti"
        ).unionByName(updates_df)
        meets_cutoff = build_rank_key(
            *map(F.col, LEADERBOARD_CANDIDATES.columns)
        ) >= build_rank_key(*map(F.lit, cutoff_row))
        candidates_df = select_top_candidates(merged_df.filter(meets_cutoff))
    return lake.replace(
        LEADERBOARD_CANDIDATES,
        (
            candidates_df
            if candidates_df.count() >= k
            else select_top_candidates(compute_all_totals())
        ),
    )
