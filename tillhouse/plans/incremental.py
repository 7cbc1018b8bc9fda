"""Update lake tables incrementally, without a full rebuild.

The functions that take a lake are the steps to schedule: each applies one batch and is safe to
rerun after an interrupted or completed run. The jobs below them backfill a table from the feeds
and then use those steps to bring it up to date.

Order lines are partitioned by invoice month or day. The date is part of a line's key, so a batch
can only match existing lines with the same invoice dates, and no other partition is written.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, month_key
from tillhouse.model import (
    COUNTRY_ALIASES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    ORDER_FILE_LINES,
    ORDERS_CLEAN,
    ORDERS_RAW,
    PRODUCTS_NEXT,
    PRODUCTS_RAW,
    USERS_NEXT,
    USERS_RAW,
    Table,
)
from tillhouse.operators import changes, cleaning, star
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.lake import Lake
from tillhouse.sources.order_files import split_order_lines
from tillhouse.sources.scratch import materialize
from tillhouse.sources.uploads import Uploads

# Each line has exactly one row where is_update is false; those rows are the silver orders.
MERGED_ORDERS = ORDERS_CLEAN.by_month(
    "silver",
    "orders_merged",
    **dict.fromkeys(changes.INGESTION_RANGE_COLUMNS, "string"),
    is_update="boolean",
)
CURRENT_ORDERS = Table(
    "silver",
    "orders_current",
    {
        **ORDERS_CLEAN.fields,
        "ingestion_dates": "array<string>",
        "last_ingestion_date": "string",
        "date_id": "int",
    },
    partition_by="date_id",
)
KEYED_PRODUCTS = Table(
    "gold", "dim_product_keyed", {**DIM_PRODUCT.fields, "status": "string"}
)
SYNCED_CUSTOMERS = Table("gold", "dim_customer_synced", DIM_CUSTOMER.fields)
CUSTOMER_CHANGES = Table(
    "gold",
    "dim_customer_changes",
    {**DIM_CUSTOMER.fields, "change_kind": "string", "snapshot_id": "bigint"},
    partition_by="snapshot_id",
)
MONTHLY_REVENUE = Table(
    "gold",
    "monthly_revenue",
    {
        "month_id": "int",
        "country": "string",
        "previous_lines": "bigint",
        "line_count": "bigint",
        "previous_revenue": "double",
        "revenue": "double",
        "status": "string",
    },
)


def _collect_month_ids(lines: DataFrame) -> list[int]:
    return sorted(lines.agg(F.collect_set(month_key(F.col("invoice_date")))).first()[0])


def merge_orders(
    lake: Lake, orders_raw: DataFrame, country_aliases: DataFrame
) -> list[int]:
    """Merge newly ingested raw rows into ``MERGED_ORDERS`` and return the affected month ids.

    A few lines are redelivered months later, and updating them in place would rewrite all those
    partitions every day. Inserts and updates are both appended instead, so no existing file changes.
    """
    lake.recover(MERGED_ORDERS)
    accepted = cleaning.filter_accepted_orders(orders_raw, country_aliases)
    incoming = materialize(changes.aggregate_ingestion_ranges(accepted))
    existing = lake.read_days_of(MERGED_ORDERS, incoming)
    lake.append(MERGED_ORDERS, changes.find_inserts_and_updates(incoming, existing))
    return _collect_month_ids(incoming)


def compact_order_updates(lake: Lake) -> None:
    """Compact the ``MERGED_ORDERS`` partitions that contain updates, leaving one row per line."""
    lake.recover(MERGED_ORDERS)
    if month_ids := _collect_month_ids(lake.read(MERGED_ORDERS).filter("is_update")):
        lake.update(MERGED_ORDERS, changes.fold_spans, month_ids)


def replace_order_days(
    lake: Lake, days: Sequence[str], orders_raw: DataFrame, country_aliases: DataFrame
) -> None:
    """Replace the data ingested on ``days`` in ``CURRENT_ORDERS`` with ``orders_raw``.

    Only invoice date partitions with inserts or deletes are rewritten.
    """
    lake.recover(CURRENT_ORDERS)
    # Redundant with the exact filter below, but it lets the scan skip files from earlier days.
    recent = lake.read(CURRENT_ORDERS).filter(F.col("last_ingestion_date") >= min(days))
    superseded = changes.explode_ingestion_dates(recent).filter(
        F.col("ingestion_date").isin(list(days))
    )
    incoming = cleaning.filter_accepted_orders(orders_raw, country_aliases)
    line_changes = materialize(changes.diff_line_occurrences(superseded, incoming))
    if date_ids := line_changes.agg(
        F.collect_set(date_key(F.col("invoice_date")))
    ).first()[0]:
        lake.update(
            CURRENT_ORDERS,
            partial(changes.apply_sighting_changes, changes=line_changes),
            date_ids,
        )


def upsert_products(lake: Lake, products_raw: DataFrame) -> None:
    """Upsert a catalog snapshot into the keyed product dimension, keeping withdrawn products."""
    snapshot = changes.build_keyed_product_dimension(
        cleaning.clean_products(products_raw)
    )
    lake.update(
        KEYED_PRODUCTS,
        lambda existing: changes.upsert(existing, snapshot, "product_id"),
    )


def sync_customers(lake: Lake, users_raw: DataFrame) -> DataFrame:
    """Sync ``SYNCED_CUSTOMERS`` with a snapshot, recording and returning the changes.

    Changes are partitioned by a hash of the snapshot and kept alongside those of earlier snapshots.
    Retrying an interrupted run returns that run's changes. If nothing changed, nothing is written.
    """
    was_interrupted = lake.is_being_updated(SYNCED_CUSTOMERS)
    lake.recover(SYNCED_CUSTOMERS)
    lake.create(CUSTOMER_CHANGES)
    snapshot = materialize(star.build_dim_customer(cleaning.clean_users(users_raw)))
    snapshot_hash = F.shiftrightunsigned(
        F.bit_xor(F.xxhash64(F.to_json(F.struct("*")))), 1
    )
    snapshot_id = snapshot.agg(snapshot_hash).first()[0]
    row_changes = materialize(
        changes.compute_row_changes(
            lake.read(SYNCED_CUSTOMERS), snapshot, "customer_id"
        )
    )
    if not row_changes.isEmpty():
        lake.write_partition(CUSTOMER_CHANGES, row_changes, snapshot_id)
        lake.update(
            SYNCED_CUSTOMERS,
            lambda existing: changes.apply_row_changes(existing, row_changes),
        )
    elif was_interrupted:
        return lake.read(CUSTOMER_CHANGES, [snapshot_id]).drop("snapshot_id")
    return row_changes


def restate_months(lake: Lake, month_ids: Sequence[int]) -> None:
    """Recompute revenue for the given months from ``MERGED_ORDERS`` and upsert the totals."""
    totals = changes.compute_monthly_totals(
        lake.read(MERGED_ORDERS, month_ids).filter(~F.col("is_update"))
    )

    def upsert(existing: DataFrame) -> DataFrame:
        unaffected = existing.filter(~F.col("month_id").isin(list(month_ids)))
        return unaffected.unionByName(changes.restate_totals(existing, totals))

    lake.update(MONTHLY_REVENUE, upsert)


def merge_new_order_days(
    spark: SparkSession, data_dir: str, root: str | None = None, new_days: int = 3
) -> DataFrame:
    """Backfill the order history, merge the latest days one by one, then replay the first of them.

    The replay shows that the merge is idempotent. Updates are compacted at the end.
    """
    warehouse = Warehouse(spark, data_dir, root)
    orders, aliases = warehouse.read_all(ORDERS_RAW, COUNTRY_ALIASES)
    ingestion_date = F.col("ingestion_date")
    days = cleaning.get_latest_ingestion_dates(orders, new_days)

    history = cleaning.filter_accepted_orders(
        orders.filter(~ingestion_date.isin(days)), aliases
    )
    warehouse.lake.replace(MERGED_ORDERS, changes.aggregate_ingestion_ranges(history))
    for day in [*days, *days[:1]]:
        merge_orders(warehouse.lake, orders.filter(ingestion_date == day), aliases)
    compact_order_updates(warehouse.lake)
    return warehouse.lake.read(MERGED_ORDERS).drop("is_update", "month_id")


def replay_replaced_days(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load each day's first upload, then apply the replacement uploads in order."""
    warehouse = Warehouse(spark, data_dir, root)
    aliases = warehouse.read(COUNTRY_ALIASES)
    (_, first_uploads), *replacements = Uploads(
        warehouse.read(ORDER_FILE_LINES)
    ).in_turn()

    history = cleaning.filter_accepted_orders(split_order_lines(first_uploads), aliases)
    warehouse.lake.replace(CURRENT_ORDERS, changes.collect_ingestion_dates(history))
    for days, lines in replacements:
        replace_order_days(warehouse.lake, days, split_order_lines(lines), aliases)
    return warehouse.lake.read(CURRENT_ORDERS).select(ORDERS_CLEAN.columns)


def upsert_dim_product(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write a product dimension with one row per id, then upsert the next catalog snapshot."""
    warehouse = Warehouse(spark, data_dir, root)
    initial_dim = changes.build_keyed_product_dimension(
        cleaning.clean_products(warehouse.read(PRODUCTS_RAW))
    )
    warehouse.lake.replace(
        KEYED_PRODUCTS, initial_dim.withColumn("status", F.lit("inserted"))
    )
    upsert_products(warehouse.lake, warehouse.read(PRODUCTS_NEXT))
    return warehouse.lake.read(KEYED_PRODUCTS)


def sync_dim_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the customer dimension, sync it with the next snapshot, and return the changes."""
    warehouse = Warehouse(spark, data_dir, root)
    initial_dim = star.build_dim_customer(
        cleaning.clean_users(warehouse.read(USERS_RAW))
    )
    warehouse.lake.replace(SYNCED_CUSTOMERS, initial_dim)
    return sync_customers(warehouse.lake, warehouse.read(USERS_NEXT))


def restate_monthly_revenue(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    closed_on: date = date(2026, 6, 1),
) -> DataFrame:
    """Close monthly revenue as of ``closed_on``, then restate it with late-arriving rows."""
    warehouse = Warehouse(spark, data_dir, root)
    lake = warehouse.lake
    orders, aliases = warehouse.read_all(ORDERS_RAW, COUNTRY_ALIASES)
    is_on_time = F.col("ingestion_date") <= closed_on.isoformat()

    history = cleaning.filter_accepted_orders(orders.filter(is_on_time), aliases)
    closed_lines = lake.replace(
        MERGED_ORDERS, changes.aggregate_ingestion_ranges(history)
    )
    lake.replace(
        MONTHLY_REVENUE,
        changes.close_totals(changes.compute_monthly_totals(closed_lines)),
    )
    restate_months(lake, merge_orders(lake, orders.filter(~is_on_time), aliases))
    return lake.read(MONTHLY_REVENUE)
