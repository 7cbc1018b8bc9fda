"""Ingestion jobs that land source files in bronze, read them, and build the lake from them."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.countries import default_aliases
from tillhouse.model import (
    COUNTRY_ALIASES,
    MALFORMED_PRODUCTS,
    MALFORMED_USERS,
    ORDER_FILE_LINES,
    ORDERS_RAW,
    PRODUCT_FILE_LINES,
    PRODUCTS_RAW,
    USER_FILE_LINES,
    USERS_RAW,
    Table,
)
from tillhouse.operators.summaries import union_labeled
from tillhouse.plans.refresh import refresh, read_stored_tables, summarize_tables
from tillhouse.plans.warehouse import RECIPES, Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources import catalog, files, order_files, snapshots
from tillhouse.sources.feeds import TEXT_SCANS, Feed, parquet_path
from tillhouse.sources.lake import Lake
from tillhouse.sources.uploads import Uploads

# Archive of all delivered order files, including superseded uploads.
ORDER_ARCHIVE = Table(
    "bronze", "order_archive", ORDERS_RAW.fields, ORDERS_RAW.partition_by
)
# Map each raw table to its file-lines table, source file name and catalog name.
FILE_LINE_TABLES = {
    ORDERS_RAW: ORDER_FILE_LINES,
    PRODUCTS_RAW: PRODUCT_FILE_LINES,
    USERS_RAW: USER_FILE_LINES,
}
FILE_NAMES = {
    ORDERS_RAW: "orders.csv",
    PRODUCTS_RAW: "products.jsonl",
    USERS_RAW: "users.jsonl",
}
CATALOG_NAMES = {
    ORDERS_RAW: "bronze_orders",
    PRODUCTS_RAW: "bronze_products",
    USERS_RAW: "bronze_users",
}
# Map each full-snapshot feed to the quarantine table for its malformed lines.
SNAPSHOT_QUARANTINE_TABLES = {
    PRODUCTS_RAW: MALFORMED_PRODUCTS,
    USERS_RAW: MALFORMED_USERS,
}


def declare_bronze(lake: Lake) -> dict[str, DataFrame]:
    """Recreate the three bronze views over the landed files and return their DataFrames by name."""
    order_files.register_orders_view(
        lake.spark, CATALOG_NAMES[ORDERS_RAW], lake.path(ORDERS_RAW)
    )
    for table in SNAPSHOT_QUARANTINE_TABLES:
        snapshots.register_snapshot_view(
            lake.spark, CATALOG_NAMES[table], lake.path(table), table.fields
        )
    names = CATALOG_NAMES.values()
    return {
        name: lake.spark.table(catalog.qualify_table_name(lake.spark, name))
        for name in names
    }


def register_lake_tables(lake: Lake) -> None:
    """Register the lake's existing bronze, silver and gold tables in the session catalog."""
    if all(files.exists(lake.spark, lake.path(table)) for table in CATALOG_NAMES):
        declare_bronze(lake)
    for table in filter(lake.holds, RECIPES):
        lake.register(table)


def _land_latest(warehouse: Warehouse, table: Table) -> None:
    land_fn = (
        snapshots.land_snapshot
        if table in SNAPSHOT_QUARANTINE_TABLES
        else order_files.land_partition
    )
    land_fn(
        Uploads(warehouse.read(FILE_LINE_TABLES[table])).latest(),
        warehouse.lake.path(table),
    )


def _quarantine_malformed_lines(lake: Lake, table: Table) -> None:
    lake.replace(
        SNAPSHOT_QUARANTINE_TABLES[table],
        snapshots.read_malformed_lines(lake.spark, lake.path(table)),
    )


def _scan_snapshot(warehouse: Warehouse, table: Table) -> DataFrame:
    _land_latest(warehouse, table)
    _quarantine_malformed_lines(warehouse.lake, table)
    return TEXT_SCANS[table](warehouse.spark, warehouse.lake.path(table))


def land_partition(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land order uploads sequentially, overwriting each date partition; return the landed lines."""
    warehouse = Warehouse(spark, data_dir, root)
    path = warehouse.lake.path(ORDERS_RAW)
    for _, lines in Uploads(warehouse.read(ORDER_FILE_LINES)).in_turn():
        order_files.land_partition(lines, path)
    return order_files.read_landed_lines(spark, path)


def land_snapshot(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land product and customer uploads as sequential full overwrites; return the landed lines."""
    warehouse = Warehouse(spark, data_dir, root)

    def land_feed(table: Table) -> DataFrame:
        path = warehouse.lake.path(table)
        for _, lines in Uploads(warehouse.read(FILE_LINE_TABLES[table])).in_turn():
            snapshots.land_snapshot(lines, path)
        return snapshots.landed_lines(spark, path)

    products, users = run_concurrently(spark, land_feed, [PRODUCTS_RAW, USERS_RAW])
    return union_labeled("feed", {"products": products, "users": users})


def scan_orders_csv(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Archive all delivered order files by date and read the archive as seven string columns."""
    warehouse = Warehouse(spark, data_dir, root)
    path = warehouse.lake.path(ORDER_ARCHIVE)
    order_files.land_partition(warehouse.read(ORDER_FILE_LINES), path)
    return order_files.scan_orders_csv(spark, path)


def scan_products_jsonl(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land and read the latest product snapshot, quarantining malformed lines."""
    return _scan_snapshot(Warehouse(spark, data_dir, root), PRODUCTS_RAW)


def scan_users_jsonl(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land and read the latest customer snapshot, quarantining malformed lines."""
    return _scan_snapshot(Warehouse(spark, data_dir, root), USERS_RAW)


def register_bronze_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Register views over historical data, land the latest day, re-register, and count rows."""
    warehouse = Warehouse(spark, data_dir, root)
    path = warehouse.lake.path(ORDERS_RAW)
    uploads = Uploads(warehouse.read(ORDER_FILE_LINES))
    is_latest_day = F.col("ingestion_date").isin(uploads.slots[-1:])

    order_files.land_partition(uploads.latest().filter(~is_latest_day), path)
    run_concurrently(
        spark, partial(_land_latest, warehouse), SNAPSHOT_QUARANTINE_TABLES
    )
    declare_bronze(warehouse.lake)
    order_files.land_partition(uploads.latest().filter(is_latest_day), path)

    def count_by_day(df: DataFrame) -> DataFrame:
        row_count = F.count("*").alias("row_count")
        if "ingestion_date" in df.columns:
            return df.groupBy("ingestion_date").agg(row_count)
        return df.agg(F.lit("none").alias("ingestion_date"), row_count)

    bronze = declare_bronze(warehouse.lake)
    return union_labeled(
        "table_name", {name: count_by_day(df) for name, df in bronze.items()}
    )


def load_lake_from_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build and register the ten bronze, silver and gold tables from the latest uploads."""
    warehouse = Warehouse(spark, data_dir, root)

    def land_feed(table: Table) -> None:
        _land_latest(warehouse, table)
        if table in SNAPSHOT_QUARANTINE_TABLES:
            _quarantine_malformed_lines(warehouse.lake, table)

    run_concurrently(spark, land_feed, FILE_LINE_TABLES)
    bronze = declare_bronze(warehouse.lake)
    feeds = {
        table: Feed(warehouse.lake.path(table), scan)
        for table, scan in TEXT_SCANS.items()
    }
    refresh(warehouse.with_feeds(feeds))
    return summarize_tables(bronze | read_stored_tables(warehouse))


def import_delivery(
    spark: SparkSession, data_dir: str, root: str | None = None, day: date | None = None
) -> DataFrame:
    """Land a folder's orders.csv, products.jsonl and users.jsonl, and rebuild what they affect.

    The orders are filed under ``day``, by default today. After a lake's first delivery any of the
    three may be absent, which leaves that feed as it is.
    """
    lake = Lake(spark, root)
    source_paths = {table: f"{data_dir}/{name}" for table, name in FILE_NAMES.items()}
    delivered = {
        table: path for table, path in source_paths.items() if files.exists(spark, path)
    }
    for table, path in source_paths.items():
        if not delivered or (
            table not in delivered and not files.exists(spark, lake.path(table))
        ):
            raise FileNotFoundError(f"the delivery lacks {path}")

    for table, path in delivered.items():
        if table in SNAPSHOT_QUARANTINE_TABLES:
            snapshots.land_snapshot(
                spark.read.text(path).toDF("line_text"), lake.path(table)
            )
            _quarantine_malformed_lines(lake, table)
        else:
            order_files.land_order_files(
                spark, path, lake.path(table), day or date.today()
            )
    aliases_path = parquet_path(lake.bronze, COUNTRY_ALIASES)
    default_aliases(spark).write.parquet(aliases_path, mode="ignore")

    bronze = declare_bronze(lake)
    warehouse = Warehouse(spark, lake.bronze, lake.root)
    refresh(warehouse, resume=True)
    return summarize_tables(bronze | read_stored_tables(warehouse))
