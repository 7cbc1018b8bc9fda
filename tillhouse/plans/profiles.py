"""Jobs that profile the raw feeds before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import (
    COUNTRY_ALIASES,
    ORDER_FIELDS,
    ORDER_FILE_LINES,
    ORDERS_CLEAN,
    ORDERS_RAW,
    PRODUCTS_CLEAN,
    PRODUCTS_RAW,
    USERS_CLEAN,
    USERS_RAW,
)
from tillhouse.operators import profiling
from tillhouse.operators.cleaning import RAW_SOURCE_COLUMNS
from tillhouse.operators.summaries import union_labeled
from tillhouse.plans.warehouse import Warehouse

# The type each raw order column is cast to during cleaning.
ORDER_TYPES = {
    source: ORDERS_CLEAN.fields[name] for name, source in RAW_SOURCE_COLUMNS.items()
}


def profile_missing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count null, blank and unparseable values in every column of the three feeds."""
    warehouse = Warehouse(spark, data_dir, root)
    profiles = {
        table.name: profiling.profile_missing(warehouse.read(table), dtypes)
        for table, dtypes in {
            ORDERS_RAW: ORDER_TYPES,
            PRODUCTS_RAW: {},
            USERS_RAW: {},
        }.items()
    }
    return union_labeled("table_name", profiles)


def profile_unreadable_values(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Profile unparseable order values to identify additional formats worth supporting."""
    orders = Warehouse(spark, data_dir, root).read(ORDERS_RAW)
    return profiling.profile_unreadable_values(orders, ORDER_TYPES)


def profile_anomalies(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quantify each price and quantity anomaly, including the number of affected invoices."""
    return profiling.profile_anomalies(
        Warehouse(spark, data_dir, root).read(ORDERS_RAW)
    )


def profile_date_formats(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count order dates by format, showing which can and cannot be parsed."""
    orders = Warehouse(spark, data_dir, root).read(ORDERS_RAW)
    return profiling.profile_date_formats(orders, "invoicedate")


def profile_duplicates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Distinguish exact duplicates from differing rows with the same invoice and product key."""
    orders = Warehouse(spark, data_dir, root).read(ORDERS_RAW).select(ORDER_FIELDS)
    return profiling.profile_duplicates(orders, ["invoiceno", "productid"])


def profile_values(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return value counts for the raw country and category fields."""
    warehouse = Warehouse(spark, data_dir, root)
    fields = {
        ORDERS_RAW: "country",
        USERS_RAW: "address.country",
        PRODUCTS_RAW: "category",
    }
    profiles = {
        f"{table.name}.{field}": profiling.profile_values(warehouse.read(table), field)
        for table, field in fields.items()
    }
    return union_labeled("field_name", profiles)


def profile_missing_by_group(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Profile missing brands by product category."""
    products = Warehouse(spark, data_dir, root).read(PRODUCTS_RAW)
    return profiling.profile_missing_by_group(products, "brand", "category")


def profile_catalog(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Check the raw catalog for positive prices, valid discounts and unique IDs."""
    return profiling.profile_catalog(
        Warehouse(spark, data_dir, root).read(PRODUCTS_RAW)
    )


def profile_raw_orphans(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the count and total amount of raw order rows with no matching product or customer."""
    tables = Warehouse(spark, data_dir, root).read_all(
        ORDERS_RAW, PRODUCTS_CLEAN, USERS_CLEAN
    )
    return profiling.profile_raw_orphans(*tables)


def profile_rule_overlap(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count orphan rows rejected by each rule to explain why fewer remain after cleaning."""
    tables = Warehouse(spark, data_dir, root).read_all(
        ORDERS_RAW, PRODUCTS_CLEAN, USERS_CLEAN
    )
    return profiling.profile_rule_overlap(*tables)


def profile_order_uploads(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count blank, short and overlong lines and extra header rows in each order upload."""
    return profiling.profile_order_uploads(
        Warehouse(spark, data_dir, root).read(ORDER_FILE_LINES)
    )


def profile_ingestion_days(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count rejected, duplicate, new and late-arriving order lines per ingestion date."""
    feeds = Warehouse(spark, data_dir, root).read_all(ORDERS_RAW, COUNTRY_ALIASES)
    return profiling.profile_ingestion_days(*feeds)
