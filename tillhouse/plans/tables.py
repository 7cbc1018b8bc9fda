"""Jobs that each overwrite one table and return the persisted result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of_key
from tillhouse.functions.money import rounded_sum
from tillhouse.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    FACT_SALES_LOSSLESS,
    KEYED_CUSTOMERS,
    ORDERS_CLEAN,
    ORDERS_COMPLETED,
    ORDERS_RAW,
    PRODUCTS_CLEAN,
    REJECTED_ORDERS,
    SALES_WIDE,
    USERS_CLEAN,
)
from tillhouse.operators import checks, cleaning, repairs, star
from tillhouse.plans.warehouse import DIMENSIONS, SILVER, Warehouse
from tillhouse.sources.scratch import materialize


def clean_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build silver orders: cast types, standardize values, drop invalid lines and deduplicate."""
    return Warehouse(spark, data_dir, root).build(ORDERS_CLEAN)


def clean_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build silver products: fill missing brands, apply discounts, flatten sizes, deduplicate."""
    return Warehouse(spark, data_dir, root).build(PRODUCTS_CLEAN)


def clean_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build deduplicated silver customers with name, email, city, country and company."""
    return Warehouse(spark, data_dir, root).build(USERS_CLEAN)


def quarantine_rejected_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine raw order rows rejected by cleaning, with the reason, to be fixed upstream."""
    warehouse = Warehouse(spark, data_dir, root)
    rejected_df = cleaning.rejected_orders(warehouse.read(ORDERS_RAW))
    return warehouse.lake.replace(REJECTED_ORDERS, rejected_df)


def complete_invoice_lines(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Impute a line's unknown country or missing customer from other lines on its invoice."""
    warehouse = Warehouse(spark, data_dir, root)
    imputed_df = repairs.complete_invoice_lines(warehouse.stored(ORDERS_CLEAN))
    return warehouse.lake.replace(ORDERS_COMPLETED, imputed_df)


def build_dim_date(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the date dimension from the dates in the cleaned orders."""
    return Warehouse(spark, data_dir, root).build(DIM_DATE)


def build_dim_product(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the product dimension, with a member for unknown products."""
    return Warehouse(spark, data_dir, root).build(DIM_PRODUCT)


def build_dim_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the customer dimension, with a member for guests and unknown customers."""
    return Warehouse(spark, data_dir, root).build(DIM_CUSTOMER)


def build_keyed_dim_customer(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build a customer dimension with one row per ID, indicating which IDs had duplicates."""
    warehouse = Warehouse(spark, data_dir, root)
    customers_df = star.build_keyed_customer_dimension(warehouse.read(USERS_CLEAN))
    stored_df = warehouse.lake.replace(KEYED_CUSTOMERS, customers_df)
    checks.require_unique_key(stored_df, "customer_id")
    return stored_df


def build_fact_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build the sales fact table, deduplicating lines that differ only in an unknown ID."""
    return Warehouse(spark, data_dir, root).build(FACT_SALES)


def build_fact_sales_lossless(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Build a sales fact table with one row per silver line, failing if totals do not reconcile."""
    warehouse = Warehouse(spark, data_dir, root)
    orders_df = warehouse.stored(ORDERS_CLEAN)
    lookup_dfs = warehouse.read_all(PRODUCTS_CLEAN, USERS_CLEAN)
    fact_df = star.build_fact_sales(orders_df, *lookup_dfs, dedup=False)
    stored_df = warehouse.lake.replace(FACT_SALES_LOSSLESS, fact_df)
    checks.require_same_sales(orders_df, stored_df)
    return stored_df


def partition_fact_by_month(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    open_month: int = 202606,
) -> DataFrame:
    """Partition the fact table by month, overwrite the open month and return monthly totals."""
    warehouse = Warehouse(spark, data_dir, root)
    month_id = month_of_key(F.col("date_id"))
    warehouse.stored(FACT_SALES)
    open_month_df = materialize(
        warehouse.derive(FACT_SALES).filter(month_id == open_month)
    )
    warehouse.lake.replace_partitions(FACT_SALES, open_month_df, [open_month])
    return (
        warehouse.lake.read(FACT_SALES)
        .groupBy(month_id.alias("month_id"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("quantity").alias("units"),
            rounded_sum().alias("revenue"),
        )
    )


def star_join(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Join the fact table to all three dimensions and publish the wide table for dashboards."""
    warehouse = Warehouse(spark, data_dir, root)
    warehouse.stored_all(ORDERS_CLEAN, DIM_PRODUCT, DIM_CUSTOMER)
    warehouse.stored(DIM_DATE)
    if warehouse.lake.holds(FACT_SALES):
        fact_df = lines_df = warehouse.read(FACT_SALES)
    else:
        # Recomputing the fact table from stored silver is cheaper than the shuffle to write it.
        lines_df = star.build_fact_sales(*warehouse.read_all(*SILVER), dedup=False)
        fact_df = star.merge_orphans(lines_df)
    wide_df = star.star_join(
        fact_df, *warehouse.read_all(*DIMENSIONS), keys_from=lines_df
    )
    return warehouse.lake.replace(SALES_WIDE, wide_df)
