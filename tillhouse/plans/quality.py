"""Data quality jobs for the lake. Stored tables are checked as is and never rewritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import (
    COUNTRY_ALIASES,
    FACT_SALES,
    ORDERS_CLEAN,
    ORDERS_RAW,
    PRODUCTS_CLEAN,
    USERS_CLEAN,
)
from tillhouse.operators import checks, orphans, suspects
from tillhouse.plans.warehouse import DIMENSIONS, SILVER, Warehouse


def run_quality_checks(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Run all 16 checks: row counts, residual anomalies, orphans, keys and the control total."""
    warehouse = Warehouse(spark, data_dir, root)
    silver_results = checks.check_silver(
        warehouse.read(ORDERS_RAW), *warehouse.stored_all(*SILVER)
    )
    gold_results = checks.check_gold(*warehouse.stored_all(FACT_SALES, *DIMENSIONS))
    return silver_results.unionByName(gold_results)


def check_row_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the order rows before and after cleaning."""
    layers = Warehouse(spark, data_dir, root).read_all(ORDERS_RAW, ORDERS_CLEAN)
    return checks.check_row_counts(*layers)


def check_return_flag(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count credit note lines not flagged as returns. The expected count is zero."""
    return checks.check_return_flag(Warehouse(spark, data_dir, root).read(ORDERS_CLEAN))


def check_return_signs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate returns by sign convention to identify those that increase revenue."""
    return checks.check_return_signs(
        Warehouse(spark, data_dir, root).read(ORDERS_CLEAN)
    )


def check_orphan_products(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count cleaned order lines whose product ID is missing or not in the catalog."""
    orders, products = Warehouse(spark, data_dir, root).read_all(
        ORDERS_CLEAN, PRODUCTS_CLEAN
    )
    return checks.check_orphan_lines(orders, products, "product_id")


def check_orphan_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count cleaned order lines from guests and from customers with no matching account."""
    orders, customers = Warehouse(spark, data_dir, root).read_all(
        ORDERS_CLEAN, USERS_CLEAN
    )
    return checks.check_orphan_lines(orders, customers, "customer_id")


def check_total_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute the fact table's control total, which the monthly report must reconcile with."""
    return checks.check_total_revenue(Warehouse(spark, data_dir, root).read(FACT_SALES))


def check_fact_joins(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure the fact rows and revenue dropped or duplicated by each dimension join."""
    warehouse = Warehouse(spark, data_dir, root)
    warehouse.stored(ORDERS_CLEAN)
    return checks.check_fact_joins(*warehouse.read_all(FACT_SALES, *DIMENSIONS))


def cleaning_funnel(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the order rows dropped and remaining at each step from bronze to gold."""
    warehouse = Warehouse(spark, data_dir, root)
    warehouse.stored(ORDERS_CLEAN)
    return checks.cleaning_funnel(
        *warehouse.read_all(ORDERS_RAW, ORDERS_CLEAN, FACT_SALES)
    )


def check_residual_anomalies(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count violations of each cleaning rule in the raw orders and the stored silver table."""
    warehouse = Warehouse(spark, data_dir, root)
    clean_orders = warehouse.stored(ORDERS_CLEAN)
    return checks.check_residual_anomalies(warehouse.read(ORDERS_RAW), clean_orders)


def check_country_domain(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List the distinct country codes in the cleaned orders."""
    return checks.check_country_domain(
        Warehouse(spark, data_dir, root).read(ORDERS_CLEAN)
    )


def check_unknown_member_impact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Measure the sales mapped to the unknown members of the product and customer dimensions."""
    return checks.check_unknown_member_impact(
        Warehouse(spark, data_dir, root).read(FACT_SALES)
    )


def check_primary_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Find duplicate primary keys in each dimension."""
    return checks.check_primary_keys(
        *Warehouse(spark, data_dir, root).read_all(*DIMENSIONS)
    )


def reconcile_layers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile silver with gold to show the rows and revenue lost when building the fact table."""
    warehouse = Warehouse(spark, data_dir, root)
    orders = warehouse.stored(ORDERS_CLEAN)
    related_tables = warehouse.read_all(PRODUCTS_CLEAN, USERS_CLEAN, FACT_SALES)
    return checks.reconcile_layers(orders, *related_tables)


def find_orphans(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List product and customer IDs referenced by cleaned orders but missing from their feeds."""
    return orphans.find_orphans(*Warehouse(spark, data_dir, root).read_all(*SILVER))


def flag_price_outliers(
    spark: SparkSession, data_dir: str, root: str | None = None, factor: float = 4.0
) -> DataFrame:
    """Find cleaned order lines whose price is an outlier relative to the product's median."""
    orders = Warehouse(spark, data_dir, root).stored(ORDERS_CLEAN)
    return suspects.flag_price_outliers(orders, factor)


def suggest_country_aliases(
    spark: SparkSession, data_dir: str, root: str | None = None, max_distance: int = 2
) -> DataFrame:
    """Suggest alias table entries for unmapped country spellings."""
    feeds = Warehouse(spark, data_dir, root).read_all(ORDERS_RAW, COUNTRY_ALIASES)
    return suspects.suggest_country_aliases(*feeds, max_distance)
