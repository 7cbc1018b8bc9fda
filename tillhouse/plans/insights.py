"""Analytics jobs on the star schema, in addition to the six standard reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import DIM_PRODUCT, FACT_SALES, PRODUCTS_CLEAN, USERS_RAW
from tillhouse.operators import (
    baskets,
    customers,
    products,
    returns,
    trailing,
    variance,
)
from tillhouse.plans import REPORT_DATE
from tillhouse.plans.partners import product_partners
from tillhouse.plans.warehouse import Warehouse


def category_brand_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Roll up sales by category and brand, with category subtotals and a grand total."""
    tables = Warehouse(spark, data_dir, root).fact_with(DIM_PRODUCT)
    return products.category_brand_rollup(*tables)


def top_products_by_country(
    spark: SparkSession, data_dir: str, root: str | None = None, k: int = 10
) -> DataFrame:
    """Return the top k products by revenue for each delivery country and month."""
    return products.top_products_by_country(
        Warehouse(spark, data_dir, root).read(FACT_SALES), k
    )


def rolling_revenue_by_country(
    spark: SparkSession, data_dir: str, root: str | None = None, months: int = 3
) -> DataFrame:
    """Compute rolling revenue and active customers per country for each day with sales."""
    fact = Warehouse(spark, data_dir, root).read(FACT_SALES)
    return trailing.rolling_revenue_by_country(fact, months)


def product_return_rates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute units sold, units returned and the return rate for each product."""
    return returns.product_return_rates(
        Warehouse(spark, data_dir, root).read(FACT_SALES)
    )


def match_returns_to_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match each return line to the customer's latest purchase of that product."""
    return returns.match_returns_to_sales(
        Warehouse(spark, data_dir, root).stored(FACT_SALES)
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rank all products by revenue and assign ABC classes by cumulative revenue share."""
    return products.product_abc_classes(
        Warehouse(spark, data_dir, root).read(FACT_SALES)
    )


def price_realization(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compare each product's realized price with its catalog and discounted prices."""
    tables = Warehouse(spark, data_dir, root).fact_with(DIM_PRODUCT)
    return products.price_realization(*tables)


def stock_cover(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
    days: int = 90,
) -> DataFrame:
    """Estimate each product's days of stock cover from its recent sales rate."""
    tables = Warehouse(spark, data_dir, root).read_all(FACT_SALES, PRODUCTS_CLEAN)
    return products.stock_cover(*tables, as_of, days)


def customer_rfm(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Compute RFM scores (1 to 5) for each known customer active in the past year."""
    return customers.customer_rfm(
        Warehouse(spark, data_dir, root).read(FACT_SALES), as_of
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Compute customer retention for cohorts defined by month of first purchase."""
    return customers.cohort_retention(Warehouse(spark, data_dir, root).read(FACT_SALES))


def link_duplicate_customers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Group duplicate accounts that are transitively linked by a shared email or phone number."""
    return customers.link_duplicate_customers(
        Warehouse(spark, data_dir, root).read(USERS_RAW)
    )


def products_bought_together(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    k: int = 5,
    min_count: int = 3,
) -> DataFrame:
    """For each product, return the k products that most often appear on the same invoice."""
    return product_partners(Warehouse(spark, data_dir, root), k, min_count)


def frequent_product_sets(
    spark: SparkSession, data_dir: str, root: str | None = None, min_count: int = 20
) -> DataFrame:
    """Mine frequent itemsets of any size from products ordered together."""
    fact = Warehouse(spark, data_dir, root).read(FACT_SALES)
    return baskets.frequent_product_sets(fact, min_count)


def explain_revenue_change(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Decompose each month's revenue change into volume, price, assortment and return effects."""
    return variance.explain_revenue_change(
        Warehouse(spark, data_dir, root).read(FACT_SALES)
    )
