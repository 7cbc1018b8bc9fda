"""ML jobs that fit a model and return predictions for each customer, product or sale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning import (
    categories,
    demand,
    recommendations,
    return_risk,
    segments,
    unusual_invoices,
)
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, PRODUCTS_RAW
from tillhouse.operators.customers import customer_activity
from tillhouse.plans import REPORT_DATE
from tillhouse.plans.partners import product_partners
from tillhouse.plans.warehouse import Warehouse


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Cluster customers into five segments by recency, order count and revenue."""
    fact = Warehouse(spark, data_dir, root).read(FACT_SALES)
    return segments.segment_customers(customer_activity(fact, as_of))


def forecast_product_demand(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: date = date(2026, 6, 2),
) -> DataFrame:
    """Return forecast and actual units per product for the four weeks after ``cutoff``."""
    return demand.forecast_product_demand(
        Warehouse(spark, data_dir, root).read(FACT_SALES), cutoff
    )


def predict_returns(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    first_day: date = date(2026, 4, 1),
    last_day: date = date(2026, 5, 31),
) -> DataFrame:
    """Train on past returns and predict the return probability of each purchase in a date range."""
    tables = Warehouse(spark, data_dir, root).fact_with(DIM_PRODUCT)
    return return_risk.predict_returns(*tables, first_day, last_day)


def classify_product_category(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Predict categories from catalog text to impute missing ones and find mislabeled products."""
    return categories.classify_product_category(
        Warehouse(spark, data_dir, root).read(PRODUCTS_RAW)
    )


def recommend_products(
    spark: SparkSession, data_dir: str, root: str | None = None, k: int = 10
) -> DataFrame:
    """Recommend the k products each known customer is most likely to buy next."""
    warehouse = Warehouse(spark, data_dir, root)
    fact = warehouse.stored(FACT_SALES)
    dimensions = warehouse.read_all(DIM_PRODUCT, DIM_CUSTOMER)
    return recommendations.recommend_products(
        fact, *dimensions, k, product_partners(warehouse)
    )


def detect_unusual_invoices(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    max_distance: float = 7.0,
) -> DataFrame:
    """Fit an anomaly detection model on invoice features and flag multivariate outliers."""
    tables = Warehouse(spark, data_dir, root).fact_with(DIM_PRODUCT)
    return unusual_invoices.detect_unusual_invoices(*tables, max_distance)
