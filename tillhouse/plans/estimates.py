"""Approximate aggregation jobs that trade a small, bounded error for a much smaller shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import FACT_SALES, ORDERS_RAW, Table
from tillhouse.operators import sketches
from tillhouse.plans.warehouse import Warehouse

MONTHLY_SKETCHES = Table(
    "gold",
    "monthly_sketches",
    {
        "month_id": "int",
        "line_count": "bigint",
        "orders": "binary",
        "customers": "binary",
    },
)


def approx_monthly_distincts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write monthly HLL sketches and use them to estimate distinct orders and customers."""
    warehouse = Warehouse(spark, data_dir, root)
    monthly_sketches = sketches.monthly_sketches(warehouse.read(FACT_SALES))
    return sketches.approx_monthly_distincts(
        warehouse.lake.replace(MONTHLY_SKETCHES, monthly_sketches)
    )


def approx_basket_quantiles(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate the median and the upper quantiles of order value per country."""
    return sketches.approx_basket_quantiles(
        Warehouse(spark, data_dir, root).read(FACT_SALES)
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, root: str | None = None, share: float = 0.01
) -> DataFrame:
    """Find the most frequent product and customer ids in the raw orders."""
    return sketches.approx_frequent_keys(
        Warehouse(spark, data_dir, root).read(ORDERS_RAW), share
    )


def approx_column_cardinality(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate the number of distinct values in every raw order column."""
    return sketches.approx_column_cardinality(
        Warehouse(spark, data_dir, root).read(ORDERS_RAW)
    )
