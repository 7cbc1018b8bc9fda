"""A second, reconciled star schema with no dropped or duplicated sales, and its six reports.

The fact table retains every silver order line and each dimension has one row per key, so report
totals match the cleaned orders. This is validated before any report is published.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.model import DIM_DATE, DIM_PRODUCT, FACT_SALES_LOSSLESS, KEYED_CUSTOMERS
from tillhouse.operators import changes, checks, star
from tillhouse.operators.summaries import union_labeled
from tillhouse.plans import REPORT_DATE
from tillhouse.plans.reports import publish_all
from tillhouse.plans.warehouse import SILVER, Warehouse
from tillhouse.session import run_concurrently

RECONCILED_DATES = replace(DIM_DATE, name="dim_date_reconciled")
RECONCILED_PRODUCTS = replace(DIM_PRODUCT, name="dim_product_reconciled")

# SQL expressions for each report's item, label, amount and tally summary columns.
_REPORT_SUMMARY_EXPRS = {
    "revenue_by_country": ("country", "NULL", "revenue", "NULL"),
    "top_products": ("product_id", "title", "revenue", "quantity"),
    "monthly_trend": ("year * 100 + month", "NULL", "revenue", "order_count"),
    "average_basket": ("country", "NULL", "avg_basket", "NULL"),
    "top_customers": ("customer_id", "lastname", "revenue", "NULL"),
    "orphan_impact": ("category", "NULL", "revenue", "line_count"),
}
_REPORT_SUMMARY_FIELDS = {
    "item": "string",
    "label": "string",
    "amount": "double",
    "tally": "bigint",
}


def publish_reconciled(
    warehouse: Warehouse, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Write and validate the star schema, then export reports for ``as_of`` (default: today)."""
    lake = warehouse.lake
    orders, products, customers = warehouse.stored_all(*SILVER)
    tables = {
        FACT_SALES_LOSSLESS: star.build_fact_sales(
            orders, products, customers, dedup=False
        ),
        RECONCILED_PRODUCTS: changes.build_keyed_product_dimension(products),
        KEYED_CUSTOMERS: star.build_keyed_customer_dimension(customers),
        RECONCILED_DATES: star.build_dim_date(orders),
    }
    fact, *dimensions = run_concurrently(
        lake.spark, lambda item: lake.replace(*item), tables.items()
    )
    checks.require_same_sales(orders, fact)
    for dimension, key in zip(dimensions, ("product_id", "customer_id", "date_id")):
        checks.require_unique_key(dimension, key)
    return publish_all(
        lake, as_of, (FACT_SALES_LOSSLESS, RECONCILED_PRODUCTS, KEYED_CUSTOMERS)
    )


def publish_reconciled_reports(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Publish the six reconciled reports and return their rows in a common schema."""

    def normalize_report(name: str, df: DataFrame) -> DataFrame:
        fields = zip(_REPORT_SUMMARY_EXPRS[name], _REPORT_SUMMARY_FIELDS.items())
        return df.select(
            *(F.expr(sql).cast(dtype).alias(alias) for sql, (alias, dtype) in fields)
        )

    published = publish_reconciled(Warehouse(spark, data_dir, root), as_of).items()
    return union_labeled(
        "report", {name: normalize_report(name, df) for name, df in published}
    )
