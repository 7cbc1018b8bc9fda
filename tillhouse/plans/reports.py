"""The six business reports. Each is exported to ``<root>/results/<report>`` as CSV."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key
from tillhouse.functions.sales import months_before
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, Table
from tillhouse.operators import reports
from tillhouse.operators.summaries import union_labeled
from tillhouse.plans import REPORT_DATE
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.exports import export_csv, read_export, write_export
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize

TRAILING_MONTHS = 3


class SummedFact(NamedTuple):
    """Subtotals for the additive reports, and the fact table files they were computed from."""

    files: set[str]
    recent_days: DataFrame
    products: DataFrame
    customers: DataFrame
    orphan_classes: DataFrame
    repeated_ids: dict[str, DataFrame]


def export_path(root: str, report: str) -> str:
    return f"{root}/results/{report}"


def _publish(
    warehouse: Warehouse,
    report: Callable[..., DataFrame],
    *dimensions: Table,
    **report_kwargs,
) -> DataFrame:
    df = report(*warehouse.read_all(FACT_SALES, *dimensions), **report_kwargs)
    return export_csv(df, export_path(warehouse.lake.root, report.__name__))


def _read_trailing_months(lake: Lake, fact: Table, as_of: date | None) -> DataFrame:
    return lake.read_since(fact, month_key(months_before(TRAILING_MONTHS, as_of)))


def preaggregate_fact(lake: Lake, as_of: date | None = None) -> SummedFact:
    """Pre-aggregate the stored fact table once, for runs that append and publish repeatedly.

    The subtotals stay valid while ``as_of`` and the product and customer dimensions are unchanged.
    """
    fact, products, customers = map(lake.read, (FACT_SALES, DIM_PRODUCT, DIM_CUSTOMER))
    duplicate_ids = reports.repeated_ids(customers, products)
    subtotals = [
        reports.compute_subtotals(
            _read_trailing_months(lake, FACT_SALES, as_of), "date_id", "country"
        ),
        reports.compute_subtotals(fact, "product_id").drop("lines"),
        reports.compute_subtotals(fact, "customer_id").drop("lines"),
        reports.compute_subtotals(
            reports.classify_sales(fact, duplicate_ids), "category"
        ),
    ]
    materialized = run_concurrently(lake.spark, materialize, subtotals)
    return SummedFact(set(fact.inputFiles()), *materialized, duplicate_ids)


def publish_all(
    lake: Lake,
    as_of: date | None = None,
    star_tables: tuple[Table, Table, Table] = (FACT_SALES, DIM_PRODUCT, DIM_CUSTOMER),
    summed: SummedFact | None = None,
) -> dict[str, DataFrame]:
    """Export the six reports from a stored fact table and its product and customer dimensions.

    Given subtotals in ``summed``, four reports read only the files added since pre-aggregation. The
    other two need the full table because distinct invoice counts are not additive.
    """
    fact, products, customers = map(lake.read, star_tables)
    if summed is None:
        by_product = by_customer = by_orphan_class = fact
        recent_sales = _read_trailing_months(lake, star_tables[0], as_of)
    else:
        new_lines = lake.read_added(star_tables[0], summed.files)
        recent_sales = reports.append_lines_to_subtotals(summed.recent_days, new_lines)
        by_product = reports.append_lines_to_subtotals(summed.products, new_lines)
        by_customer = reports.append_lines_to_subtotals(summed.customers, new_lines)
        classified_lines = reports.classify_sales(new_lines, summed.repeated_ids)
        by_orphan_class = reports.append_lines_to_subtotals(
            summed.orphan_classes, classified_lines
        )
    report_fns = [
        partial(reports.revenue_by_country, recent_sales, TRAILING_MONTHS, as_of),
        partial(reports.top_products, by_product, products),
        partial(reports.monthly_trend, fact),
        partial(reports.average_basket, fact),
        partial(reports.top_customers, by_customer, customers),
        partial(reports.orphan_impact, by_orphan_class, customers, products),
    ]

    def export_report(report_fn: partial) -> tuple[str, DataFrame]:
        name = report_fn.func.__name__
        return name, export_csv(report_fn(), export_path(lake.root, name))

    return dict(run_concurrently(lake.spark, export_report, report_fns))


def republish_reports(
    lake: Lake, published: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Re-export the reports returned by ``publish_all`` without recomputing them."""
    for name, df in published.items():
        write_export(df, export_path(lake.root, name))
    return published


def revenue_by_country(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
    months: int = TRAILING_MONTHS,
) -> DataFrame:
    """Report net revenue for the trailing months, per delivery country and in total."""
    warehouse = Warehouse(spark, data_dir, root)
    recent_sales = warehouse.read(FACT_SALES, month_key(months_before(months, as_of)))
    report = reports.revenue_by_country(recent_sales, months, as_of)
    return export_csv(report, export_path(warehouse.lake.root, "revenue_by_country"))


def top_products(
    spark: SparkSession, data_dir: str, root: str | None = None, k: int = 10
) -> DataFrame:
    """Report the top k products by revenue and the top k by units sold."""
    return _publish(
        Warehouse(spark, data_dir, root), reports.top_products, DIM_PRODUCT, k=k
    )


def monthly_trend(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report monthly revenue and order count, with the month-over-month change."""
    return _publish(Warehouse(spark, data_dir, root), reports.monthly_trend)


def average_basket(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report the average order value per delivery country."""
    return _publish(Warehouse(spark, data_dir, root), reports.average_basket)


def top_customers(
    spark: SparkSession, data_dir: str, root: str | None = None, k: int = 5
) -> DataFrame:
    """Report the top k customers by lifetime net revenue."""
    return _publish(
        Warehouse(spark, data_dir, root), reports.top_customers, DIM_CUSTOMER, k=k
    )


def orphan_impact(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report the order lines, units and revenue attributed to unknown customers or products."""
    warehouse = Warehouse(spark, data_dir, root)
    report = reports.orphan_impact(
        *warehouse.read_all(FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT)
    )
    return export_csv(report, export_path(warehouse.lake.root, "orphan_impact"))


def export_reports(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Export all six reports from one stored star schema, then read and summarize the files."""
    warehouse = Warehouse(spark, data_dir, root)
    warehouse.stored_all(FACT_SALES, DIM_PRODUCT, DIM_CUSTOMER)

    def summarize_export(name: str, report: DataFrame) -> DataFrame:
        exported_df = read_export(
            spark, export_path(warehouse.lake.root, name), report.schema
        )
        amount_col = "revenue" if "revenue" in report.columns else "avg_basket"
        return exported_df.agg(
            F.count("*").alias("row_count"), F.sum(amount_col).alias("amount")
        )

    published = publish_all(warehouse.lake, as_of).items()
    return union_labeled(
        "report", {name: summarize_export(name, df) for name, df in published}
    )
