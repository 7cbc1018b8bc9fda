"""Tests for the six reports and their CSV exports."""

import csv
from datetime import date

import pytest

from tests.support import (
    data_files,
    create_df,
    get_physical_plan,
    collect_rows,
    make_sale,
    collect_column,
)
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from tillhouse.operators import checks, reports
from tillhouse.plans import reports as report_jobs
from tillhouse.sources.exports import export_csv, read_export


def read_csv_records(export_dir) -> list[list[str]]:
    (path,) = data_files(export_dir)
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_trailing_window_has_inclusive_start_and_no_upper_bound(spark):
    sales = [
        make_sale(date_id=20260227, country="DE"),
        make_sale(date_id=20260228, country="FR", quantity=3),
        make_sale(date_id=20990615, country="IT", quantity=-1),
    ]
    report_df = reports.revenue_by_country(
        create_df(spark, FACT_SALES, sales), as_of=date(2026, 5, 31)
    )
    assert collect_rows(report_df) == [("FR", 30.0), (None, 20.0), ("IT", -10.0)]


def test_window_without_sales_returns_only_total_row(spark):
    report_df = reports.revenue_by_country(
        create_df(spark, FACT_SALES, [make_sale(date_id=19700101)])
    )
    assert collect_rows(report_df) == [(None, None)]


def test_revenue_by_country_pushes_down_date_filter_and_prunes_columns(built):
    plan = get_physical_plan(
        reports.revenue_by_country(built.read(FACT_SALES), as_of=date(2026, 6, 30))
    )
    assert "GreaterThanOrEqual(date_id,20260330)" in plan
    assert "ReadSchema: struct<date_id:int,country:string,line_amount:double>" in plan


def test_tied_products_share_rank_and_top_k_keeps_lowest_ids(spark):
    fact_df = create_df(
        spark, FACT_SALES, [make_sale(product_id=product) for product in range(-1, 11)]
    )
    products_df = create_df(
        spark, DIM_PRODUCT, [(product, "Lamp") for product in range(-1, 11)]
    )
    ranks = collect_rows(
        reports.top_products(fact_df, products_df), "product_id", "revenue_rank"
    )
    assert ranks == [(product, 1) for product in range(10)]


def test_product_in_only_one_ranking_has_nulls_for_the_other(spark):
    fact_df = create_df(
        spark,
        FACT_SALES,
        [make_sale(unit_price=99.0), make_sale(product_id=2, quantity=5)],
    )
    products_df = create_df(spark, DIM_PRODUCT, [(1, "Lamp"), (2, "Bulb")])
    assert collect_rows(reports.top_products(fact_df, products_df, k=1)) == [
        (1, "Lamp", 1, 99.0, None, None),
        (2, "Bulb", None, None, 1, 5),
    ]


def test_monthly_trend_compares_against_previous_month_with_sales(spark):
    sales = [
        make_sale(date_id=20251201, invoiceno=None),
        make_sale(date_id=20260401, invoiceno=""),
        make_sale(date_id=20260402, invoiceno="C1", quantity=-1),
        make_sale(date_id=20260601, quantity=2),
    ]
    assert collect_rows(reports.monthly_trend(create_df(spark, FACT_SALES, sales))) == [
        (2025, 12, 10.0, 0, None, None),
        (2026, 4, 0.0, 2, -10.0, -100.0),
        (2026, 6, 20.0, 1, 20.0, None),
    ]


def test_average_basket_groups_by_invoice_and_country(spark):
    sales = [
        *(
            make_sale(invoiceno=invoice_no)
            for invoice_no in ("1", "1", "1", None, None, "")
        ),
        make_sale(invoiceno="1", country="UNKNOWN", quantity=7),
    ]
    report_df = reports.average_basket(create_df(spark, FACT_SALES, sales))
    assert collect_rows(report_df) == [("UNKNOWN", 70.0), ("FR", 20.0)]


def test_top_customers_counts_sales_once_per_matching_dimension_row(spark):
    fact_df = create_df(
        spark, FACT_SALES, [make_sale(customer_id=customer) for customer in (1, 2, -1)]
    )
    customer_rows = [
        (1, None, "A"),
        (1, "Bo", "A"),
        (2, "Cy", "B", "x"),
        (2, "Cy", "B", "y"),
        (-1,),
    ]
    assert collect_rows(
        reports.top_customers(fact_df, create_df(spark, DIM_CUSTOMER, customer_rows))
    ) == [
        (2, "Cy", "B", 20.0),
        (1, "Bo", "A", 10.0),
        (1, None, "A", 10.0),
    ]


def test_orphan_classes_are_mutually_exclusive_and_omitted_when_empty(
    spark, either_join
):
    sales = [
        make_sale(quantity=3),
        make_sale(customer_id=-1, product_id=-1),
        make_sale(product_id=-1, quantity=2),
    ]
    customers_df = create_df(spark, DIM_CUSTOMER, [(1,), (-1,)])
    products_df = create_df(spark, DIM_PRODUCT, [(1, "Lamp"), (1, "Light"), (-1, "?")])
    assert collect_rows(
        reports.orphan_impact(
            create_df(spark, FACT_SALES, sales), customers_df, products_df
        )
    ) == [
        ("Ligne valide", 2, 6, 60.0, 66.7),
        ("Produit absent", 1, 2, 20.0, 22.2),
        ("Client et produit absents", 1, 1, 10.0, 11.1),
    ]


def test_monthly_revenue_reconciles_with_control_total(built):
    fact_df = built.read(FACT_SALES)
    (total,) = collect_column(checks.check_total_revenue(fact_df), "measured")
    assert sum(
        collect_column(reports.monthly_trend(fact_df), "revenue")
    ) == pytest.approx(total, abs=0.01)


def test_csv_export_round_trips_special_characters(spark, tmp_path):
    titles = ['a "b", c', "two\nlines", " padded ", "back\\slash\\", "Été 🎁", None]
    report_df = create_df(spark, "place int, title string", list(enumerate(titles)))
    export_csv(report_df.limit(1), str(tmp_path))
    export_csv(report_df.repartition(3).orderBy("place"), str(tmp_path))
    expected_records = [[str(i), title or ""] for i, title in enumerate(titles)]
    assert read_csv_records(tmp_path) == [["place", "title"], *expected_records]
    assert collect_rows(read_export(spark, str(tmp_path), report_df.schema)) == list(
        enumerate(titles)
    )


def test_report_job_export_preserves_row_order(spark, small_dir, lake):
    revenues = collect_column(
        report_jobs.revenue_by_country(spark, small_dir, lake.root), "revenue"
    )
    header, *records = read_csv_records(f"{lake.root}/results/revenue_by_country")
    assert header == ["country", "revenue"]
    assert (
        [float(revenue) for _, revenue in records]
        == revenues
        == sorted(revenues, reverse=True)
    )
