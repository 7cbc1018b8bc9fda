"""Test that the data quality checks detect bad data, not just that they pass on clean data."""

from datetime import date

import pytest

from tests.support import (
    assert_rows_equal,
    data_files,
    create_df,
    make_order,
    collect_rows,
    make_sale,
)
from tillhouse.model import (
    COUNTRY_ALIASES,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    ORDERS_CLEAN,
    ORDERS_RAW,
)
from tillhouse.operators import checks, suspects
from tillhouse.plans.quality import check_residual_anomalies, run_quality_checks


def make_dated_sale(**changes) -> dict:
    return make_sale(**{"invoice_date": date(2026, 5, 3), **changes})


def test_all_zero_tolerance_checks_fail_on_corrupted_lake(spark, odd_dir, lake):
    invalid_rows = [
        make_dated_sale(unit_price=0.0),
        make_dated_sale(unit_price=-1.0),
        make_dated_sale(invoice_date=None),
        make_dated_sale() | {"quantity": None},
        make_dated_sale(invoiceno="C1"),
    ]
    lake.replace(ORDERS_CLEAN, create_df(spark, ORDERS_CLEAN, invalid_rows))
    lake.replace(DIM_DATE, create_df(spark, DIM_DATE, [(20260503,), (20260503,)]))
    files_before = data_files(lake.root)

    check_results = dict(
        collect_rows(
            run_quality_checks(spark, odd_dir, lake.root), "check_name", "passed"
        )
    )
    assert len(check_results) == 16
    assert {name for name, passed in check_results.items() if passed is False} == {
        *checks.ZERO_TOLERANCE_CHECKS
    }
    assert files_before.items() <= data_files(lake.root).items()


def test_table_without_success_marker_is_checked_and_not_rebuilt(spark, odd_dir, lake):
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    invalid_df = create_df(spark, ORDERS_CLEAN, [make_dated_sale(unit_price=0.0)])
    invalid_df.write.options(**no_marker_options).parquet(lake.path(ORDERS_CLEAN))
    files_before = data_files(lake.path(ORDERS_CLEAN))

    assert ("zero_price", 1.0, False) in collect_rows(
        run_quality_checks(spark, odd_dir, lake.root)
    )
    anomalies_df = check_residual_anomalies(spark, odd_dir, lake.root)
    assert collect_rows(anomalies_df) != collect_rows(
        check_residual_anomalies(spark, odd_dir)
    )
    assert data_files(lake.path(ORDERS_CLEAN)) == files_before


@pytest.mark.parametrize("keys", [[1, 2, 2], [1, None]])
def test_duplicate_or_null_key_raises(spark, keys):
    with pytest.raises(checks.ReconciliationError, match="is no key"):
        checks.require_unique_key(create_df(spark, "id bigint", zip(keys)), "id")


def test_row_with_two_unknown_members_counts_toward_both_dimensions(spark):
    fact_df = create_df(
        spark,
        FACT_SALES,
        [make_sale(), make_sale(product_id=-1, customer_id=-1, quantity=2)],
    )
    impact_df = checks.check_unknown_member_impact(fact_df)
    assert collect_rows(impact_df) == [
        ("product_id", 1, 20.0, 2),
        ("customer_id", 1, 20.0, 2),
    ]


def test_missing_join_keys_drop_rows_and_duplicate_keys_fan_out(spark):
    fact_df = create_df(
        spark, FACT_SALES, [make_sale(), make_sale(date_id=20260504, quantity=2)]
    )
    dimensions = [
        create_df(spark, DIM_DATE, [(20260503,)]),
        create_df(spark, DIM_PRODUCT, [(1,), (1,), (1,), (None,), (None,)]),
        create_df(spark, DIM_CUSTOMER, [(1,)]),
    ]
    assert collect_rows(checks.check_fact_joins(fact_df, *dimensions)) == [
        ("date_id", 1, 20.0, 0, 0.0),
        ("product_id", 0, 0.0, 4, 60.0),
        ("customer_id", 0, 0.0, 0, 0.0),
    ]
    expected_duplicates = [("dim_product", 1, 3), ("dim_product", None, 2)]
    assert_rows_equal(checks.check_primary_keys(*dimensions), expected_duplicates)


@pytest.mark.parametrize(
    "sales", [[make_sale(quantity=2)], [make_sale(), make_sale(unit_price=10.01)]]
)
def test_reconciliation_fails_on_missing_row_or_one_cent_mismatch(spark, sales):
    silver_df = create_df(spark, ORDERS_CLEAN, [make_dated_sale(), make_dated_sale()])
    with pytest.raises(checks.ReconciliationError):
        checks.require_same_sales(silver_df, create_df(spark, FACT_SALES, sales))


def test_reconciliation_tolerates_amount_overflow(spark):
    rows = [
        make_dated_sale(quantity=quantity, unit_price=1e308) for quantity in (2, -2)
    ]
    checks.require_same_sales(
        create_df(spark, ORDERS_CLEAN, rows), create_df(spark, FACT_SALES, rows)
    )


def test_price_outliers_use_strict_thresholds_around_lower_median(spark):
    prices = [0.99, 1.0, 4.0, 5.0, 16.0, 16.01]
    ignored_rows = [
        make_dated_sale(unit_price=-99.0),
        make_dated_sale(product_id=None),
        make_dated_sale(product_id=2, unit_price=1e9),
    ]
    silver_df = create_df(
        spark,
        ORDERS_CLEAN,
        [make_dated_sale(unit_price=price) for price in prices] + ignored_rows,
    )
    assert_rows_equal(
        suspects.flag_price_outliers(silver_df).select(
            "unit_price", "median_price", "direction"
        ),
        [(0.99, 4.0, "low"), (16.01, 4.0, "high")],
    )


def test_suggests_nearest_alias_within_max_edit_distance(spark, aliases):
    spellings = ["Spian", " spian", "Itali", "Atlantis", "France", "", None]
    orders_df = create_df(
        spark, ORDERS_RAW, [make_order(country=spelling) for spelling in spellings]
    )
    assert_rows_equal(
        suspects.suggest_country_aliases(orders_df, aliases),
        [
            ("SPIAN", 2, "SPAIN", "ES", 2),
            ("ITALI", 1, "ITALIE", "IT", 1),
            ("ATLANTIS", 1, None, None, None),
        ],
    )


def test_alias_suggestions_handle_large_lookup_table(spark, no_broadcast):
    aliases_df = create_df(
        spark, COUNTRY_ALIASES, [(f"LAND {i}", "XX") for i in range(10_001)]
    )
    orders_df = create_df(
        spark,
        ORDERS_RAW,
        [make_order(country="Lant 10000"), make_order(country="land 7")],
    )
    expected = [("LANT 10000", 1, "LAND 10000", "XX", 1)]
    assert_rows_equal(suspects.suggest_country_aliases(orders_df, aliases_df), expected)
