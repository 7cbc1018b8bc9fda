"""Tests for loading new and repaired order lines into the reporting tables."""

from datetime import date
from pathlib import Path

import pytest

from tests import odd_shop
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_files,
    create_df,
    make_order,
    collect_rows,
    count_input_rows,
    make_sale,
)
from tillhouse.definitions import build_table_sql
from tillhouse.model import (
    DIM_DATE,
    FACT_SALES,
    ORDERS_CLEAN,
    ORDERS_RAW,
    REJECTED_ORDERS,
)
from tillhouse.operators import checks, star
from tillhouse.plans import daily, reconciled, reports
from tillhouse.plans.refresh import refresh
from tillhouse.plans.warehouse import RECIPES, Warehouse
from tillhouse.sources.lake import Lake

AS_OF = date(2026, 6, 30)
HISTORY = [
    make_order(),
    make_order(productid="998"),
    make_order(invoiceno="old", invoicedate="2026-01-05"),
]


def shop(spark, base_dir: Path, orders: list[dict]) -> Warehouse:
    feeds_dir = odd_shop.write_feeds(
        base_dir, odd_shop.generate_feeds() | {ORDERS_RAW: orders}
    )
    return Warehouse(spark, feeds_dir, str(base_dir / "lake"))


def test_daily_load_retried_after_failure_matches_full_refresh(
    spark, tmp_path, monkeypatch
):
    def fail_on_fact_append(lake, table, df, original_append=Lake.append):
        if table == FACT_SALES:
            raise OSError("stopped on purpose")
        original_append(lake, table, df)

    new_orders = [
        make_order(),
        make_order(productid="999"),
        make_order(invoiceno=None, invoicedate="1970-01-01"),
    ]
    daily_warehouse = shop(spark, tmp_path / "a", HISTORY)
    full_warehouse = shop(spark, tmp_path / "b", HISTORY + new_orders)
    refresh(daily_warehouse)
    refresh(full_warehouse)
    files_before = data_files(daily_warehouse.lake.root)
    batch_df = create_df(spark, ORDERS_RAW, new_orders)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Lake, "append", fail_on_fact_append)
        daily.run_daily_load(daily_warehouse, batch_df, AS_OF)

    published = daily.run_daily_load(daily_warehouse, batch_df, AS_OF)
    assert files_before.items() < data_files(daily_warehouse.lake.root).items()
    for table in (ORDERS_CLEAN, DIM_DATE, FACT_SALES):
        assert_rows_equal(spark.table(table.name), full_warehouse.read(table))
    for name, expected_df in reports.publish_all(full_warehouse.lake, AS_OF).items():
        assert_rows_equal(published[name], expected_df)

    for path in data_files(f"{daily_warehouse.path(FACT_SALES)}/month_id=202601"):
        Path(path).write_bytes(b"damaged on purpose")
    recent_revenue_df = reports.revenue_by_country(
        spark, str(tmp_path / "a"), daily_warehouse.lake.root
    )
    assert_rows_equal(recent_revenue_df, published["revenue_by_country"])


def test_only_invoice_counts_rescan_history_for_each_new_day(spark, tmp_path):
    history = [
        make_order(quantity=str(quantity), invoicedate="2026-01-05")
        for quantity in range(5000)
    ]
    new_orders = [
        make_order(invoiceno=day, ingestion_date=f"2026-06-0{day}") for day in "123"
    ]
    root = shop(spark, tmp_path / "shop", history + new_orders).lake.root
    feeds_dir = str(tmp_path / "shop")

    def advance_and_verify():
        progress_df = daily.advance_lake_by_day(spark, feeds_dir, root)
        assert_matches_sql(progress_df, feeds_dir, build_table_sql("daily_progress"))

    # Expected scans: six of the feed, four of silver, and four of the fact table plus two per new day.
    assert (
        len(history) < count_input_rows(spark, advance_and_verify) < 21 * len(history)
    )


def test_preaggregated_history_produces_same_exports_as_line_level_data(
    spark, tmp_path, either_join
):
    def read_exports():
        paths = map(Path, data_files(f"{lake.root}/results"))
        return {path.parent.name: path.read_text() for path in paths}

    def make_large_orders(price_prefixes):
        prices = (f"{prefix}7654.3217" for prefix in price_prefixes)
        return [make_order(quantity="9973", unitprice=price) for price in prices]

    orders_with_nulls = [make_order(**{name: None}) for name in ORDERS_RAW.columns]
    feeds = odd_shop.generate_feeds() | {
        ORDERS_RAW: HISTORY + orders_with_nulls + make_large_orders(range(9))
    }
    feeds = odd_shop.write_feeds(tmp_path / "shop", feeds)
    warehouse = Warehouse(spark, feeds, str(tmp_path / "the lake"))
    refresh(warehouse)
    lake = warehouse.lake
    preaggregated = reports.preaggregate_fact(warehouse.lake, AS_OF)
    late_orders = [row | {"invoicedate": "2026-01-05"} for row in orders_with_nulls]
    batch_df = create_df(
        spark,
        ORDERS_RAW,
        2 * (orders_with_nulls + late_orders + make_large_orders(range(7, 12))),
    )
    published = daily.run_daily_load(warehouse, batch_df, AS_OF, preaggregated)

    first_run_files = data_files(f"{lake.root}/results")
    assert (
        daily.run_daily_load(warehouse, batch_df, AS_OF, preaggregated, published)
        is published
    )
    assert not first_run_files.keys() & data_files(f"{lake.root}/results").keys()
    preaggregated_exports = read_exports()
    reports.publish_all(lake, AS_OF)
    assert len(preaggregated_exports) == 6 and preaggregated_exports == read_exports()


def test_read_added_returns_appended_rows_and_fails_after_rewrite(spark, lake):
    old_df, new_df = (
        create_df(spark, FACT_SALES, [make_sale(quantity=quantity)])
        for quantity in (1, 2)
    )
    lake.replace(FACT_SALES, old_df)
    files_before = lake.data_files(FACT_SALES)
    assert_rows_equal(lake.read_added(FACT_SALES, files_before), [])
    lake.append(FACT_SALES, new_df)
    assert_rows_equal(lake.read_added(FACT_SALES, files_before), new_df)
    lake.replace(FACT_SALES, old_df)
    with pytest.raises(ValueError, match="rewritten"):
        lake.read_added(FACT_SALES, files_before)


def test_append_fails_on_recipe_version_mismatch(spark, tmp_path):
    warehouse = shop(spark, tmp_path / "shop", HISTORY)
    lines_df = warehouse.build(ORDERS_CLEAN)
    warehouse.recipes[ORDERS_CLEAN] = RECIPES[ORDERS_CLEAN]._replace(version="2")
    with pytest.raises(ValueError, match="other rules"):
        daily.append_clean_lines(warehouse, lines_df)


def test_repaired_rows_move_from_quarantine_to_silver_exactly_once(spark, tmp_path):
    # Synthetic rows that are deliberately malformed.
    duplicates = [make_order(quantity=" 2 pcs "), make_order(unitprice="5.00 €")]
    duplicates.append(make_order(invoicedate="2026/5/3 9:00"))
    new_orders = [make_order(quantity="3.0", invoicedate=" 3/5/2026 10:00")] * 2
    unrecoverable = [make_order(quantity="2.0.0"), make_order(quantity="2 PCS")]
    unrecoverable.append(make_order(quantity=" 2.0", unitprice="0"))
    warehouse = shop(
        spark,
        tmp_path / "shop",
        [make_order(), *duplicates, *new_orders, *unrecoverable],
    )
    warehouse.stored(FACT_SALES)
    lake = warehouse.lake

    recovered_df = daily.recover_quarantined_orders(
        spark, str(tmp_path / "shop"), lake.root
    )
    assert_rows_equal(
        recovered_df["quantity", "source_rows", "is_new"], [(2, 3, False), (3, 2, True)]
    )
    for table in (ORDERS_CLEAN, FACT_SALES):
        assert_rows_equal(lake.read(table).select("quantity"), [(2,), (3,)])
    assert_rows_equal(
        lake.read(REJECTED_ORDERS),
        [row | {"reason": "null_quantity"} for row in unrecoverable],
    )

    files_before = data_files(lake.root)
    assert (
        collect_rows(
            daily.recover_quarantined_orders(spark, str(tmp_path / "shop"), lake.root)
        )
        == []
    )
    assert data_files(lake.root) == files_before


def test_reconciliation_blocks_publishing_when_fact_table_drops_lines(
    spark, tmp_path, monkeypatch
):
    original_build_fact = star.build_fact_sales
    monkeypatch.setattr(
        star, "build_fact_sales", lambda *tables, dedup: original_build_fact(*tables)
    )
    warehouse = shop(spark, tmp_path / "shop", [*HISTORY, make_order(productid="999")])
    with pytest.raises(checks.ReconciliationError):
        reconciled.publish_reconciled(warehouse)
    assert not data_files(f"{warehouse.lake.root}/results")
