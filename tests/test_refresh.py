"""Tests for full and resumed refreshes of the data lake."""

import warnings
from pathlib import Path

import pytest

from tests import odd_shop
from tests.support import assert_rows_equal, data_files, collect_rows
from tillhouse.model import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    ORDERS_CLEAN,
    ORDERS_RAW,
    USERS_CLEAN,
    USERS_NEXT,
    USERS_RAW,
)
from tillhouse.plans.refresh import USER_COUNTRY_CODES_RECIPE, refresh
from tillhouse.plans.warehouse import RECIPES, OutdatedTableWarning, Warehouse


@pytest.fixture
def feeds_dir(spark, tmp_path) -> Path:
    return Path(odd_shop.write_feeds(tmp_path / "feeds", odd_shop.generate_feeds()))


@pytest.fixture
def warehouse(spark, feeds_dir, lake):
    return Warehouse(spark, str(feeds_dir), lake.root)


def test_refresh_stops_on_failure_and_resumes_from_failed_table(
    spark, warehouse, feeds_dir, monkeypatch
):
    def fail(_):
        raise OSError("stopped on purpose")

    feed_files = data_files(feeds_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setitem(
            RECIPES, DIM_PRODUCT, RECIPES[DIM_PRODUCT]._replace(operator=fail)
        )
        refresh(warehouse)
    assert not warehouse.lake.holds(FACT_SALES)

    files_before_resume = data_files(warehouse.lake.root)
    assert refresh(warehouse, resume=True) == [DIM_PRODUCT, FACT_SALES]
    assert files_before_resume.items() <= data_files(warehouse.lake.root).items()
    assert data_files(feeds_dir) == feed_files
    for table in RECIPES:
        assert_rows_equal(
            spark.table(table.name), Warehouse(spark, str(feeds_dir)).read(table)
        )


def test_resume_rebuilds_only_corrupted_or_stale_tables(warehouse, feeds_dir):
    assert refresh(warehouse) == list(RECIPES)
    assert refresh(warehouse, resume=True) == []

    Path(min(data_files(warehouse.path(DIM_DATE)))).write_bytes(b"damaged on purpose")
    odd_shop.write_feeds(feeds_dir, {USERS_RAW: odd_shop.generate_feeds()[USERS_NEXT]})
    assert refresh(warehouse, resume=True) == [
        USERS_CLEAN,
        DIM_DATE,
        DIM_CUSTOMER,
        FACT_SALES,
    ]


def test_reingesting_orders_on_another_date_leaves_fact_unchanged(
    spark, warehouse, feeds_dir
):
    refresh(warehouse)
    rows_before = collect_rows(spark.table(FACT_SALES.name))
    orders = odd_shop.generate_feeds()[ORDERS_RAW]
    redelivered_orders = [
        row | {"ingestion_date": "2026-08-01"}
        for row in orders
        if row["ingestion_date"]
    ]
    odd_shop.write_feeds(feeds_dir, {ORDERS_RAW: orders + redelivered_orders})

    assert refresh(warehouse, resume=True) == [ORDERS_CLEAN, DIM_DATE, FACT_SALES]
    assert_rows_equal(spark.table(FACT_SALES.name), rows_before)


def test_read_warns_of_stale_tables_after_feed_or_recipe_change(
    spark, warehouse, feeds_dir
):
    def read_fact(**overrides):
        Warehouse(spark, str(feeds_dir), warehouse.lake.root, **overrides).read(
            FACT_SALES
        )

    refresh(warehouse)
    with warnings.catch_warnings():
        warnings.simplefilter("error", OutdatedTableWarning)
        read_fact()
        Warehouse(spark, str(feeds_dir / "gone"), warehouse.lake.root).read(FACT_SALES)
    with pytest.warns(OutdatedTableWarning, match="users_clean"):
        read_fact(recipes={USERS_CLEAN: USER_COUNTRY_CODES_RECIPE})
    odd_shop.write_feeds(feeds_dir, {ORDERS_RAW: []})
    with pytest.warns(OutdatedTableWarning, match="orders_clean"):
        read_fact()

    recipe_overrides = {DIM_DATE: RECIPES[DIM_DATE]._replace(version="2")}
    refresh(warehouse, resume=True)
    updated_warehouse = Warehouse(
        spark, str(feeds_dir), warehouse.lake.root, recipes=recipe_overrides
    )
    assert refresh(updated_warehouse, resume=True) == [DIM_DATE]
