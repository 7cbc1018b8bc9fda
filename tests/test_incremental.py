"""Tests for incremental table updates. Each update is applied twice to verify idempotency."""

import pytest

from tests.support import assert_rows_equal, data_files, create_df, make_order
from tillhouse.model import ORDERS_RAW, PRODUCTS_RAW, USERS_RAW
from tillhouse.operators import changes, cleaning, star
from tillhouse.plans import incremental
from tillhouse.sources.lake import Lake


def test_merge_inserts_new_lines_and_extends_existing_ingestion_ranges(
    spark, lake, aliases, either_join
):
    def merge_batch(ingestion_date: str, *rows: dict) -> list[int]:
        raw_df = create_df(
            spark,
            ORDERS_RAW,
            [row | {"ingestion_date": ingestion_date} for row in rows],
        )
        return incremental.merge_orders(lake, raw_df, aliases)

    table_path = lake.path(incremental.MERGED_ORDERS)
    guest_order = make_order(invoiceno=None, customerid=None)
    merge_batch(
        "2026-05-04",
        guest_order,
        make_order(invoiceno="april", invoicedate="2026-04-30"),
    )
    initial_files = data_files(table_path)
    april_files = data_files(f"{table_path}/month_id=202604")

    batch = [
        guest_order,
        guest_order | {"quantity": "3"},
        make_order(invoiceno="old", invoicedate="1970-01-01"),
    ]
    assert merge_batch("2026-06-01", *batch) == [197001, 202605]
    files_after_merge = data_files(table_path)
    assert merge_batch("2026-06-01", *batch) == [197001, 202605]
    assert (
        initial_files.items()
        < files_after_merge.items()
        == data_files(table_path).items()
    )

    merge_batch("2026-05-03", guest_order)
    for _ in range(2):
        incremental.compact_order_updates(lake)
        assert_rows_equal(
            lake.read(incremental.MERGED_ORDERS).select(
                "invoiceno", "quantity", *changes.INGESTION_RANGE_COLUMNS
            ),
            [
                ("april", 2, "2026-05-04", "2026-05-04"),
                (None, 2, "2026-05-03", "2026-06-01"),
                (None, 3, "2026-06-01", "2026-06-01"),
                ("old", 2, "2026-06-01", "2026-06-01"),
            ],
        )
    assert data_files(f"{table_path}/month_id=202604") == april_files


def test_removed_line_is_deleted_unless_present_in_another_ingestion_date(
    spark, lake, aliases
):
    def replace_day(ingestion_date, *rows):
        raw_df = create_df(
            spark,
            ORDERS_RAW,
            [row | {"ingestion_date": ingestion_date} for row in rows],
        )
        incremental.replace_order_days(lake, [ingestion_date], raw_df, aliases)

    shared_order = make_order(invoiceno="shared")
    unique_order = make_order(invoiceno="alone", invoicedate="2026-01-05")
    replace_day("2026-05-04", shared_order, unique_order)
    replace_day("2026-05-05", shared_order)
    for _ in range(2):
        replace_day("2026-05-04", make_order(invoiceno="new"))
        current_df = lake.read(incremental.CURRENT_ORDERS).select(
            "invoiceno", "ingestion_dates"
        )
        assert_rows_equal(
            current_df, [("shared", ["2026-05-05"]), ("new", ["2026-05-04"])]
        )


def test_reupload_rewrites_only_changed_invoice_date_partitions(spark, lake, aliases):
    def replace_day(*rows):
        raw_df = create_df(spark, ORDERS_RAW, rows)
        incremental.replace_order_days(lake, ["2026-05-04"], raw_df, aliases)

    unchanged_partition = f"{lake.path(incremental.CURRENT_ORDERS)}/date_id=20260502"
    replace_day(make_order(), make_order(invoicedate="2026-05-02"))
    files_before = data_files(unchanged_partition)
    replace_day(make_order(quantity="3"), make_order(invoicedate="2026-05-02"))
    assert data_files(unchanged_partition) == files_before != {}
    assert_rows_equal(
        lake.read(incremental.CURRENT_ORDERS).select("quantity"), [(2,), (3,)]
    )


def test_upsert_replaces_whole_rows_and_retains_products_missing_from_source(
    spark, lake
):
    first_batch = [
        (1, "Lamp"),
        (2, "Rug"),
        (3, "Mug"),
        (None, "No id"),
        (-1, "Impostor"),
    ]
    second_batch = [
        (1, "Lamp"),
        (2, None),
        {"id": 4, "title": "Cheap"},
        {"id": 4, "price": 1.0},
    ]
    incremental.upsert_products(lake, create_df(spark, PRODUCTS_RAW, first_batch))
    incremental.upsert_products(lake, create_df(spark, PRODUCTS_RAW, second_batch))
    expected = [
        (-1, "Produit inconnu", "unchanged"),
        (1, "Lamp", "unchanged"),
        (2, None, "updated"),
        (3, "Mug", "retained"),
        (4, None, "inserted"),
    ]
    columns = ["product_id", "title", "status"]
    assert_rows_equal(lake.read(incremental.KEYED_PRODUCTS).select(columns), expected)

    incremental.upsert_products(lake, create_df(spark, PRODUCTS_RAW, second_batch))
    expected_values = [row[:2] for row in expected]
    assert_rows_equal(
        lake.read(incremental.KEYED_PRODUCTS).select(columns[:2]), expected_values
    )


def test_sync_updates_dimension_to_match_snapshot_and_returns_changes(spark, lake):
    old_users = [(1, "Al", "A", 30), (2, "Bo"), (3, "Cy"), (None, "Di"), (5, "Ed")]
    new_users = [
        (1, "Al", "A", 31),
        (2, "Bob"),
        (4, "Cy"),
        (None, "Dee"),
        (5, "Ed"),
        (5, "Eddy"),
    ]
    snapshot_df = create_df(spark, USERS_RAW, new_users)
    incremental.sync_customers(lake, create_df(spark, USERS_RAW, old_users))
    changes_df = incremental.sync_customers(lake, snapshot_df)
    assert_rows_equal(
        changes_df.select("customer_id", "firstname", "change_kind"),
        [
            (2, "Bo", "update_before"),
            (2, "Bob", "update_after"),
            (3, "Cy", "delete"),
            (4, "Cy", "insert"),
            (None, "Di", "delete"),
            (None, "Dee", "insert"),
            (5, "Eddy", "update_after"),
        ],
    )
    assert incremental.sync_customers(lake, snapshot_df).isEmpty()
    expected_df = star.build_dim_customer(cleaning.clean_users(snapshot_df))
    assert_rows_equal(lake.read(incremental.SYNCED_CUSTOMERS), expected_df)


def test_interrupted_sync_preserves_change_records(spark, lake, monkeypatch):
    def fail_overwrite(*_):
        raise OSError("stopped on purpose")

    incremental.sync_customers(lake, create_df(spark, USERS_RAW, [(1, "Al")]))
    snapshot_df = create_df(spark, USERS_RAW, [(1, "Alf")])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Lake, "_overwrite", fail_overwrite)
        incremental.sync_customers(lake, snapshot_df)
    expected = [("Al", "update_before"), ("Alf", "update_after")]
    assert_rows_equal(
        incremental.sync_customers(lake, snapshot_df)["firstname", "change_kind"],
        expected,
    )

    incremental.sync_customers(lake, snapshot_df)
    change_log_df = lake.read(incremental.CUSTOMER_CHANGES)["firstname", "change_kind"]
    assert_rows_equal(
        change_log_df, [*expected, ("Al", "insert"), ("Client", "insert")]
    )


def test_only_late_arriving_lines_restate_closed_month(spark, lake, aliases):
    april_order = make_order(invoicedate="2026-04-30")
    may_order = make_order()
    incremental.merge_orders(
        lake, create_df(spark, ORDERS_RAW, [april_order, may_order]), aliases
    )
    totals_df = changes.compute_monthly_totals(lake.read(incremental.MERGED_ORDERS))
    lake.replace(incremental.MONTHLY_REVENUE, changes.close_totals(totals_df))

    late_df = create_df(
        spark,
        ORDERS_RAW,
        [april_order, may_order | {"quantity": "1"}, make_order(country="Italy")],
    )
    for _ in range(2):
        incremental.restate_months(
            lake, incremental.merge_orders(lake, late_df, aliases)
        )
        assert_rows_equal(
            lake.read(incremental.MONTHLY_REVENUE),
            [
                (202604, "FR", 1, 1, 10.0, 10.0, "unchanged"),
                (202605, "FR", 1, 2, 10.0, 15.0, "restated"),
                (202605, "IT", 0, 1, 0.0, 10.0, "new"),
            ],
        )
