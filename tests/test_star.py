"""Tests for the silver-to-gold star schema transformations."""

from datetime import date

import pytest

from tests import odd_shop
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_files,
    create_df,
    make_order,
    get_physical_plan,
    collect_rows,
    count_input_rows,
    make_sale,
    count_shuffled_rows,
)
from tillhouse.definitions import build_table_sql
from tillhouse.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    ORDERS_CLEAN,
    ORDERS_RAW,
    PRODUCTS_CLEAN,
    PRODUCTS_RAW,
    SALES_WIDE,
    USERS_CLEAN,
    USERS_RAW,
)
from tillhouse.operators import cleaning, star
from tillhouse.plans import tables as table_jobs
from tillhouse.session import session_settings
from tillhouse.sources import sizing
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import fits_broadcast

KEYS = ("product_id", "customer_id")


@pytest.fixture
def parents(spark):
    ids = [(1,), (1,), (None,), (-1,)]
    return [create_df(spark, f"{key} bigint", ids) for key in KEYS]


@pytest.fixture
def orders_raw(spark):
    orphan_orders = [
        make_order(productid=product_id) for product_id in ("998", "999", "", "-1")
    ]
    return create_df(
        spark,
        ORDERS_RAW,
        [make_order(), make_order(), make_order(customerid=""), *orphan_orders],
    )


def test_dim_date_contains_only_observed_dates(spark):
    dates = [(date(2026, 12, 31),), (date(1970, 1, 1),), (date(2026, 12, 31),)]
    assert sorted(
        collect_rows(star.build_dim_date(create_df(spark, "invoice_date date", dates)))
    ) == [
        (19700101, date(1970, 1, 1), 1970, 1, "January", 1, 1),
        (20261231, date(2026, 12, 31), 2026, 12, "December", 31, 4),
    ]


def test_empty_dimensions_include_unknown_member(spark):
    products = star.build_dim_product(create_df(spark, PRODUCTS_CLEAN, []))
    customers = star.build_dim_customer(create_df(spark, USERS_CLEAN, []))
    assert collect_rows(products) == [
        (-1, "Produit inconnu", "UNKNOWN", "UNKNOWN", None, None)
    ]
    assert collect_rows(customers) == [(-1, "Client", "Inconnu", *["UNKNOWN"] * 4)]


def test_fact_deduplicates_lines_differing_only_in_unknown_id(
    aliases, orders_raw, parents, either_join
):
    fact = star.build_fact_sales(cleaning.clean_orders(orders_raw, aliases), *parents)
    assert_rows_equal(fact.select(*KEYS), [(1, 1), (1, -1), (-1, 1)])
    assert_rows_equal(star.fact_from_raw(orders_raw, aliases, *parents), fact)


def test_fact_keeps_all_orphan_lines_without_dedup(aliases, orders_raw, parents):
    fact = star.build_fact_sales(
        cleaning.clean_orders(orders_raw, aliases), *parents, dedup=False
    )
    assert_rows_equal(fact.select(*KEYS), [(1, 1), (1, -1), *[(-1, 1)] * 4])


def test_foreign_key_resolution_avoids_shuffle_when_ids_exceed_broadcast_threshold(
    spark, built
):
    lines, products = built.read_all(ORDERS_CLEAN, PRODUCTS_CLEAN)
    customers = spark.range(1_500_000).toDF("customer_id")
    assert not fits_broadcast(customers)
    plan = get_physical_plan(star.resolve_foreign_keys(lines, products, customers))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_raw_rows_are_read_once_without_broadcasts(
    spark, aliases, parents, no_broadcast
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    raw_df = create_df(
        spark, ORDERS_RAW, [make_order(productid=str(i)) for i in range(50)]
    )
    assert (
        star.fact_from_raw(
            raw_df.mapInArrow(count_rows, raw_df.schema), aliases, *parents
        ).count()
        == 2
    )
    assert rows_read.value == 50


def test_star_join_fans_out_on_duplicate_dimension_keys(spark, either_join):
    fact = create_df(spark, FACT_SALES, [make_sale(), make_sale(product_id=-1)])
    dates = star.build_dim_date(
        create_df(spark, "invoice_date date", [(date(2026, 5, 3),)])
    )
    products = create_df(
        spark, DIM_PRODUCT, [(1, "Lamp"), (1, "Light"), (-1, "?"), (None, "none")]
    )
    customers = create_df(spark, DIM_CUSTOMER, [{"customer_id": 1, "country": "Spain"}])
    wide_df = star.star_join(fact, dates, products, customers)
    assert_rows_equal(
        wide_df.select("title", "customer_country", "delivery_country"),
        [(title, "Spain", "FR") for title in ("Lamp", "Light", "?")],
    )


def test_skewed_keys_are_shuffled_once_when_neither_dimension_can_be_broadcast(spark):
    product_ids = [*[1, 2, 3] * 1000, *range(4, 1000), -5, None]
    sales = [
        make_sale(product_id=product_id, customer_id=i)
        for i, product_id in enumerate(product_ids)
    ]
    dim_rows = [(key, f"name {key}") for key in range(20_000)]
    dim_rows += [(1, "again"), (999, "again"), (None, "none")]
    tables = {FACT_SALES: sales, DIM_PRODUCT: dim_rows, DIM_CUSTOMER: dim_rows}
    fact, products, customers = (
        materialize(create_df(spark, *table)) for table in tables.items()
    )
    invoice_dates = create_df(spark, "invoice_date date", [(date(2026, 5, 3),)])
    dates = materialize(star.build_dim_date(invoice_dates))
    expected = collect_rows(star.star_join(fact, dates, products, customers))
    assert len(expected) == 5000

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "12k"}):
        assert not any(map(fits_broadcast, (fact, products, customers)))
        wide_df = star.star_join(fact, dates, products, customers)
        assert count_shuffled_rows(wide_df) - 2 * len(dim_rows) < 1.3 * len(sales)
        assert_rows_equal(wide_df, expected)


def test_wide_table_deduplicates_orphan_lines_once(spark, tmp_path, lake):
    product_ids = [*[1, 2, 3] * 8000, *range(4, 1000)]
    orders = [
        make_order(invoiceno=str(i), productid=str(key))
        for i, key in enumerate(product_ids)
    ]
    ids = [None, "", "-1", "1", "999", "5000", "5001"]
    orders += 2 * [
        make_order(productid=product, customerid=customer)
        for product in ids
        for customer in ids
    ]
    dim_rows = [
        *((key, f"name {key}") for key in range(1000)),
        (1, "b"),
        (999, "b"),
        (None, "c"),
    ]
    dim_feeds = {
        PRODUCTS_RAW: [{"id": key, "title": name} for key, name in dim_rows],
        USERS_RAW: [{"id": key, "lastname": name} for key, name in dim_rows],
    }
    feeds = odd_shop.generate_feeds() | dim_feeds | {ORDERS_RAW: orders}
    feeds = odd_shop.write_feeds(tmp_path / "feeds", feeds)

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        rows_read = count_input_rows(
            spark, lambda: table_jobs.star_join(spark, feeds, lake.root)
        )
    assert_matches_sql(lake.read(SALES_WIDE), feeds, build_table_sql("sales_wide"))
    # Expect one scan of the raw feed and five scans of silver.
    assert len(orders) < rows_read < 7 * len(orders)


def test_wide_table_reuses_existing_fact_table(spark, odd_dir, lake):
    dim_date = table_jobs.build_dim_date(spark, odd_dir, lake.root)
    stored_sale = make_sale(
        invoiceno="stored",
        date_id=dim_date.first().date_id,
        product_id=-1,
        customer_id=-1,
    )
    lake.replace(FACT_SALES, create_df(spark, FACT_SALES, [stored_sale]))
    wide_df = table_jobs.star_join(spark, odd_dir, lake.root)
    assert set(collect_rows(wide_df, "invoiceno")) == {("stored",)}


def test_only_persistent_lake_repartitions_large_table_into_fewer_files(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", 100)
    sales = create_df(
        spark,
        FACT_SALES,
        [make_sale(product_id=product_id) for product_id in range(90)],
    )
    for target, file_count in [(lake, 1), (Lake(spark), 3)]:
        assert_rows_equal(target.replace(FACT_SALES, sales.repartition(3)), sales)
        assert (
            len(data_files(target.path(FACT_SALES).removeprefix("file:"))) == file_count
        )
