"""Test that streaming tables match batch results regardless of batching, row order and restarts."""

import random
from datetime import datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_shop
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    data_files,
    create_df,
    make_order,
    collect_rows,
    count_input_rows,
)
from tillhouse.definitions import build_table_sql
from tillhouse.model import (
    COUNTRY_ALIASES,
    ORDER_FILE_LINES,
    ORDER_HEADER,
    ORDERS_RAW,
    PRODUCTS_CLEAN,
    USERS_CLEAN,
    USERS_RAW,
    Table,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.lake import Lake
from tillhouse.streaming import flows, jobs, tables
from tillhouse.streaming.sinks import Sinks


class StreamInputFolder:
    """A streaming file source for raw orders. Each ``deliver`` call adds one Parquet file."""

    def __init__(self, spark, folder):
        folder.mkdir()
        self._folder = folder
        reader = spark.readStream.schema(ORDERS_RAW.schema).option(
            "maxFilesPerTrigger", 1
        )
        self.stream = reader.parquet(str(folder))

    def deliver(self, rows):
        name = f"{len(data_files(self._folder))}.parquet"
        # A running query must not see the file before it is complete.
        pq.write_table(create_arrow_table(ORDERS_RAW, rows), self._folder / f"_{name}")
        (self._folder / f"_{name}").rename(self._folder / name)


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox")


def test_all_flows_match_batch_results_on_out_of_order_rows(
    spark, odd_dir, lake, inbox
):
    lookups = Warehouse(spark, odd_dir).read_all(
        COUNTRY_ALIASES, PRODUCTS_CLEAN, USERS_CLEAN
    )
    raw_flows = [
        lambda sinks, orders: flows.clean_orders(sinks, orders, lookups[0]),
        lambda sinks, orders: flows.fact_sales(sinks, orders, *lookups),
        lambda sinks, orders: flows.quality_counts(sinks, orders, *lookups),
        flows.rejected_orders,
    ]
    leaderboard_flow = partial(flows.top_customers, customers=lookups[2])
    silver_flows = [flows.daily_revenue, flows.basket_totals, leaderboard_flow]
    rows = odd_shop.generate_feeds()[ORDERS_RAW]
    random.Random(1).shuffle(rows)
    for batches in ([rows[:500]], [rows[500:510], rows[510:]]):
        for batch in batches:
            inbox.deliver(batch)
        jobs.run_flows(Sinks(lake), inbox.stream, raw_flows, silver_flows)

    results = {
        "orders_clean": lake.read(tables.LIVE_ORDERS).drop("month_id"),
        "rejected_orders": lake.read(tables.LIVE_REJECTS),
        "fact_sales": lake.read(tables.LIVE_FACT_SALES).drop("month_id"),
        "dim_date": lake.read(tables.LIVE_DIM_DATE),
        "quality_counts": lake.read(tables.QUALITY_COUNTS).drop("batch_id"),
        "daily_revenue": lake.read(tables.DAILY_REVENUE),
        "basket_totals": tables.read_baskets(lake),
        "leaderboard": lake.read(tables.LEADERBOARD),
    }
    for name, result in results.items():
        assert_matches_sql(result, odd_dir, build_table_sql(name))


def test_partially_written_batch_recovers_without_loss_or_duplicates(
    lake, inbox, aliases, monkeypatch
):
    original_append = Lake.append

    def append_partially_then_fail(self, table, df):
        original_append(self, table, df.filter("quantity <= 2"))
        raise OSError("stopped on purpose")

    cleaning_flow = partial(flows.clean_orders, aliases=aliases)
    inbox.deliver([make_order(quantity=str(units)) for units in (1, 2, 3, 4, 4)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="purpose"
    ):
        patch.setattr(Lake, "append", append_partially_then_fail)
        jobs.run_flows(Sinks(lake), inbox.stream, [cleaning_flow])
    jobs.run_flows(Sinks(lake), inbox.stream, [], [flows.daily_revenue])
    assert collect_rows(lake.read(tables.DAILY_REVENUE), "line_count", "units") == [
        (2, 3)
    ]

    jobs.run_flows(Sinks(lake), inbox.stream, [cleaning_flow], [flows.daily_revenue])
    assert collect_rows(lake.read(tables.DAILY_REVENUE), "line_count", "units") == [
        (4, 10)
    ]


def test_deduplicates_rows_with_boundary_dates(lake, inbox, aliases):
    rows = [
        make_order(invoicedate=day)
        for day in ("0001-01-01", "1582-10-10", "9999-12-31")
    ]
    for batch in (rows, [make_order(quantity="n/a")], rows):
        inbox.deliver(batch)
    jobs.run_flows(
        Sinks(lake), inbox.stream, [partial(flows.clean_orders, aliases=aliases)]
    )
    assert lake.read(tables.LIVE_ORDERS).count() == 3


def test_return_promotes_customer_without_new_orders_to_live_leaderboard(
    spark, lake, inbox, aliases
):
    sinks = Sinks(lake, interval="100 milliseconds")
    customers = create_df(spark, "customer_id bigint", [(1,), (2,), (2,)])
    queries = [
        flows.clean_orders(sinks, inbox.stream, aliases),
        flows.top_customers(sinks, customers, k=1),
    ]

    def get_leaderboard_after(*rows):
        inbox.deliver(rows)
        for query in queries:
            query.processAllAvailable()
        return collect_rows(lake.read(tables.LEADERBOARD))

    try:
        sales = [
            make_order(customerid=customer_id, quantity=units)
            for customer_id, units in ("19", "25", "39")
        ]
        assert get_leaderboard_after(*sales) == [(1, 45.0, 1)]
        assert get_leaderboard_after(make_order(quantity="-8")) == [(2, 25.0, 1)]
    finally:
        for query in queries:
            query.stop()


def test_merge_batch_counts_is_idempotent(spark, lake):
    table = Table(
        "live", "counts", {"day": "string", "rows": "bigint", "batch_id": "bigint"}
    )
    batches = {0: [("monday", 2)], 1: [("monday", 3), ("tuesday", 1)]}
    for batch_id in (0, 1, 1):
        counts = create_df(spark, "day string, rows bigint", batches[batch_id])
        tables.merge_batch_counts(lake, table, counts, "day", batch_id)
    assert_rows_equal(
        lake.read(table).drop("batch_id"), [("monday", 5), ("tuesday", 1)]
    )


def test_small_batch_appends_basket_delta_without_rewriting_existing_files(
    lake, inbox, aliases
):
    def process_batch(*rows):
        inbox.deliver(rows)
        cleaning_flow = partial(flows.clean_orders, aliases=aliases)
        jobs.run_flows(
            Sinks(lake), inbox.stream, [cleaning_flow], [flows.basket_totals]
        )

    process_batch(
        *(make_order(invoiceno=str(i), unitprice="0.002") for i in range(500))
    )
    existing_files = data_files(lake.path(tables.BASKET_PARTS))
    process_batch(
        make_order(invoiceno="7", unitprice="0.002", invoicedate="2026-06-01")
    )
    assert existing_files.items() < data_files(lake.path(tables.BASKET_PARTS)).items()
    assert collect_rows(lake.read(tables.BASKET_PARTS, [1]), "invoiceno") == [("7",)]
    basket = tables.read_baskets(lake).filter("invoiceno = '7'")
    assert collect_rows(basket, "line_count", "amount") == [(2, 0.01)]


def test_full_reranking_runs_only_when_too_few_candidates_remain(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(tables, "SPARE_CONTENDERS", 2)
    totals, full_scan_sizes = {}, []

    def load_all_totals():
        full_scan_sizes.append(len(totals))
        return create_df(spark, tables.LEADERBOARD_CANDIDATES, totals.items())

    batches = [
        {customer_id: float(customer_id) for customer_id in range(50)},
        {49: 0.0},
        {3: 46.0},
        {3: 46.0},
    ]
    for updates in [*batches, {48: 1.0, 47: 1.0, 46: 1.0, 50: 45.0}]:
        totals |= updates
        updates_df = create_df(spark, tables.LEADERBOARD_CANDIDATES, updates.items())
        candidates = dict(
            collect_rows(
                tables.update_leaderboard_candidates(
                    lake, updates_df, 2, load_all_totals
                )
            )
        )
        expected = sorted(totals.items(), key=lambda entry: (-entry[1], entry[0]))[
            : len(candidates)
        ]
        assert candidates == dict(expected) and len(candidates) >= 2
    assert full_scan_sizes == [50, 51]


def test_large_first_batch_is_read_once_per_step(
    spark, lake, inbox, aliases, no_broadcast
):
    cleaning_flow = partial(flows.clean_orders, aliases=aliases)
    leaderboard_flow = partial(
        flows.top_customers, customers=create_df(spark, "customer_id bigint", [(1,)])
    )
    rows = [make_order(invoiceno=str(i)) for i in range(1000)]
    inbox.deliver(rows)
    rows_read = count_input_rows(
        spark,
        lambda: jobs.run_flows(
            Sinks(lake), inbox.stream, [cleaning_flow], [leaderboard_flow]
        ),
    )
    assert collect_rows(lake.read(tables.LEADERBOARD)) == [(1, 10_000.0, 1)]
    # Expect one scan each to clean, append and aggregate the rows.
    assert len(rows) < rows_read < 4 * len(rows)


def test_leaderboard_on_dirty_data_materializes_customer_ids_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    materialized_columns = []
    original_materialize = flows.materialize

    def spy_materialize(df):
        materialized_columns.append(df.columns)
        return original_materialize(df)

    rows = [
        make_order(customerid=customer_id)
        for customer_id in (None, "", "-1", "1", "2", "3")
    ]
    rows += [make_order(**{name: None}) for name in ORDERS_RAW.columns]
    reingested_rows = [row | {"ingestion_date": "2026-05-05"} for row in rows]
    # The first batch contains no valid rows.
    orders = [
        make_order(quantity="", ingestion_date="2026-05-01"),
        *rows,
        *reingested_rows,
    ]
    users = [
        {"id": user_id, "lastname": name}
        for user_id in (None, -1, 1, 2)
        for name in ("a", "b")
    ]
    feeds = odd_shop.generate_feeds() | {ORDERS_RAW: orders, USERS_RAW: users}
    feeds = odd_shop.write_feeds(tmp_path / "feeds", feeds)
    monkeypatch.setattr(flows, "materialize", spy_materialize)
    assert_matches_sql(
        jobs.stream_top_customers(spark, feeds), feeds, build_table_sql("leaderboard")
    )
    assert materialized_columns.count(["customer_id"]) == 1


def test_files_from_one_upload_are_split_across_micro_batches(spark, tmp_path, lake):
    lines = [
        (f"part{part}.csv", line_number, datetime(2026, 7, 1), text, "2026-07-01")
        for part in range(6)
        for line_number, text in enumerate(
            [ORDER_HEADER, f"{part},1,1,2026-06-25,2,1,Italy", "\t"], 1
        )
    ]
    feeds = odd_shop.write_feeds(
        tmp_path / "feeds", {ORDER_FILE_LINES: lines, COUNTRY_ALIASES: []}
    )
    assert jobs.stream_order_files(spark, feeds, lake.root).count() == 6
    assert (
        len(data_files(f"{lake.root}/progress/orders_from_files/commits"))
        == jobs.NUM_PERIODS
    )


def test_replay_is_idempotent_and_rejects_different_source(
    spark, odd_dir, empty_dir, lake
):
    first_run_rows = collect_rows(jobs.stream_clean_orders(spark, odd_dir, lake.root))
    first_run_files = data_files(f"{lake.root}/live")
    assert_rows_equal(
        jobs.stream_clean_orders(spark, odd_dir, lake.root), first_run_rows
    )
    assert data_files(f"{lake.root}/live") == first_run_files
    assert (
        len(data_files(f"{lake.root}/progress/orders_clean/commits"))
        == jobs.NUM_PERIODS
    )
    with pytest.raises(ValueError, match="another history"):
        jobs.stream_clean_orders(spark, empty_dir, lake.root)
