"""Jobs that run the streaming flows on a landing directory or replay a stored order history.

A replay writes the history to an inbox directory one period at a time. After each write, the flows
start, process the available data and stop, so every period after the first resumes from a
checkpoint. Each period is delivered only once, so the jobs can be rerun and can share a lake.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.model import (
    COUNTRY_ALIASES,
    FACT_SALES,
    ORDER_FILE_LINES,
    ORDERS_CLEAN,
    ORDERS_RAW,
    PRODUCTS_CLEAN,
    USERS_CLEAN,
    Table,
)
from tillhouse.operators.ranking import running_totals
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources import files, order_files
from tillhouse.streaming import flows, tables
from tillhouse.streaming.sinks import RATE_LIMIT_OPTIONS, Sinks, await_all

NUM_PERIODS = 3

RawFlow = Callable[[Sinks, DataFrame], StreamingQuery]
SilverFlow = Callable[[Sinks], StreamingQuery]


def run_flows(
    sinks: Sinks,
    orders: DataFrame,
    raw_flows: Sequence[RawFlow],
    silver_flows: Sequence[SilverFlow] = (),
) -> None:
    """Run the flows that read raw orders and the downstream flows that read the silver table."""
    raw_queries = (flow(sinks, orders) for flow in raw_flows)
    silver_queries = (flow(sinks) for flow in silver_flows)
    if sinks.interval:
        await_all(chain(raw_queries, silver_queries))
    else:
        await_all(raw_queries)
        await_all(silver_queries)


def split_by_period(
    rows: DataFrame, arrival_col: Column, num_periods: int = NUM_PERIODS
) -> list[DataFrame]:
    """Split rows into consecutive ranges by arrival date or file. Nulls go in the first range."""
    arrivals_df = rows.select(arrival_col.alias("arrival")).dropna().distinct()
    ranked_df = running_totals(arrivals_df, ["arrival"], {"count": F.lit(1)})
    row_index = F.col("running_count") - 1
    total = F.col("total_count")
    start_conditions = (
        row_index == F.floor(total * period / num_periods)
        for period in range(1, num_periods)
    )
    period_starts = ranked_df.agg(
        *(F.min(F.when(is_start, F.col("arrival"))) for is_start in start_conditions)
    ).first()
    start_filters = [
        F.lit(True),
        *(arrival_col.isNotNull() & (arrival_col >= start) for start in period_starts),
    ]
    return [
        rows.filter(current_filter & ~next_filter)
        for current_filter, next_filter in zip(
            start_filters, [*start_filters[1:], F.lit(False)]
        )
    ]


def _deliver_by_period(
    warehouse: Warehouse,
    history: Table,
    arrival_col: Column,
    write_period: Callable[[DataFrame, str], None],
) -> Iterator[str]:
    """Write a history table to the inbox one period at a time, yielding the inbox path each time."""
    spark = warehouse.spark
    inbox_path = f"{warehouse.lake.root}/inbox/{history.name}"
    receipt = {"history": files.listing_digest(spark, warehouse.path(history))}
    for period, period_df in enumerate(
        split_by_period(warehouse.read(history), arrival_col)
    ):
        period_path = f"{inbox_path}/delivery={period}"
        existing_receipt = files.read_json_record(spark, f"{period_path}/_receipt.json")
        if not existing_receipt:
            write_period(period_df, period_path)
            files.write_json_record(spark, f"{period_path}/_receipt.json", receipt)
        elif existing_receipt != receipt:
            raise ValueError(
                f"{inbox_path} holds another history; play this one into a new lake"
            )
        yield inbox_path


def _replay_history(
    warehouse: Warehouse,
    raw_flows: Sequence[RawFlow],
    silver_flows: Sequence[SilverFlow] = (),
) -> None:
    def write_parquet(rows: DataFrame, path: str) -> None:
        rows.write.parquet(path, mode="overwrite")

    for inbox_path in _deliver_by_period(
        warehouse, ORDERS_RAW, F.col("ingestion_date"), write_parquet
    ):
        reader = warehouse.spark.readStream.schema(ORDERS_RAW.schema).options(
            **RATE_LIMIT_OPTIONS
        )
        run_flows(
            Sinks(warehouse.lake),
            reader.parquet(inbox_path).drop("delivery"),
            raw_flows,
            silver_flows,
        )


def _build_cleaning_flow(
    warehouse: Warehouse, table: Table = tables.LIVE_ORDERS
) -> RawFlow:
    return partial(
        flows.clean_orders, aliases=warehouse.read(COUNTRY_ALIASES), table=table
    )


def _bind_lookups(warehouse: Warehouse, flow: Callable[..., StreamingQuery]) -> RawFlow:
    aliases, products, customers = warehouse.read_all(
        COUNTRY_ALIASES, PRODUCTS_CLEAN, USERS_CLEAN
    )
    return partial(flow, aliases=aliases, products=products, customers=customers)


def _build_leaderboard_flow(customers: DataFrame, **options: int) -> SilverFlow:
    return partial(
        flows.top_customers,
        customers=flows.materialize_customer_ids(customers),
        **options,
    )


def watch_landing_folder(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update all live tables from landed order files, once or every ``interval`` until stopped."""
    warehouse = Warehouse(spark, data_dir, root)
    raw_flows = [
        _build_cleaning_flow(warehouse),
        flows.rejected_orders,
        _bind_lookups(warehouse, flows.fact_sales),
        _bind_lookups(warehouse, flows.quality_counts),
    ]
    leaderboard_flow = _build_leaderboard_flow(warehouse.read(USERS_CLEAN))
    silver_flows = [flows.daily_revenue, flows.basket_totals, leaderboard_flow]
    orders = order_files.stream_orders_csv(
        spark, f"{data_dir}/{ORDERS_RAW.name}", **RATE_LIMIT_OPTIONS
    )
    run_flows(Sinks(warehouse.lake, interval), orders, raw_flows, silver_flows)
    return warehouse.lake.read(tables.QUALITY_COUNTS).drop("batch_id")


def stream_order_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Watch a landing directory and clean order files into a silver table as they arrive."""
    warehouse = Warehouse(spark, data_dir, root)
    arrival_col = F.format_string("%020d %s", F.unix_micros("uploaded_at"), "file_name")
    for inbox_path in _deliver_by_period(
        warehouse, ORDER_FILE_LINES, arrival_col, order_files.land_partition
    ):
        orders = order_files.stream_orders_csv(spark, inbox_path, **RATE_LIMIT_OPTIONS)
        run_flows(
            Sinks(warehouse.lake),
            orders,
            [_build_cleaning_flow(warehouse, tables.LIVE_ORDERS_FROM_FILES)],
        )
    return warehouse.lake.read(tables.LIVE_ORDERS_FROM_FILES).select(
        ORDERS_CLEAN.columns
    )


def stream_clean_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Clean and deduplicate order rows as they arrive, and quarantine the rejected ones."""
    warehouse = Warehouse(spark, data_dir, root)
    _replay_history(warehouse, [_build_cleaning_flow(warehouse), flows.rejected_orders])
    return warehouse.lake.read(tables.LIVE_ORDERS).select(ORDERS_CLEAN.columns)


def stream_fact_sales(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the sales fact table and the date dimension from order rows as they arrive."""
    warehouse = Warehouse(spark, data_dir, root)
    _replay_history(warehouse, [_bind_lookups(warehouse, flows.fact_sales)])
    return warehouse.lake.read(tables.LIVE_FACT_SALES).select(FACT_SALES.columns)


def stream_daily_revenue(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update revenue by invoice date and delivery country as orders arrive."""
    warehouse = Warehouse(spark, data_dir, root)
    _replay_history(warehouse, [_build_cleaning_flow(warehouse)], [flows.daily_revenue])
    return warehouse.lake.read(tables.DAILY_REVENUE)


def stream_basket_totals(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Aggregate incoming order lines into baskets, including late-arriving lines and returns."""
    warehouse = Warehouse(spark, data_dir, root)
    _replay_history(warehouse, [_build_cleaning_flow(warehouse)], [flows.basket_totals])
    return tables.read_baskets(warehouse.lake)


def stream_quality_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Count the order feed's rejects, unknown countries and orphan IDs per ingestion date."""
    warehouse = Warehouse(spark, data_dir, root)
    _replay_history(warehouse, [_bind_lookups(warehouse, flows.quality_counts)])
    return warehouse.lake.read(tables.QUALITY_COUNTS).drop("batch_id")


def stream_top_customers(
    spark: SparkSession, data_dir: str, root: str | None = None, k: int = 5
) -> DataFrame:
    """Maintain a leaderboard of the top k customers by net revenue."""
    warehouse = Warehouse(spark, data_dir, root)
    leaderboard_flow = _build_leaderboard_flow(warehouse.read(USERS_CLEAN), k=k)
    _replay_history(warehouse, [_build_cleaning_flow(warehouse)], [leaderboard_flow])
    return warehouse.lake.read(tables.LEADERBOARD)
