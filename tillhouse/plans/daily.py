"""Incrementally load order lines into the silver and gold tables used by the reports.

Each line is compared only with existing lines for the same invoice date and appended if it is new.
Existing files are never modified. Each table is deduplicated independently, so retrying a run that
was interrupted at any point appends only the missing rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key
from tillhouse.model import (
    COUNTRY_ALIASES,
    DIM_DATE,
    FACT_SALES,
    ORDERS_CLEAN,
    ORDERS_RAW,
    PRODUCTS_CLEAN,
    REJECTED_ORDERS,
    USERS_CLEAN,
    Table,
)
from tillhouse.operators import cleaning, repairs
from tillhouse.operators.joins import find_new_rows
from tillhouse.operators.summaries import union_all
from tillhouse.plans import REPORT_DATE
from tillhouse.plans.refresh import refresh
from tillhouse.plans.reports import (
    SummedFact,
    republish_reports,
    publish_all,
    preaggregate_fact,
)
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources.feeds import Feed
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize

_PROGRESS_SCHEMA = (
    "ingestion_date string, year int, month int, revenue double, order_count bigint, "
    "silver_lines bigint, fact_lines bigint"
)


def insert_new_rows(
    lake: Lake, table: Table, rows: DataFrame, observation: Observation | None = None
) -> None:
    """Append the rows not yet in a month-partitioned table. ``rows`` must be distinct.

    Only the months and days present in ``rows`` are read. Writes are append-only, so the table can
    be used as a streaming source. ``rows`` is scanned several times; passing an ``observation`` of
    its ``month_and_day_aggs`` saves one scan.
    """
    lake.append(table, find_new_rows(rows, lake.read_days_of(table, rows, observation)))


def append_clean_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    """Load distinct, materialized lines into silver, and into the date and fact tables if built."""
    lake, recipes = warehouse.lake, warehouse.recipes
    if not lake.holds(ORDERS_CLEAN):
        raise FileNotFoundError(
            f"{lake.root} has no silver orders yet; refresh the lake first"
        )
    tables = list(filter(lake.holds, (ORDERS_CLEAN, DIM_DATE, FACT_SALES)))
    for table in tables:
        lake.recover(table)
        metadata = warehouse.record(table)
        version = recipes[table].version
        if metadata and metadata.get("rules") != version:
            raise ValueError(
                f"{table.name} was built by other rules; refresh the lake first"
            )
    for table in tables:
        # After this point the table no longer corresponds to a single snapshot of its input files.
        warehouse.note(table, {"rules": recipes[table].version})

    insert_new_rows(lake, ORDERS_CLEAN, lines)
    if DIM_DATE in tables:
        new_dates = (
            recipes[DIM_DATE]
            .operator(lines)
            .join(lake.read(DIM_DATE), "date_id", "left_anti")
        )
        if not new_dates.isEmpty():
            lake.append(DIM_DATE, new_dates)
    if FACT_SALES in tables:
        parent_dfs = warehouse.read_all(PRODUCTS_CLEAN, USERS_CLEAN)
        insert_new_rows(
            lake,
            FACT_SALES,
            materialize(recipes[FACT_SALES].operator(lines, *parent_dfs)),
        )
    for table in tables:
        lake.register(table)


def run_daily_load(
    warehouse: Warehouse,
    orders_raw: DataFrame,
    as_of: date | None = None,
    summed: SummedFact | None = None,
    published_reports: dict[str, DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Clean one day's raw orders, load them into the lake, and publish the reports.

    A multi-day run can pass ``summed``, the fact pre-aggregated at the start of the run, and
    ``published_reports``, which must reflect the current state of the lake. Those reports are
    republished unchanged if the day adds no fact rows.
    """
    lake = warehouse.lake
    previous_fact_files = lake.data_files(FACT_SALES) if published_reports else None
    lines = warehouse.recipes[ORDERS_CLEAN].operator(
        orders_raw, warehouse.read(COUNTRY_ALIASES)
    )
    append_clean_lines(warehouse, materialize(lines))
    if published_reports and lake.data_files(FACT_SALES) == previous_fact_files:
        return republish_reports(lake, published_reports)
    return publish_all(lake, as_of, summed=summed)


def _sum_by_month(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("silver_lines", "fact_lines"))
    return counts.groupBy("year", "month").agg(*sums)


def _line_counts(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row per silver line and per fact line, with its year, month and a count of 1."""
    silver_counts = silver.select(
        F.col("invoice_date").alias("day"), F.lit(1).alias("silver_lines")
    )
    fact_counts = fact.select(
        date_from_key(F.col("date_id")).alias("day"), F.lit(1).alias("fact_lines")
    )
    counts = silver_counts.unionByName(fact_counts, allowMissingColumns=True)
    return counts.withColumns({"year": F.year("day"), "month": F.month("day")}).drop(
        "day"
    )


def _monthly_progress(
    day: str, monthly_trend: DataFrame, counts: DataFrame
) -> DataFrame:
    progress = monthly_trend.select("year", "month", "revenue", "order_count")
    progress = progress.join(_sum_by_month(counts), ["year", "month"])
    return materialize(progress.select(F.lit(day).alias("ingestion_date"), "*"))


def advance_lake_by_day(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    new_days: int = 3,
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Backfill the lake, load the latest days one by one, and return the monthly report after each.

    The first of those days is replayed at the end to show that the load is idempotent.
    History is aggregated only once, and the appended rows are added to those totals.
    """
    warehouse = Warehouse(spark, data_dir, root)
    orders = warehouse.read(ORDERS_RAW)
    ingestion_date = F.col("ingestion_date")
    days = cleaning.get_latest_ingestion_dates(orders, new_days)
    history = Feed(
        warehouse.path(ORDERS_RAW), lambda *_: orders.filter(~ingestion_date.isin(days))
    )
    refresh(warehouse.with_feeds({ORDERS_RAW: history}))

    lake = warehouse.lake
    progress = [spark.createDataFrame([], _PROGRESS_SCHEMA).limit(0)]
    if not days:
        return union_all(progress)
    preaggregated = preaggregate_fact(lake, as_of)
    silver_files = lake.data_files(ORDERS_CLEAN)
    initial_counts = _line_counts(lake.read(ORDERS_CLEAN), lake.read(FACT_SALES))
    initial_totals = materialize(_sum_by_month(initial_counts))
    for day in days:
        reports = run_daily_load(
            warehouse, orders.filter(ingestion_date == day), as_of, preaggregated
        )
        added_counts = _line_counts(
            lake.read_added(ORDERS_CLEAN, silver_files),
            lake.read_added(FACT_SALES, preaggregated.files),
        )
        progress.append(
            _monthly_progress(
                day, reports["monthly_trend"], union_all([initial_totals, added_counts])
            )
        )
    for day in days[:1]:
        run_daily_load(
            warehouse,
            orders.filter(ingestion_date == day),
            as_of,
            preaggregated,
            reports,
        )
    return union_all(progress)


def recover_orders(warehouse: Warehouse) -> DataFrame:
    """Load repairable quarantined rows into the lake and return the recovered lines.

    Rows are removed from quarantine last, so an interrupted run loses no data. A full refresh
    rebuilds from the raw rows, so rerun quarantine and recovery afterwards.
    """
    lake = warehouse.lake
    columns = ORDERS_CLEAN.columns
    lake.recover(REJECTED_ORDERS)
    repaired = repairs.recover_lines(
        lake.read(REJECTED_ORDERS), warehouse.read(COUNTRY_ALIASES)
    )
    repaired = materialize(repaired)
    lines = repaired.select(columns)
    line_struct = F.struct(*columns).alias("line")
    new_lines = find_new_rows(lines, lake.read_days_of(ORDERS_CLEAN, lines))
    new_lines = new_lines.select(line_struct, F.lit(True).alias("is_new"))
    flagged = (
        repaired.select(line_struct, "source_rows")
        .join(new_lines, "line", "left")
        .fillna({"is_new": False})
    )
    recovered = materialize(flagged.select("line.*", "source_rows", "is_new"))
    if not recovered.isEmpty():
        append_clean_lines(warehouse, lines)
        lake.update(REJECTED_ORDERS, repairs.beyond_repair)
    return recovered


def recover_quarantined_orders(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Recover orders rejected only for formatting, and load them into silver without duplicates."""
    warehouse = Warehouse(spark, data_dir, root)
    warehouse.stored(ORDERS_CLEAN)
    if not warehouse.lake.holds(REJECTED_ORDERS):
        rejected = cleaning.rejected_orders(warehouse.read(ORDERS_RAW))
        warehouse.lake.replace(REJECTED_ORDERS, rejected)
    return recover_orders(warehouse)
