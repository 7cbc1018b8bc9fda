"""Tests that deduplicating a larger order feed increases partition count, not partition size."""

import re

import pytest
from pyspark.sql import functions as F

from tests import odd_shop
from tests.support import (
    assert_matches_sql,
    query_duckdb,
    make_order,
    get_physical_plan,
    count_shuffled_rows,
    collect_column,
)
from tillhouse.definitions import build_table_sql
from tillhouse.jobs import JOBS
from tillhouse.model import ORDERS_RAW
from tillhouse.operators import checks, cleaning, reports, sketches
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources import sizing

NUM_LINES = 20_000


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory):
    """Write the odd_shop feeds with many extra order lines, one heavily duplicated to cause skew."""
    feeds = odd_shop.generate_feeds()
    lines = [
        make_order(invoiceno=f"n{i // 4}", productid=str(i % 4))
        for i in range(NUM_LINES)
    ]
    redelivered_lines = [
        line | {"ingestion_date": "2026-05-09"} for line in lines[::50]
    ]
    hot_key_lines = [
        make_order(ingestion_date=f"2026-05-0{4 + i % 3}")
        for i in range(NUM_LINES // 2)
    ]
    orders = [*feeds[ORDERS_RAW], *lines, *redelivered_lines, *hot_key_lines]
    return odd_shop.write_feeds(
        tmp_path_factory.mktemp("large"), feeds | {ORDERS_RAW: orders}
    )


@pytest.fixture(autouse=True)
def small_tasks(spark, large_dir, monkeypatch):
    """Lower the size thresholds so that the feed is 16 times the per-task limit."""
    source_bytes = sizing.estimate_source_bytes(
        Warehouse(spark, large_dir).read(ORDERS_RAW)
    )
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", source_bytes // 4)
    monkeypatch.setattr(sizing, "HELD_BYTES", source_bytes // 16)
    monkeypatch.setattr(cleaning, "SKEW_PROBE_SHARE", 0.05)


def get_max_partition_size(df) -> int:
    return max(collect_column(df.groupBy(F.spark_partition_id()).count(), "count"))


@pytest.fixture
def assert_spread(spark, large_dir, monkeypatch):
    """Return a helper that checks an operator's input partition sizes and, optionally, the job result."""

    def run_and_check(
        module, operator_name: str, job_name: str, sql_name: str | None = None
    ):
        original_operator = getattr(module, operator_name)
        max_partition_sizes = []

        def record_partition_size(df, *args):
            max_partition_sizes.append(get_max_partition_size(df))
            return original_operator(df, *args)

        monkeypatch.setattr(module, operator_name, record_partition_size)
        result_df = JOBS[job_name](spark, large_dir)
        assert max(max_partition_sizes) < NUM_LINES / 8
        if sql_name:
            assert_matches_sql(result_df, large_dir, build_table_sql(sql_name))
        return result_df

    return run_and_check


def test_hot_key_is_deduplicated_before_shuffle(spark, large_dir, aliases):
    orders_df = Warehouse(spark, large_dir).read(ORDERS_RAW)
    assert (
        count_shuffled_rows(cleaning.clean_orders(orders_df, aliases))
        < orders_df.count() - NUM_LINES * 0.49
    )
    cleaned_df = JOBS["clean_orders"](spark, large_dir)
    assert_matches_sql(cleaned_df, large_dir, build_table_sql("orders_clean"))


def test_missing_statistics_and_joins_do_not_inflate_size_estimate(spark):
    assert (
        sizing.estimate_source_bytes(spark.createDataFrame([(1,)], "id bigint")) < 100
    )
    assert (
        sizing.estimate_source_bytes(spark.range(1000).join(spark.range(500), "id"))
        == 1500 * 8
    )


def test_orphan_customer_check_uses_small_partitions(assert_spread):
    assert_spread(
        checks, "check_orphan_lines", "check_orphan_customers", "orphan_customer_count"
    )


def test_monthly_sketches_use_small_partitions(assert_spread, large_dir):
    estimates_df = assert_spread(
        sketches, "monthly_sketches", "approx_monthly_distincts"
    )
    total_row = estimates_df.filter("month_id = 0").first()
    expected_fact = query_duckdb(large_dir, build_table_sql("fact_sales"))
    assert total_row.line_count == len(expected_fact)
    assert total_row.approx_orders == pytest.approx(
        len(expected_fact["invoiceno"].unique()), rel=0.05
    )


def test_total_revenue_check_uses_small_partitions(assert_spread):
    assert_spread(checks, "check_total_revenue", "check_total_revenue", "total_revenue")


def test_unknown_member_impact_check_uses_small_partitions(assert_spread):
    name = "check_unknown_member_impact"
    assert_spread(checks, name, name, "unknown_member_impact")


def test_orphan_report_uses_small_partitions(assert_spread):
    assert_spread(reports, "orphan_impact", "orphan_impact", "orphan_impact")


def test_ingestion_day_profile_scales_shuffle_partitions_with_input_size(
    spark, large_dir
):
    profile_df = JOBS["profile_ingestion_days"](spark, large_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(.*invoiceno.*, (\d+)\)", get_physical_plan(profile_df)
    )
    assert max(map(int, partition_counts)) >= 16
    assert_matches_sql(profile_df, large_dir, build_table_sql("ingestion_days"))
