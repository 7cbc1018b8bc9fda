"""Tests that larger dimensions do not increase per-task data volume when building the fact table."""

import pytest
from pyspark.sql import functions as F

from tests import odd_shop
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    count_broadcast_rows,
    create_df,
    make_order,
    make_sale,
    count_shuffled_rows,
)
from tillhouse.definitions import build_table_sql
from tillhouse.jobs import JOBS
from tillhouse.model import FACT_SALES, ORDERS_RAW, PRODUCTS_RAW, USERS_RAW
from tillhouse.operators import checks, reports, star
from tillhouse.operators.orphans import FOREIGN_KEYS
from tillhouse.session import session_settings

NUM_IDS = 300_000
NUM_LINES = 20_000


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write the odd_shop feeds with many extra products, users and order lines, a few orphaned."""
    feeds = odd_shop.generate_feeds()
    dimension_rows = [{"id": key} for key in range(1000, NUM_IDS) if key % 101]
    order_lines = [
        make_order(
            invoiceno=f"n{i // 4}", productid=str(1000 + i), customerid=str(NUM_IDS - i)
        )
        for i in range(NUM_LINES)
    ]
    extra_rows = {
        ORDERS_RAW: [*order_lines, *order_lines[::3]],
        PRODUCTS_RAW: dimension_rows,
        USERS_RAW: dimension_rows,
    }
    extended_feeds = {
        table: [*feeds[table], *rows] for table, rows in extra_rows.items()
    }
    return odd_shop.write_feeds(
        tmp_path_factory.mktemp("crowded"), feeds | extended_feeds
    )


def test_total_revenue_does_not_broadcast_all_dimension_ids(spark, crowded_dir):
    total_df = JOBS["check_total_revenue"](spark, crowded_dir)
    assert count_broadcast_rows(total_df) < NUM_IDS / 20
    assert_matches_sql(total_df, crowded_dir, build_table_sql("total_revenue"))


@pytest.mark.parametrize("gap", [2, 2**40 + 1])
def test_dense_and_sparse_ids_match_exactly_within_broadcast_threshold(spark, gap):
    boundary_ids = [-(2**63), -65, -64, -1, 63, 2**32 + 1, 2**63 - 1]
    dimension_ids = {*boundary_ids, *range(0, 3000 * gap, gap)}
    nearby_ids = [
        key + offset
        for key in (*boundary_ids, 0, gap, 2999 * gap)
        for offset in (-64, -1, 0, 0, 1, 32)
    ]
    input_ids = [None, *(key for key in nearby_ids if -(2**63) <= key < 2**63)]
    dimension_key_dfs = {
        name: create_df(spark, f"{name} bigint", zip(dimension_ids))
        for name in FOREIGN_KEYS
    }
    input_df = create_df(spark, "given bigint", zip(input_ids))
    lines_df = input_df.withColumns(dict.fromkeys(FOREIGN_KEYS, F.col("given")))

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        result_df = star.nullify_unmatched_foreign_keys(lines_df, dimension_key_dfs)
        assert count_broadcast_rows(result_df) < len(dimension_ids) / 10
        expected = [
            (key, key, key) if key in dimension_ids else (key, None, None)
            for key in input_ids
        ]
        assert_rows_equal(result_df.select("given", *FOREIGN_KEYS), expected)


def test_unknown_member_impact_shuffles_only_orphan_rows(spark, crowded_dir):
    impact_df = JOBS["check_unknown_member_impact"](spark, crowded_dir)
    assert count_shuffled_rows(impact_df) < NUM_LINES / 10
    assert count_broadcast_rows(impact_df) < NUM_IDS / 20
    assert_matches_sql(impact_df, crowded_dir, build_table_sql("unknown_member_impact"))


def test_reports_both_unknown_members_when_fact_has_no_orphans(spark):
    impact_df = checks.check_unknown_member_impact(
        create_df(spark, FACT_SALES, [make_sale()])
    )
    assert_rows_equal(impact_df, [(key, 0, None, None) for key in FOREIGN_KEYS])


@pytest.mark.parametrize("limit", ["256k", "-1"])
def test_orphan_report_does_not_materialize_fact_table(spark, crowded_dir, lake, limit):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        report_df = JOBS["orphan_impact"](spark, crowded_dir, lake.root)
    assert not lake.holds(FACT_SALES)
    assert_matches_sql(report_df, crowded_dir, build_table_sql("orphan_impact"))


def test_orphan_report_scans_fact_table_once(spark, either_join):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    fact_df = create_df(
        spark, FACT_SALES, [make_sale(quantity=quantity) for quantity in range(50)]
    )
    products_df, customers_df = (
        create_df(spark, f"{key} bigint", [(1,), (1,)]) for key in FOREIGN_KEYS
    )
    report_df = reports.orphan_impact(
        fact_df.mapInArrow(count_rows, fact_df.schema), customers_df, products_df
    )
    assert_rows_equal(report_df.select("line_count"), [(200,)])
    assert rows_read.value == 50
