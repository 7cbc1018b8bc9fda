"""Tests that approximate aggregates stay within their error bounds on generated and edge-case feeds."""

from collections import defaultdict

import pytest

from tests.support import query_duckdb, collect_rows
from tillhouse.definitions import build_table_sql
from tillhouse.plans import estimates


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_monthly_distincts(spark, data_dir):
    lines_by_month = defaultdict(list)
    for line in query_duckdb(data_dir, build_table_sql("sales")).to_pylist():
        lines_by_month[line["month_id"]].append(line)
        lines_by_month[0].append(line)
    expected = [
        (
            month,
            len(lines),
            approx_count(len({line["invoiceno"] for line in lines} - {None})),
            approx_count(len({line["customer_id"] for line in lines} - {-1})),
        )
        for month, lines in sorted(lines_by_month.items())
    ]
    assert (
        sorted(collect_rows(estimates.approx_monthly_distincts(spark, data_dir)))
        == expected
    )


def test_basket_quantiles(spark, data_dir):
    baskets = defaultdict(lambda: defaultdict(int))
    for line in query_duckdb(data_dir, build_table_sql("sales")).to_pylist():
        baskets[line["country"]][line["invoiceno"]] += line["amount"]
    actual = collect_rows(estimates.approx_basket_quantiles(spark, data_dir))
    assert sorted(country for country, *_ in actual) == sorted(baskets)
    for country, count, *quantiles in actual:
        totals = sorted(map(float, baskets[country].values()))
        assert count == len(totals) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            rank_tolerance = 0.005 * count + 1
            candidates = [
                total
                for rank, total in enumerate(totals, 1)
                if abs(rank - probability * count) <= rank_tolerance
            ]
            assert candidates[0] - 0.0051 <= estimate <= candidates[-1] + 0.0051


def test_frequent_keys(spark, data_dir):
    orders = query_duckdb(data_dir, build_table_sql("typed_orders"))
    exact_counts = {
        (key, entry["values"]): entry["counts"]
        for key in ("product_id", "customer_id")
        for entry in orders[key].drop_null().value_counts().to_pylist()
    }
    estimated_counts = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_frequent_keys(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(orders)
    } <= set(estimated_counts)
    for key, estimate in estimated_counts.items():
        assert (
            exact_counts[key]
            >= 0.005 * len(orders)
            >= abs(estimate - exact_counts[key])
        )


def test_column_cardinality(spark, data_dir):
    columns = query_duckdb(data_dir, "SELECT * FROM orders_raw").to_pydict()
    expected = [
        (
            name,
            len(values) - values.count(None),
            approx_count(len(set(values) - {None})),
        )
        for name, values in columns.items()
    ]
    assert (
        collect_rows(estimates.approx_column_cardinality(spark, data_dir)) == expected
    )


@pytest.mark.parametrize("share", [1e-4, 1e-7])
def test_frequent_keys_are_exact_for_very_small_thresholds(spark, odd_dir, share):
    orders = query_duckdb(odd_dir, build_table_sql("typed_orders"))
    exact_counts = {
        (key, entry["values"], entry["counts"])
        for key in ("product_id", "customer_id")
        for entry in orders[key].drop_null().value_counts().to_pylist()
    }
    assert (
        set(collect_rows(estimates.approx_frequent_keys(spark, odd_dir, share=share)))
        == exact_counts
    )
