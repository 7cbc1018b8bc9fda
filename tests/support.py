"""Test helpers for building small inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.model import FACT_SALES, ORDERS_RAW, Table


def create_arrow_table(schema: Table | str, rows) -> pa.Table:
    """Create an Arrow table from dicts or tuples. Missing columns are null."""
    spark_schema = StructType.fromDDL(
        schema if isinstance(schema, str) else schema.schema
    )
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def create_df(spark, schema: Table | str, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def make_order(**changes) -> dict:
    """Build a raw order row from valid defaults and the given column overrides."""
    defaults = (
        "1001",
        "1",
        "2",
        "2026-05-03 10:00:00",
        "5.00",
        "1",
        "France",
        "2026-05-04",
    )
    return dict(zip(ORDERS_RAW.columns, defaults)) | changes


def make_sale(**changes) -> dict:
    """Build a fact row, deriving its amount and return flag from quantity and price unless given."""
    row = (
        dict(zip(FACT_SALES.columns, ("1001", 20260503, 1, 1, "FR", 1, 10.0))) | changes
    )
    derived = {
        "line_amount": row["quantity"] * row["unit_price"],
        "is_return": row["quantity"] < 0,
    }
    return derived | row


def _to_nested_tuples(value):
    if isinstance(value, dict):
        return tuple(map(_to_nested_tuples, value.values()))
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, (list, tuple))
        else value
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in DataFrame order, optionally selecting only the given columns."""
    return [
        _to_nested_tuples(row)
        for row in (df.select(*columns) if columns else df).collect()
    ]


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def _sort_key(row: tuple) -> tuple:
    non_float_key = repr([value for value in row if not isinstance(value, float)])
    return non_float_key, [round(value, 5) for value in row if isinstance(value, float)]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-12, abs_tol=1e-7)
    return found == expected


def assert_rows_equal(df: DataFrame, expected: DataFrame | list[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = (
        collect_rows(expected)
        if isinstance(expected, DataFrame)
        else map(_to_nested_tuples, expected)
    )
    expected_rows = sorted(expected_rows, key=_sort_key)
    assert [
        pair
        for pair in zip(actual_rows, expected_rows)
        if not all(map(_values_match, *pair))
    ][:3] == []
    assert list(map(len, actual_rows)) == list(map(len, expected_rows))


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query with every feed in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, non-nested column types and rows match the DuckDB result."""
    expected = query_duckdb(data_dir, query)
    assert df.columns == expected.column_names
    for actual_field, expected_field in zip(
        to_arrow_schema(df.schema), expected.schema
    ):
        assert (
            pa.types.is_nested(actual_field.type)
            or actual_field.type == expected_field.type
        ), actual_field.name
    assert_rows_equal(df, expected.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        children = node.children()
        children_total = sum(
            sum_subtree(children.apply(index)) for index in range(children.size())
        )
        if node_type != operator:
            return children_total
        return children_total + node.metrics().apply(metric).value()

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of shuffle records written."""
    return _sum_plan_metric(df, "ShuffleExchangeExec", "shuffleRecordsWritten")


def count_broadcast_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows broadcast."""
    return _sum_plan_metric(df, "BroadcastExchangeExec", "numOutputRows")


def count_input_rows(spark, job: Callable[[], object]) -> int:
    """Run a job and return the number of rows read from files across all of its stages."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    job()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    store = context.statusStore()
    stage_ids = filter(
        tracker.getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    return sum(
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    )


def data_files(directory: str | Path) -> dict[str, int]:
    """Map each data file under a directory to its modification time."""
    paths = (path for path in Path(directory).rglob("[!._]*") if path.is_file())
    return {str(path): path.stat().st_mtime_ns for path in paths}
