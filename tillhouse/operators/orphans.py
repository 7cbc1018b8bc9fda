"""Detect orphan order lines, whose product or customer id is null or not in its parent table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import rounded_sum
from tillhouse.operators.summaries import labeled_structs, alias_columns, union_labeled

FOREIGN_KEYS = ("product_id", "customer_id")
_ORPHAN_KEY_COLUMNS = ["key_name", "missing_id"]


def get_known_ids(products: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct non-null ids in the parent table of each foreign key."""
    parents = zip(FOREIGN_KEYS, (products, customers))
    return {key: parent.select(key).dropna().distinct() for key, parent in parents}


def aggregate_orphans(
    lines: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate orphan lines by ``key_name`` and ``missing_id``; a line may count for both keys.

    Lines are aggregated by id before the anti-join, so one scan covers both foreign keys and the
    join receives a single row per id.
    """
    totals = _aggregate_by_id(lines, measures)
    return totals.join(
        _union_known_ids(get_known_ids(products, customers)),
        _ORPHAN_KEY_COLUMNS,
        "left_anti",
    )


def count_id_usage(lines: DataFrame, known_ids: Mapping[str, DataFrame]) -> DataFrame:
    """Count lines per referenced id, as ``key_name``, ``id``, ``lines`` and ``is_missing``."""
    totals = _aggregate_by_id(lines, {"lines": F.count("*")})
    joined = totals.join(
        _union_known_ids(known_ids).withColumn("is_missing", F.lit(False)),
        _ORPHAN_KEY_COLUMNS,
        "left",
    )
    return joined.fillna({"is_missing": True}).withColumnRenamed("missing_id", "id")


def _aggregate_by_id(lines: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    key_structs = labeled_structs(
        "key_name", {key: {"missing_id": F.col(key)} for key in FOREIGN_KEYS}
    )
    return (
        lines.select("*", F.inline(key_structs))
        .groupBy(_ORPHAN_KEY_COLUMNS)
        .agg(*alias_columns(measures))
    )


def _union_known_ids(known_ids: Mapping[str, DataFrame]) -> DataFrame:
    return union_labeled(
        "key_name", {key: ids.toDF("missing_id") for key, ids in known_ids.items()}
    )


def measure_for_key(key: str, measure: str) -> Column:
    """Return an ``aggregate_orphans`` measure for rows of one foreign key, and null otherwise."""
    return F.when(F.col("key_name") == key, F.col(measure))


def find_orphans(
    orders_clean: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each orphan id with the line count, amount and date range of the affected orders."""
    measures = {
        "line_count": F.count("*"),
        "amount": rounded_sum(),
        "first_date": F.min("invoice_date"),
        "last_date": F.max("invoice_date"),
    }
    return aggregate_orphans(orders_clean, products, customers, measures)
