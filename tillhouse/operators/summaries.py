"""Helpers for combining multiple aggregations into one DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column by its key."""
    return [column.alias(name) for name, column in columns.items()]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_labeled(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading column that identifies each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def labeled_structs(
    label_column: str, columns_by_label: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Build an array with one struct per label, containing the label followed by its columns."""
    return F.array(
        *(
            F.struct(F.lit(name).alias(label_column), *alias_columns(columns))
            for name, columns in columns_by_label.items()
        )
    )


def aggregate_labeled(
    df: DataFrame, label_column: str, aggs_by_label: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute one row of aggregates per label in a single pass, even if the input is empty."""
    return df.agg(labeled_structs(label_column, aggs_by_label).alias("cases")).select(
        F.inline("cases")
    )


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
