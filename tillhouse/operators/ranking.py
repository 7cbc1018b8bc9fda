"""Rankings and running totals that avoid shuffling a whole table or group into one partition."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize


def top_k(
    df: DataFrame, measure: Column, k: int, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the top k rows by descending measure, breaking ties in ascending order, nulls last.

    Each task computes a local top k, and only those rows are merged.
    """
    return df.orderBy(measure.desc(), *map(F.asc_nulls_last, tiebreakers)).limit(k)


def rank_by(top_rows: DataFrame, measure: Column, rank_name: str) -> DataFrame:
    """Rank a ``top_k`` result. Ties share a rank, and ranks match those in the full table."""
    return top_rows.withColumn(rank_name, F.rank().over(Window.orderBy(measure.desc())))


def top_k_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first k rows of each group, numbered from 1 in ``place``.

    Spark also applies the row number limit before the shuffle, so each task shuffles at most k
    rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``total_<name>`` for each measure, within each group.

    The running sum includes the current row. ``order_by`` must have no ties, and ``group_keys``
    must be non-null. Rows are range-partitioned evenly. Each partition computes a local running
    sum, which is then offset by the subtotals of the preceding partitions.
    """
    partitioned = df.withColumns(
        {f"_{name}": measure for name, measure in measures.items()}
    )
    partitioned = partitioned.repartitionByRange(*group_keys, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range boundaries are resampled on each execution, and both plans below must use the same ones.
    partitioned = materialize(partitioned)
    partition_keys = [*group_keys, "_slice"]

    group_window = Window.partitionBy(*group_keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    subtotals = partitioned.groupBy(*partition_keys).agg(
        *(F.sum(f"_{name}").alias(name) for name in measures)
    )
    offsets = subtotals.select(
        *partition_keys,
        *(
            F.sum(name).over(preceding_window).alias(f"running_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in measures),
    )
    running_sums = {
        f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
        + F.sum(f"_{name}").over(running_window)
        for name in measures
    }
    total_columns = [f"total_{name}" for name in measures]
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(running_sums)
        .select(*df.columns, *running_sums, *total_columns)
    )
