"""Size-based partitioning and broadcast heuristics. Sizes refer to the files on disk."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.scratch import materialize

# Spark's file splits are at least 4 MiB, so input up to this size uses only a few cores.
SMALL_INPUT_BYTES = 16 * 2**20
# Minimum input size that justifies a separate task.
BYTES_PER_TASK = 256 * 2**10
# Target input size for a task that holds its rows in memory (about 400,000 order lines).
HELD_BYTES = 4 * 2**20
# Files up to this size have few enough keys for their hash table to fit easily in task memory.
SMALL_KEY_SET_BYTES = 2**20
# Above this many tasks, shuffle overhead outweighs the cost of spilling.
MAX_TASKS = 20_000
# The optimizer's default size estimate for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, as shown by ``explain("cost")``."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the plan's leaf nodes, giving an estimate not inflated by joins."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return sum(size for size in sizes if size < UNKNOWN_BYTES)


def estimate_num_tasks(rows: DataFrame, growth: int = 1) -> int:
    """Estimate the tasks needed for partitions to fit in memory, scaling input by ``growth``."""
    required_tasks = math.ceil(growth * estimate_source_bytes(rows) / HELD_BYTES)
    return max(
        min(required_tasks, MAX_TASKS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast threshold."""
    return estimate_size_bytes(rows) <= get_broadcast_threshold(rows.sparkSession)


def are_few(keys: DataFrame) -> bool:
    """Return whether the full key set is small enough to broadcast without counting it first.

    The optimizer's estimate alone is unreliable: it attributes about two bytes of the compressed
    file to each key of a wide table, while a broadcast hash table needs about a hundred.
    """
    return fits_broadcast(keys) and estimate_source_bytes(keys) <= SMALL_KEY_SET_BYTES


def materialize_if_large(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table if its estimated size exceeds the broadcast threshold.

    The optimizer cannot tell how much a filter or aggregation removes; the written files give it
    the actual size.
    """
    return lookup_df if fits_broadcast(lookup_df) else materialize(lookup_df)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across cores to parallelize expensive parsing.

    The file scan already splits larger input well, so it is returned unchanged to avoid a shuffle.
    """
    size_bytes = estimate_size_bytes(df)
    if size_bytes > SMALL_INPUT_BYTES:
        return df
    num_partitions = min(
        size_bytes // BYTES_PER_TASK, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 2 * len(df.inputFiles())
        else df
    )
