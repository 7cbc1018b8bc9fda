"""Start streaming queries that write to a lake, and await their termination."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.model import Table
from tillhouse.session import is_local, session_settings, get_shuffle_partitions
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import temporary_scratch

# File source options: process a backlog in micro-batches of roughly this size.
RATE_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(64 * 2**30)}
# Store state in RocksDB on local disk so its size is not limited by executor memory.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    # A query opens one state store per shuffle partition, and its checkpoint fixes that count. A
    # cluster may scale up to the configured count; local mode needs at most one store per core.
    if not is_local(spark):
        return ROCKSDB_STATE_CONFIG
    num_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return {**ROCKSDB_STATE_CONFIG, "spark.sql.shuffle.partitions": str(num_partitions)}


class Sinks:
    """Starts queries that write to a lake and checkpoint to its ``progress`` directory.

    With a trigger ``interval`` such as ``"1 minute"``, queries run until stopped. Without one, they
    process all available data and terminate, then resume from the checkpoint on restart.
    """

    def __init__(self, lake: Lake, interval: str | None = None):
        self.lake = lake
        self.interval = interval

    def append(self, table: Table, stream_df: DataFrame) -> StreamingQuery:
        """Append each row to the table exactly once, without deduplicating the input."""
        writer = stream_df.select(table.columns).writeStream.format("parquet")
        return self._start(
            table, writer.options(path=self.lake.path(table), compression="snappy")
        )

    def each_batch(
        self,
        table: Table,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Maintain a table by calling ``write_batch`` at least once with each batch and its ID."""

        def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(self.lake.spark):
                write_batch(batch_df, batch_id)

        self.lake.create(table)
        return self._start(
            table,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(
                write_batch_with_cleanup
            ),
        )

    def _start(self, table: Table, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.lake.root}/progress/{table.name}"
        with session_settings(
            self.lake.spark, _get_state_store_config(self.lake.spark)
        ):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    started: list[StreamingQuery] = []
    try:
        started.extend(queries)
        running = started
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in started:
            query.stop()
