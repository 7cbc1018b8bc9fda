"""Parquet tables under one root directory, laid out as ``<root>/<zone>/<table>``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_key, month_of_key
from tillhouse.model import Table
from tillhouse.sources import catalog, files, sizing
from tillhouse.sources.scratch import new_scratch_path

# Spark shifts some earlier dates during predicate pushdown, so filters would miss their rows.
FIRST_GREGORIAN_MONTH = 158211
# Above this many input files, each task has enough rows to fill a file for every month.
FEW_FILES = 256


class Lake:
    """Table storage for one shop. Each table supports only one writer at a time.

    Without a root, the lake is temporary and is deleted on application exit.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "lake")
        self._throwaway = not root

    @property
    def bronze(self) -> str:
        """The landing directory for feeds, which jobs can use as their ``data_dir``."""
        return f"{self.root}/bronze"

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.zone}/{table.name}"

    def holds(self, table: Table) -> bool:
        """Return whether the table exists, even if partially written or missing ``_SUCCESS``."""
        path = self.path(table)
        return files.exists(self.spark, f"{path}/_SUCCESS") or files.has_data(
            self.spark, path
        )

    def is_being_updated(self, table: Table) -> bool:
        """Return whether the table has a pending update."""
        return bool(self._pending_update(table))

    def create(self, table: Table) -> None:
        """Create the table directory if missing, so that a new table can be read as empty."""
        files.make_folder(self.spark, self.path(table))

    def read(self, table: Table, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, only those are listed and scanned."""
        return self._scan(table, partitions).select(table.columns)

    def read_since(self, table: Table, first_month: Column) -> DataFrame:
        """Read a month-partitioned table from ``first_month`` onward."""
        month = F.col(table.partition_by)
        recent_df = self._scan(table).filter(month.isNull() | (month >= first_month))
        return recent_df.select(table.columns)

    def read_days_of(
        self, table: Table, df: DataFrame, observation: Observation | None = None
    ) -> DataFrame:
        """Read at least the days present in ``df`` from a month-partitioned table.

        ``df`` is not scanned if ``observation`` captured ``month_and_day_aggs`` during its write.
        """
        if observation is None:
            metrics = (
                _with_partition_column(table, df)
                .agg(*month_and_day_aggs(table))
                .first()
            )
        else:
            metrics = observation.get
        day_col = table.sort_by
        months = metrics["months"]
        days = metrics["days"]
        julian_months = [month for month in months if month < FIRST_GREGORIAN_MONTH]
        if not days:
            return self.read(table, julian_months)
        values = ", ".join(f"CAST('{day}' AS {table.fields[day_col]})" for day in days)
        df = self.read(table, sorted({*months} - {*julian_months})).filter(
            f"{day_col} IN ({values})"
        )
        return df.unionByName(self.read(table, julian_months)) if julian_months else df

    def data_files(self, table: Table) -> set[str]:
        """Return the URIs of the table's current data files."""
        return set(self._scan(table).inputFiles())

    def read_added(self, table: Table, previous_files: set[str]) -> DataFrame:
        """Read only the files appended since an earlier ``data_files`` snapshot."""
        current_files = self.data_files(table)
        if not previous_files <= current_files:
            raise ValueError(f"{table.name} was rewritten in the meantime")
        new_files = [unquote(uri) for uri in sorted(current_files - previous_files)]
        reader = self.spark.read.schema(table.stored_schema).format("parquet")
        return reader.load(new_files, basePath=self.path(table)).select(table.columns)

    def register(self, table: Table) -> None:
        """Register the table in the session's current database.

        If its partition column is hidden, ``<name>_files`` exposes it for partition pruning.
        """
        spark = self.spark
        source = f"{table.name}_files" if table.hides_partition else table.name
        catalog.register_external_table(
            spark,
            source,
            self.path(table),
            table.stored_schema,
            "parquet",
            {},
            table.partition_by,
        )
        if table.hides_partition:
            qualified_source = catalog.qualify_table_name(spark, source)
            catalog.register_view(spark, table.name, table.columns, qualified_source)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table and return the stored rows.

        An existing table is replaced via staging, as in ``update``, so it survives a failed query.
        """
        if self.holds(table) or self.is_being_updated(table):
            self._stage_and_apply(table, df, None)
        else:
            self._overwrite(table, df, "static")
        return self.read(table)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table as new files. An interrupted run may leave a partial append."""
        # Commit files per task. By default they would wait for the job commit, and files left by
        # a killed job would be committed by the next job along with its own.
        commit_options = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}
        _build_writer(table, df).mode("append").options(**commit_options).save(
            self.path(table)
        )

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Sequence[int]
    ) -> None:
        """Overwrite only the given partitions with the matching rows from ``df``.

        A listed partition with no matching rows is truncated.
        """
        partition_col = table.partition_by
        df = _with_partition_column(table, df).filter(
            F.col(partition_col).isin(list(partitions))
        )
        self._overwrite(table, df, "dynamic")
        written_partitions = df.agg(F.collect_set(partition_col)).first()[0]
        for empty_partition in set(partitions) - set(written_partitions):
            self.write_partition(table, df.limit(0), empty_partition)

    def write_partition(self, table: Table, df: DataFrame, partition: int) -> None:
        """Overwrite a single partition with ``df``."""
        data_df = df.select(
            [name for name in table.columns if name != table.partition_by]
        )
        path = self._partition_path(table, partition)
        data_df.write.parquet(path, mode="overwrite", compression="snappy")

    def update(
        self,
        table: Table,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Sequence[int] | None = None,
    ) -> None:
        """Rewrite the table, or the given partitions, by applying ``transform`` to their rows.

        Parquet has no transactions, so the new rows are staged first and then marked as pending.
        A failure before the marker is written leaves the table unchanged. After that point, the
        update is completed by ``recover``, which runs at the start of every update.
        """
        self.recover(table)
        self._stage_and_apply(
            table, transform(self.read(table, partitions)), partitions
        )

    def recover(self, table: Table) -> None:
        """Ensure a consistent table: create it if missing and complete any pending update."""
        self.create(table)
        pending = self._pending_update(table)
        if not pending:
            return
        staged_df = self.spark.read.schema(table.schema).parquet(pending["rows"])
        if pending["partitions"] is None:
            self._overwrite(table, staged_df, "static")
        else:
            self.replace_partitions(table, staged_df, pending["partitions"])
        self._note_update(table, {})

    def _stage_and_apply(
        self, table: Table, df: DataFrame, partitions: Sequence[int] | None
    ) -> None:
        update_dir = self._update_folder(table)
        staging_dir = files.TemporaryFolder(
            self.spark, update_dir, outlasts_failure=True
        )
        staged_path = files.qualify_path(self.spark, f"{staging_dir.path}/rows")
        with ExitStack() as cleanup_on_error:
            cleanup_on_error.callback(staging_dir.close)
            df.select(table.columns).write.parquet(staged_path)
            cleanup_on_error.pop_all()
        target_partitions = None if partitions is None else list(partitions)
        self._note_update(table, {"rows": staged_path, "partitions": target_partitions})
        self.recover(table)
        staging_dir.close()

    def _scan(self, table: Table, partitions: Sequence[int] | None = None) -> DataFrame:
        reader = self.spark.read.schema(table.stored_schema).format("parquet")
        if partitions is None:
            return reader.load(self.path(table))
        partition_paths = (
            self._partition_path(table, partition) for partition in partitions
        )
        existing_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        return reader.load(existing_paths, basePath=self.path(table))

    def _partition_path(self, table: Table, partition: int) -> str:
        return f"{self.path(table)}/{table.partition_by}={partition:d}"

    def _overwrite(self, table: Table, df: DataFrame, mode: str) -> None:
        skip_rebalance = (
            mode == "static" and table.hides_partition and self._too_many_to_gather(df)
        )
        writer = _build_writer(table, df, gather=not skip_rebalance).mode("overwrite")
        writer.option("partitionOverwriteMode", mode).save(self.path(table))

    def _too_many_to_gather(self, df: DataFrame) -> bool:
        """Return whether the input is too large to justify a shuffle for fewer output files.

        The benefit is smaller in a temporary lake, which only one job reads.
        """
        if (
            self._throwaway
            and sizing.estimate_source_bytes(df) > sizing.SMALL_INPUT_BYTES
        ):
            return True
        return len(df.inputFiles()) > FEW_FILES

    def _update_folder(self, table: Table) -> str:
        return f"{self.root}/updates/{table.zone}/{table.name}"

    def _pending_update(self, table: Table) -> dict:
        return files.read_json_record(
            self.spark, f"{self._update_folder(table)}/_pending.json"
        )

    def _note_update(self, table: Table, pending: dict) -> None:
        files.write_json_record(
            self.spark, f"{self._update_folder(table)}/_pending.json", pending
        )


def month_and_day_aggs(table: Table) -> list[Column]:
    """Return aggregates for the distinct ``months`` and the ``days`` safe for filter pushdown."""
    day = F.col(table.sort_by)
    month = F.col(table.partition_by)
    day_str = F.when(month >= FIRST_GREGORIAN_MONTH, day.cast("string"))
    return [F.collect_set(month).alias("months"), F.collect_set(day_str).alias("days")]


def _with_partition_column(table: Table, df: DataFrame) -> DataFrame:
    if not table.hides_partition:
        return df
    to_month_key = month_key if table.fields[table.sort_by] == "date" else month_of_key
    return df.withColumn(table.partition_by, to_month_key(F.col(table.sort_by)))


def _build_writer(table: Table, df: DataFrame, gather: bool = True) -> DataFrameWriter:
    df = _with_partition_column(table, df.select(table.columns))
    partition_cols = [table.partition_by] if table.partition_by else []
    if partition_cols and gather:
        # Rebalance so that tasks do not each write a small file to every partition. Small
        # partitions get one file each, and large ones are split across as many tasks as needed.
        df = df.hint("rebalance", *partition_cols)
    if table.sort_by:
        df = df.sortWithinPartitions(*partition_cols, table.sort_by)
    writer = df.write.format("parquet").option("compression", "snappy")
    return writer.partitionBy(partition_cols) if partition_cols else writer
