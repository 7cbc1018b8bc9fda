"""Locate and read the input tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import ORDERS_RAW, PRODUCTS_RAW, USERS_RAW, Table
from tillhouse.sources import files, order_files, snapshots
from tillhouse.sources.sizing import repartition_if_small

# Readers for each raw table's text files in the bronze zone.
TEXT_SCANS = {
    ORDERS_RAW: order_files.scan_orders_csv,
    PRODUCTS_RAW: snapshots.scan_products_jsonl,
    USERS_RAW: snapshots.scan_users_jsonl,
}


@dataclass(frozen=True)
class Feed:
    """An input table's path and reader function."""

    path: str
    scan: Callable[[SparkSession, str], DataFrame]

    def read(self, spark: SparkSession) -> DataFrame:
        return self.scan(spark, self.path)


def parquet_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def _scan_parquet(table: Table, spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.schema(table.schema).parquet(path)
    # Only orders need the extra parallelism, because their strings have yet to be parsed.
    return (
        repartition_if_small(df, "_metadata.row_index") if table == ORDERS_RAW else df
    )


def find_feed(spark: SparkSession, data_dir: str, table: Table) -> Feed:
    """Find the feed at ``<data_dir>/<table>.parquet``, falling back to ``<data_dir>/<table>``.

    The fallback directory holds landed text files. Both are read with the table's declared schema.
    """
    parquet_source = parquet_path(data_dir, table)
    landing_dir = f"{data_dir}/{table.name}"
    if files.exists(spark, parquet_source):
        return Feed(parquet_source, partial(_scan_parquet, table))
    if table in TEXT_SCANS and files.exists(spark, landing_dir):
        return Feed(landing_dir, TEXT_SCANS[table])
    raise FileNotFoundError(f"there is no feed {table.name} in {data_dir}")
