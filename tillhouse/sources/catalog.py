"""Catalog entries for existing files. Registering or dropping an entry never modifies the files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tillhouse.sources import files


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualify_table_name(spark: SparkSession, name: str) -> str:
    """Qualify a name with the current database so that a temporary view cannot shadow it."""
    return f"`{spark.catalog.currentDatabase()}`.`{name}`"


def drop_view_or_external_table(spark: SparkSession, name: str) -> None:
    """Drop a view or external table. Raise for a managed table, whose data would be deleted."""
    name = qualify_table_name(spark, name)
    if not spark.catalog.tableExists(name):
        return
    table_type = spark.catalog.getTable(name).tableType
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table; rename it or use another database"
        )
    spark.sql(f"DROP {'TABLE' if table_type == 'EXTERNAL' else 'VIEW'} {name}")


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: str,
    file_format: str,
    options: Mapping[str, str] | None = None,
    partition_by: str | None = None,
) -> None:
    """Create or replace an external table over the files at ``path``."""
    clauses = [
        f"CREATE TABLE {qualify_table_name(spark, name)} ({schema}) USING {file_format}"
    ]
    if options:
        pairs = ", ".join(
            f"{key} {_quote_sql_literal(value)}" for key, value in options.items()
        )
        clauses.append(f"OPTIONS ({pairs})")
    if partition_by:
        clauses.append(f"PARTITIONED BY ({partition_by})")
    clauses.append(f"LOCATION {_quote_sql_literal(files.qualify_path(spark, path))}")
    drop_view_or_external_table(spark, name)
    spark.sql(" ".join(clauses))
    if partition_by:
        discover_partitions(spark, name)


def discover_partitions(spark: SparkSession, name: str) -> None:
    """Register all of a table's partitions, including those added since it was created."""
    spark.catalog.recoverPartitions(qualify_table_name(spark, name))


def register_view(
    spark: SparkSession, name: str, columns: Sequence[str], source: str
) -> None:
    """Create or replace a view that selects SQL expressions from ``source``."""
    drop_view_or_external_table(spark, name)
    spark.sql(
        f"CREATE VIEW {qualify_table_name(spark, name)} AS SELECT {', '.join(columns)} FROM {source}"
    )
