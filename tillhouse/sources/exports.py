"""CSV report exports for spreadsheets and other tools outside the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.sources.scratch import materialize

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_csv(report: DataFrame, path: str) -> DataFrame:
    """Write a report to a single CSV file, preserving row order, and return the exported rows.

    Values are quoted, embedded quotes are doubled and nulls are written as empty fields. The
    report is computed once, in parallel; only the result is shuffled to a single partition.
    """
    indexed_df = report.withColumn("_position", F.monotonically_increasing_id())
    df = materialize(
        indexed_df.repartition(1).sortWithinPartitions("_position").drop("_position")
    )
    write_export(df, path)
    return df


def write_export(df: DataFrame, path: str) -> None:
    """Write a materialized DataFrame, such as the result of ``export_csv``, to one CSV file."""
    df.coalesce(1).write.mode("overwrite").options(quoteAll=True, **_CSV_OPTIONS).csv(
        path
    )


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read an export. CSV cannot distinguish empty strings from nulls, so both are read as null."""
    reader = spark.read.schema(schema).options(
        multiLine=True, lineSep="\n", mode="FAILFAST"
    )
    return reader.options(**_CSV_OPTIONS).csv(path)
