"""Order files: comma-separated text without quoting, in ``ingestion_date=YYYY-MM-DD`` folders.

Spark's CSV source looks after each file's header, but reads and writes the lines whole. They are
split afterwards, because its own tokenizer fails on a line with too many commas. It passes over
lines of nothing but tabs and control characters, so the text source is asked for those.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.parsing import is_blank
from tillhouse.model import ORDER_FIELDS, ORDER_HEADER
from tillhouse.sources import catalog

_SCHEMA = "line_text string, ingestion_date string"
# Spark always uses separator, quote, escape and comment characters. A line cannot contain a line
# break, so setting each option to one makes Spark treat all other characters literally.
_LINE_READ_OPTIONS = {
    "header": "true",
    "sep": "\r",
    "quote": "\n",
    "escape": "\n",
    "comment": "\n",
}
_LINE_WRITE_OPTIONS = {
    **_LINE_READ_OPTIONS,
    "lineSep": "\n",
    "escapeQuotes": "false",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_SKIPPED_LINE_FILTER = (
    r"line_text < '!' AND trim(line_text) != '' AND line_text RLIKE r'^[\x00-\x20]++\z'"
)
# Two projections that split a line into columns, written in SQL so a catalog view can reuse them.
_SPLIT_EXPRS = [
    f"split(line_text, ',', {len(ORDER_FIELDS) + 1}) AS fields",
    "ingestion_date",
]
_COLUMN_EXPRS = [
    *(
        f"coalesce(get(fields, {index}), '') AS {name}"
        for index, name in enumerate(ORDER_FIELDS)
    ),
    "ingestion_date",
]


def _split_into_columns(lines_df: DataFrame) -> DataFrame:
    return lines_df.selectExpr(*_SPLIT_EXPRS).selectExpr(*_COLUMN_EXPRS)


def _read_lines(
    make_reader: Callable[[], DataFrameReader | DataStreamReader],
    path: str,
    schema: str = _SCHEMA,
) -> DataFrame:
    # Spark logs a warning for every file whose header does not match the column name.
    csv_schema = schema.replace("line_text", f"`{ORDER_HEADER}`")
    lines_df = make_reader().schema(csv_schema).options(**_LINE_READ_OPTIONS).csv(path)
    skipped_df = _read_text(make_reader(), path, schema).filter(_SKIPPED_LINE_FILTER)
    return lines_df.withColumnRenamed(ORDER_HEADER, "line_text").unionByName(skipped_df)


def _read_text(
    reader: DataFrameReader | DataStreamReader, path: str, schema: str
) -> DataFrame:
    lines_df = reader.schema(schema).text(path)
    # With no partition directories, Spark expects the date inside the files and the scan fails.
    return (
        lines_df if lines_df.isStreaming or lines_df.inputFiles() else lines_df.limit(0)
    )


def land_partition(file_lines: DataFrame, path: str) -> None:
    """Write raw lines unchanged, overwriting their ingestion date partitions.

    Other partitions are untouched. There is no shuffle: each task writes its part of a source file
    as a separate file with its own header.
    """
    # The writer skips null lines but still creates the file, so a header-only upload truncates
    # its partition.
    data_line = F.when(F.col("line_no") != 1, F.col("line_text"))
    (
        file_lines.select(data_line.alias(ORDER_HEADER), "ingestion_date")
        .write.partitionBy("ingestion_date")
        .options(partitionOverwriteMode="dynamic", **_LINE_WRITE_OPTIONS)
        .csv(path, mode="overwrite")
    )


def land_order_files(
    spark: SparkSession, source: str, path: str, ingestion_date: date
) -> None:
    """Overwrite an ingestion date partition with the data lines of a CSV file or directory."""
    lines_df = _read_lines(lambda: spark.read, source, "line_text string").toDF(
        ORDER_HEADER
    )
    partition_path = f"{path}/ingestion_date={ingestion_date.isoformat()}"
    lines_df.write.options(**_LINE_WRITE_OPTIONS).csv(partition_path, mode="overwrite")


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the landed data lines verbatim."""
    lines_df = _read_text(spark.read, path, _SCHEMA)
    text = F.col("line_text")
    # A header repeated later in a file counts as data, so drop only one occurrence per file.
    repeated_headers_df = (
        lines_df.filter(text == ORDER_HEADER)
        .groupBy("_metadata.file_path", "ingestion_date", "line_text")
        .count()
        .withColumn("nth", F.explode(F.sequence(F.lit(1), "count")))
        .filter(F.col("nth") > 1)
        .select("ingestion_date", "line_text")
    )
    return repeated_headers_df.unionByName(
        lines_df.filter((text != ORDER_HEADER) & ~is_blank(text))
    )


def scan_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read order files as seven positional string columns plus the ``ingestion_date`` partition.

    Missing fields become empty strings and extra fields are ignored, so malformed lines never fail
    the scan. Headers and lines that are empty or contain only spaces are skipped.
    """
    return _split_into_columns(_read_lines(lambda: spark.read, path))


def stream_orders_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream order files as they arrive, parsing them as ``scan_orders_csv`` does."""
    return _split_into_columns(
        _read_lines(lambda: spark.readStream.options(**options), path)
    )


def register_orders_view(spark: SparkSession, name: str, path: str) -> None:
    """Register a view matching ``scan_orders_csv``, over ``<name>_files`` and ``<name>_text``."""
    queries = []
    for source, file_format, options, predicate in (
        (f"{name}_files", "csv", _LINE_READ_OPTIONS, "true"),
        (f"{name}_text", "text", {}, _SKIPPED_LINE_FILTER),
    ):
        catalog.register_external_table(
            spark, source, path, _SCHEMA, file_format, options, "ingestion_date"
        )
        table = catalog.qualify_table_name(spark, source)
        queries.append(
            f"SELECT {', '.join(_SPLIT_EXPRS)} FROM {table} WHERE {predicate}"
        )
    catalog.register_view(
        spark, name, _COLUMN_EXPRS, f"({' UNION ALL '.join(queries)})"
    )


def split_order_lines(file_lines: DataFrame) -> DataFrame:
    """Parse raw lines into the rows ``scan_orders_csv`` would return, without writing files."""
    is_data = (F.col("line_no") != 1) & ~is_blank(F.col("line_text"))
    return _split_into_columns(file_lines.filter(is_data))
