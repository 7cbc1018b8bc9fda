"""Product and customer snapshots, stored as JSON Lines directories that each upload overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.json_objects import parse_json_line, maps_to_structs
from tillhouse.functions.parsing import is_blank
from tillhouse.model import PRODUCTS_RAW, USERS_RAW, Fields
from tillhouse.sources import catalog
from tillhouse.sources.sizing import repartition_if_small

_LINE_SCHEMA = "line_text string"


def _build_records_expr(fields: Fields) -> str:
    return f"inline({maps_to_structs(parse_json_line('line_text'), fields)})"


def land_snapshot(file_lines: DataFrame, path: str) -> None:
    """Write the raw lines unchanged, overwriting the entire previous snapshot."""
    # Readers strip a byte order mark (BOM) at the start of a file; prepend a blank line to keep it.
    bom_safe_line = F.regexp_replace("line_text", r"\A(?=\uFEFF)", "\n")
    file_lines.select(bom_safe_line).write.mode("overwrite").text(path)


def landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot's non-blank lines verbatim."""
    return (
        spark.read.schema(_LINE_SCHEMA).text(path).filter(~is_blank(F.col("line_text")))
    )


def read_malformed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-blank snapshot lines that are not a single complete JSON object."""
    return landed_lines(spark, path).filter(f"size({parse_json_line('line_text')}) = 0")


def scan_jsonl(spark: SparkSession, path: str, fields: Fields) -> DataFrame:
    """Read JSON Lines files, returning one row per line that is a complete JSON object.

    Keys are matched to the declared fields case-insensitively, and unknown keys are ignored. A
    value incompatible with its field's type becomes null without affecting the other fields.
    """
    lines_df = repartition_if_small(
        spark.read.schema(_LINE_SCHEMA).text(path), "line_text"
    )
    return lines_df.selectExpr(_build_records_expr(fields))


def scan_products_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot of the product catalog."""
    return scan_jsonl(spark, path, PRODUCTS_RAW.fields)


def scan_users_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot of the customer accounts."""
    return scan_jsonl(spark, path, USERS_RAW.fields)


def register_snapshot_view(
    spark: SparkSession, name: str, path: str, fields: Fields
) -> None:
    """Register a view equivalent to ``scan_jsonl`` over the external table ``<name>_files``."""
    source_table = f"{name}_files"
    catalog.register_external_table(spark, source_table, path, _LINE_SCHEMA, "text")
    catalog.register_view(
        spark,
        name,
        [_build_records_expr(fields)],
        catalog.qualify_table_name(spark, source_table),
    )
