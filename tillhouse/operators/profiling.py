"""Data quality profiles of the raw feeds, used to choose cleaning rules. Duplicates are counted."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, rounded_sum
from tillhouse.functions.parsing import (
    is_blank,
    is_day_first,
    parse_mixed_date,
    safe_cast,
)
from tillhouse.functions.rules import rejection_reason, rejection_rules
from tillhouse.functions.sales import line_amount
from tillhouse.model import ORDER_FIELDS, ORDER_HEADER
from tillhouse.operators.cleaning import (
    LINE_KEY_COLUMNS,
    block_filter_pushdown,
    validate_orders,
    merge_duplicate_lines,
    parse_orders,
)
from tillhouse.operators.orphans import FOREIGN_KEYS, measure_for_key, aggregate_orphans
from tillhouse.operators.summaries import (
    labeled_structs,
    aggregate_labeled,
    alias_columns,
    sum_or_zero,
)


def _is_unreadable(text: Column, dtype: str) -> Column:
    return ~is_blank(text) & safe_cast(text, dtype).isNull()


def profile_missing(
    df: DataFrame, target_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Count values per column that are null, blank or fail the cast given in ``target_types``."""
    target_types = target_types or {}
    zero = F.lit(0).cast("bigint")

    def build_counts(name: str, dtype: str) -> dict[str, Column]:
        value = F.col(name)
        counts = {
            "row_count": F.count("*"),
            "null_count": F.count("*") - F.count(value),
            "blank_count": F.count_if(is_blank(value)) if dtype == "string" else zero,
            "unreadable_count": zero,
        }
        if name in target_types:
            counts["unreadable_count"] = F.count_if(
                _is_unreadable(value, target_types[name])
            )
        return counts

    aggregations = {name: build_counts(name, dtype) for name, dtype in df.dtypes}
    return aggregate_labeled(df, "column_name", aggregations)


def profile_unreadable_values(
    df: DataFrame, target_types: Mapping[str, str]
) -> DataFrame:
    """Group each column's unparseable values by ``pattern``, with a count and an example.

    Each digit is masked as ``9`` and each run of letters as ``a``, so ``$5.00`` becomes ``$9.99``.
    """
    unparseable_values = {
        name: {"value": F.when(_is_unreadable(F.col(name), dtype), F.col(name))}
        for name, dtype in target_types.items()
    }
    pattern = F.regexp_replace(F.regexp_replace("value", r"\p{L}+", "a"), "[0-9]", "9")
    return (
        df.select(F.inline(labeled_structs("column_name", unparseable_values)))
        .dropna()
        .groupBy("column_name", pattern.alias("pattern"))
        .agg(F.count("*").alias("row_count"), F.min("value").alias("example"))
    )


def profile_anomalies(orders_raw: DataFrame) -> DataFrame:
    """Report the line count, invoice count and quantity range per price or quantity anomaly."""
    quantity = F.col("quantity")
    rules = rejection_rules()
    anomalies = {
        "zero_price": rules["zero_price"],
        "sign_conflict": rules["sign_conflict"],
        "zero_quantity": quantity == 0,
    }
    aggregations = {
        name: {
            "line_count": F.count_if(condition),
            "invoice_count": F.count_distinct(F.when(condition, F.col("invoiceno"))),
            "min_quantity": F.min(F.when(condition, quantity)),
            "max_quantity": F.max(F.when(condition, quantity)),
        }
        for name, condition in anomalies.items()
    }
    parsed = block_filter_pushdown(parse_orders(orders_raw), "quantity", "unit_price")
    return aggregate_labeled(
        parsed.filter(F.greatest(*anomalies.values())), "rule_name", aggregations
    )


def profile_date_formats(df: DataFrame, column: str) -> DataFrame:
    """Count empty, day-first, ISO and unparseable dates, with the date range of each format."""
    text, parsed_date = F.col(column), F.col("_day")
    date_kind = (
        F.when(text.isNull() | is_blank(text), "empty")
        .when(parsed_date.isNull(), "unreadable")
        .when(is_day_first(text), "day_first")
        .otherwise("iso")
    )
    measures = {
        "line_count": F.count("*"),
        "first_date": F.min(parsed_date),
        "last_date": F.max(parsed_date),
    }
    parsed = df.withColumn("_day", parse_mixed_date(text))
    return parsed.groupBy(date_kind.alias("date_kind")).agg(*alias_columns(measures))


def profile_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Classify each duplicate key by whether its rows are identical, all different or mixed."""
    row_count = F.col("row_count")
    version_count = F.col("version_count")
    kind = (
        F.when(version_count == 1, "exact")
        .when(version_count == row_count, "differing")
        .otherwise("mixed")
    )
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(*keys)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter(row_count > 1)
        .withColumn("kind", kind)
    )


def profile_values(df: DataFrame, field: str) -> DataFrame:
    """Count the occurrences of each distinct raw value of a top-level or nested field."""
    return df.groupBy(F.col(field).alias("spelling")).agg(
        F.count("*").alias("row_count")
    )


def profile_missing_by_group(df: DataFrame, column: str, group_key: str) -> DataFrame:
    """Compute the null count and null rate of a column for each group."""
    counts = {
        "row_count": F.count("*"),
        "missing_count": F.count_if(F.col(column).isNull()),
    }
    groups = df.groupBy(group_key).agg(*alias_columns(counts))
    return groups.withColumn(
        "missing_share", F.col("missing_count") / F.col("row_count")
    )


def profile_catalog(products_raw: DataFrame) -> DataFrame:
    """Summarize the catalog's duplicate ids and null or invalid prices and discounts in one row."""
    price = F.col("price")
    discount = F.col("discountpercentage")
    checks = {
        "null_prices": price.isNull(),
        "bad_prices": price <= 0,
        "null_discounts": discount.isNull(),
        "bad_discounts": ~discount.between(0, 100),
    }
    counts_by_id = products_raw.groupBy("id").agg(
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    return counts_by_id.agg(
        sum_or_zero("rows").alias("row_count"),
        sum_or_zero(F.when(F.col("id").isNull(), F.col("rows"))).alias("null_ids"),
        F.count("id").alias("distinct_ids"),
        F.count(F.when(F.col("rows") > 1, F.col("id"))).alias("repeated_ids"),
        *(sum_or_zero(name).alias(name) for name in checks),
    )


def profile_raw_orphans(
    orders_raw: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Report the count and total amount of orphan rows per foreign key, before cleaning."""
    amount = line_amount(F.col("quantity"), F.col("unit_price"))
    lines = parse_orders(orders_raw).withColumn("line_amount", amount)
    measures = {"lines": F.count("*"), "amount": money_sum()}
    aggregations = {
        key: {
            "line_count": sum_or_zero(measure_for_key(key, "lines")),
            "amount": rounded_sum(measure_for_key(key, "amount")),
        }
        for key in FOREIGN_KEYS
    }
    return aggregate_labeled(
        aggregate_orphans(lines, products, customers, measures),
        "key_name",
        aggregations,
    )


def profile_rule_overlap(
    orders_raw: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count raw orphan rows per foreign key that violate each cleaning rule, and any rule."""
    rules = {**rejection_rules(), "any": rejection_reason().isNotNull()}
    violation_counts = {
        name: F.count_if(condition) for name, condition in rules.items()
    }
    measures = {"orphan_lines": F.count("*"), **violation_counts}
    orphans = aggregate_orphans(parse_orders(orders_raw), products, customers, measures)
    aggregations = {
        key: {name: sum_or_zero(measure_for_key(key, name)) for name in measures}
        for key in FOREIGN_KEYS
    }
    return (
        aggregate_labeled(orphans, "key_name", aggregations)
        .unpivot(
            ["key_name", "orphan_lines"], list(rules), "rule_name", "rejected_lines"
        )
        .select("key_name", "rule_name", "orphan_lines", "rejected_lines")
    )


def profile_order_uploads(order_file_lines: DataFrame) -> DataFrame:
    """Count the malformed lines per order upload that the permissive reader would not report.

    A short line was probably truncated. An overlong line has a comma in a value, such as a decimal
    comma, which shifts the remaining fields. ``upload_no`` numbers each day's uploads from 1.
    """
    text = F.col("line_text")
    is_header = F.col("line_no") == 1
    is_data = ~is_header & ~is_blank(text)
    field_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(","))) + 1
    checks = {
        "file_count": is_header,
        "data_lines": is_data,
        "blank_lines": ~is_header & is_blank(text),
        "short_lines": is_data & (field_count < len(ORDER_FIELDS)),
        "overlong_lines": is_data & (field_count > len(ORDER_FIELDS)),
        "repeated_headers": is_data & (text == ORDER_HEADER),
    }
    uploads = order_file_lines.groupBy("ingestion_date", "uploaded_at").agg(
        *(F.count_if(condition).alias(name) for name, condition in checks.items())
    )
    upload_window = Window.partitionBy("ingestion_date").orderBy("uploaded_at")
    return uploads.select(
        "ingestion_date",
        F.row_number().over(upload_window).alias("upload_no"),
        F.lead("uploaded_at").over(upload_window).isNotNull().alias("superseded"),
        *checks,
    )


def _count_daily_line_occurrences(judged: DataFrame) -> DataFrame:
    """Count ``rows`` per line and ``day``, flagging an accepted line's first day as ``is_new``."""
    line_keys = [*LINE_KEY_COLUMNS, "accepted"]
    is_first = (
        F.row_number().over(
            Window.partitionBy(line_keys).orderBy(F.asc_nulls_last("day"))
        )
        == 1
    )
    daily_counts = judged.groupBy(*line_keys, "day").agg(F.count("*").alias("rows"))
    return daily_counts.withColumn("is_new", F.col("accepted") & is_first)


def profile_ingestion_days(
    orders_raw: DataFrame, country_aliases: DataFrame
) -> DataFrame:
    """Count rejected rows, duplicates, new lines and late-arriving new lines per ingestion day.

    A line is new on the day it is first ingested, and late if it was invoiced over a day earlier.
    """
    validated = validate_orders(orders_raw, country_aliases)
    validated = validated.withColumn("day", F.col("ingestion_date").cast("date"))
    is_new, raw_rows = F.col("is_new"), F.sum("rows")
    rejected_rows = sum_or_zero(F.when(~F.col("accepted"), F.col("rows")))
    measures = {
        "raw_rows": raw_rows,
        "rejected_rows": rejected_rows,
        "new_lines": F.count_if(is_new),
        "repeated_rows": raw_rows - rejected_rows - F.count_if(is_new),
        "late_lines": F.count_if(is_new & (F.datediff("day", "invoice_date") > 1)),
    }
    daily_totals = (
        merge_duplicate_lines(validated, orders_raw, _count_daily_line_occurrences)
        .groupBy("day")
        .agg(*alias_columns(measures))
    )
    return daily_totals.select(
        F.col("day").cast("string").alias("ingestion_date"), *measures
    )
