"""Bronze to silver: cast and standardize each feed, then drop invalid rows and duplicates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import safe_cast
from tillhouse.functions.rules import RULE_INPUT_COLUMNS, rejection_reason
from tillhouse.functions.sales import (
    country_lookup_key,
    discounted_price,
    flag_return,
    line_amount,
    normalize_country,
)
from tillhouse.model import (
    ORDERS_CLEAN,
    ORDERS_RAW,
    PRODUCTS_CLEAN,
    UNKNOWN,
    USERS_CLEAN,
)
from tillhouse.operators.joins import compute_hot_key_salt_counts, join_lookup
from tillhouse.sources import sizing

# Maps each typed order line column to its raw source column.
RAW_SOURCE_COLUMNS = {
    "product_id": "productid",
    "quantity": "quantity",
    "unit_price": "unitprice",
    "customer_id": "customerid",
    "invoice_date": "invoicedate",
}
# Deduplication key for order lines. The amount and return flag are derived from these columns.
LINE_KEY_COLUMNS = ["invoiceno", *RAW_SOURCE_COLUMNS, "country"]
# Maximum number of country aliases to inline in the query plan; larger tables are joined.
MAX_INLINE_ALIASES = 100
# Partition key: duplicates share these values, and lines that share them compress well in a shuffle.
INVOICE_DAY_COLUMNS = ["invoiceno", "invoice_date"]
# Sampling this fraction of raw rows is enough to detect invoices too large for one task.
SKEW_PROBE_SHARE = 0.001


def filter_ingested(orders_raw: DataFrame) -> DataFrame:
    """Keep raw rows with a non-null ingestion date."""
    return orders_raw.filter(F.col("ingestion_date").isNotNull())


def get_latest_ingestion_dates(orders_raw: DataFrame, count: int) -> list[str]:
    """Return the latest ``count`` ingestion dates in ascending order."""
    dates = filter_ingested(orders_raw).select("ingestion_date").distinct()
    return sorted(
        date for (date,) in dates.orderBy(F.desc("ingestion_date")).take(count)
    )


def typed_order_columns() -> dict[str, Column]:
    """Return expressions that cast raw order columns to their silver types."""
    return {
        name: safe_cast(F.col(source), ORDERS_CLEAN.fields[name])
        for name, source in RAW_SOURCE_COLUMNS.items()
    }


def parse_orders(orders_raw: DataFrame) -> DataFrame:
    """Parse raw orders without dropping rows, preserving the original record in ``raw``."""
    parsed = orders_raw.withColumns(
        {"raw": F.struct(*ORDERS_RAW.columns), **typed_order_columns()}
    )
    return parsed.select(*LINE_KEY_COLUMNS, "ingestion_date", "raw")


def block_filter_pushdown(rows: DataFrame, *columns: str) -> DataFrame:
    """Prevent predicate pushdown on the given columns without changing the data.

    Spark pushes a filter below a projection by inlining the projected expressions, so every
    reference to a parsed value in a rule would parse the source string again.
    """
    other_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*other_columns, F.inline(F.array(F.struct(*columns))))


def standardize_countries(rows: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """Map ``country`` to its country code, or to ``UNKNOWN`` if no alias matches."""
    aliases = country_aliases.select("spelling", "country_code")
    alias_rows = aliases.take(MAX_INLINE_ALIASES + 1)
    if len(alias_rows) <= MAX_INLINE_ALIASES:
        return rows.withColumn(
            "country", normalize_country(F.col("country"), dict(alias_rows))
        )
    with_join_key = rows.withColumn("spelling", country_lookup_key(F.col("country")))
    with_code = join_lookup(with_join_key, aliases, "spelling").fillna(
        {"country_code": UNKNOWN}
    )
    return with_code.withColumn("country", F.col("country_code")).select(rows.columns)


def validate_orders(orders_raw: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """Parse ingested rows, standardize their countries and add an ``accepted`` flag."""
    parsed = block_filter_pushdown(
        parse_orders(filter_ingested(orders_raw)).drop("raw"), *RULE_INPUT_COLUMNS
    )
    validated = parsed.withColumn("accepted", rejection_reason().isNull())
    return standardize_countries(validated, country_aliases)


def filter_accepted_orders(
    orders_raw: DataFrame, country_aliases: DataFrame
) -> DataFrame:
    """Return the key columns and ingestion date of every valid row, including duplicates."""
    return (
        validate_orders(orders_raw, country_aliases).filter("accepted").drop("accepted")
    )


def rejected_orders(orders_raw: DataFrame) -> DataFrame:
    """Return invalid rows in raw form, including duplicates, with the first rule each violates."""
    parsed = block_filter_pushdown(parse_orders(orders_raw), *RULE_INPUT_COLUMNS)
    return parsed.select("raw.*", rejection_reason().alias("reason")).dropna(
        subset="reason"
    )


def add_derived_columns(lines: DataFrame) -> DataFrame:
    """Derive the amount and return flag from the line key, so they need not be shuffled."""
    return lines.withColumns(
        {
            "line_amount": line_amount(F.col("quantity"), F.col("unit_price")),
            "is_return": flag_return(F.col("quantity"), F.col("invoiceno")),
        }
    )


def merge_duplicate_lines(
    lines: DataFrame,
    orders_raw: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda rows: rows.distinct(),
) -> DataFrame:
    """Deduplicate lines derived from ``orders_raw``, keeping task size bounded as the feed grows.

    Nearly all lines are distinct, so map-side aggregation would hold a whole file split in memory
    for no benefit. Large feeds are repartitioned first, with a task count based on input size.
    Only skewed invoices that are too large for one task, e.g. from mass duplication, are aggregated
    map-side and shuffled by the full line key. Both paths produce the same result.
    """
    if sizing.estimate_source_bytes(orders_raw) <= sizing.SMALL_INPUT_BYTES:
        return deduplicate(lines)
    num_tasks = sizing.estimate_num_tasks(orders_raw)
    sample = parse_orders(orders_raw.sample(fraction=SKEW_PROBE_SHARE, seed=0))
    hot_key_hashes = list(
        compute_hot_key_salt_counts(sample, INVOICE_DAY_COLUMNS, tasks=num_tasks)
    )
    if not hot_key_hashes:
        return deduplicate(lines.repartition(num_tasks, *INVOICE_DAY_COLUMNS))
    is_hot_key = F.xxhash64(*INVOICE_DAY_COLUMNS).isin(hot_key_hashes)
    non_skewed = lines.filter(~is_hot_key).repartition(num_tasks, *INVOICE_DAY_COLUMNS)
    return deduplicate(non_skewed).unionByName(deduplicate(lines.filter(is_hot_key)))


def clean_orders(orders_raw: DataFrame, country_aliases: DataFrame) -> DataFrame:
    """Return valid, deduplicated order lines.

    Deduplication runs after standardization, so it ignores differences in ingestion date, time of
    day and country spelling. Corrections remain separate lines, and lines without ids are kept.
    """
    lines = filter_accepted_orders(orders_raw, country_aliases).select(LINE_KEY_COLUMNS)
    return add_derived_columns(merge_duplicate_lines(lines, orders_raw)).select(
        ORDERS_CLEAN.columns
    )


def clean_products(products_raw: DataFrame) -> DataFrame:
    """Fill in missing brands, compute discounted prices and flatten the ``dimensions`` struct.

    Only exact duplicates are dropped, so an id with conflicting attributes keeps multiple rows.
    """
    derived_columns = {
        "product_id": F.col("id"),
        "brand": F.coalesce("brand", F.lit(UNKNOWN)),
        "catalog_price": F.col("price"),
        "discounted_price": discounted_price(
            F.col("price"), F.col("discountpercentage")
        ),
    }
    flattened = products_raw.select("*", "dimensions.*").withColumns(derived_columns)
    return flattened.select(PRODUCTS_CLEAN.columns).distinct()


def clean_users(
    users_raw: DataFrame, country_aliases: DataFrame | None = None
) -> DataFrame:
    """Extract each user's name, email, city, country and employer, leaving the text unchanged.

    If ``country_aliases`` is provided, the country is standardized to a code, as it is for orders.
    """
    flattened_columns = {
        "customer_id": F.col("id"),
        "city": F.col("address.city"),
        "country": F.col("address.country"),
        "company_name": F.col("company.name"),
    }
    users = users_raw.withColumns(flattened_columns).select(USERS_CLEAN.columns)
    if country_aliases is not None:
        users = standardize_countries(users, country_aliases)
    return users.distinct()
