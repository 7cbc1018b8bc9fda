"""Idempotent operators for merging new data into a stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, month_key
from tillhouse.functions.money import rounded_sum
from tillhouse.functions.sales import is_known
from tillhouse.model import DIM_PRODUCT
from tillhouse.operators.cleaning import LINE_KEY_COLUMNS, add_derived_columns
from tillhouse.operators.joins import join_lookup, prefilter_by_keys
from tillhouse.operators.star import UNKNOWN_PRODUCT, add_unknown_member

INGESTION_RANGE_COLUMNS = ("first_ingestion_date", "last_ingestion_date")
# When a snapshot has several rows for a product, keep the one that sorts highest by these columns.
PRODUCT_PRECEDENCE = ["catalog_price", "discounted_price", "title", "category", "brand"]


def _to_silver_rows(lines: DataFrame) -> DataFrame:
    return add_derived_columns(lines).withColumn(
        "month_id", month_key(F.col("invoice_date"))
    )


def _ingestion_range_aggs(condition: Column | None = None) -> list[Column]:
    """Build aggregates for the min first and max last ingestion date, with an optional filter."""
    # Cast to date to allow a hash aggregate; strings would force a sort aggregate.
    dates = [F.col(name).cast("date") for name in INGESTION_RANGE_COLUMNS]
    first, last = (
        dates if condition is None else (F.when(condition, date) for date in dates)
    )
    return [
        F.min(first).cast("string").alias(INGESTION_RANGE_COLUMNS[0]),
        F.max(last).cast("string").alias(INGESTION_RANGE_COLUMNS[1]),
    ]


def fold_spans(versions: DataFrame) -> DataFrame:
    """Merge the versions of each line into one row with its first and last ingestion date."""
    merged = versions.groupBy(LINE_KEY_COLUMNS).agg(*_ingestion_range_aggs())
    return _to_silver_rows(merged).withColumn("is_update", F.lit(False))


def aggregate_ingestion_ranges(accepted_orders: DataFrame) -> DataFrame:
    """Aggregate accepted orders into silver lines with their first and last ingestion dates."""
    return fold_spans(
        accepted_orders.withColumns(
            dict.fromkeys(INGESTION_RANGE_COLUMNS, F.col("ingestion_date"))
        )
    )


def find_inserts_and_updates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare incoming ``aggregate_ingestion_ranges`` output with the stored lines.

    New lines are returned as inserts. Stored lines whose ingestion date range expands are returned
    with the new dates and ``is_update`` set. Unchanged lines are omitted.
    """
    existing = prefilter_by_keys(stored, incoming, LINE_KEY_COLUMNS).withColumn(
        "is_stored", F.lit(True)
    )
    previous_range = F.col("before")
    changed = (
        incoming.unionByName(existing, allowMissingColumns=True)
        .groupBy(LINE_KEY_COLUMNS)
        .agg(
            *_ingestion_range_aggs(),
            F.struct(*_ingestion_range_aggs(F.col("is_stored"))).alias("before"),
        )
        .filter(F.struct(*INGESTION_RANGE_COLUMNS) != previous_range)
        .withColumn("is_update", previous_range[INGESTION_RANGE_COLUMNS[0]].isNotNull())
    )
    return _to_silver_rows(changed.drop("before"))


def collect_ingestion_dates(occurrences: DataFrame) -> DataFrame:
    """Group line occurrences into silver lines with a sorted ``ingestion_dates`` array."""
    ingestion_dates = F.array_sort(F.collect_set("ingestion_date")).alias(
        "ingestion_dates"
    )
    lines = add_derived_columns(
        occurrences.groupBy(LINE_KEY_COLUMNS).agg(ingestion_dates)
    )
    last_date = F.array_max("ingestion_dates")
    date_id = date_key(F.col("invoice_date"))
    return lines.withColumns({"last_ingestion_date": last_date, "date_id": date_id})


def explode_ingestion_dates(stored: DataFrame) -> DataFrame:
    """Return one row per stored line and ingestion date."""
    return stored.select(
        *LINE_KEY_COLUMNS, F.explode("ingestion_dates").alias("ingestion_date")
    )


def diff_line_occurrences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return occurrences on only one side, with ``is_insert``. Most re-uploaded rows are on both."""
    combined = old.withColumn("is_insert", F.lit(False))
    combined = combined.unionByName(new.withColumn("is_insert", F.lit(True)))
    on_both = (F.bool_or("is_insert") != F.bool_and("is_insert")).alias("on_both")
    compared = combined.groupBy(old.columns).agg(
        on_both, F.bool_or("is_insert").alias("is_insert")
    )
    return compared.filter(~F.col("on_both")).drop("on_both")


def apply_sighting_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert and delete line occurrences, dropping lines with no remaining ingestion dates.

    Only potentially affected lines are re-aggregated; the rest pass through unchanged.
    """
    line_hash = F.xxhash64(*LINE_KEY_COLUMNS).alias("line")
    hashed = stored.select("*", line_hash)
    changed_hashes = changes.select(line_hash)
    affected = explode_ingestion_dates(hashed.join(changed_hashes, "line", "left_semi"))
    inserted, deleted = (
        changes.filter(F.col("is_insert") == is_insert).select(affected.columns)
        for is_insert in (True, False)
    )
    regrouped = collect_ingestion_dates(
        affected.subtract(deleted).unionByName(inserted)
    )
    return (
        hashed.join(changed_hashes, "line", "left_anti")
        .drop("line")
        .unionByName(regrouped)
    )


def build_keyed_product_dimension(products_clean: DataFrame) -> DataFrame:
    """Build the product dimension, deduplicated by key and including the unknown member."""
    deduplicated = (
        products_clean.filter(is_known("product_id"))
        .groupBy("product_id")
        .agg(F.max(F.struct(*PRODUCT_PRECEDENCE)).alias("chosen"))
        .select("product_id", "chosen.*")
    )
    return add_unknown_member(deduplicated.select(DIM_PRODUCT.columns), UNKNOWN_PRODUCT)


def upsert(stored: DataFrame, snapshot: DataFrame, key: str) -> DataFrame:
    """Upsert a snapshot by key, retaining stored rows that are missing from it.

    The key must be unique on both sides. ``status`` records the outcome for each row.
    """
    values = F.struct(*(name for name in snapshot.columns if name != key))
    old, new = F.col("old"), F.col("new")
    status = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        stored.select(key, values.alias("old"))
        .join(snapshot.select(key, values.alias("new")), key, "full")
        .withColumns({"current": F.coalesce(new, old), "status": status})
        .select(key, "current.*", "status")
    )


def compute_row_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows present on only one side, labeled with ``change_kind``.

    Rows whose key exists on both sides are ``update_before`` or ``update_after``. All others,
    including those with null keys, are ``delete`` or ``insert``. The key need not be unique.
    """
    is_new = F.col("is_new")
    combined = old.withColumn("is_new", F.lit(False))
    combined = combined.unionByName(new.withColumn("is_new", F.lit(True)))
    on_both = (F.bool_or(is_new) != F.bool_and(is_new)).alias("on_both")
    compared = combined.groupBy(old.columns).agg(
        on_both, F.bool_or(is_new).alias("is_new")
    )
    changed = compared.filter(~F.col("on_both")).drop("on_both")
    common_keys = combined.groupBy(key).agg(on_both).filter("on_both")
    change_kind = (
        F.when(F.col("on_both") & is_new, "update_after")
        .when(F.col("on_both"), "update_before")
        .when(is_new, "insert")
        .otherwise("delete")
    )
    flagged = join_lookup(changed, common_keys, key, keys_from=combined)
    return flagged.select(*old.columns, change_kind.alias("change_kind"))


def apply_row_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the inserts, updates and deletes from ``compute_row_changes`` to the stored rows."""
    added = changes.filter(F.col("change_kind").isin("insert", "update_after"))
    return stored.subtract(changes.select(stored.columns)).unionByName(
        added.select(stored.columns)
    )


def compute_monthly_totals(lines: DataFrame) -> DataFrame:
    """Aggregate silver line counts and revenue by month and delivery country."""
    return lines.groupBy("month_id", "country").agg(
        F.count("*").alias("line_count"), rounded_sum().alias("revenue")
    )


def close_totals(totals: DataFrame) -> DataFrame:
    """Record monthly totals as the baseline for later restatements."""
    baseline_columns = {
        "previous_lines": F.col("line_count"),
        "previous_revenue": F.col("revenue"),
    }
    return totals.withColumns({**baseline_columns, "status": F.lit("unchanged")})


def restate_totals(stored: DataFrame, totals: DataFrame) -> DataFrame:
    """Compare current monthly totals with the baseline recorded at close."""
    baseline = stored.select(
        "month_id", "country", "previous_lines", "previous_revenue"
    )
    status = (
        F.when(F.col("previous_lines") == 0, "new")
        .when(F.col("previous_lines") == F.col("line_count"), "unchanged")
        .otherwise("restated")
    )
    joined = totals.join(baseline, ["month_id", "country"], "left")
    return joined.fillna(0, ["previous_lines", "previous_revenue"]).withColumn(
        "status", status
    )
