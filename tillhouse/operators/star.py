"""Build the gold star schema from silver: a sales fact table and three dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import calendar_attributes, date_key
from tillhouse.functions.sales import is_known
from tillhouse.model import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    KEYED_CUSTOMERS,
    SALES_WIDE,
    UNKNOWN,
    UNKNOWN_KEY,
)
from tillhouse.operators.cleaning import (
    LINE_KEY_COLUMNS,
    filter_accepted_orders,
    add_derived_columns,
    merge_duplicate_lines,
)
from tillhouse.operators.joins import (
    join_lookup_around_shuffle,
    join_lookup,
    flag_bitmap_matches,
    build_broadcast_bitmaps,
)
from tillhouse.operators.orphans import FOREIGN_KEYS, count_id_usage, get_known_ids
from tillhouse.operators.summaries import alias_columns
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import are_few, fits_broadcast, materialize_if_large

# Attributes of the unknown members, as shown in reports. Omitted columns are null.
UNKNOWN_PRODUCT = {
    "product_id": UNKNOWN_KEY,
    "title": "Produit inconnu",
    "category": UNKNOWN,
    "brand": UNKNOWN,
}
UNKNOWN_CUSTOMER = {
    "customer_id": UNKNOWN_KEY,
    "firstname": "Client",
    "lastname": "Inconnu",
    "email": UNKNOWN,
    "city": UNKNOWN,
    "country": UNKNOWN,
    "company_name": UNKNOWN,
}
# When a customer has conflicting rows, keep the one that sorts last by these columns.
CUSTOMER_PRECEDENCE = [
    "lastname",
    "firstname",
    "email",
    "city",
    "country",
    "company_name",
]


def add_unknown_member(dimension: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Append an unknown member row, cast to the dimension's schema."""
    member = {
        name: F.lit(values.get(name)).cast(dtype) for name, dtype in dimension.dtypes
    }
    return dimension.unionByName(
        dimension.sparkSession.range(0, 1, 1, 1).select(alias_columns(member))
    )


def build_dim_date(orders_clean: DataFrame) -> DataFrame:
    """Build the date dimension with one row per invoice date; gaps are not filled."""
    dates = orders_clean.select("invoice_date").dropna().distinct()
    return dates.select(alias_columns(calendar_attributes(F.col("invoice_date"))))


def build_dim_product(products_clean: DataFrame) -> DataFrame:
    """Build the product dimension from distinct catalog rows, plus the unknown member."""
    distinct_products = products_clean.select(DIM_PRODUCT.columns).distinct()
    return add_unknown_member(distinct_products, UNKNOWN_PRODUCT)


def build_dim_customer(users_clean: DataFrame) -> DataFrame:
    """Build the customer dimension, with an unknown member for guests and unmatched customers."""
    return add_unknown_member(
        users_clean.select(DIM_CUSTOMER.columns), UNKNOWN_CUSTOMER
    )


def build_keyed_customer_dimension(users_clean: DataFrame) -> DataFrame:
    """Build the customer dimension deduplicated by id, with each customer's version count."""
    deduplicated = (
        users_clean.filter(is_known("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.max(F.struct(*CUSTOMER_PRECEDENCE)).alias("chosen"),
            F.count("*").alias("versions"),
        )
        .select("customer_id", "chosen.*", F.col("versions").alias("version_count"))
    )
    unknown_member = {**UNKNOWN_CUSTOMER, "version_count": 1}
    return add_unknown_member(
        deduplicated.select(KEYED_CUSTOMERS.columns), unknown_member
    )


def nullify_unmatched_foreign_keys(
    lines: DataFrame, known_ids: Mapping[str, DataFrame], costly: bool = False
) -> DataFrame:
    """Set each ``product_id`` and ``customer_id`` that is not in ``known_ids`` to null.

    The row count is preserved. Every task holds a full copy of a broadcast, so larger id sets are
    broadcast as exact bitmaps. If the bitmaps are also too large, an extra pass counts lines per
    id. This finds the unmatched ids, which are usually few enough to join without shuffling the
    lines, and the hot keys in case a shuffle is needed. Set ``costly`` to materialize lines that
    are expensive to recompute before that pass.
    """
    all_small = all(map(are_few, known_ids.values()))
    if not all_small and (bitmaps := build_broadcast_bitmaps(known_ids)):
        for key, bitmap in bitmaps.items():
            lines = flag_bitmap_matches(lines, bitmap, F.col(key), "_listed")
            lines = lines.withColumn(key, F.when(F.col("_listed"), F.col(key))).drop(
                "_listed"
            )
        return lines

    lookup_ids = dict(known_ids)
    key_counts = {}
    is_valid = F.col("_listed").isNotNull()
    if not all_small:
        lines = materialize(lines) if costly else lines
        counts = materialize(count_id_usage(lines, known_ids))
        is_valid = ~is_valid
        for key in known_ids:
            key_counts[key] = counts.filter(F.col("key_name") == key).withColumnRenamed(
                "id", key
            )
            lookup_ids[key] = materialize_if_large(
                key_counts[key].filter("is_missing").select(key).dropna()
            )
    for key, ids in lookup_ids.items():
        flagged_ids = ids.withColumn("_listed", F.lit(True))
        skew_kwargs = (
            {"keys_from": key_counts[key], "counted_in": "lines"} if key_counts else {}
        )
        lines = join_lookup(lines, flagged_ids, key, **skew_kwargs)
        lines = lines.withColumn(key, F.when(is_valid, F.col(key))).drop("_listed")
    return lines


def resolve_foreign_keys(
    lines: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Map null or unmatched foreign keys to the unknown member."""
    validated_lines = nullify_unmatched_foreign_keys(
        lines, get_known_ids(products, customers)
    )
    return validated_lines.fillna(UNKNOWN_KEY, FOREIGN_KEYS)


def _to_fact_rows(lines: DataFrame) -> DataFrame:
    return lines.withColumn("date_id", date_key(F.col("invoice_date"))).select(
        FACT_SALES.columns
    )


def build_fact_sales(
    orders_clean: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    dedup: bool = True,
) -> DataFrame:
    """Build the sales fact. ``products`` and ``customers`` can be any tables with the known ids.

    With ``dedup``, lines that differed only in an unknown id are deduplicated, so the revenue of
    the dropped lines is lost.
    """
    fact = _to_fact_rows(resolve_foreign_keys(orders_clean, products, customers))
    return merge_orphans(fact) if dedup else fact


def merge_orphans(fact: DataFrame) -> DataFrame:
    """Deduplicate fact rows that differed only in an unknown id.

    Silver lines are already distinct, so only rows that reference an unknown member are compared.
    The remaining rows, which are the vast majority, avoid the shuffle.
    """
    # A single predicate on both keys is not pushed down into the joins, so both branches reuse them.
    is_orphan = F.array_contains(F.array(*FOREIGN_KEYS), UNKNOWN_KEY)
    return fact.filter(~is_orphan).unionByName(fact.filter(is_orphan).distinct())


def fact_from_raw(
    orders_raw: DataFrame,
    country_aliases: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Build the same rows as ``build_fact_sales`` without an intermediate silver table."""
    return build_fact_with_known_ids(
        orders_raw, country_aliases, get_known_ids(products, customers)
    )


def build_fact_with_known_ids(
    orders_raw: DataFrame,
    country_aliases: DataFrame,
    known_ids: Mapping[str, DataFrame],
) -> DataFrame:
    """Build fact rows from raw orders, parsed only once, using ids from ``get_known_ids``.

    Foreign keys are resolved first, so both deduplication steps share one shuffle.
    """
    accepted = filter_accepted_orders(orders_raw, country_aliases).select(
        LINE_KEY_COLUMNS
    )
    lines = nullify_unmatched_foreign_keys(accepted, known_ids, costly=True).fillna(
        UNKNOWN_KEY, FOREIGN_KEYS
    )
    return _to_fact_rows(add_derived_columns(merge_duplicate_lines(lines, orders_raw)))


def star_join(
    fact: DataFrame,
    dim_date: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join the fact to all three dimensions. Duplicate dimension keys fan out the matching rows.

    Dates and best-selling products are joined after the customer shuffle to keep the shuffled rows
    narrow. ``keys_from`` is a cheaper DataFrame with the same key distribution as the fact, used to
    detect hot keys. It does not affect the result.
    """
    dates = dim_date.select("date_id", "full_date", "year", "quarter", "month_name")
    products = dim_product.select("product_id", "title", "category", "brand")
    customers = dim_customer.drop("email").withColumnRenamed(
        "country", "customer_country"
    )

    dimensions = {"date_id": dates, "product_id": products, "customer_id": customers}
    key_counts = dict.fromkeys(dimensions)
    if shuffle_keys := [
        key for key, dimension in dimensions.items() if not fits_broadcast(dimension)
    ]:
        key_source = fact if keys_from is None else keys_from
        counts = materialize(
            key_source.groupingSets(
                [[key] for key in shuffle_keys], *shuffle_keys
            ).count()
        )
        key_counts |= {
            key: counts.select(key, "count").dropna() for key in shuffle_keys
        }

    def join_dimension(lines: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
        return join_lookup(lines, dimension, key, "inner", key_counts[key], "count")

    sales = fact.withColumnRenamed("country", "delivery_country")
    join_customers = partial(join_dimension, dimension=customers, key="customer_id")
    sales_wide = join_lookup_around_shuffle(
        sales, products, "product_id", key_counts["product_id"], join_customers
    )
    return join_dimension(sales_wide, dates, "date_id").select(SALES_WIDE.columns)
