"""The product co-purchase table, materialized for reuse because it is expensive to compute."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.model import FACT_SALES, Table
from tillhouse.operators.baskets import products_bought_together
from tillhouse.plans.warehouse import BUILD_METADATA_FILE, Warehouse
from tillhouse.sources import files

PRODUCT_PARTNERS = Table(
    "gold",
    "product_partners",
    {
        "product_id": "bigint",
        "partner_id": "bigint",
        "place": "int",
        "pair_count": "bigint",
        "confidence": "double",
        "lift": "double",
    },
)
# Limits for the stored table: maximum partners per product and minimum shared baskets per pair.
PARTNERS, MIN_COUNT = 5, 3


def product_partners(
    warehouse: Warehouse, k: int = PARTNERS, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return the top k co-purchased products for each product in the fact table.

    If the fact table is stored, results are cached in the lake until its files change.
    Requests with ``k`` above ``PARTNERS`` or ``min_count`` below ``MIN_COUNT`` bypass the cache.
    """
    spark = warehouse.spark
    lake = warehouse.lake
    fact = warehouse.read(FACT_SALES)
    if not lake.holds(FACT_SALES) or k > PARTNERS or min_count < MIN_COUNT:
        return products_bought_together(fact, k, min_count)
    table_path = lake.path(PRODUCT_PARTNERS)
    lineage = {"rules": [PARTNERS, MIN_COUNT], "fact": warehouse.digest(FACT_SALES)}

    def compute_metadata() -> dict:
        return {**lineage, "files": files.listing_digest(spark, table_path)}

    lake.recover(PRODUCT_PARTNERS)
    if (
        files.read_json_record(spark, f"{table_path}/{BUILD_METADATA_FILE}")
        != compute_metadata()
    ):
        lake.replace(
            PRODUCT_PARTNERS, products_bought_together(fact, PARTNERS, MIN_COUNT)
        )
        files.write_json_record(
            spark, f"{table_path}/{BUILD_METADATA_FILE}", compute_metadata()
        )
    partners_df = lake.read(PRODUCT_PARTNERS)
    return partners_df.filter(
        (partners_df.place <= k) & (partners_df.pair_count >= min_count)
    )
