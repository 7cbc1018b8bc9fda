"""Product sales analytics. Each fact line counts once, even if the catalog has duplicate ids."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_of_key
from tillhouse.functions.money import money_sum, rounded_sum, to_cents
from tillhouse.functions.sales import dated_between, is_known, is_purchase
from tillhouse.model import UNKNOWN
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals, top_k_per_group
from tillhouse.operators.summaries import sum_or_zero


def product_categories(dim_product: DataFrame) -> DataFrame:
    """Return one category per product id, taking the minimum if there are several."""
    category = F.coalesce(F.min("category"), F.lit(UNKNOWN))
    return dim_product.groupBy("product_id").agg(category.alias("category"))


def category_brand_rollup(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Roll up units, revenue and order count by brand within category, by category and overall."""
    label = F.struct(F.coalesce("category", F.lit(UNKNOWN)).alias("category"), "brand")
    labels = dim_product.groupBy("product_id").agg(F.min(label).alias("label"))
    grains = F.array(F.lit("brand"), F.lit("category"), F.lit("total"))
    return (
        join_lookup(fact, labels.select("product_id", "label.*"), "product_id", "inner")
        .rollup("category", "brand")
        .agg(
            grains[F.grouping("category") + F.grouping("brand")].alias("grain"),
            F.sum("quantity").alias("units"),
            rounded_sum().alias("revenue"),
            F.count_distinct("invoiceno").alias("order_count"),
        )
        .fillna("ALL", ["category", "brand"])
        .select("grain", "category", "brand", "units", "revenue", "order_count")
    )


def top_products_by_country(fact: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k known products by revenue for each delivery country and month."""
    group_keys = ["country", "month_id"]
    totals = (
        fact.filter(is_known("product_id"))
        .groupBy(
            "country", month_of_key(F.col("date_id")).alias("month_id"), "product_id"
        )
        .agg(rounded_sum().alias("revenue"), F.sum("quantity").alias("units"))
    )
    top_products = top_k_per_group(
        totals, group_keys, [F.desc("revenue"), "product_id"], k
    ).drop("place")
    rank = F.rank().over(Window.partitionBy(*group_keys).orderBy(F.desc("revenue")))
    return top_products.withColumn("revenue_rank", rank)


def product_abc_classes(
    fact: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by preceding cumulative share."""
    revenues = (
        fact.filter(is_known("product_id"))
        .groupBy("product_id")
        .agg(rounded_sum().alias("revenue"))
        .filter(F.col("revenue") > 0)
    )
    cents = to_cents(F.col("revenue"))
    measures = {"cents": cents, "products": F.lit(1)}
    preceding_cents = F.col("running_cents") - cents
    total_cents = F.col("total_cents")
    abc_class = (
        F.when(100 * preceding_cents < a_percent * total_cents, "A")
        .when(100 * preceding_cents < b_percent * total_cents, "B")
        .otherwise("C")
    )
    return running_totals(revenues, [F.desc("revenue"), "product_id"], measures).select(
        "product_id",
        "revenue",
        F.col("running_products").alias("place"),
        (F.col("running_cents") / total_cents).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def price_realization(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compare the average price paid per product with its catalog and discounted prices."""
    price_columns = ["catalog_price", "discounted_price"]
    product_prices = dim_product.groupBy("product_id").agg(
        F.max(F.struct(*price_columns)).alias("prices")
    )
    purchases = fact.filter(is_purchase() & is_known("product_id"))
    units_below_discount = F.when(
        F.col("unit_price") < F.col("discounted_price"), F.col("quantity")
    )
    paid_price = money_sum() / F.sum("quantity")
    catalog_price = F.col("catalog_price")
    return (
        join_lookup(
            purchases,
            product_prices.select("product_id", "prices.*"),
            "product_id",
            "inner",
        )
        .groupBy("product_id", *price_columns)
        .agg(
            F.sum("quantity").alias("units"),
            paid_price.alias("paid_price"),
            F.when(catalog_price > 0, F.try_divide(paid_price, catalog_price)).alias(
                "price_ratio"
            ),
            sum_or_zero(units_below_discount).alias("units_below_discount"),
        )
    )


def stock_cover(
    fact: DataFrame, products_clean: DataFrame, as_of: date, days: int = 90
) -> DataFrame:
    """Compute days of stock cover per product from net sales in the ``days`` up to ``as_of``."""
    stock_levels = (
        products_clean.filter(is_known("product_id"))
        .groupBy("product_id")
        .agg(F.max("stock").alias("stock"))
    )
    units_sold = (
        fact.filter(dated_between(as_of - timedelta(days=days - 1), as_of))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    stock, units = F.col("stock"), F.col("units")
    on_hand = F.when(stock < 0, 0.0).otherwise(stock.cast("double"))
    return (
        stock_levels.join(units_sold, "product_id", "left")
        .fillna(0, ["units"])
        .withColumn(
            "days_of_cover", F.when(units > 0, F.try_divide(on_hand * days, units))
        )
    )
