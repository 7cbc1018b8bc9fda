"""Market basket analysis. All counts are exact, regardless of basket size.

A basket is the set of known products purchased on one invoice. It is stored as one row per product
and never collected into a single row. Three optimizations limit pair explosion in large baskets:

* Products below the minimum support are pruned first.
* A pair that occurs in at least n baskets must occur outside the n - 1 largest baskets of either
  product, so candidate generation can skip those (prefix filtering, as in Chaudhuri, Ganti and
  Kaushik, 2006). Each product's candidate pairs are then looked up in the baskets it skipped.
* The rest of each basket is split into cells of bounded size, distributed across the cluster.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sales import is_known, is_purchase
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.operators.summaries import union_all, sum_or_zero
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import estimate_num_tasks, materialize_if_large

# Baskets with more products than this count as wide and are split into tiles of about this size.
TILE_SIZE = 64
# The two products of a pair, ordered by support and then by id.
_PAIR_COLUMNS = ("lesser", "greater")


class Baskets:
    """Distinct ``invoiceno`` and ``product_id`` pairs, materialized for reuse across passes."""

    def __init__(self, members: DataFrame, tile_size: int = TILE_SIZE):
        self.members = materialize(members)
        self._tile_size = tile_size
        basket_sizes = self.members.groupBy("invoiceno").count()
        # Keep one row per wide basket. The rest are only counted, so they share a null key.
        wide_invoice = F.when(F.col("count") > tile_size, F.col("invoiceno")).alias(
            "invoiceno"
        )
        basket_stats = materialize(
            basket_sizes.groupBy(wide_invoice).agg(
                F.max("count").alias("size"), F.count("*").alias("n")
            )
        )
        self.count: int = basket_stats.agg(sum_or_zero("n")).first()[0]
        self._wide = basket_stats.dropna().drop("n")

    @classmethod
    def of_sales(cls, fact: DataFrame) -> Baskets:
        """Build baskets from purchases of known products with a non-empty invoice number."""
        purchases = fact.filter(
            is_purchase() & is_known("product_id") & (F.col("invoiceno") != "")
        )
        return cls(purchases.select("invoiceno", "product_id").distinct())

    def frequent_pairs(self, min_count: int) -> DataFrame:
        """Return the ``product_id`` and ``partner_id`` pairs in at least ``min_count`` baskets.

        Each pair appears in both directions, with its ``pair_count`` and the number of baskets
        containing each product (``support`` and ``partner_support``).
        """
        products, skipped_baskets, pair_occurrences = self.propose_pairs(min_count)
        pair_count = F.col("pair_count")
        candidates = pair_occurrences.groupBy(*_PAIR_COLUMNS).agg(
            F.count("*").alias("pair_count"), F.max("skips").alias("skips")
        )
        pairs = materialize(candidates.filter(pair_count + F.col("skips") >= min_count))
        if not skipped_baskets.isEmpty():
            skipped_pairs = self._shared_skips(
                pairs.filter(F.col("skips") > 0), skipped_baskets
            )
            combined = pairs.drop("skips").unionByName(
                skipped_pairs.withColumn("pair_count", F.lit(1))
            )
            totals = combined.groupBy(*_PAIR_COLUMNS).agg(
                F.sum(pair_count).alias("pair_count")
            )
            pairs = materialize(totals.filter(pair_count >= min_count))

        both_directions = (
            "stack(2, lesser, greater, greater, lesser) AS (product_id, partner_id)"
        )
        directed_pairs = pairs.selectExpr(both_directions, "pair_count")
        product_support = products.select("product_id", "support")
        partner_support = product_support.toDF("partner_id", "partner_support")
        with_support = join_lookup(
            directed_pairs, product_support, "product_id", "inner"
        )
        return join_lookup(
            with_support,
            partner_support,
            "partner_id",
            "inner",
            keys_from=directed_pairs,
        )

    def propose_pairs(self, min_count: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return frequent products, their skipped baskets, and candidate pairs from the rest.

        Skipping a basket saves one pair per product in it, but costs one lookup per product in the
        remaining baskets. A product therefore only skips baskets larger than those combined.
        """
        size = F.col("size")
        with_size = join_lookup(self.members, self._wide, "invoiceno").fillna(
            {"size": self._tile_size}
        )
        products = materialize(
            with_size.groupBy("product_id")
            .agg(F.count("*").alias("support"), F.sum(size).alias("reach"))
            .filter(F.col("support") >= min_count)
        )
        wide_members = with_size.filter(size > self._tile_size)
        largest_baskets = top_k_per_group(
            wide_members, ["product_id"], [size.desc(), "invoiceno"], min_count - 1
        )
        remaining_size = F.col("reach") - F.sum(size).over(
            Window.partitionBy("product_id")
        )
        skip_candidates = largest_baskets.join(products, "product_id").withColumn(
            "rest", remaining_size
        )
        skipped_baskets = materialize(
            skip_candidates.filter(size > F.col("rest")).select(
                "product_id", "invoiceno"
            )
        )

        skipped_by_product = skipped_baskets.groupBy("product_id").agg(
            F.collect_list("invoiceno").alias("skipped")
        )
        frequent_products = materialize(
            products.drop("reach").join(skipped_by_product, "product_id", "left")
        )
        members = join_lookup(
            with_size, frequent_products, "product_id", "inner", keys_from=self.members
        )
        prefix_members = members.filter(
            ~F.array_contains("skipped", F.col("invoiceno")).eqNullSafe(True)
        )
        pairing_columns = {
            "tiles": F.ceil(size / self._tile_size).cast("int"),
            "skips": F.coalesce(F.array_size("skipped"), F.lit(0)),
        }
        num_tasks = estimate_num_tasks(self.members, growth=2)
        return (
            products,
            skipped_baskets,
            _pairs_by_cell(prefix_members.withColumns(pairing_columns), num_tasks),
        )

    def _shared_skips(self, pairs: DataFrame, skipped_baskets: DataFrame) -> DataFrame:
        """Return each pair once per basket that contains both products and was skipped by either."""
        both_directions = (
            "stack(2, lesser, greater, greater, lesser) AS (skipper, product_id)"
        )
        skipped_by_product = skipped_baskets.withColumnRenamed("product_id", "skipper")
        lookups = join_lookup(
            pairs.selectExpr(*_PAIR_COLUMNS, both_directions),
            skipped_by_product,
            "skipper",
            "inner",
        )
        skipped_invoices = materialize_if_large(
            skipped_baskets.select("invoiceno").distinct()
        )
        members = join_lookup(self.members, skipped_invoices, "invoiceno", "left_semi")
        matches = lookups.join(members, ["invoiceno", "product_id"], "left_semi")
        return matches.select(*_PAIR_COLUMNS, "invoiceno").distinct().drop("invoiceno")


def _pairs_by_cell(members: DataFrame, num_tasks: int) -> DataFrame:
    """Generate product pairs per cell, where a cell is one tile or a pair of tiles of a basket.

    A product's partners in a cell are shuffled as one array and exploded in the task that counts
    them. Pairs are partitioned by the less frequent product to limit skew from best sellers.
    """
    tile, other_tile = F.col("tile"), F.col("other")
    product_struct = F.struct("support", "product_id", "skips", "tile")
    cells = (
        members.withColumn("tile", F.pmod(F.xxhash64("product_id"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {"low": F.least(tile, other_tile), "high": F.greatest(tile, other_tile)}
        )
        .repartition(num_tasks, "invoiceno", "low", "high")
        .groupBy("invoiceno", "low", "high")
        .agg(F.sort_array(F.collect_list(product_struct)).alias("products"))
    )
    product = F.col("one")
    is_single_tile = F.col("low") == F.col("high")
    later_products = F.slice("products", F.col("index") + 2, F.size("products"))
    cross_tile_partners = F.filter(
        later_products, lambda partner: partner["tile"] != product["tile"]
    )
    partner_skips = F.col("partners.skips")
    partner_lists = (
        cells.select("*", F.posexplode("products").alias("index", "one"))
        .select(
            "one.*",
            F.when(is_single_tile, later_products)
            .otherwise(cross_tile_partners)
            .alias("partners"),
        )
        .filter(F.size("partners") > 0)
        .select(
            F.col("product_id").alias("lesser"),
            F.col("partners.product_id").alias("greater"),
            F.when(F.array_max(partner_skips) > 0, partner_skips).alias(
                "partner_skips"
            ),
            "skips",
        )
    )
    return (
        partner_lists.repartition(num_tasks, "lesser")
        .withColumn("partner_skips", F.coalesce("partner_skips", F.array()))
        .select("lesser", "skips", F.inline(F.arrays_zip("greater", "partner_skips")))
        .select(
            *_PAIR_COLUMNS,
            (F.col("skips") + F.coalesce("partner_skips", F.lit(0))).alias("skips"),
        )
    )


def products_bought_together(
    fact: DataFrame, k: int = 5, min_count: int = 3
) -> DataFrame:
    """Return the top k co-purchased products for each product, with confidence and lift."""
    baskets = Baskets.of_sales(fact)
    pairs = baskets.frequent_pairs(min_count)
    confidence = F.col("pair_count") / F.col("support")
    return top_k_per_group(
        pairs, ["product_id"], [F.desc("pair_count"), "partner_id"], k
    ).select(
        "product_id",
        "partner_id",
        "place",
        "pair_count",
        confidence.alias("confidence"),
        (confidence * baskets.count / F.col("partner_support")).alias("lift"),
    )


def frequent_product_sets(
    fact: DataFrame, min_count: int = 20, min_share: Fraction = Fraction(1, 2000)
) -> DataFrame:
    """Find itemsets of two or more products whose support meets ``min_count`` and ``min_share``.

    Each pass extends the itemsets by one product, in ascending order of support and using only
    frequent pairs. Best sellers therefore tend to come last and are rarely extended.
    """
    baskets = Baskets.of_sales(fact)
    members = baskets.members
    min_support = max(min_count, math.ceil(baskets.count * min_share))
    pairs = materialize(
        baskets.frequent_pairs(min_support)
        .filter(
            F.array("support", "product_id") < F.array("partner_support", "partner_id")
        )
        .selectExpr("product_id AS last", "partner_id AS product_id", "pair_count")
    )
    pair_itemset = F.array("last", "product_id").alias("products")
    levels = [pairs.select(pair_itemset, F.col("pair_count").alias("basket_count"))]

    prefix_baskets = members.select(
        "invoiceno", F.array("product_id").alias("products")
    )
    while not (
        candidates := materialize(_generate_candidates(levels[-1], pairs))
    ).isEmpty():
        candidate_products = candidates.select(
            F.explode("products").alias("product_id")
        ).distinct()
        members = materialize(
            join_lookup(members, candidate_products, "product_id", "left_semi")
        )
        prefixes = candidates.select(_itemset_prefix().alias("products")).distinct()
        prefix_baskets = materialize(
            _find_supporting_baskets(prefixes, prefix_baskets, members)
        )
        support_counts = (
            _find_supporting_baskets(candidates, prefix_baskets, members)
            .groupBy("products")
            .count()
        )
        frequent_itemsets = support_counts.filter(F.col("count") >= min_support).toDF(
            "products", "basket_count"
        )
        levels.append(materialize(frequent_itemsets))

    return union_all(levels).select(
        F.array_join(F.array_sort("products").cast("array<string>"), ",").alias(
            "product_ids"
        ),
        F.size("products").alias("set_size"),
        "basket_count",
    )


def _last_item() -> Column:
    return F.element_at("products", -1)


def _itemset_prefix() -> Column:
    return F.slice("products", 1, F.size("products") - 1)


def _generate_candidates(frequent_itemsets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Extend itemsets by one product, keeping candidates whose prefix and suffix are frequent."""
    itemsets = frequent_itemsets.select("products")
    extended = (
        join_lookup(itemsets.withColumn("last", _last_item()), pairs, "last", "inner")
        .select(F.array_append("products", F.col("product_id")).alias("products"))
        .withColumn("rest", F.slice("products", 2, F.size("products") - 1))
    )
    return join_lookup(extended, itemsets.toDF("rest"), "rest", "left_semi").drop(
        "rest"
    )


def _find_supporting_baskets(
    itemsets: DataFrame, prefix_baskets: DataFrame, members: DataFrame
) -> DataFrame:
    """Find the baskets containing each itemset, given the baskets containing its prefix."""
    extensions = itemsets.select(
        _itemset_prefix().alias("stem"), _last_item().alias("product_id"), "products"
    )
    candidate_baskets = join_lookup(
        prefix_baskets.toDF("invoiceno", "stem"), extensions, "stem", "inner"
    )
    last_item_members = join_lookup(
        members, extensions.select("product_id").distinct(), "product_id", "left_semi"
    )
    supporting_baskets = candidate_baskets.join(
        last_item_members, ["invoiceno", "product_id"], "left_semi"
    )
    return supporting_baskets.select("invoiceno", "products")
