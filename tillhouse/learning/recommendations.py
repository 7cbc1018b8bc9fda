"""Product recommendations for each customer, based on category affinity and co-purchases.

A product's score for a customer is the probability that they buy from its category, times its share
of that category's buyers, plus a bonus for each of their products that it is often ordered with.
Category affinity is smoothed towards a global prior, which dominates when history is sparse.

The top k are exact, without scoring any customer against the whole catalog. Apart from the bonus,
the ranking within a category is the same for everyone. So it is enough to consider the first k
unpurchased products in the popularity ranking of each category the customer buys from, and in the
global ranking. Those are nearly always among the top-ranked products, a set small enough to broadcast.

No candidate source overestimates a score, and at least one gives each of the top k its full score.
So every source is pruned to a customer's top k in the task that generates it, before the merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.sales import is_known, is_purchase
from tillhouse.operators.baskets import products_bought_together
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.products import product_categories
from tillhouse.operators.ranking import running_totals, top_k_per_group
from tillhouse.operators.summaries import union_all
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import estimate_num_tasks, materialize_if_large

# The number of purchased products at which a customer's affinity weighs as much as the global prior.
PRIOR_PRODUCTS = 10
# The weight of a co-purchase confidence, relative to a product's share of its category.
PARTNER_WEIGHT = 0.1
# Ranking positions and a customer's products are distributed across tasks in blocks of this size.
BLOCK_SIZE = 10_000
# The top-ranked set holds this many products per ranking in addition to the k to recommend.
FRONT_MARGIN = 200

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]
_BUYER_TOTAL_COLUMNS = ["category_buyers", "shop_buyers"]
# Confidence is set for candidates and null for purchases. Category affinities have no product_id.
_ITEM_FIELDS = {
    "product_id": "bigint",
    "category": "string",
    "buyers": "double",
    "taste": "bigint",
    "confidence": "double",
}


def recommend_products(
    fact: DataFrame,
    dim_product: DataFrame,
    dim_customer: DataFrame,
    k: int = 10,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Return each known customer's top k unpurchased products, with their ``place`` and ``score``.

    Pass ``pairs`` to reuse a precomputed ``products_bought_together`` result for the fact table.
    """
    pairs = products_bought_together(fact) if pairs is None else pairs
    catalog = product_categories(dim_product).filter(is_known("product_id"))
    purchases = fact.filter(is_purchase() & is_known("customer_id")).select(
        _CUSTOMER_PRODUCT_KEYS
    )
    purchased = materialize(
        join_lookup(purchases, catalog, "product_id", "inner").distinct()
    )
    products = materialize(_compute_popularity(catalog, purchased))
    tasks = estimate_num_tasks(purchased, growth=3)
    width = k + FRONT_MARGIN
    # This includes the global top products, as a category rank never exceeds the global rank.
    top_products = materialize_if_large(
        products.filter(F.col("category_position") <= width)
    )
    affinities = materialize(
        _compute_category_affinities(purchased, top_products, width, tasks)
    )
    customer_ids = (
        dim_customer.select("customer_id").filter(is_known("customer_id")).distinct()
    )
    customer_totals = affinities.groupBy("customer_id").agg(
        F.sum("taste").alias("owned"),
        F.flatten(F.collect_list("shop_taken")).alias("taken"),
    )
    customers = materialize(
        customer_ids.join(customer_totals, "customer_id", "left").fillna({"owned": 0})
    )

    # Candidates from the global ranking are scored without category affinity. If a product ranks
    # high enough for that to matter, its category's ranking generates it too.
    queries_by_rank_keys = {
        ("category", "category_position"): affinities.withColumn(
            "owned", F.col("taste")
        ),
        ("shop_position",): customers.withColumn("taste", F.lit(0)),
    }
    depth = F.col("owned") + k
    purchased_ranks = F.coalesce("taken", F.array())
    candidate_ranks = F.slice(
        F.array_except(
            F.sequence(F.lit(1), F.size(purchased_ranks) + k), purchased_ranks
        ),
        1,
        k,
    )
    within_margin = F.size(purchased_ranks) <= FRONT_MARGIN
    top_k_dfs = []
    item_dfs = [_purchases_with_related_products(pairs, purchased, products)]
    for rank_keys, queries in queries_by_rank_keys.items():
        shallow_queries = queries.filter(within_margin).repartition(
            tasks, "customer_id"
        )
        candidates = join_lookup(
            shallow_queries.withColumn(rank_keys[-1], F.explode(candidate_ranks)),
            top_products,
            rank_keys,
            "inner",
        )
        top_k_dfs.append(
            _select_top_k(candidates.withColumn("appeal", _popularity_score()), k)
        )
        deep_candidates = _generate_popular_candidates(
            queries.filter(~within_margin), depth, products, *rank_keys
        )
        item_dfs.append(
            deep_candidates.select(
                "customer_id", F.array(_candidate_struct(F.lit(0.0))).alias("items")
            )
        )
    scored = _score_unpurchased_candidates(
        union_all(item_dfs), purchased, products, affinities, customers, tasks
    )
    top_k_dfs.append(_select_top_k(scored, k, "block"))

    grouped = (
        union_all(top_k_dfs)
        .repartition(tasks, "customer_id")
        .groupBy(_CUSTOMER_PRODUCT_KEYS)
    )
    top_k = _select_top_k(grouped.agg(F.max("appeal").alias("appeal")), k)
    score = F.col("appeal") / (F.col("owned") + PRIOR_PRODUCTS)
    return top_k.join(customers, "customer_id").select(
        *_CUSTOMER_PRODUCT_KEYS, "place", score.alias("score")
    )


def _compute_popularity(catalog: DataFrame, purchased: DataFrame) -> DataFrame:
    """Count each product's buyers, and add ranks and buyer totals per category and globally."""
    buyer_counts = catalog.join(
        purchased.groupBy("product_id").count(), "product_id", "left"
    )
    # A pseudocount of 0.5 keeps products that never sold in the rankings.
    products = buyer_counts.select(
        *catalog.columns, F.coalesce("count", F.lit(0.5)).alias("buyers")
    )
    buyers = F.col("buyers")
    for scope, group_cols in {"category": ["category"], "shop": []}.items():
        weights = {"products": F.lit(1), "buyers": buyers}
        products = running_totals(
            products, [buyers.desc(), "product_id"], weights, group_cols
        ).select(
            *products.columns,
            F.col("running_products").alias(f"{scope}_position"),
            F.col("total_buyers").alias(f"{scope}_buyers"),
        )
    return products


def _compute_category_affinities(
    purchased: DataFrame, top_products: DataFrame, width: int, tasks: int
) -> DataFrame:
    """Count purchased products per customer and category, and collect their ranks up to ``width``."""

    def collect_top_ranks(rank_col: str) -> Column:
        return F.collect_list(F.when(F.col(rank_col) <= width, F.col(rank_col)))

    ranks = top_products.select("product_id", "category_position", "shop_position")
    return (
        join_lookup(purchased, ranks, "product_id")
        .repartition(tasks, "customer_id", "category")
        .groupBy("customer_id", "category")
        .agg(
            F.count("*").alias("taste"),
            collect_top_ranks("category_position").alias("taken"),
            collect_top_ranks("shop_position").alias("shop_taken"),
        )
    )


def _popularity_score() -> Column:
    category_share, global_share = (
        F.col("buyers") / F.col(total_col) for total_col in _BUYER_TOTAL_COLUMNS
    )
    return F.col("taste") * category_share + PRIOR_PRODUCTS * global_share


def _select_top_k(candidates: DataFrame, k: int, *group_cols: str) -> DataFrame:
    top_k = top_k_per_group(
        candidates, ["customer_id", *group_cols], [F.desc("appeal"), "product_id"], k
    )
    return top_k.select(*_CUSTOMER_PRODUCT_KEYS, "appeal", "place")


def _generate_popular_candidates(
    queries: DataFrame, depth: Column, products: DataFrame, *rank_keys: str
) -> DataFrame:
    """Join each query row to the top ``depth`` products of its popularity ranking."""
    start = F.col("_start")
    ranks = (
        queries.withColumn(
            "_start", F.explode(F.sequence(F.lit(1), depth, F.lit(BLOCK_SIZE)))
        )
        .repartition(get_shuffle_partitions(queries.sparkSession), "customer_id", start)
        .withColumn(
            rank_keys[-1],
            F.explode(F.sequence(start, F.least(depth, start + BLOCK_SIZE - 1))),
        )
    )
    return join_lookup(ranks.drop("_start"), products, rank_keys, "inner")


def _item_struct(*columns: str, **values: Column) -> Column:
    fields = {name: F.col(name) for name in columns} | values
    return F.struct(
        *(
            fields.get(n, F.lit(None)).cast(dtype).alias(n)
            for n, dtype in _ITEM_FIELDS.items()
        )
    )


def _candidate_struct(confidence: Column) -> Column:
    return _item_struct("product_id", "category", "buyers", confidence=confidence)


def _purchases_with_related_products(
    pairs: DataFrame, purchased: DataFrame, products: DataFrame
) -> DataFrame:
    """Combine each purchase and its frequently co-purchased products into one ``items`` array.

    The array is the same for all buyers of a product, so it compresses well in a shuffle.
    """
    pairs = pairs.select(
        F.col("product_id").alias("own_id"),
        F.col("partner_id").alias("product_id"),
        "confidence",
    )
    related_products = materialize(
        join_lookup(pairs, products, "product_id", "inner", keys_from=purchased)
        .groupBy(F.col("own_id").alias("product_id"))
        .agg(
            F.collect_list(
                _candidate_struct(F.coalesce("confidence", F.lit(0.0)))
            ).alias("offers")
        )
    )
    items = F.concat(
        F.array(_item_struct("product_id", "category")), F.coalesce("offers", F.array())
    )
    return join_lookup(purchased, related_products, "product_id").select(
        "customer_id", items.alias("items")
    )


def _score_unpurchased_candidates(
    customer_items: DataFrame,
    purchased: DataFrame,
    products: DataFrame,
    affinities: DataFrame,
    customers: DataFrame,
    tasks: int,
) -> DataFrame:
    """Compute the full score (``appeal``) of each candidate that the customer has not purchased.

    One shuffle co-locates a customer's candidates, purchases and affinities. To limit skew, customers
    with many products are split into blocks, and their affinities are replicated to every block.
    """
    skewed_customers = customers.filter(F.col("owned") > BLOCK_SIZE)
    block_counts = skewed_customers.select(
        "customer_id", F.ceil(F.col("owned") / BLOCK_SIZE).alias("blocks")
    )
    totals = materialize_if_large(
        products.select("category", *_BUYER_TOTAL_COLUMNS).distinct()
    )
    affinity_items = affinities.select(
        "customer_id", F.array(_item_struct("category", "taste")).alias("items")
    )

    def hash_to_block(product_id: Column) -> Column:
        return F.pmod(F.xxhash64(product_id), num_blocks)

    num_blocks = F.col("blocks")
    product_id = F.col("product_id")
    target_blocks = (
        F.when(num_blocks.isNull(), F.array(F.lit(0)))
        .when(
            F.col("items")[0]["taste"].isNotNull(), F.sequence(F.lit(0), num_blocks - 1)
        )
        .otherwise(F.array_distinct(F.transform("items.product_id", hash_to_block)))
    )
    group_cols = ["customer_id", "block", "category"]
    bonus = F.when(
        F.count("confidence") == F.count("*"), PARTNER_WEIGHT * F.sum("confidence")
    )
    unpurchased = (
        join_lookup(
            union_all([affinity_items, customer_items]),
            materialize_if_large(block_counts),
            "customer_id",
            keys_from=purchased,
        )
        .withColumn("block", F.explode(target_blocks))
        .repartition(tasks, "customer_id", "block")
        .select("customer_id", "block", "blocks", F.inline("items"))
        .filter(
            num_blocks.isNull()
            | product_id.isNull()
            | (hash_to_block(product_id) == F.col("block"))
        )
        .groupBy(*group_cols, "product_id")
        .agg(
            F.max("taste").alias("taste"),
            F.max("buyers").alias("buyers"),
            bonus.alias("bonus"),
        )
        .withColumn(
            "taste",
            F.coalesce(F.max("taste").over(Window.partitionBy(group_cols)), F.lit(0)),
        )
        .filter(F.col("bonus").isNotNull())
    )
    with_totals = join_lookup(
        unpurchased, totals, "category", "inner", keys_from=purchased
    )
    return with_totals.withColumn("appeal", _popularity_score() + F.col("bonus"))
