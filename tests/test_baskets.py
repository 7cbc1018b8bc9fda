"""Test market basket analysis against brute-force itemset counts."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest

from tests.support import assert_rows_equal, create_df, make_sale, count_shuffled_rows
from tillhouse.model import FACT_SALES
from tillhouse.operators import baskets

PAIR_COLUMNS = ["product_id", "partner_id", "pair_count"]


def generate_baskets(
    seed: int, sizes: list[int], products: int
) -> dict[str, list[int]]:
    rng = random.Random(seed)
    return {
        f"n{i}": sorted(rng.sample(range(products), size))
        for i, size in enumerate(sizes)
    }


def create_basket_sales_df(spark, basket_items: dict[str, list[int]]):
    """Create two sales lines per basket item, plus lines that basket analysis should exclude."""
    sales = [
        make_sale(invoiceno=invoice_no, product_id=product, quantity=quantity)
        for invoice_no, products in basket_items.items()
        for product in [*products, -1]
        for quantity in (1, 2)
    ]
    excluded_cases = [
        {"invoiceno": None},
        {"invoiceno": ""},
        {"quantity": -1},
        {"is_return": True},
    ]
    sales += [
        make_sale(product_id=product, **overrides)
        for overrides in excluded_cases
        for product in (0, 1)
    ]
    return create_df(spark, FACT_SALES, sales)


def count_itemsets(basket_items: dict[str, list[int]], size: int) -> Counter:
    return Counter(
        itemset
        for basket in basket_items.values()
        for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize("min_count", [1, 3, 12])
def test_pair_counts_are_exact_with_pruning_and_tiling(spark, min_count):
    basket_items = generate_baskets(
        min_count, [60, 55, 40, *[9] * 90, *[3] * 200, 1], products=60
    )
    items_df = create_df(
        spark,
        "invoiceno string, product_id bigint",
        [
            (invoice_no, product)
            for invoice_no, products in basket_items.items()
            for product in products
        ],
    )
    pairs_df = baskets.Baskets(items_df, tile_size=4).frequent_pairs(min_count)
    expected = [
        (*ordered_pair, count)
        for pair, count in count_itemsets(basket_items, 2).items()
        for ordered_pair in permutations(pair)
        if count >= min_count
    ]
    assert_rows_equal(pairs_df.select(PAIR_COLUMNS), expected)


def test_huge_basket_is_counted_without_enumerating_pairs(spark):
    huge_basket_df = spark.range(300_000).selectExpr(
        "'huge' AS invoiceno", "id AS product_id"
    )
    small_rows = [(invoice_no, product) for invoice_no in "ab" for product in (5, 9)]
    items_df = huge_basket_df.union(
        create_df(spark, "invoiceno string, product_id bigint", small_rows)
    )
    pairs_df = baskets.Baskets(items_df).frequent_pairs(min_count=3)
    assert_rows_equal(pairs_df.select(PAIR_COLUMNS), [(5, 9, 3), (9, 5, 3)])


def test_many_large_baskets_are_counted_without_enumerating_pairs(spark):
    large_rows = [
        (f"w{item // 200}-{copy}", item) for item in range(40_000) for copy in range(2)
    ]
    small_rows = [(f"s{item // 200}", item) for item in range(40_000) if item % 200 < 2]
    all_baskets = baskets.Baskets(
        create_df(spark, "invoiceno string, product_id bigint", large_rows + small_rows)
    )
    *_, candidates_df = all_baskets.propose_pairs(min_count=3)
    assert candidates_df.count() == 200
    expected = [
        (item + offset, item + 1 - offset, 3)
        for item in range(0, 40_000, 200)
        for offset in range(2)
    ]
    assert_rows_equal(
        all_baskets.frequent_pairs(min_count=3).select(PAIR_COLUMNS), expected
    )


def test_pair_counting_does_not_shuffle_individual_pairs(spark):
    basket_items = generate_baskets(6, [40] * 20, products=400)
    *_, candidates_df = baskets.Baskets.of_sales(
        create_basket_sales_df(spark, basket_items)
    ).propose_pairs(min_count=1)
    assert (
        count_shuffled_rows(candidates_df.groupBy("lesser", "greater").count())
        <= 2 * 40 * 20
    )


def test_returns_top_co_purchased_products_per_product(spark):
    basket_items = generate_baskets(4, [80, 70, *[4] * 150, 1], products=80)
    support = count_itemsets(basket_items, 1)
    pair_counts = count_itemsets(basket_items, 2)
    expected = []
    for (product,) in support:
        cooccurrences = {
            partner: pair_counts[tuple(sorted((product, partner)))]
            for (partner,) in support
        }
        partners = sorted(
            (-count, partner) for partner, count in cooccurrences.items() if count >= 3
        )
        for rank, (_, partner) in enumerate(partners[:5], 1):
            confidence = cooccurrences[partner] / support[product,]
            lift = confidence * len(basket_items) / support[partner,]
            expected.append(
                (product, partner, rank, cooccurrences[partner], confidence, lift)
            )
    assert_rows_equal(
        baskets.products_bought_together(create_basket_sales_df(spark, basket_items)),
        expected,
    )


def test_finds_frequent_itemsets_of_every_size(spark):
    basket_items = generate_baskets(5, [12, *[5] * 60, 1], products=12)
    basket_items |= {f"bundle{i}": [1, 2, 9, 10, 11] for i in range(6)}
    expected = [
        (",".join(map(str, itemset)), size, count)
        for size in range(2, 13)
        for itemset, count in count_itemsets(basket_items, size).items()
        if count >= 6
    ]
    assert max(size for _, size, _ in expected) == 5
    assert_rows_equal(
        baskets.frequent_product_sets(
            create_basket_sales_df(spark, basket_items), min_count=6
        ),
        expected,
    )
