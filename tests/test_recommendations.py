"""Tests that recommendations stay exact while only a fraction of the candidates are shuffled."""

import random

import pytest

from tests.support import assert_rows_equal, create_df, make_sale, count_shuffled_rows
from tillhouse.learning import recommendations
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES

CATEGORY_BY_PRODUCT = {product: f"category {product % 8}" for product in range(240)}
PRODUCT_PAIRS = [(product, product * 7 % 20, 0.5) for product in range(1, 240, 5)]


def generate_purchases() -> dict[int, set[int]]:
    """Generate purchases for typical customers, plus three who bought no, nearly all and all products."""
    rng = random.Random(3)
    purchase_counts = [*[16] * 40, 0, 225, 240]
    return {
        customer: set(rng.sample(list(CATEGORY_BY_PRODUCT), count))
        for customer, count in enumerate(purchase_counts)
    }


def run_recommender(spark, purchases: dict[int, set[int]]):
    sales = [
        make_sale(customer_id=customer, product_id=product)
        for customer in purchases
        for product in purchases[customer]
    ]
    return recommendations.recommend_products(
        create_df(spark, FACT_SALES, sales),
        create_df(
            spark,
            DIM_PRODUCT,
            [
                (product, "", category)
                for product, category in CATEGORY_BY_PRODUCT.items()
            ],
        ),
        create_df(spark, DIM_CUSTOMER, [(customer,) for customer in purchases]),
        pairs=create_df(
            spark,
            "product_id bigint, partner_id bigint, confidence double",
            PRODUCT_PAIRS,
        ),
    )


def test_does_not_shuffle_all_candidates(spark):
    purchases = generate_purchases()
    num_candidate_lists = sum(
        len({CATEGORY_BY_PRODUCT[product] for product in history}) + 1
        for history in purchases.values()
    )
    assert count_shuffled_rows(
        run_recommender(spark, purchases)
    ) < 10 * num_candidate_lists + sum(map(len, purchases.values()))


@pytest.mark.parametrize("margin", [1, 200])
def test_recommendations_are_exact_for_small_and_large_candidate_margins(
    spark, monkeypatch, either_join, margin
):
    monkeypatch.setattr(recommendations, "FRONT_MARGIN", margin)
    monkeypatch.setattr(recommendations, "BLOCK_SIZE", 50)
    purchases = generate_purchases()
    buyer_counts = {
        product: sum(product in history for history in purchases.values())
        for product in CATEGORY_BY_PRODUCT
    }
    prior = recommendations.PRIOR_PRODUCTS
    partner_weight = recommendations.PARTNER_WEIGHT

    def compute_raw_score(history: set[int], product: int) -> float:
        category_products = {
            other
            for other in CATEGORY_BY_PRODUCT
            if CATEGORY_BY_PRODUCT[other] == CATEGORY_BY_PRODUCT[product]
        }
        category_score = len(history & category_products) * (
            buyer_counts[product] / sum(map(buyer_counts.get, category_products))
        )
        confidence = sum(
            c
            for antecedent, consequent, c in PRODUCT_PAIRS
            if antecedent in history and consequent == product
        )
        return (
            category_score
            + prior * (buyer_counts[product] / sum(buyer_counts.values()))
            + partner_weight * confidence
        )

    expected = []
    for customer, history in purchases.items():
        ranked_candidates = sorted(
            (-compute_raw_score(history, product), product)
            for product in CATEGORY_BY_PRODUCT.keys() - history
        )
        for rank, (negated_score, product) in enumerate(ranked_candidates[:10], 1):
            expected.append(
                (customer, product, rank, -negated_score / (len(history) + prior))
            )
    assert_rows_equal(run_recommender(spark, purchases), expected)
