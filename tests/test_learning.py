"""Tests for the ML models: holdout accuracy, target leakage and edge-case inputs."""

import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    query_duckdb,
    collect_rows,
    make_sale,
    collect_column,
)
from tillhouse.definitions import build_table_sql
from tillhouse.functions.sales import is_known, is_purchase
from tillhouse.jobs import JOBS
from tillhouse.learning import recommendations
from tillhouse.learning.categories import classify_product_category
from tillhouse.learning.demand import forecast_product_demand
from tillhouse.learning.recommendations import recommend_products
from tillhouse.learning.return_risk import predict_returns
from tillhouse.learning.segments import segment_customers
from tillhouse.learning.unusual_invoices import detect_unusual_invoices
from tillhouse.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, PRODUCTS_RAW
from tillhouse.operators.baskets import products_bought_together
from tillhouse.plans import models

MODEL_JOBS = [name for name, job in JOBS.items() if job.__module__ == models.__name__]
CUTOFF = date(2026, 6, 2)
SPRING_DATE_RANGE = (date(2026, 4, 1), date(2026, 5, 31))


def test_segments_are_compact_and_ordered_by_revenue(spark, medium_dir, built):
    segments_pdf = models.segment_customers(
        spark, medium_dir, built.lake.root
    ).toPandas()
    log_revenue = np.log1p(segments_pdf.revenue.clip(lower=0))
    features = np.column_stack(
        [segments_pdf.recency_days, np.log1p(segments_pdf.order_count), log_revenue]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[segments_pdf.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert ((features - centroids[segments_pdf.segment]) ** 2).sum() <= (
        features**2
    ).sum() / 2
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])


def test_segmentation_groups_identical_customers_and_handles_non_finite_revenue(spark):
    rows = [
        (3, 1, 9.0),
        (3, 1, 9.0),
        (3, 0, -4.0),
        (3, 1, float("inf")),
        (3, 2, float("nan")),
    ]
    activity_df = create_df(
        spark, "recency_days int, order_count bigint, revenue double", rows
    )
    assignments = collect_rows(segment_customers(activity_df), "revenue", "segment")
    assert len(assignments) == 5 and all(0 <= segment < 5 for _, segment in assignments)
    assert len({segment for revenue, segment in assignments if revenue == 9.0}) == 1


def test_forecast_beats_naive_baseline_without_target_leakage(built):
    fact_df = built.read(FACT_SALES)
    forecast_df = forecast_product_demand(fact_df, CUTOFF)
    forecast_pdf = forecast_df.toPandas()
    assert (forecast_pdf.forecast_units >= 0).all()
    total_abs_error = (
        (forecast_pdf.forecast_units - forecast_pdf.actual_units).abs().sum()
    )
    assert (
        total_abs_error
        < 0.9 * (forecast_pdf.naive_units - forecast_pdf.actual_units).abs().sum()
    )

    train_only_forecast_df = forecast_product_demand(
        fact_df.where("date_id <= 20260602"), CUTOFF
    )
    assert_rows_equal(
        train_only_forecast_df.drop("actual_units"), forecast_df.drop("actual_units")
    )


def test_forecast_handles_bulk_products_old_history_and_empty_last_period(spark):
    def make_period_sale(product_id: int, units: int, periods_ago: int) -> dict:
        sale_date = CUTOFF - timedelta(days=28 * periods_ago)
        return make_sale(
            product_id=product_id, quantity=units, date_id=int(f"{sale_date:%Y%m%d}")
        )

    sales = [
        make_period_sale(product, 1, period)
        for product in range(200)
        for period in range(1, 7)
    ]
    sales += [make_period_sale(500, 500, period) for period in range(1, 7)]
    sales += [make_period_sale(501, 9, 30), make_period_sale(502, 9, 40)]
    forecast_df = forecast_product_demand(create_df(spark, FACT_SALES, sales), CUTOFF)
    units_by_product = dict(collect_rows(forecast_df, "product_id", "forecast_units"))
    assert (units_by_product[0], units_by_product[500]) == pytest.approx(
        (1, 500), rel=0.01
    )
    assert units_by_product[501] > units_by_product[502] > 0


def test_forecast_includes_actual_and_naive_units(spark, odd_dir):
    expected_sql = f"""
        SELECT
          product_id,
          ifnull(sum(quantity) FILTER (date_id BETWEEN 20260603 AND 20260630), 0),
          ifnull(sum(quantity) FILTER (date_id BETWEEN 20260506 AND 20260602), 0)
        FROM ({build_table_sql("sales")})
        WHERE is_purchase AND product_id <> -1
        GROUP BY product_id HAVING min(date_id) <= 20260602
    """
    forecast_df = models.forecast_product_demand(spark, odd_dir).where(
        "forecast_units >= 0"
    )
    assert_rows_equal(
        forecast_df.drop("forecast_units"),
        query_duckdb(odd_dir, expected_sql).to_pylist(),
    )


def test_returned_purchases_score_higher_without_target_leakage(built):
    fact_df, products_df = built.read_all(FACT_SALES, DIM_PRODUCT)
    key_columns = ["customer_id", "product_id", "sale_date"]
    scored_pdf = (
        predict_returns(fact_df, products_df, *SPRING_DATE_RANGE)
        .orderBy(key_columns)
        .toPandas()
    )
    returned_scores = scored_pdf.return_score[scored_pdf.was_returned].to_numpy()
    not_returned_scores = scored_pdf.return_score[~scored_pdf.was_returned].to_numpy()
    assert (returned_scores[:, None] > not_returned_scores).mean() >= 0.7

    no_future_returns_df = fact_df.where("date_id <= 20260331 OR is_return IS NOT TRUE")
    rescored_df = predict_returns(
        no_future_returns_df, products_df, *SPRING_DATE_RANGE
    ).orderBy(key_columns)
    assert collect_column(rescored_df, "return_score") == pytest.approx(
        list(scored_pdf.return_score), abs=1e-6
    )


def test_purchase_is_labelled_returned_if_return_follows_within_30_days(spark, odd_dir):
    expected_sql = f"""
        WITH known AS (FROM ({build_table_sql("sales")}) WHERE -1 NOT IN (customer_id, product_id))
        SELECT DISTINCT customer_id, product_id, full_date, EXISTS (
          FROM known AS back
          WHERE back.is_return AND back.full_date - sold.full_date BETWEEN 0 AND 30
            AND back.customer_id = sold.customer_id AND back.product_id = sold.product_id
        ) AS was_returned
        FROM known AS sold WHERE is_purchase AND date_id BETWEEN 20260401 AND 20260531
    """
    scored_df = models.predict_returns(spark, odd_dir).where(
        "return_score BETWEEN 0 AND 1"
    )
    assert_rows_equal(
        scored_df.drop("return_score"), query_duckdb(odd_dir, expected_sql).to_pylist()
    )


def test_category_classifier_is_accurate_on_held_out_products(spark, medium_dir):
    predictions_pdf = models.classify_product_category(spark, medium_dir).toPandas()
    labelled_pdf = predictions_pdf.dropna(subset="category")
    assert (labelled_pdf.category == labelled_pdf.predicted_category).mean() >= 0.8
    assert (
        predictions_pdf.product_id.is_unique
        and predictions_pdf.predicted_category.isin(labelled_pdf.category).all()
    )


def test_product_label_does_not_leak_into_its_own_prediction(spark, no_broadcast):
    examples = [("bright lamp", "lighting"), ("soft rug", "rugs")] * 10
    rows = [
        {"id": i, "title": title, "category": category}
        for i, (title, category) in enumerate(examples)
    ]
    rows += [
        {"id": 50, "title": "Lamp, one of a kind", "category": "unique"},
        {"id": 51, "tags": [None, "RUG"]},
        {"id": 51, "description": "filler " * 5000 + "soft"},
        {"id": None, "title": "lamp", "category": "rugs"},
    ]
    predictions_df = classify_product_category(
        create_df(spark, PRODUCTS_RAW, rows)
    ).where("product_id >= 50")
    assert_rows_equal(predictions_df, [(50, "unique", "lighting"), (51, None, "rugs")])


def test_empty_or_out_of_vocabulary_text_gets_majority_category(spark):
    examples = [("bright lamp", "lighting")] * 12 + [("rug", "rugs")] * 3
    rows = [
        {"id": i, "title": title, "category": category}
        for i, (title, category) in enumerate(examples)
    ]
    rows += [
        {"id": 50},
        {"id": 51, "title": "words that no other product has, and many of them"},
    ]
    predictions_df = classify_product_category(
        create_df(spark, PRODUCTS_RAW, rows)
    ).where("product_id >= 50")
    assert_rows_equal(predictions_df, [(50, None, "lighting"), (51, None, "lighting")])


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(built):
    fact_df, *dimension_dfs = built.read_all(FACT_SALES, DIM_PRODUCT, DIM_CUSTOMER)
    purchases_df = fact_df.where(
        is_purchase() & is_known("customer_id") & is_known("product_id")
    )
    is_train = F.col("date_id") < 20260401
    train_pairs = set(
        collect_rows(purchases_df.where(is_train), "customer_id", "product_id")
    )
    holdout_pairs = (
        set(collect_rows(purchases_df.where(~is_train), "customer_id", "product_id"))
        - train_pairs
    )

    recommended_rows = collect_rows(
        recommend_products(fact_df.where(is_train), *dimension_dfs)
    )
    recommended_pairs = {
        (customer, product) for customer, product, *_ in recommended_rows
    }
    known_customers = set(
        collect_column(dimension_dfs[1].where(is_known("customer_id")), "customer_id")
    )
    ranks = sorted((customer, rank) for customer, _, rank, _ in recommended_rows)
    assert ranks == [
        (customer, rank)
        for customer in sorted(known_customers)
        for rank in range(1, 11)
    ]
    assert (
        len(recommended_pairs) == len(recommended_rows)
        and not recommended_pairs & train_pairs
    )

    products, buyer_counts = np.unique(
        [product for _, product in train_pairs], return_counts=True
    )
    products_by_popularity = products[np.argsort(-buyer_counts)].tolist()
    baseline_pairs = {
        pair
        for customer in known_customers
        for pair in [
            (customer, p)
            for p in products_by_popularity
            if (customer, p) not in train_pairs
        ][:10]
    }
    assert len(recommended_pairs & holdout_pairs) > len(baseline_pairs & holdout_pairs)


def test_candidate_pruning_matches_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK_SIZE", 4)
    rng = random.Random(9)
    category_by_product = {product: "abc"[product % 3] for product in range(40)}
    invoice_customers = [*[0] * 25, *range(1, 20), *range(1, 10)]
    sales = [
        make_sale(invoiceno=str(invoice_no), customer_id=customer, product_id=product)
        for invoice_no, customer in enumerate(invoice_customers)
        for product in rng.choices(range(38), [1 / (n + 2) for n in range(38)], k=4)
    ]
    fact_df = create_df(
        spark, FACT_SALES, [*sales, make_sale(customer_id=-1), make_sale(product_id=-1)]
    )
    products_df = create_df(
        spark,
        DIM_PRODUCT,
        [(product, "", category) for product, category in category_by_product.items()],
    )
    customers_df = create_df(
        spark, DIM_CUSTOMER, [(customer,) for customer in [None, 0, *range(-1, 21)]]
    )

    purchase_pairs = {(line["customer_id"], line["product_id"]) for line in sales}
    popularity = {
        product: sum(p == product for _, p in purchase_pairs) or 0.5
        for product in category_by_product
    }
    association_rules = collect_rows(
        products_bought_together(fact_df), "product_id", "partner_id", "confidence"
    )
    prior = recommendations.PRIOR_PRODUCTS
    partner_weight = recommendations.PARTNER_WEIGHT

    def compute_score(purchased: set, product: int) -> float:
        category_products = {
            other
            for other in category_by_product
            if category_by_product[other] == category_by_product[product]
        }
        raw_score = (
            len(purchased & category_products)
            * popularity[product]
            / sum(popularity[other] for other in category_products)
        )
        raw_score += prior * popularity[product] / sum(popularity.values())
        raw_score += partner_weight * sum(
            c
            for antecedent, consequent, c in association_rules
            if antecedent in purchased and consequent == product
        )
        return raw_score / (len(purchased) + prior)

    expected = []
    for customer in range(21):
        purchased = {product for buyer, product in purchase_pairs if buyer == customer}
        scores = sorted(
            (compute_score(purchased, p) for p in set(category_by_product) - purchased),
            reverse=True,
        )
        expected += [
            (customer, rank, score) for rank, score in enumerate(scores[:3], 1)
        ]
    assert_rows_equal(
        recommend_products(fact_df, products_df, customers_df, k=3).drop("product_id"),
        expected,
    )


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    rng = random.Random(8)
    sales = [
        make_sale(
            invoiceno=str(invoice_no),
            customer_id=invoice_no % 50,
            product_id=product,
            quantity=rng.randint(1, 4),
            unit_price=rng.uniform(9, 10) * product,
        )
        for invoice_no in range(1000)
        for product in rng.sample(range(1, 9), rng.randint(1, 4))
    ]
    sales += [
        make_sale(invoiceno="bulk", quantity=5000),
        make_sale(invoiceno="mispriced", product_id=8),
    ]
    product_rows = [
        {"product_id": product, "catalog_price": 10.0 * product}
        for product in range(1, 9)
    ]
    fact_df = create_df(spark, FACT_SALES, sales)
    products_df = create_df(spark, DIM_PRODUCT, product_rows)
    anomalies_df = detect_unusual_invoices(fact_df, products_df).where("is_unusual")
    reasons = dict(collect_rows(anomalies_df, "invoiceno", "main_reason"))
    assert set(reasons) == {"bulk", "mispriced"}
    assert (
        reasons["mispriced"] == "price_against_catalog"
        and "quantity" in reasons["bulk"]
    )


def test_multivariate_outlier_is_flagged_at_invoice_level(spark):
    def make_invoice_lines(invoice_no: str, product_id: int, units: int) -> list[dict]:
        line = make_sale(
            invoiceno=invoice_no,
            product_id=product_id,
            quantity=units,
            unit_price=2.0**product_id,
        )
        return [line, line | {"customer_id": -1}, line | {"country": "UNKNOWN"}]

    # Quantity is inversely proportional to price, so a small quantity of a cheap product is an outlier.
    normal_invoices = [
        make_invoice_lines(str(n), n % 9, 2 ** (8 - n % 9)) * (1 if n < 900 else 20)
        for n in range(1200)
    ]
    sales = [line for invoice in normal_invoices for line in invoice]
    product_rows = [
        {"product_id": product, "catalog_price": 2.0**product} for product in range(9)
    ]
    fact_df = create_df(spark, FACT_SALES, sales + make_invoice_lines("odd", 2, 4) * 20)
    scored_df = detect_unusual_invoices(
        fact_df, create_df(spark, DIM_PRODUCT, product_rows)
    )
    assert scored_df.count() == 1201
    columns = [
        "invoiceno",
        "customer_id",
        "country",
        "line_count",
        "only_in_combination",
    ]
    assert collect_rows(scored_df.where("is_unusual"), *columns) == [
        ("odd", 1, "FR", 60, True)
    ]


@pytest.mark.parametrize(
    "name, learned",
    [
        ("segment_customers", "segment"),
        ("recommend_products", "score"),
        ("detect_unusual_invoices", "anomaly_score"),
    ],
)
def test_model_outputs_are_finite_for_edge_case_feeds(spark, odd_dir, name, learned):
    values = np.array(collect_column(JOBS[name](spark, odd_dir), learned), dtype=float)
    assert len(values) and np.isfinite(values).all()


@pytest.mark.parametrize("name", MODEL_JOBS)
def test_model_outputs_are_empty_for_empty_feeds(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).isEmpty()
