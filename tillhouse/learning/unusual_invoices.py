"""Multivariate anomaly detection for invoices.

Normal invoices are modelled as one Gaussian over a few features, and an invoice's score is its
Mahalanobis distance from it. The covariances expose unusual combinations of individually common
values, such as a large amount on few cheap units. The model is refitted without the outliers of
the initial fit, so that they cannot mask themselves by inflating the covariance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import clamp_to_finite, rounded_sum
from tillhouse.functions.sales import is_known, is_returned
from tillhouse.model import UNKNOWN, UNKNOWN_KEY
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

FEATURE_NAMES = (
    "line_count",
    "typical_quantity",
    "largest_quantity",
    "price_level",
    "price_against_catalog",
    "gross_amount",
    "amount_for_customer",
    "country_for_customer",
    "returned_share",
)
# Invoices beyond this Mahalanobis distance are excluded from the second fit.
MAX_INLIER_DISTANCE = 5.0
# A feature within this many standard deviations of its mean is not a univariate outlier.
Z_SCORE_THRESHOLD = 3.0
# Added to every variance, so that noise in a near-constant feature does not produce outliers.
VARIANCE_FLOOR = 0.02


def detect_unusual_invoices(
    fact: DataFrame, dim_product: DataFrame, max_distance: float = 7.0
) -> DataFrame:
    """Score every numbered invoice, and flag those beyond ``max_distance`` with a main reason.

    ``only_in_combination`` marks flagged invoices that are not outliers on any single feature.
    """
    invoices = materialize(
        _with_features(materialize(_aggregate_invoices(fact, dim_product)))
    )
    initial_contributions, _ = _fit_gaussian(invoices)
    contributions, all_within_limits = _fit_gaussian(
        invoices.filter(
            _mahalanobis_distance(initial_contributions) <= MAX_INLIER_DISTANCE
        )
    )

    contributions_col = F.col("parts")
    max_position = F.array_position(
        contributions_col, F.array_max(contributions_col)
    ).cast("int")
    top_feature = F.element_at(F.lit(list(FEATURE_NAMES)), max_position)
    is_unusual = F.col("anomaly_score") > max_distance
    return (
        invoices.withColumn("parts", contributions)
        .withColumn("anomaly_score", _mahalanobis_distance(contributions_col))
        .withColumns(
            {"is_unusual": is_unusual, "main_reason": F.when(is_unusual, top_feature)}
        )
        .withColumn("only_in_combination", is_unusual & all_within_limits)
        .drop("traits", "parts")
    )


def _aggregate_invoices(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Aggregate to one row per invoice number, even if some lines have a dirty customer id or country.

    Magnitudes are log-scaled. Deviation from the catalog price is averaged, as a separate rule
    catches a single wrong price.
    """
    prices = dim_product.groupBy("product_id").agg(
        F.max("catalog_price").alias("catalog_price")
    )
    log_quantity = F.log1p(F.abs(F.col("quantity").cast("double")))
    price_deviation = F.abs(F.log(F.abs("unit_price")) - F.log("catalog_price"))
    customer_id = F.max(F.when(is_known("customer_id"), F.col("customer_id")))
    country = F.max(F.nullif(F.col("country"), F.lit(UNKNOWN)))
    gross_amount = clamp_to_finite(F.sum(F.abs("line_amount")))
    return (
        join_lookup(fact.filter(F.col("invoiceno") != ""), prices, "product_id")
        .groupBy("invoiceno")
        .agg(
            F.coalesce(customer_id, F.lit(UNKNOWN_KEY)).alias("customer_id"),
            F.coalesce(country, F.lit(UNKNOWN)).alias("country"),
            F.count("*").alias("line_count"),
            rounded_sum().alias("amount"),
            F.avg(log_quantity).alias("typical_quantity"),
            F.max(log_quantity).alias("largest_quantity"),
            F.avg(F.log1p(F.abs("unit_price"))).alias("price_level"),
            F.coalesce(F.avg(price_deviation), F.lit(0.0)).alias(
                "price_against_catalog"
            ),
            F.log1p(gross_amount).alias("gross_amount"),
            F.avg(is_returned().cast("int")).alias("returned_share"),
        )
    )


def _with_features(invoices: DataFrame) -> DataFrame:
    """Add the ``traits`` feature array. Two features compare an invoice with its customer's others."""
    known_customer_invoices = invoices.filter(is_known("customer_id"))
    customer_stats = known_customer_invoices.groupBy("customer_id").agg(
        (F.count("*") - 1).alias("others"), F.sum("gross_amount").alias("amounts")
    )
    country_counts = known_customer_invoices.groupBy("customer_id", "country").agg(
        F.count("*").alias("sent_here")
    )
    df = join_lookup(invoices, customer_stats, "customer_id")
    df = join_lookup(df, country_counts, ["customer_id", "country"], keys_from=invoices)

    num_other_invoices = F.col("others")
    has_country = F.col("country") != UNKNOWN
    derived = {
        "line_count": F.log("line_count"),
        "amount_for_customer": F.col("gross_amount")
        - F.col("amounts") / (num_other_invoices + 1),
        "country_for_customer": F.when(
            has_country, F.log((num_other_invoices + 1) / F.col("sent_here"))
        ),
    }
    features = (
        F.coalesce(derived.get(name, F.col(name)), F.lit(0.0)) for name in FEATURE_NAMES
    )
    features_df = df.withColumn("traits", F.array(*features))
    return features_df.select(
        "invoiceno", "customer_id", "country", "line_count", "amount", "traits"
    )


def _fit_gaussian(invoices: DataFrame) -> tuple[Column, Column]:
    """Fit a multivariate Gaussian to the invoice features.

    Return expressions for each feature's contribution to the squared Mahalanobis distance, and for
    whether all features are within the z-score threshold.
    """
    num_features = len(FEATURE_NAMES)
    row_idx, col_idx = np.triu_indices(num_features)
    means_sql = ", ".join(f"avg(traits[{i}])" for i in range(num_features))
    moments_sql = ", ".join(
        f"avg(traits[{i}] * traits[{j}])" for i, j in zip(row_idx, col_idx)
    )
    stats = invoices.selectExpr(f"array({means_sql})", f"array({moments_sql})").first()
    mean, upper_triangle = (
        np.nan_to_num(np.array(values, dtype=float)) for values in stats
    )

    moments = np.empty((num_features, num_features))
    moments[row_idx, col_idx] = moments[col_idx, row_idx] = upper_triangle
    covariance = moments - np.outer(mean, mean) + VARIANCE_FLOOR * np.eye(num_features)
    precision = np.linalg.inv(covariance)
    deviations = [f"(traits[{i}] - ({value:.17e}))" for i, value in enumerate(mean)]
    weighted_sums = [
        " + ".join(
            f"({weight:.17e}) * {deviation}"
            for weight, deviation in zip(row, deviations)
        )
        for row in precision
    ]
    contributions = F.array(
        *(
            F.expr(f"{deviation} * ({weighted_sum})")
            for deviation, weighted_sum in zip(deviations, weighted_sums)
        )
    )
    limits = Z_SCORE_THRESHOLD * np.sqrt(covariance.diagonal())
    limit_checks = (
        f"abs({deviation}) <= {limit:.17e}"
        for deviation, limit in zip(deviations, limits)
    )
    return contributions, F.expr(" AND ".join(limit_checks))


def _mahalanobis_distance(contributions: Column) -> Column:
    squared_distance = F.aggregate(contributions, F.lit(0.0), lambda acc, x: acc + x)
    return F.sqrt(F.greatest(squared_distance, F.lit(0.0)))
