"""Predict the probability that a purchase is returned, by logistic regression on past return rates.

The features are the price and the target-encoded category, product and customer. A return rate
based on few purchases is smoothed towards a broader prior. Training rows use out-of-fold rates, as
their own labels would otherwise leak into their features.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_from_key
from tillhouse.functions.sales import is_known, is_purchase, is_returned
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.products import product_categories
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

NUM_FOLDS = 5
# Smoothing strength: the number of purchases at which an observed rate weighs as much as its prior.
PRIOR_PURCHASES = 30
TARGET_ENCODING_KEYS = ("category", "product_id", "customer_id")


def label_purchases(fact: DataFrame, within_days: int) -> DataFrame:
    """Label each known customer, product and purchase date with whether a return followed."""
    daily_sales = (
        fact.filter(is_known("customer_id") & is_known("product_id"))
        .groupBy(
            "customer_id",
            "product_id",
            date_from_key(F.col("date_id")).alias("sale_date"),
        )
        .agg(
            F.max(F.when(is_purchase(), F.col("unit_price"))).alias("price"),
            F.bool_or(is_returned()).alias("returned"),
        )
    )
    date_desc_window = Window.partitionBy("customer_id", "product_id").orderBy(
        F.desc("sale_date")
    )
    next_return_date = F.min(F.when(F.col("returned"), F.col("sale_date"))).over(
        date_desc_window
    )
    was_returned = (
        F.datediff(next_return_date, "sale_date") <= within_days
    ).eqNullSafe(True)
    return (
        daily_sales.withColumn("was_returned", was_returned)
        .dropna(subset="price")
        .drop("returned")
    )


def predict_returns(
    fact: DataFrame,
    dim_product: DataFrame,
    first_day: date,
    last_day: date,
    within_days: int = 30,
) -> DataFrame:
    """Score the purchases in a period, training only on labels that were final before it began."""
    # The model is fitted as of the day before the period, on return windows closed before that day.
    is_label_final = F.date_add("sale_date", within_days) < first_day - timedelta(
        days=1
    )
    fold = F.when(
        is_label_final, F.pmod(F.xxhash64("customer_id", "sale_date"), NUM_FOLDS)
    ).otherwise(NUM_FOLDS)
    labeled = label_purchases(fact, within_days).filter(
        is_label_final | F.col("sale_date").between(first_day, last_day)
    )
    categorized = join_lookup(
        labeled, product_categories(dim_product), "product_id", keys_from=fact
    )
    purchases = materialize(categorized.withColumn("fold", fold))
    training = purchases.filter(is_label_final)
    to_score = purchases.filter(~is_label_final)
    output_cols = ["customer_id", "product_id", "sale_date", "was_returned"]

    num_purchases, num_returns = training.agg(
        F.count("*"), F.count_if("was_returned")
    ).first()
    global_rate = (num_returns + 1) / (num_purchases + 2)
    if num_returns in (0, num_purchases):
        return to_score.select(*output_cols, F.lit(global_rate).alias("return_score"))
    count_dfs = run_concurrently(
        fact.sparkSession, partial(_count_out_of_fold, training), TARGET_ENCODING_KEYS
    )
    feature_array = F.array(_build_features(global_rate))
    label = F.col("was_returned").cast("double").alias("label")
    examples = materialize(
        _with_out_of_fold_counts(training, count_dfs).select(
            feature_array.alias("values"), label
        )
    )
    estimator = LogisticRegression(regParam=1e-4, tol=1e-5)
    model = estimator.fit(examples.withColumn("features", array_to_vector("values")))

    features = array_to_vector(feature_array)
    predictions = model.transform(
        _with_out_of_fold_counts(to_score, count_dfs).withColumn("features", features)
    )
    return predictions.select(
        *output_cols, vector_to_array("probability")[1].alias("return_score")
    )


def _count_out_of_fold(training: DataFrame, key: str) -> DataFrame:
    """Count out-of-fold purchases and returns per key and fold; the last entry covers all folds."""

    def count_excluding_fold(fold: int) -> Column:
        is_out_of_fold = F.col("fold") != fold
        num_returns = F.count_if(is_out_of_fold & F.col("was_returned"))
        return F.struct(
            F.count_if(is_out_of_fold).alias("bought"), num_returns.alias("back")
        )

    counts = F.array(*map(count_excluding_fold, range(NUM_FOLDS + 1)))
    return materialize(training.groupBy(key).agg(counts.alias(f"{key}_tallies")))


def _with_out_of_fold_counts(
    purchases: DataFrame, count_dfs: list[DataFrame]
) -> DataFrame:
    df = purchases
    for key, count_df in zip(TARGET_ENCODING_KEYS, count_dfs):
        df = join_lookup(df, count_df, key, keys_from=purchases)
    return df


def _build_features(global_rate: float) -> list[Column]:
    """Return the log-odds of the three smoothed return rates, and the log price."""

    def smooth_rate(key: str, prior_rate: Column) -> Column:
        counts = F.col(f"{key}_tallies")[F.col("fold")]
        num_returns, num_purchases = (
            F.coalesce(counts[name], F.lit(0)) for name in ("back", "bought")
        )
        return (num_returns + PRIOR_PURCHASES * prior_rate) / (
            num_purchases + PRIOR_PURCHASES
        )

    category_rate = smooth_rate("category", F.lit(global_rate))
    rates = [
        category_rate,
        smooth_rate("product_id", category_rate),
        smooth_rate("customer_id", F.lit(global_rate)),
    ]
    return [*(F.log(rate / (1 - rate)) for rate in rates), F.log1p(F.abs("price"))]
