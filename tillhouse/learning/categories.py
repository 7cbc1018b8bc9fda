"""Predict product categories from catalog text with a naive Bayes classifier.

Labelled products are split into folds and predicted out-of-fold, so an incorrect label cannot leak
into its own prediction. Unlabelled products use the model trained on all folds. The models are
tables of word counts, so neither the vocabulary nor the catalog has to fit in memory.

A product is scored only against categories that share at least one word with it. If there are
none, the prediction falls back to the model's majority class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_lookup
from tillhouse.sources.scratch import materialize

NUM_FOLDS = 5
# Additive smoothing applied to the count of every word in every category.
SMOOTHING = 0.1


def extract_product_words(products_raw: DataFrame) -> DataFrame:
    """Tokenize titles, descriptions and tags into distinct lowercase words per product id."""
    text = F.lower(F.concat_ws(" ", "title", "description", "tags"))
    words = F.array_distinct(F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), ""))
    product_words = products_raw.select(
        F.col("id").alias("product_id"), F.explode(words).alias("word")
    )
    return product_words.dropna().distinct()


def classify_product_category(products_raw: DataFrame) -> DataFrame:
    """Return each product's ``category`` and the ``predicted_category`` inferred from its text."""
    fold = F.when(
        F.col("category").isNotNull(), F.pmod(F.xxhash64("product_id"), NUM_FOLDS)
    )
    products = materialize(
        products_raw.filter(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("product_id"))
        .agg(F.min("category").alias("category"))
        .withColumn("fold", fold.otherwise(NUM_FOLDS).cast("int"))
    )
    words = materialize(
        join_lookup(
            extract_product_words(products_raw), products, "product_id", "inner"
        )
    )
    vocab_size = words.select("word").distinct().count()

    class_sizes = _count_out_of_fold(products, "size")
    word_counts = _count_out_of_fold(words, "uses", "word")
    unseen_log_prob = F.log(SMOOTHING / (F.sum("uses") + SMOOTHING * vocab_size)).alias(
        "unseen"
    )
    class_stats = materialize(
        word_counts.groupBy("label", "fold")
        .agg(unseen_log_prob)
        .join(class_sizes, ["label", "fold"])
    )

    # Score every word as unseen in a category, then add a log-likelihood correction for seen words.
    doc_lengths = words.groupBy("product_id").agg(F.count("*").alias("length"))
    evidence = (
        join_lookup(words, word_counts, ["word", "fold"], "inner")
        .groupBy("product_id", "label", "fold")
        .agg(F.sum(F.log1p(F.col("uses") / SMOOTHING)).alias("evidence"))
        .join(doc_lengths, "product_id")
    )
    score = F.log("size") + F.col("length") * F.col("unseen") + F.col("evidence")
    best_labels = (
        join_lookup(evidence, class_stats, ["label", "fold"], "inner")
        .groupBy("product_id")
        .agg(_best_label(score).alias("likeliest"))
    )
    # Safe to broadcast: one row per fold.
    majority_labels = F.broadcast(
        class_sizes.groupBy("fold").agg(_best_label(F.col("size")).alias("largest"))
    )
    predictions = products.join(best_labels, "product_id", "left").join(
        majority_labels, "fold", "left"
    )
    predicted_category = F.coalesce("likeliest", "largest").alias("predicted_category")
    return predictions.select("product_id", "category", predicted_category)


def _count_out_of_fold(df: DataFrame, count_column: str, *keys: str) -> DataFrame:
    """For each ``fold``, count the rows in all other folds by ``label`` and ``keys``."""
    other_folds = F.array_remove(F.lit(list(range(NUM_FOLDS + 1))), F.col("fold"))
    return materialize(
        df.dropna(subset="category")
        .groupBy(*keys, F.col("category").alias("label"), "fold")
        .count()
        .withColumn("fold", F.explode(other_folds))
        .groupBy(*keys, "label", "fold")
        .agg(F.sum("count").alias(count_column))
    )


def _best_label(score: Column) -> Column:
    return F.max(F.struct(score, "label"))["label"]
