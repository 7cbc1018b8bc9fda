"""Flag values for manual review that pass the cleaning rules but are probably wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.sales import country_lookup_key
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.sources.scratch import materialize


def median_prices(lines: DataFrame) -> DataFrame:
    """Compute the exact lower median unit price per product, weighting each line equally."""
    histogram = lines.groupBy("product_id", "unit_price").count()
    cumulative_counts = running_totals(
        histogram, ["unit_price"], {"lines": F.col("count")}, ["product_id"]
    )
    median_rank = F.ceil(F.col("total_lines") / 2)
    last_rank = F.col("running_lines")
    medians = cumulative_counts.filter(
        median_rank.between(last_rank - F.col("count") + 1, last_rank)
    )
    return medians.select("product_id", F.col("unit_price").alias("median_price"))


def flag_price_outliers(orders_clean: DataFrame, factor: float = 4.0) -> DataFrame:
    """Return lines priced more than ``factor`` times above or below their product's median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    priced_lines = orders_clean.filter(F.col("product_id").isNotNull() & (price > 0))
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        join_lookup(
            priced_lines,
            materialize(median_prices(priced_lines)),
            "product_id",
            "inner",
        )
        .select(*orders_clean.columns, median, direction.alias("direction"))
        .dropna(subset="direction")
    )


def suggest_country_aliases(
    orders_raw: DataFrame, country_aliases: DataFrame, max_distance: int = 2
) -> DataFrame:
    """List unmatched country spellings and the nearest alias, if any, within ``max_distance``."""
    raw_spelling = F.col("raw_spelling")
    alias = F.col("spelling")
    unmatched = materialize(
        orders_raw.groupBy(country_lookup_key(F.col("country")).alias("raw_spelling"))
        .agg(F.count("*").alias("row_count"))
        .filter(raw_spelling != "")
        .join(country_aliases, raw_spelling == alias, "left_anti")
    )
    # Edit distance is at least the length difference, so blocking on length skips long free text.
    candidate_lengths = F.sequence(
        F.length(alias) - max_distance, F.length(alias) + max_distance
    )
    aliases_by_length = country_aliases.select(
        alias, "country_code", F.explode(candidate_lengths).alias("length")
    )
    match = F.struct("distance", alias.alias("nearest_spelling"), "country_code")
    unmatched_with_length = unmatched.select(
        raw_spelling, F.length(raw_spelling).alias("length")
    )
    best_matches = (
        join_lookup(unmatched_with_length, aliases_by_length, "length", "inner")
        .withColumn("distance", F.levenshtein(raw_spelling, alias))
        .filter(F.col("distance") <= max_distance)
        .groupBy(raw_spelling)
        .agg(F.min(match).alias("best"))
    )
    return unmatched.join(best_matches, "raw_spelling", "left").select(
        "raw_spelling",
        "row_count",
        "best.nearest_spelling",
        "best.country_code",
        "best.distance",
    )
