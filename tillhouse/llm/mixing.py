"""Mix sources to target weights with Pareto order sampling, using only built-in functions.

The word budget is allocated to sources by weight. A source whose target is 2.4 times its size
contributes two guaranteed copies of every document, plus a sample of 40% of its words. For that
sample, each document gets an inclusion probability p and a uniform variate u, and documents are
selected in order of ``(u / (1 - u)) / (p / (1 - p))``; see Rosén, "On sampling with probability
proportional to size" (1997). The sample size is measured in words, like the targets, so a source
deviates from its target by at most half a document.

Sources and documents are never collected in one place: all running totals use range partitions.
Sampling produces one cutoff per source that each row is compared against, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.tasks import in_steps
from tillhouse.llm.words import word_count
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import running_totals
from tillhouse.sources.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]
Preference = Callable[[Column], Column]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Preference = F.sqrt,
    seed: int = 0,
) -> DataFrame:
    """Return the sampling plan for each row: ``doc_id``, ``source``, ``text_hash``, ``size`` in
    words, ``source_size``, the source's ``target``, ``copies``, and ``taken`` (words selected).

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence
    assigned round-robin to the sources in code point order. The budget is ``share`` times the total
    word count. Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed. Inclusion probabilities are proportional to ``preference(size)``, which must be
    positive, and are capped at 1. The default is a compromise between sampling uniformly by
    document and by word.

    A null source is treated as a separate source and sorts last. Null or empty text has size 0 and
    gets only the guaranteed copies. Rows with the same ID, source and text are sampled as one unit
    and get the same number of copies; a null ID is treated like any other. Sampling and
    tie-breaking depend only on those three columns and ``seed``. Other columns are ignored. Empty
    input returns an empty DataFrame.
    """
    word_counts = materialize(_with_word_counts(docs))
    plan = _with_copies(word_counts, weights, share, max_copies, preference, seed)
    selected_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "identity.*", "size", "source_size", "target", "copies", selected_words
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    preference: Preference = F.sqrt,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``plan_mix`` copy count, preserving all columns."""
    rows = _with_word_counts(docs, F.struct("*").alias("row"))
    plan = _with_copies(rows, weights, share, max_copies, preference, seed)
    return plan.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))


def _with_word_counts(docs: DataFrame, *passthrough_columns: Column) -> DataFrame:
    size = word_count("text").alias("size")
    return docs.select(
        _row_key(), _source_key().alias("key"), size, *passthrough_columns
    )


def _with_copies(
    rows: DataFrame,
    weights: Weights,
    share: float,
    max_copies: int,
    preference: Preference,
    seed: int,
) -> DataFrame:
    sampling_weight = F.when(F.col("size") > 0, preference(F.col("size"))).otherwise(
        0.0
    )
    inclusion_prob = F.least(
        F.coalesce("level", F.lit(0.0)) * sampling_weight, F.lit(1.0)
    )
    uniform = _deterministic_uniform(seed)
    odds_ratio = (
        uniform * (1 - inclusion_prob) / ((1 - uniform) * inclusion_prob)
    ).alias("odds_ratio")
    rank = F.when(inclusion_prob > 0, F.struct(odds_ratio, "identity"))
    sampling_params = _draw(rows, weights, share, max_copies, sampling_weight, rank)
    extra_copy = (rank <= F.col("cutoff")).eqNullSafe(True).cast("long")
    return join_lookup(rows, sampling_params, "key", "inner").withColumn(
        "copies", F.col("certain") + extra_copy
    )


@in_steps
def _draw(
    rows: DataFrame,
    weights: Weights,
    share: float,
    max_copies: int,
    liking: Column,
    rank: Column,
) -> DataFrame:
    """Compute each source's ``target``, scale factor ``level`` and rank ``cutoff``.

    ``level`` converts a document's sampling weight (``liking``) to its inclusion probability.
    """
    words = F.col("words")
    units = materialize(
        rows.groupBy("key", "identity", "size").agg(F.sum("size").alias("words"))
    )
    sources = materialize(_compute_source_targets(units, weights, share, max_copies))
    # Allocate the remainder by sampling weight to get each document's expected sampled words.
    units_with_targets = join_lookup(units, sources, "key", "inner")
    levels = _compute_water_filling_levels(
        units_with_targets,
        F.col("remainder"),
        liking * words,
        words,
        "identity",
        ["key"],
    )
    sources = materialize(sources.join(levels, "key", "left"))

    ranked = join_lookup(units, sources, "key", "inner").withColumn("rank", rank)
    ranked = ranked.select("key", "rank", "words", "remainder").dropna()
    cumulative = running_totals(ranked, ["rank"], {"words": words}, ["key"])
    selected = cumulative.filter(
        F.col("running_words") - words / 2 < F.col("remainder")
    )
    return sources.join(
        selected.groupBy("key").agg(F.max("rank").alias("cutoff")), "key", "left"
    )


def _row_key() -> Column:
    """Build the composite row key. Wrapping the fields in a struct makes joins on it null-safe."""
    return F.struct("doc_id", "source", F.xxhash64("text").alias("text_hash")).alias(
        "identity"
    )


def _source_key() -> Column:
    """Build a non-null string join key for the source, with the null source sorting last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1"))


def _compute_source_targets(
    units: DataFrame, weights: Weights, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target as guaranteed copies (``certain``) plus ``remainder`` words."""
    size = F.col("source_size")
    source = F.col("identity.source").alias("source")
    sources = units.groupBy("key", source).agg(F.sum("words").alias("source_size"))
    sources = running_totals(sources, ["key"], {"sources": F.lit(1), "words": size})
    weight = F.when(
        size > 0, _source_weight(weights, F.col("running_sources") - 1)
    ).otherwise(0.0)
    cap = max_copies * size
    (level,) = _compute_water_filling_levels(
        sources, share * F.col("total_words"), weight, cap, "key"
    ).first()
    target = F.least(cap, weight * (level or 0.0))
    guaranteed_copies = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    remainder = (target - guaranteed_copies * size).alias("remainder")
    return sources.select(
        "key",
        size,
        target.alias("target"),
        guaranteed_copies.alias("certain"),
        remainder,
    )


def _source_weight(weights: Weights, source_index: Column) -> Column:
    is_mapping = isinstance(weights, Mapping)
    values = [float(weight) for weight in (weights.values() if is_mapping else weights)]
    if not values or min(values) < 0:
        raise ValueError("a mix needs weights, and none of them may be negative")
    if not is_mapping:
        return F.lit(values)[(source_index % len(values)).cast("int")]
    source = F.col("source")
    cases = (
        F.when(source.eqNullSafe(name), value) for name, value in zip(weights, values)
    )
    return F.coalesce(*cases, F.lit(0.0))


def _compute_water_filling_levels(
    rows: DataFrame,
    budget: Column,
    weight: Column,
    cap: Column,
    tiebreaker: str,
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute the ``level`` that allocates each group's budget by weight, subject to per-row caps.

    Repeatedly redistributing the excess converges to ``min(cap, level * weight)`` for every row.
    With rows sorted by ``cap / weight``, each row gives a candidate level by assuming that only the
    preceding rows are capped. The true level is the maximum of these candidates.
    """
    rows = rows.withColumns({"weight": weight.cast("double"), "cap": cap})
    weight, cap = F.col("weight"), F.col("cap")
    eligible = rows.filter(weight > 0).select(
        *group_columns, tiebreaker, weight, cap, budget.alias("amount")
    )
    # Sum in descending order to avoid catastrophic cancellation in the remaining weight.
    order = [(cap / weight).desc(), tiebreaker]
    cumulative = running_totals(
        eligible, order, {"cap": cap, "weight": weight}, group_columns
    )
    remaining_budget = F.col("amount") - (F.col("total_cap") - F.col("running_cap"))
    return cumulative.groupBy(*group_columns).agg(
        F.max(remaining_budget / F.col("running_weight")).alias("level")
    )


def _deterministic_uniform(seed: int) -> Column:
    """Hash the seed and row key to a deterministic uniform value in the open interval (0, 1)."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "identity"), 12) + 0.5
    ) / 2.0**52
