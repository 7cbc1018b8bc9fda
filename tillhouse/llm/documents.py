"""Document keys and helpers for joining results back to documents with arbitrary extra columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import BITMAP_WORDS, flag_bloom_filter_matches
from tillhouse.sources.sizing import fits_broadcast

DOC_KEY_SCHEMA = "struct<id: long, text_hash: long>"
_MAX_ID = 2**63 - 1
# Above this many keys, the Bloom filter's false positive rate is too high to justify its cost.
_MAX_BLOOM_FILTER_KEYS = 48 * BITMAP_WORDS


def doc_key() -> Column:
    """Build the ``doc`` key, which sorts by id (nulls last) and is shared only by duplicates."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("text_hash")).alias(
        "doc"
    )


def join_by_doc_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join materialized results to documents on ``doc``, nesting document columns in ``row``.

    If the results are too large to broadcast, a Bloom filter keeps most unmatched documents out
    of the shuffle. Neither side is aggregated, so adaptive execution can split skewed partitions.
    """
    rows = docs.select(doc_key(), F.struct("*").alias("row"))
    if fits_broadcast(results):
        return rows.join(F.broadcast(results), "doc", how)
    if results.count() > _MAX_BLOOM_FILTER_KEYS:
        return rows.join(results, "doc", how)
    flagged = flag_bloom_filter_matches(rows, results, "doc", "suspect")
    may_match = F.col("suspect")
    joined = flagged.filter(may_match).join(results, "doc", how)
    if how in ("left", "left_anti"):
        joined = joined.unionByName(
            flagged.filter(~may_match), allowMissingColumns=True
        )
    return joined.drop("suspect")


def unnest_row(df: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *extra_cols)
