"""Convert raw documents to training token ids: filter, deduplicate in two passes, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, passing extra columns through unchanged. See
each stage for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import bpe, jaccard, jobs, mixing, quality_rules, substrings
from tillhouse.llm.documents import unnest_row
from tillhouse.llm.vocabularies import vocabulary_path
from tillhouse.sources.scratch import materialize


def _nest_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with operator output columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts.

    Duplicate rows are treated identically.
    """
    return unnest_row(
        quality_rules.apply_rules(_nest_input_columns(docs)).filter("kept")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate group (Jaccard >= 0.8 on 5-word shingles).

    Duplicate rows are reduced to one. Rows with no words or a null id are never grouped and are
    always kept.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of passages of 20+ words, and drop rows that lose all their words.

    ``n_chars`` is updated to match the new text. Rows with nothing removed, including null and
    empty texts, are unchanged. Duplicate rows count as one document and get the same result.
    """
    n_removed, row = F.col("n_removed"), F.col("row")
    trimmed_row = row.withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        trimmed_row = trimmed_row.withField("n_chars", n_chars)
    # Null out the text in the nested row to avoid shuffling it twice.
    nested_df = _nest_input_columns(docs).withColumn(
        "row", row.withField("text", F.lit(None).cast("string"))
    )
    deduped_df = substrings.remove_repeats(nested_df, min_words=20)
    filtered_df = deduped_df.filter((n_removed == 0) | (n_removed < F.col("n_words")))
    original_row = row.withField("text", F.col("kept_text"))
    return unnest_row(
        filtered_df.withColumn(
            "row", F.when(n_removed > 0, trimmed_row).otherwise(original_row)
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so that each source's share of words matches its weight.

    Null is treated as a separate source, and duplicate rows are sampled the same number of times.
    """
    return mixing.mix_sources(docs, jobs.SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text.

    A null text produces no tokens.
    """
    encoded_df = bpe.round_trip(
        docs.select("doc_id", "source", "text"), vocabulary_path(jobs.RANK_FILE)
    )
    return encoded_df.select("doc_id", "source", *jobs.token_digest_columns(), "ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``, materializing each stage's output."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
