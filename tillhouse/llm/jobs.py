"""Jobs that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    classifier,
    embeddings,
    jaccard,
    language_model,
    licenses,
    mixing,
    quality_rules,
    substrings,
    token_files,
)
from tillhouse.llm.vocabularies import vocabulary_path
from tillhouse.sources.scratch import new_scratch_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_CUTOFF = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given deterministic fold. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, whether it fails on those alone, and if it is kept."""
    metrics = [
        quality_rules.n_words,
        quality_rules.word_chars,
        quality_rules.n_symbols,
        quality_rules.n_dup_lines,
        quality_rules.n_repeat_words,
    ]
    results = quality_rules.apply_rules(
        read_table(spark, data_dir, "documents"), report=metrics
    )
    n_words = F.col("n_words")
    base_failed = (
        (n_words < 50) | (100 * F.col("n_repeat_words") > 50 * n_words)
    ).alias("base_failed")
    return results.select(
        "doc_id", *(metric.__name__ for metric in metrics), base_failed, "kept"
    )


def link_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate vectors within each label (cosine >= 0.98) and flag which to keep."""
    return embeddings.near_duplicates(
        read_table(spark, data_dir, "embeddings"), cosine=0.98
    )


def token_digest_columns() -> list[Column]:
    """Return a token count and checksums for comparing ``ids`` and ``decoded`` across runs."""
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    tokenized = bpe.round_trip(docs, vocabulary_path(RANK_FILE, tokenizer_dir))
    return tokenized.select("doc_id", *token_digest_columns())


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive terms, and the matching sentences."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_terms", "license_sentences")


def link_similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    linked = jaccard.jaccard_join(docs, shingle_words=3, threshold=0.9)
    return linked.select("doc_id", "n_shingles", "component_id", "n_links", "kept")


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with one of five folds held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = classifier.train(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    score = F.col("probabilities")[1]
    predicted = (score >= QUALITY_CUTOFF).cast("int")
    return classifier.classify(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated spans of 20+ words; return word counts and a digest of the remaining text."""
    deduped = substrings.remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    single_spaced = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(single_spaced, F.lit("")), 256)
    return deduped.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on six of seven folds of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return language_model.score_documents(docs, training=~_in_fold(2, 7)).select(
        "doc_id",
        (~F.col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source mix the size of the corpus."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read them back and return a summary per document.

    If ``path`` is omitted, write to a scratch directory that is deleted when the application exits.
    """
    path = path or new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(docs, path, tokenizer_path, END_ID)
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
