"""A fastText-style text classifier using learned subword embeddings.

A text is represented by the mean embedding of its words, word bigrams and within-word character
n-grams. These are hashed into a table of fixed size. A linear layer and a softmax turn the mean
into class probabilities, and both layers are learned by stochastic gradient descent. See Joulin et
al., "Bag of Tricks for Efficient Text Classification" (2017).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    segment_ids,
    segment_sums,
)
from tillhouse.llm.packets import pack, make_records, unpack
from tillhouse.llm.tasks import (
    STEP_SETTINGS,
    Columns,
    map_groups,
    with_computed_columns,
)
from tillhouse.llm.words import Words, is_space
from tillhouse.operators.joins import join_lookup
from tillhouse.session import session_settings
from tillhouse.sources.scratch import materialize, temporary_scratch

_FEATURE_DTYPE = np.dtype([("bucket", np.int32), ("count", np.int32)])
_END_BUCKET, _DOUBLED_BUCKET = 0, 1
# Knuth's multiplier for hashing 32-bit numbers.
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    ``max_examples`` caps the number of labelled rows used for training; they are sampled by hash.
    In each round, every shard of ``shard_size`` examples runs ``steps`` gradient steps
    independently, and then the shards' models are averaged.
    """

    bucket_bits: int = 17
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (2, 3, 4)
    max_examples: int = 12_000
    shard_size: int = 2_000
    rounds: int = 3
    steps: int = 4_000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class Classifier:
    """Model weights: an embedding per hash bucket, and a column of output weights per class."""

    settings: Settings
    embeddings: np.ndarray
    output: np.ndarray


def extract_features(
    texts: pa.Array, settings: Settings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per feature type, the hash bucket of every occurrence and the offset of each text."""
    words = Words(texts)
    shift = 64 - settings.bucket_bits
    # An end-of-text feature keeps the mean defined for empty texts, and encodes the text's length.
    yield np.full(len(texts), _END_BUCKET), np.arange(len(texts) + 1)
    yield (words.hashes >> np.uint64(shift)).view(np.int64), words.offsets
    bigram_hashes, bigram_starts, offsets = words.windows(2)
    yield (bigram_hashes >> np.uint64(shift)).view(np.int64), offsets
    # All consecutively repeated words share a feature, so that it generalizes across words. It is
    # counted once per byte, or the n-grams of a long word would outweigh it.
    is_repeated = words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    repeat_offsets = sizes_to_offsets(
        segment_sums(is_repeated * (words.ends - words.starts)[bigram_starts], offsets)
    )
    yield np.full(repeat_offsets[-1], _DOUBLED_BUCKET), repeat_offsets

    # A space marks a word boundary, and may only be the first or last character of an n-gram.
    normalized = np.where(is_space(words.data), np.uint8(0x20), words.data)
    code_points = np.frombuffer(
        (b" " + normalized.tobytes()).decode().encode("utf-32-le"), np.uint32
    )
    continuations = np.flatnonzero(normalized & 0xC0 == 0x80)
    char_offsets = words.byte_offsets - np.searchsorted(
        continuations, words.byte_offsets
    )
    in_word = code_points != 0x20
    hashes = code_points * _HASH_MULTIPLIER
    is_valid = in_word[:-1] | in_word[1:]
    for size in range(2, max(settings.gram_sizes, default=0) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> np.uint32(15)) ^ code_points[size - 1 :]
        ) * _HASH_MULTIPLIER
        if size in settings.gram_sizes:
            starts = np.flatnonzero(is_valid)
            yield hashes[starts] >> np.uint32(shift - 32), np.searchsorted(
                starts, char_offsets
            )
        is_valid = is_valid[:-1] & in_word[size - 1 : -1]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def train(
    docs: DataFrame,
    labels: DataFrame,
    classes: int = 2,
    settings: Settings = Settings(),
) -> Classifier:
    """Train a model to predict the 0-based class ``labels.label`` from ``text``, joined on ``doc_id``.

    Null or out-of-range labels and null ids are dropped. Label rows are deduplicated; an id with
    several labels or texts yields one example per combination. Other columns are ignored. Without
    examples, the model predicts uniform probabilities. The result does not depend on how the input
    is partitioned.
    """
    spark = docs.sparkSession
    shape = (2**settings.bucket_bits, settings.dimensions)
    # Buckets unseen in training keep zero embeddings, and so favour no class.
    output_weights = np.random.default_rng(settings.seed).standard_normal(
        (settings.dimensions, classes)
    )
    model = Classifier(
        settings, np.zeros(shape, np.float32), output_weights.astype(np.float32)
    )
    with temporary_scratch(spark), session_settings(spark, STEP_SETTINGS):
        examples = materialize(
            _build_training_examples(docs, labels, classes, settings)
        )
        for round_number in range(settings.rounds):
            model = _train_round(examples, model, round_number)
    return model


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, classes: int, settings: Settings
) -> DataFrame:
    def count_features(texts: pa.Array) -> Columns:
        keys = [
            segment_ids(offsets) << settings.bucket_bits | buckets
            for buckets, offsets in extract_features(texts, settings)
        ]
        unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_indices, buckets = np.divmod(unique_keys, 2**settings.bucket_bits)
        split_indices = np.searchsorted(text_indices, np.arange(1, len(texts)))
        return {
            "features": list(
                map(
                    pack,
                    np.split(
                        make_records(_FEATURE_DTYPE, buckets, counts), split_indices
                    ),
                )
            )
        }

    valid_labels = labels.select(
        "doc_id", F.col("label").try_cast("int").alias("label")
    ).dropna()
    valid_labels = valid_labels.filter(
        F.col("label").between(0, classes - 1)
    ).distinct()
    sort_keys = [F.xxhash64(F.lit(settings.seed), "doc_id"), "doc_id", "label"]
    sample = valid_labels.orderBy(*sort_keys).limit(settings.max_examples)
    sample = sample.withColumn("place", F.row_number().over(Window.orderBy(*sort_keys)))
    sample = materialize(sample)
    num_shards = max(math.ceil(sample.count() / settings.shard_size), 1)
    examples = join_lookup(docs.select("doc_id", "text"), sample, "doc_id", "inner")
    examples = with_computed_columns(
        examples, F.make_valid_utf8("text"), count_features, "features binary"
    )
    shard = (F.col("place") % num_shards).alias("shard")
    return examples.select(shard, "place", "label", "features").distinct()


def _train_round(
    examples: DataFrame, model: Classifier, round_number: int
) -> Classifier:
    """Train on each shard independently and average the resulting models.

    Broadcasts one model and collects one per shard; ``Settings`` bounds the size of both transfers.
    """
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)

    def train_shard(shard: pa.Table) -> Iterator[Columns]:
        shard = shard.sort_by([("place", "ascending"), ("features", "ascending")])
        shard_model = _run_sgd(broadcast_model.value, shard, round_number)
        yield {
            "shard": shard["shard"].to_numpy()[:1],
            "embeddings": [shard_model.embeddings.tobytes()],
            "output": [shard_model.output.tobytes()],
        }

    schema = "shard int, embeddings binary, output binary"
    results = sorted(map_groups(examples, ["shard"], train_shard, schema).collect())
    broadcast_model.destroy()

    def average_weights(name: str) -> np.ndarray:
        total = sum(np.frombuffer(result[name], np.float32) for result in results)
        return (total / len(results)).reshape(getattr(model, name).shape)

    return (
        Classifier(
            model.settings, average_weights("embeddings"), average_weights("output")
        )
        if results
        else model
    )


def _run_sgd(model: Classifier, shard: pa.Table, round_number: int) -> Classifier:
    """Run one round of per-example SGD, with a learning rate that decays linearly towards zero."""
    settings = model.settings
    embeddings = model.embeddings.copy()
    output_weights = model.output.copy()
    labels, examples = shard["label"].to_numpy(), []
    for packed_features in shard["features"]:
        features = unpack(packed_features.as_py(), _FEATURE_DTYPE)
        frequencies = (features["count"] / features["count"].sum()).astype(np.float32)
        examples.append((features["bucket"].copy(), frequencies))
    rng = np.random.default_rng(
        [settings.seed, round_number, shard["shard"][0].as_py()]
    )
    for step, example_idx in enumerate(
        np.resize(rng.permutation(len(labels)), settings.steps)
    ):
        progress = (round_number + step / settings.steps) / settings.rounds
        buckets, frequencies = examples[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        error = _softmax(hidden @ output_weights)
        error[labels[example_idx]] -= 1
        error *= settings.learning_rate * (1 - progress)
        embeddings[buckets] = vectors - np.outer(frequencies, output_weights @ error)
        output_weights -= np.outer(hidden, error)
    return Classifier(settings, embeddings, output_weights)


def classify(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add per-class ``probabilities``, computed only from the whole ``text``, without a shuffle.

    Null text is treated as empty, and is scored by the end-of-text feature alone. Identical texts
    get identical scores. An existing ``probabilities`` column is replaced. Empty input returns an
    empty DataFrame.
    """
    settings = model.settings
    # Averaging is linear, so the output layer can be applied to each bucket beforehand.
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(
        (model.embeddings @ model.output).T.copy()
    )

    def score_batch(texts: pa.Array) -> Columns:
        logits = broadcast_logits.value.astype(np.float64)
        sums = np.zeros((len(logits), len(texts)))
        counts = np.zeros(len(texts))
        for buckets, offsets in extract_features(texts, settings):
            buckets = buckets.astype(np.intp, copy=False)
            sums += [
                segment_sums(class_logits.take(buckets), offsets)
                for class_logits in logits
            ]
            counts += np.diff(offsets)
        probabilities = _softmax((sums / counts).T)
        return {
            "probabilities": to_list_array(
                probabilities.ravel(), np.arange(len(texts) + 1) * len(logits)
            )
        }

    return with_computed_columns(
        docs, F.make_valid_utf8("text"), score_batch, "probabilities array<double>"
    )
