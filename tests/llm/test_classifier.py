from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
    split_into_words,
)
from tests.support import create_df, collect_rows
from tillhouse.llm.classifier import Settings, classify, extract_features, train

LABELS_SCHEMA = "doc_id long, label int"
SMALL_MODEL_SETTINGS = Settings(bucket_bits=14, shard_size=40, rounds=2, steps=1500)


def text_of_kind(seed):
    """Generate plain text, uppercase exclamations or one repeated word, based on ``seed % 3``."""
    words = split_into_words(generate_text(seed, 60))
    return [" ".join(words), "!! ".join(words).upper(), f"{words[0]} " * 60][seed % 3]


@pytest.fixture(scope="module")
def docs(spark):
    df = create_documents_df(
        spark, [*map(text_of_kind, range(240)), *EDGE_CASE_TEXTS, (None, "no id")]
    )
    return with_extra_columns(df, "label", "features", "probabilities")


@pytest.fixture(scope="module")
def labels(spark):
    edge_case_labels = [(0, 0), (None, 1), (200, None), (201, 7), (10**6, 1)]
    return create_df(
        spark,
        LABELS_SCHEMA,
        [*((seed, seed % 3) for seed in range(120)), *edge_case_labels],
    )


@pytest.fixture(scope="module")
def model(docs, labels):
    return train(docs, labels, classes=3, settings=SMALL_MODEL_SETTINGS)


def test_extracts_word_bigram_and_char_ngram_features_independently_per_text():
    def extract_buckets_per_text(texts):
        feature_groups = list(
            extract_features(pa.array(texts, pa.string()), SMALL_MODEL_SETTINGS)
        )
        return [
            [
                buckets[offsets[i] : offsets[i + 1]].tolist()
                for buckets, offsets in feature_groups
            ]
            for i in range(len(texts))
        ]

    for text, feature_groups in zip(
        EDGE_CASE_TEXTS, extract_buckets_per_text(EDGE_CASE_TEXTS)
    ):
        words = split_into_words(text)
        ngram_counts = [
            sum(max(len(word) + 3 - size, 0) for word in words)
            for size in SMALL_MODEL_SETTINGS.gram_sizes
        ]
        repeated_bytes = sum(
            len(word.encode())
            for word, next_word in zip(words, words[1:])
            if word == next_word
        )
        assert list(map(len, feature_groups)) == [
            1,
            len(words),
            max(len(words) - 1, 0),
            repeated_bytes,
            *ngram_counts,
        ]
        assert [feature_groups] == extract_buckets_per_text([text])


def test_classifies_held_out_texts_accurately(docs, model):
    held_out_df = classify(docs, model).filter("doc_id BETWEEN 120 AND 239")
    predictions = collect_rows(held_out_df, "doc_id", "probabilities")
    assert (
        np.mean([np.argmax(probs) == doc_id % 3 for doc_id, probs in predictions])
        >= 0.98
    )


def test_probabilities_match_softmax_of_mean_embedding_for_edge_cases(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 200_000)]),
        (None, None),
        (None, None),
    ]
    predictions = classify(create_documents_df(spark, rows), model).collect()
    assert Counter((row.doc_id, row.text) for row in predictions) == Counter(rows)
    for row in predictions:
        feature_groups = extract_features(
            pa.array([row.text], pa.string()), SMALL_MODEL_SETTINGS
        )
        vectors = model.embeddings[
            np.concatenate([buckets for buckets, _ in feature_groups])
        ]
        exp_logits = np.exp(vectors.mean(axis=0, dtype=float) @ model.output)
        assert row.probabilities == pytest.approx(
            exp_logits / exp_logits.sum(), abs=1e-5
        )


def test_training_is_independent_of_partitioning(docs, labels, model, no_broadcast):
    retrained_model = train(
        docs.repartition(5),
        labels.repartition(2),
        classes=3,
        settings=SMALL_MODEL_SETTINGS,
    )
    assert np.array_equal(retrained_model.embeddings, model.embeddings)


def test_training_respects_max_examples(spark):
    docs = create_documents_df(spark, [f"word{i}" for i in range(50)])
    labels = create_df(spark, LABELS_SCHEMA, [(i, i % 2) for i in range(50)])
    settings = Settings(gram_sizes=(), max_examples=7, rounds=1, steps=20)
    model = train(docs, labels, settings=settings)
    assert model.embeddings.any(axis=1).sum() == 7 + 1


def test_empty_labels_and_empty_input(spark, docs):
    untrained_model = train(
        docs, create_df(spark, LABELS_SCHEMA, []), settings=SMALL_MODEL_SETTINGS
    )
    assert set(collect_rows(classify(docs, untrained_model), "probabilities")) == {
        ((0.5, 0.5),)
    }
    assert classify(create_documents_df(spark, []), untrained_model).collect() == []
