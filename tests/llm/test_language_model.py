import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
    split_into_words,
)
from tests.support import assert_rows_equal, collect_rows
from tillhouse.llm.language_model import Settings, score_documents
from tillhouse.llm.seating import (
    sample_table_counts,
    log_stirling,
    estimate_table_count_moments,
)

SHORT_CHAIN_SETTINGS = Settings(burn_in=1, samples=2)
END_TOKEN = None


def tokenize(text):
    return [*split_into_words(text, fold_case=True), END_TOKEN]


def table_count_distribution(customers, weight, discount):
    log_weights = log_stirling(discount, customers)[-1] + np.arange(
        customers + 1
    ) * math.log(weight)
    return np.exp(log_weights - np.logaddexp.reduce(log_weights))


def chain_text(seed):
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    states = itertools.accumulate(
        range(200), lambda state, _: (7 * state + rng.randrange(3)) % 60
    )
    return " ".join(f"w{state}" for state in states)


def test_stirling_numbers_match_chinese_restaurant_process_distribution():
    discount = 0.7
    strength = 2.0
    pmf = np.array([0.0, 1.0])
    for n_customers in range(1, 30):
        new_table_probs = (
            pmf * (strength + discount * np.arange(len(pmf))) / (strength + n_customers)
        )
        pmf = np.append(pmf - new_table_probs, 0) + np.append(0, new_table_probs)
    rising_factorials = np.append(1, np.cumprod(strength + discount * np.arange(30)))
    weights = np.exp(log_stirling(discount)[30, :31]) * rising_factorials
    assert weights / weights.sum() == pytest.approx(pmf)


def test_sampled_table_counts_match_exact_distribution():
    customers = np.array([0, 1, *[6] * 40_000])
    table_counts = sample_table_counts(
        customers, np.full(len(customers), 1.5), 0.6, np.random.default_rng(0)
    )
    assert table_counts[:2].tolist() == [0, 1]
    assert np.bincount(table_counts[2:]) / 40_000 == pytest.approx(
        table_count_distribution(6, 1.5, 0.6), abs=0.01
    )


@pytest.mark.parametrize("discount", [0.3, 0.9])
@pytest.mark.parametrize("weight", [0.5, 30, 1000, 1e6])
def test_moment_estimates_are_accurate_for_large_customer_counts(discount, weight):
    pmf = table_count_distribution(400, weight, discount)
    table_counts = np.arange(401)
    (mean,), (variance,) = estimate_table_count_moments(
        np.array([400]), np.array([weight]), discount
    )
    assert mean == pytest.approx(pmf @ table_counts, rel=0.02, abs=0.5)
    assert variance**0.5 == pytest.approx(
        (pmf @ (table_counts - pmf @ table_counts) ** 2) ** 0.5, rel=0.2
    )


def test_predictions_approximate_exact_posterior(spark):
    settings = Settings(0.5, 1.0, 0.5, 1.0, burn_in=2, samples=10)
    text = "a b a b a b a c a b"
    tokens = tokenize(text)
    bigram_counts = Counter(zip([END_TOKEN, *tokens], tokens))
    vocab = ["a", "b", "c", END_TOKEN]

    def compute_seating_weight(seating, base_prob):
        n_tables, n_customers = (sum(counts[i] for counts in seating) for i in (1, 0))
        stirling = math.exp(sum(log_stirling(0.5)[counts] for counts in seating))
        table_weight = (
            math.prod(1 + 0.5 * table for table in range(n_tables))
            * base_prob**n_tables
        )
        return stirling * table_weight / math.factorial(n_customers)

    normalizer, predictive = 0.0, Counter()
    for bigram_tables in itertools.product(
        *(range(1, count + 1) for count in bigram_counts.values())
    ):
        table_counts = Counter(dict(zip(bigram_counts, bigram_tables)))
        unigram_customers = Counter(
            {word: sum(table_counts[u, word] for u in vocab) for word in vocab}
        )
        bigram_seatings = [
            [
                (bigram_counts[p], table_counts[p])
                for p in bigram_counts
                if p[0] == context
            ]
            for context in vocab
        ]
        for unigram_tables in itertools.product(
            *(range(1, unigram_customers[word] + 1) for word in vocab)
        ):
            joint_prob = compute_seating_weight(
                list(zip(unigram_customers.values(), unigram_tables)), 1 / 5
            )
            joint_prob *= math.prod(
                compute_seating_weight(seating, 1) for seating in bigram_seatings
            )
            normalizer += joint_prob
            for context, (word, word_tables) in itertools.product(
                vocab, zip(vocab, unigram_tables)
            ):
                unigram_prob = (
                    unigram_customers[word]
                    - 0.5 * word_tables
                    + (1 + 0.5 * sum(unigram_tables)) / 5
                ) / (1 + sum(bigram_tables))
                backoff_mass = 1 + 0.5 * sum(
                    table_counts[context, next_word] for next_word in vocab
                )
                bigram_mass = (
                    bigram_counts[context, word]
                    - 0.5 * table_counts[context, word]
                    + backoff_mass * unigram_prob
                )
                predictive[context, word] += (
                    joint_prob * bigram_mass / (1 + tokens.count(context))
                )

    eval_texts = ["", "a", "a a", "a b", "b", "a c", "c", "a unknown", "unknown"]
    scored_df = score_documents(
        create_documents_df(spark, [text, *eval_texts]), F.col("doc_id") == 0, settings
    )
    scores = dict(collect_rows(scored_df, "doc_id", "score"))
    actual_probs = {
        eval_text: 10 ** scores[doc_id]
        for doc_id, eval_text in enumerate(eval_texts, 1)
    }
    for eval_text in eval_texts[:-2]:
        bigrams = zip([END_TOKEN, *tokenize(eval_text)], tokenize(eval_text))
        exact_prob = math.prod(predictive[bigram] / normalizer for bigram in bigrams)
        assert actual_probs[eval_text] == pytest.approx(exact_prob, rel=0.25)
    assert 0 < sum(actual_probs.values()) < 1


@pytest.fixture(scope="module")
def rows():
    texts = [
        *map(chain_text, range(60)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1, 200_000),
    ]
    shuffled_words = split_into_words(chain_text(0))
    random.Random(0).shuffle(shuffled_words)
    return [
        *enumerate(texts),
        (-3, " ".join(shuffled_words)),
        (None, "no id"),
        (64, EDGE_CASE_TEXTS[4]),
    ]


@pytest.fixture(scope="module")
def scored(spark, rows):
    docs = with_extra_columns(
        create_documents_df(spark, rows), "trained", "score", "kind"
    )
    return score_documents(docs, F.col("doc_id") % 3 != 0, SHORT_CHAIN_SETTINGS)


def test_counts_and_unigram_scores_are_exact(scored, rows):
    train_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in rows]
    train_rows = itertools.compress(rows, train_mask)
    train_counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total, expected = train_counts.total(), []
    for (doc_id, text), is_train in zip(rows, train_mask):
        token_counts = [train_counts[token] for token in tokenize(text)]
        unigram_score = math.fsum(
            math.log10((count + 1) / (total + len(train_counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                is_train,
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                unigram_score,
            )
        )
    assert_rows_equal(scored.drop("score", "perplexity"), expected)


def test_held_out_text_has_much_lower_perplexity_than_shuffled_text(scored):
    rows_by_id = {row.doc_id: row for row in scored.collect()}
    assert all(-math.inf < row.score < 0 for row in rows_by_id.values())
    assert rows_by_id[0].unigram_score == pytest.approx(rows_by_id[-3].unigram_score)
    assert rows_by_id[0].perplexity < 5 < 100 < rows_by_id[-3].perplexity


def test_scores_are_independent_of_row_order_and_partitioning(spark, scored, rows):
    docs = create_documents_df(spark, rows[::-1]).coalesce(1)
    assert_rows_equal(
        score_documents(docs, F.col("doc_id") % 3 != 0, SHORT_CHAIN_SETTINGS), scored
    )


def test_empty_input_and_empty_training_set(spark):
    settings = Settings(burn_in=1, samples=1)
    assert (
        score_documents(create_documents_df(spark, []), F.lit(True), settings).collect()
        == []
    )
    untrained_df = score_documents(
        create_documents_df(spark, ["a b"]), F.lit(False), settings
    )
    assert_rows_equal(untrained_df, [(0, False, 3, 0, 0, 0.0, 0.0, 1.0)])
