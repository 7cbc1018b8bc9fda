import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    brute_force_components,
    generate_text,
    with_extra_columns,
    split_into_words,
)
from tests.support import collect_rows
from tillhouse.llm.jaccard import (
    build_bitmaps,
    drop_near_duplicates,
    jaccard_join,
    compute_signatures,
)


def make_corpus():
    long_text = generate_text(9, 150_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        apply_random_edits(long_text, 1, 50),
    ]
    for size in (12, 40, 150, 600):
        texts += [
            apply_random_edits(generate_text(size, size), seed, seed % (2 + size // 40))
            for seed in range(30)
        ]
    # Each prefix matches only those of similar length, forming a chain across many size bands.
    sequential_words = [f"w{i}" for i in range(400)]
    texts += [" ".join(sequential_words[:size]) for size in range(20, 400, 6)]
    # Pairs exactly at the thresholds: 9/10 shared 3-word shingles and 4/5 shared 5-word shingles.
    texts += [" ".join("abcdefghijkl"[:size]) for size in (8, 9, 11, 12)]
    texts += [
        generate_text(5, 100) + " " + generate_text(seed, 60) for seed in range(20, 40)
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts),
        (None, "one"),
        (None, "one"),
        (-1, "row twice"),
        (-1, "row twice"),
    ]


def reference_shingles(text, width):
    words = split_into_words(text, fold_case=True)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + bool(words))
    }


@pytest.mark.parametrize(
    "width, percent, block, join",
    [(3, 90, 2**18, "broadcast"), (5, 80, 4000, "no_broadcast")],
)
def test_links_and_components_match_brute_force(
    spark, request, width, percent, block, join
):
    if join == "no_broadcast":
        request.getfixturevalue(join)
    rows = make_corpus()
    ids = [row[0] for row in rows]
    shingle_sets = [reference_shingles(text, width) for _, text in rows]

    def is_linked(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    docs = with_extra_columns(
        create_documents_df(spark, rows), "doc", "row", "digest", "n_links"
    )
    result_df = jaccard_join(docs, width, percent / 100, block)
    assert Counter(
        collect_rows(result_df, "doc_id", "n_links", "component_id")
    ) == brute_force_components(ids, is_linked)
    assert Counter(collect_rows(result_df, "doc_id", "n_shingles")) == Counter(
        zip(ids, map(len, shingle_sets))
    )


@pytest.mark.parametrize("least", [Fraction(tenths, 10) for tenths in (1, 5, 8, 9, 10)])
def test_filters_have_no_false_negatives_at_threshold(least):
    rng = np.random.default_rng(0)
    for union_size in range(1, 700):
        shingles = rng.integers(2**64, size=union_size, dtype=np.uint64)
        n_differences = int(union_size * (1 - least))
        offset = rng.choice([0, n_differences // 2, n_differences])
        a = np.sort(shingles[offset:])
        b = np.sort(shingles[: union_size - n_differences + offset])
        assert set(compute_signatures(a, least)) & set(compute_signatures(b, least))
        assert (
            np.bitwise_count(np.bitwise_xor(*build_bitmaps([a, b], 2))).sum()
            <= n_differences
        )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(1, 300)
    rows = [
        (5, text),
        (2, apply_random_edits(text, 1, 2)),
        (9, text.encode().upper().decode()),
    ]
    rows += [
        (3, "twice"),
        (3, "twice"),
        (4, None),
        (6, None),
        (None, text),
        (7, generate_text(2, 300)),
    ]
    docs = with_extra_columns(create_documents_df(spark, rows), "doc", "row", "kept")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = Counter((doc_id, "kept") for doc_id in (2, 3, 4, 6, 7, None))
    assert Counter(collect_rows(deduped_df, "doc_id", "kept")) == expected


def test_empty_input(spark):
    assert jaccard_join(create_documents_df(spark, [])).collect() == []
