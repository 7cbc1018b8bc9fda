import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_extra_columns,
    split_into_words,
)
from tests.support import collect_rows
from tillhouse.llm.substrings import find_deep_nodes, remove_repeats


def make_corpus():
    rng = random.Random(0)
    passage = split_into_words(generate_text(1, 120))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(2, 200_000) + " " + generate_text(1, 60),
        generate_text(2, 3000),
    ]
    texts += [
        apply_random_edits(generate_text(3, 200), seed, seed % 5) for seed in range(25)
    ]
    texts += [" ".join(passage[:size] * 4) for size in (7, 19, 20, 33)]
    for seed in range(40):
        start = rng.randrange(100)
        excerpt = " ".join(passage[start : start + rng.choice([19, 20, 21, 50])])
        texts.append(
            f"{generate_text(10 + seed, seed % 4)} {excerpt} {generate_text(100 + seed, seed % 3)}"
        )
    # A long shared prefix with many suffixes, each of which is also duplicated.
    texts += [
        f"{generate_text(4, 45)} {generate_text(200 + seed // 2, 30)}"
        for seed in range(30)
    ]
    texts += [" ".join(rng.choices(["a", "aa"], [5, 1], k=90)) for _ in range(20)]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, generate_text(3, 200)),
        *[(-1, generate_text(6, 30))] * 2,
    ]


def reference_substring_dedup(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_into_words(text), set()
        for start in range(len(words) - width + 1):
            ngram = " ".join(words[start : start + width])
            if ngram in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        kept_words = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results[doc_id] = (doc_id, len(words), len(removed_positions), kept_words)
    return Counter(results[doc_id] for doc_id, _ in rows)


@pytest.mark.parametrize("width, group_bytes", [(20, 2**23), (20, 1500), (3, 50_000)])
def test_dedup_matches_brute_force_for_any_group_size(
    spark, no_broadcast, width, group_bytes
):
    rows = make_corpus()
    deduplicated_df = remove_repeats(
        create_documents_df(spark, rows), width, group_bytes
    )
    actual = collect_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert Counter(
        (*row[:3], tuple(split_into_words(row[3]))) for row in actual
    ) == reference_substring_dedup(rows, width)


def test_no_leaves_are_dropped_when_all_share_a_prefix(spark):
    rows = [
        (1, generate_text(1, 300)),
        (2, f"{generate_text(2, 50)} {generate_text(1, 60)}"),
        (3, generate_text(1, 100)),
    ]
    deduplicated_df = remove_repeats(create_documents_df(spark, rows))
    assert sorted(collect_rows(deduplicated_df, "doc_id", "n_removed")) == [
        (1, 0),
        (2, 60),
        (3, 100),
    ]


def test_deep_nodes_branch_at_word_boundaries():
    leaves = [b"a b c d ", b"a b cd ", b"a b c e ", b"a bc ", b"x y z ", b"a b c "]
    nodes = [
        (depth, sorted(children)) for depth, children in find_deep_nodes(leaves, 2)
    ]
    assert nodes == [(3, [0, 2, 5]), (2, [0, 1])]


def test_preserves_whitespace_and_extra_columns(spark):
    texts = [
        " a b\tc \n",
        "\nx\n\na  b c\ny z ",
        "a b c",
        None,
        (9, "p q r"),
        (9, "p q r s"),
    ]
    docs_df = with_extra_columns(
        create_documents_df(spark, texts), "doc", "row", "spans", "n_words"
    )
    deduplicated_df = remove_repeats(docs_df, min_words=3)
    assert deduplicated_df.columns == [
        *docs_df.drop("n_words").columns,
        "kept_text",
        "n_words",
        "n_removed",
    ]
    actual = collect_rows(
        deduplicated_df.orderBy("doc_id", "n_removed"),
        "kept_text",
        "n_removed",
        "spans",
    )
    assert [row[0] for row in actual[:4]] == [" a b\tc \n", "\nx\n\ny z ", "", None]
    assert [row[1:] for row in actual[4:]] == [(0, "spans"), (3, "spans")]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).collect() == []
