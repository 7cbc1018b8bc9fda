import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_extra_columns,
    split_into_words,
)
from tests.support import collect_rows
from tillhouse.llm.mixing import mix_sources, plan_mix

ROW_COUNT_BY_SOURCE = {
    "Z": 30,
    "a": 900,
    "b10": 200,
    "b2": 5,
    "é": 400,
    "￿": 60,
    "😀": 90,
    None: 120,
}
_rng = random.Random(0)
ROWS = [
    (f"w{_rng.random()} " * _rng.choice([4, 100]), source)
    for source, count in ROW_COUNT_BY_SOURCE.items()
    for _ in range(count)
]
ROWS += [(text, "a") for text in EDGE_CASE_TEXTS] + [
    (None, "only empty"),
    ("w " * 50_000, "long"),
]
ROWS = [(doc_id, *row) for doc_id, row in enumerate(ROWS)]
ROWS += [(None, "no id", "a"), *[ROWS[40]] * 3]


def reference_source_targets(sizes, weights, budget, max_copies):
    targets = {}
    while True:
        uncapped_sources = [source for source in sizes if source not in targets]
        words_per_weight = (budget - sum(targets.values())) / (
            sum(map(weights.get, uncapped_sources)) or 1
        )
        capped_targets = {
            s: max_copies * sizes[s]
            for s in uncapped_sources
            if words_per_weight * weights[s] > max_copies * sizes[s]
        }
        if not capped_targets:
            return targets | {
                source: words_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= capped_targets


@pytest.fixture(scope="module")
def plan(spark):
    docs = with_extra_columns(
        create_documents_df(spark, ROWS), "size", "identity", "key", "copies"
    )
    return plan_mix(docs, (5, 2, 1)).collect()


def test_plan_includes_every_row_with_word_count(plan):
    expected = Counter(
        (doc_id, len(split_into_words(text))) for doc_id, text, _ in ROWS
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected
    assert all(
        0 <= row.copies <= 3 and row.taken == row.copies * row.size for row in plan
    )
    assert len({row.copies for row in plan if row.doc_id == 40}) == 1


def test_source_targets_are_capped_redistributed_and_met(plan):
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sorted_sources = [
        *sorted(source for source in rows_by_source if source is not None),
        None,
    ]
    sizes = {
        source: sum(row.size for row in rows_by_source[source])
        for source in sorted_sources
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = reference_source_targets(sizes, weights, sum(sizes.values()), 3)
    assert (
        1
        < sum(targets[source] == 3 * sizes[source] for source in sorted_sources)
        < len(sorted_sources)
    )
    for source, rows in rows_by_source.items():
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(row.target == pytest.approx(targets[source]) for row in rows)
        max_size = max(4 * row.size if row.doc_id == 40 else row.size for row in rows)
        assert abs(sum(row.taken for row in rows) - targets[source]) <= max_size / 2
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1


def test_mix_matches_plan_regardless_of_row_order_and_partitioning(
    spark, plan, no_broadcast
):
    docs = with_extra_columns(
        create_documents_df(spark, ROWS[::-1]), "row", "identity", "copies"
    ).repartition(5)
    mixed_df = mix_sources(docs, (5, 2, 1))
    assert mixed_df.columns == docs.columns
    expected = Counter(
        (row.doc_id, "copies") for row in plan for _ in range(row.copies)
    )
    assert Counter(collect_rows(mixed_df, "doc_id", "copies")) == expected


def test_applies_named_weights_and_samples_proportionally_to_preference(spark):
    sizes = [1] * 3000 + [3] * 1000 + [100] * 10
    rows = [(doc_id, "w " * size, "web") for doc_id, size in enumerate(sizes)]
    docs = create_documents_df(spark, [*rows, (-1, "w " * 3000, "unnamed")])
    plan_df = plan_mix(
        docs, {"web": 1}, share=0.34, preference=lambda size: size, seed=1
    )
    # The longest web documents are always sampled; the other 2,400 words come from documents
    # sampled with probability 0.2 * word count.
    sampling_rates = dict(collect_rows(plan_df.groupBy("size").agg(F.avg("copies"))))
    assert sampling_rates == pytest.approx(
        {1: 0.2, 3: 0.6, 100: 1.0, 3000: 0.0}, abs=0.03
    )


def test_empty_input_and_null_text(spark):
    assert plan_mix(create_documents_df(spark, []), (5, 2, 1)).collect() == []
    assert collect_rows(
        plan_mix(create_documents_df(spark, [None]), (1,)), "target", "taken"
    ) == [(0.0, 0)]
