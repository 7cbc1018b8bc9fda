from collections import Counter

import numpy as np
import pyarrow as pa

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
    split_into_words,
)
from tests.support import get_physical_plan, collect_rows
from tillhouse.llm import quality_rules as rules
from tillhouse.llm.quality_rules import Rule, Texts

METRICS = [
    rules.n_words,
    rules.word_chars,
    rules.n_symbols,
    rules.n_dup_lines,
    rules.n_repeat_words,
]


def reference_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 250_000), "a b", "c a b c"]),
        (None, "x"),
        (3, "one"),
    ]
    result_df = rules.apply_rules(create_documents_df(spark, rows), report=METRICS)
    actual = collect_rows(result_df, "doc_id", *(metric.__name__ for metric in METRICS))
    assert Counter(actual) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_only_its_target_defect():
    words = split_into_words(generate_text(2, 200))
    # Synthetic low-quality texts, keyed by the rule that should reject them.
    text_by_rule = {
        None: generate_text(2, 200),
        "too_short": generate_text(2, 49),
        "repeated_phrases": " ".join(words[:30] * 4),
        "repeated_lines": " ".join(words) + "\nmenu" * 5,
        "many_symbols": "# ".join(words),
        "short_words": " ".join(map(chr, range(0x4E00, 0x4EC8))),
        "long_words": " ".join(word * 5 for word in words),
        "few_letters": " ".join(str(7919 * number) for number in range(200)),
        "mostly_capitals": " ".join(words).upper(),
    }
    for rule in rules.DEFAULT_RULES:
        rejection_mask = rule.rejects(Texts(pa.array(text_by_rule.values())))
        assert [
            name for name, rejected in zip(text_by_rule, rejection_mask) if rejected
        ] == [rule.name]


def test_cascade_skips_texts_rejected_by_earlier_rules():
    seen = []

    def spy(texts):
        seen.extend(texts.values.to_pylist())
        return texts[rules.n_words] == 2

    cascade = [
        Rule("single", lambda texts: texts[rules.n_words] == 1),
        Rule("double", spy),
    ]
    rejected_by = rules.run_cascade(
        Texts(pa.array(["a", "b c", "d", "e f g"])), cascade
    )
    assert list(rejected_by) == ["single", "double", "single", None]
    assert seen == ["b c", "e f g"]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    stub_rules = [Rule(name, None) for name in ("dear", "cheap", "twin", "idle")]
    rejection_patterns = np.array([[1, 0, 0, 0], [0, 1, 1, 0], [0, 0, 0, 0]], bool)
    steps = rules.order_rules(
        stub_rules,
        rejection_patterns,
        np.array([40, 20, 40]),
        np.array([9.0, 1, 2, 0.5]),
    )
    actual = [(step.rule.name, step.rejection) for step in steps]
    assert actual == [("cheap", 0.2), ("dear", 0.5), ("idle", 0), ("twin", 0)]


def test_cascade_plan_uses_observed_rejection_rates(spark):
    uppercase_df = create_documents_df(
        spark, [generate_text(seed, 80).upper() for seed in range(30)]
    )
    first_step, *remaining_steps = rules.plan_cascade(uppercase_df)
    assert (first_step.rule.name, first_step.rejection) == ("mostly_capitals", 1.0)
    assert first_step.cost > 0 and len(remaining_steps) == len(rules.DEFAULT_RULES) - 1


def test_preserves_extra_columns_and_replaces_conflicting_ones(spark):
    docs_df = with_extra_columns(
        create_documents_df(spark, [generate_text(3, 60), None]), "KEPT", "cost_0"
    )
    result_df = rules.apply_rules(docs_df)
    assert result_df.columns == [*docs_df.drop("KEPT").columns, "rejected_by", "kept"]
    assert sorted(collect_rows(result_df, "doc_id", "kept", "cost_0")) == [
        (0, True, "cost_0"),
        (1, False, "cost_0"),
    ]


def test_filter_evaluates_udf_once_without_shuffle(spark, small_dir):
    filtered_df = rules.apply_rules(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).filter("kept")
    assert get_physical_plan(filtered_df).count(
        ") ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_df)


def test_handles_empty_input_and_empty_rule_list(spark):
    assert rules.apply_rules(create_documents_df(spark, [])).count() == 0
    assert collect_rows(
        rules.apply_rules(create_documents_df(spark, [None]), rules=[]), "kept"
    ) == [(True,)]
