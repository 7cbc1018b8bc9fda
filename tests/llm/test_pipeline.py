import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
    with_extra_columns,
    split_into_words,
)
from tillhouse.sources.scratch import materialize

CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "kept",
    "rejected_by",
    "kept_text",
    "n_words",
    "copies",
    "ids",
)
EDGE_CASE_ROWS = [
    (doc_id, text, None)
    for doc_id, text in [*enumerate(EDGE_CASE_TEXTS, 100), (None, None)]
]
ROWS = [
    (1, generate_text(1, 300), "a"),
    (2, apply_random_edits(generate_text(1, 300), 1, 2), "a"),
    (3, generate_text(3, 200) + "\n" + generate_text(1, 60), "b"),
    *[(4, generate_text(4, 300), None)] * 2,
    (5, generate_text(5, 300).upper(), "a"),
    (6, generate_text(1, 100), "a"),
    *((10 + seed, generate_text(10 + seed, 100), "c") for seed in range(20)),
]


def test_each_stage_applies_its_transformation(spark):
    docs_df = with_extra_columns(
        create_documents_df(spark, ROWS + EDGE_CASE_ROWS), *CONFLICTING_COLUMNS
    )
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, trimmed, mixed, encoded = stage_outputs
    ids_by_stage = [
        sorted(row.doc_id for row in rows if not 10 <= row.doc_id < 30)
        for rows in stage_outputs
    ]
    assert ids_by_stage[:3] == [[1, 2, 3, 4, 4, 6], [1, 3, 4, 6], [1, 3, 4]]
    assert set(deduplicated) <= set(filtered) and set(mixed) < set(trimmed)
    (trimmed_doc,) = set(trimmed) - set(deduplicated)
    assert split_into_words(trimmed_doc.text) == split_into_words(generate_text(3, 200))
    assert trimmed_doc.n_chars == len(trimmed_doc.text)
    assert all(row[name] == name for row in mixed for name in CONFLICTING_COLUMNS)
    assert ids_by_stage[3].count(1) == 3
    digests = Counter(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in encoded) == digests


@pytest.mark.parametrize(
    "name", ["near_duplicates", "repeated_passages", "source_mix", "byte_bpe"]
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 200_000), None)]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, create_documents_df(spark, rows), ""
    )
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(
        row[0] for row in rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
