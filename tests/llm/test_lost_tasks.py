"""Verify that results are unchanged when a task fails midway and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, apply_random_edits, generate_text
from tests.support import assert_rows_equal, collect_rows
from tillhouse.llm import jaccard, jobs, language_model, substrings, tasks, token_files
from tillhouse.llm.vocabularies import vocabulary_path
from tillhouse.sources.scratch import materialize, new_scratch_path

TEXTS = [
    apply_random_edits(generate_text(seed % 12, 150), seed, seed % 3)
    for seed in range(40)
]


def scored(docs):
    settings = language_model.Settings(burn_in=1, samples=1)
    return language_model.score_documents(docs, F.col("doc_id") > 4, settings)


def stored_and_read(docs):
    path = new_scratch_path(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs, path, vocabulary_path(jobs.TOKENIZER_FILE), jobs.END_ID
    )
    return token_files.read_token_files(docs.sparkSession, path)


@pytest.mark.parametrize(
    "operator",
    [jaccard.jaccard_join, substrings.remove_repeats, scored, stored_and_read],
)
def test_results_are_unchanged_after_task_retry_in_every_python_stage(
    spark, monkeypatch, tmp_path, operator
):
    docs = materialize(create_documents_df(spark, TEXTS))
    make_batch = tasks._batch
    baseline_rows = collect_rows(operator(docs))

    def fail_once_per_stage(columns, fields):
        task_context = TaskContext.get()
        failure_marker = tmp_path / f"stage-{task_context.stageId()}"
        if task_context.attemptNumber() == 0 and not failure_marker.exists():
            failure_marker.touch()
            raise OSError("lost on purpose")
        return make_batch(columns, fields)

    monkeypatch.setattr(tasks, "_batch", fail_once_per_stage)
    assert_rows_equal(operator(docs), baseline_rows)
    assert len(baseline_rows) == len(TEXTS) and len(list(tmp_path.iterdir())) >= 3
