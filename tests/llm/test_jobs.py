import hashlib
import zlib

import pytest

from tests.support import assert_matches_sql, assert_rows_equal
from tillhouse.definitions import build_table_sql
from tillhouse.llm import bpe, jobs
from tillhouse.llm.__main__ import main
from tillhouse.llm.token_files import read_token_files
from tillhouse.llm.vocabularies import vocabulary_path

SQL_DEFINITION_BY_JOB = {
    jobs.judge_quality: "quality_verdicts",
    jobs.link_similar_vectors: "similar_vector_groups",
    jobs.link_similar_texts: "similar_text_groups",
    jobs.remove_repeated_passages: "unrepeated_words",
}


@pytest.mark.parametrize("job", SQL_DEFINITION_BY_JOB)
def test_job_matches_sql_definition(spark, medium_dir, job):
    assert_matches_sql(
        job(spark, medium_dir), medium_dir, build_table_sql(SQL_DEFINITION_BY_JOB[job])
    )


def test_quality_model_predicts_held_out_labels(spark, medium_dir):
    labels = jobs.read_table(spark, medium_dir, "labels")
    predictions_df = (
        jobs.classify_quality(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    is_correct = [row.predicted == row.quality for row in predictions_df.collect()]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0


def test_token_digests_match_sha256_of_ids_and_text(spark, small_dir):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    docs = jobs.read_table(spark, small_dir, "documents")
    expected = [
        (
            row.doc_id,
            len(row.ids),
            sha256_hex(",".join(map(str, row.ids))),
            sha256_hex(row.text),
        )
        for row in bpe.encode(docs, vocabulary_path(jobs.RANK_FILE)).collect()
    ]
    assert_rows_equal(jobs.encode_and_decode(spark, small_dir), expected)


def test_cli_writes_token_files_and_index(spark, small_dir, tmp_path):
    tokens_path = str(tmp_path / "tokens")
    index_path = str(tmp_path / "index")
    main(
        [
            "store_token_ids",
            "--data-dir",
            small_dir,
            "--path",
            tokens_path,
            "--output",
            index_path,
        ]
    )
    token_rows = read_token_files(spark, tokens_path).collect()
    assert len(token_rows) == jobs.read_table(spark, small_dir, "documents").count()
    assert_rows_equal(
        spark.read.parquet(index_path),
        [(*row[:3], zlib.crc32(row.ids)) for row in token_rows],
    )
