import itertools
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import collect_rows
from tillhouse.llm import jobs
from tillhouse.llm.huffman import HuffmanCode, compute_code_lengths
from tillhouse.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tillhouse.llm.vocabularies import vocabulary_path
from tillhouse.session import session_settings

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(0, 60_000),
    *(generate_text(seed, 40) for seed in range(60)),
]
ROWS = [
    *((7 * index % 71 - 5, text) for index, text in enumerate(TEXTS)),
    (None, "last"),
]
ROWS += [(100, "twice"), (100, "twice"), (100, "same id")]


@pytest.fixture(scope="module")
def tokenizer_path():
    return vocabulary_path(jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def folder(spark, tokenizer_path, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tokens") / "corpus")
    docs_df = with_extra_columns(
        create_documents_df(spark, ROWS), "ids", "n_tokens", "text_hash"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs_df, path, tokenizer_path, 2, block_size=16, segment_size=300
        )
    return path


def stored(spark, path):
    rows = read_token_files(spark, path).orderBy("start").collect()
    return [(*row[:3], tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in rows]


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_length_limited_code_is_optimal(counts, max_length):
    lengths = compute_code_lengths(np.array([0, *counts]), max_length).astype(int)
    assert (
        lengths[0] == 0
        and lengths.max() <= max_length
        and (0.5 ** lengths[1:]).sum() <= 1
    )
    candidates = np.array(
        list(itertools.product(range(1, max_length + 1), repeat=len(counts)))
    )
    assert (
        lengths[1:] @ counts
        == (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
    )


def test_codes_are_canonical():
    code = HuffmanCode(np.array([3, 0, 1, 3, 2], np.uint8))
    bits, checkpoints = code.encode(np.array([2, 4, 0, 3, 2]), block_size=2)
    assert (bits, checkpoints.tolist()) == (
        bytes([0b0_10_110_11, 0b1_0_000000]),
        [0, 3, 9],
    )


@pytest.mark.parametrize("symbols, limit", [(1, 1), (2, 5), (45, 8), (45, 24)])
def test_blocks_decode_independently(symbols, limit):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(symbols), limit))
    ids = np.random.default_rng(0).integers(symbols, size=1003)
    bits, checkpoints = code.encode(ids, 10)
    assert code.decode(bits, checkpoints, 10)[:1003].tolist() == ids.tolist()
    assert code.decode(bits, checkpoints[37:38], 10).tolist() == ids[370:380].tolist()


def test_insufficient_max_code_length_raises():
    with pytest.raises(ValueError, match="5 symbols"):
        compute_code_lengths(np.ones(5, int), 2)


def test_documents_round_trip_in_order_and_match_reference_tokenizer(
    spark, folder, tokenizer_path
):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    actual = stored(spark, folder)
    assert Counter((doc_id, ids) for doc_id, _, _, ids in actual) == Counter(
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2))
        for doc_id, text in ROWS
    )
    doc_ids, offsets, token_counts, sequences = zip(*actual)
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None] and token_counts == tuple(
        map(len, sequences)
    )
    assert list(offsets) == [0, *itertools.accumulate(token_counts[:-1])]


def test_stream_is_sharded_and_compressed_close_to_entropy(spark, folder):
    counts = np.array(
        [*Counter(i for *_, ids in stored(spark, folder) for i in ids).values()]
    )
    segments = collect_rows(spark.read.parquet(f"{folder}/segments"), "shard", "bits")
    assert len({shard for shard, _ in segments}) > 1
    entropy = counts @ np.log2(counts.sum() / counts)
    assert 8 * sum(len(bits) for _, bits in segments) < 1.02 * entropy


@pytest.mark.parametrize("start, end", [(0, 1), (17, 2000), (5, 5), (100_000, 10**9)])
def test_reads_arbitrary_token_ranges(spark, folder, start, end):
    stream = [i for *_, ids in stored(spark, folder) for i in ids]
    chunks = sorted(collect_rows(read_token_range(spark, folder, start, end)))
    assert [i for _, ids in chunks for i in ids] == stream[start:end]


@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encodes_special_tokens_as_text_across_tokenizers(spark, tmp_path, name):
    path = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    write_token_files(
        create_documents_df(spark, EDGE_CASE_TEXTS),
        path,
        vocabulary_path(name),
        70_000,
        True,
    )
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert [ids for *_, ids in stored(spark, path)] == [
        (*ids, 70_000) for ids in expected
    ]


def test_writes_empty_input_and_rejects_overwrite(spark, tmp_path, tokenizer_path):
    path = str(tmp_path / "tokens")
    write_token_files(create_documents_df(spark, []), path, tokenizer_path, 2)
    with pytest.raises(Exception, match="already exists"):
        write_token_files(create_documents_df(spark, ["a"]), path, tokenizer_path, 2)
    assert stored(spark, path) == []
