import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, collect_rows, collect_column
from tillhouse.llm import bpe, jobs
from tillhouse.llm.pieces import CachedPieceTokenizer
from tillhouse.llm.transducer import StreamDecoder, Transducer, parse_ranks
from tillhouse.llm.vocabularies import vocabulary_path

SINGLE_BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
EDGE_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xff"
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \t\n\r\x0b\x1c\x85\xa0   　'stdlmrveZ19.,!éà…日🙂", max_size=40
)


@pytest.fixture(scope="module")
def ranks_path():
    return vocabulary_path(jobs.RANK_FILE)


@pytest.fixture(scope="module")
def ranks(ranks_path):
    return parse_ranks(Path(ranks_path).read_bytes())


@pytest.fixture(scope="module")
def expected(ranks):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def codec(ranks_path):
    return bpe.Codec(Path(ranks_path).read_bytes())


def reference_bpe_merge(data, ranks):
    tokens = [SINGLE_BYTE_TOKENS[byte] for byte in data]
    while True:
        pairs = enumerate(map(bytes.__add__, tokens, tokens[1:]))
        merges = [(ranks[pair], pos) for pos, pair in pairs if pair in ranks]
        if not merges:
            return tokens
        pos = min(merges)[1]
        tokens[pos : pos + 2] = [tokens[pos] + tokens[pos + 1]]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x5FF)),
        min_size=1,
        max_size=5,
    )
)
def test_codec_matches_tiktoken_and_round_trips(codec, expected, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(expected, texts))
    assert codec.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(10))
def test_transducer_merges_by_rank_under_cache_eviction(seed):
    rng = random.Random(seed)
    ranks = {byte: rank for rank, byte in enumerate(SINGLE_BYTE_TOKENS)}
    # A synthetic two-letter merge list has far more competing merges than a real one.
    while len(ranks) < 300:
        tokens = reference_bpe_merge(rng.choices(b"ab", k=30), ranks)
        ranks.setdefault(b"".join(tokens[:2]), len(ranks))
    transducer = Transducer(ranks, max_transitions=20)
    for _ in range(100):
        data, ids = bytes(rng.choices(b"aab", k=rng.randrange(50))), []
        transducer.encode(data, ids)
        assert ids == [ranks[token] for token in reference_bpe_merge(data, ranks)]


def test_transducer_emits_tokens_with_bounded_lookahead(ranks, expected):
    transducer = Transducer(ranks)
    max_token_length = max(map(len, ranks))
    for text in ("a" * 3000, "-" * 3000, "internationalization" * 150):
        state, ids, max_buffered = b"", [], 0
        for byte in text.encode():
            state = transducer.feed(state, SINGLE_BYTE_TOKENS[byte], ids)
            max_buffered = max(max_buffered, len(state))
        assert max_buffered <= 3 * max_token_length
        assert [*ids, *transducer.finish(state)] == expected(text)


def test_transducer_rejects_tokens_unreachable_by_merges():
    with pytest.raises(ValueError, match="not the merge"):
        Transducer(
            {token: rank for rank, token in enumerate([*SINGLE_BYTE_TOKENS, b"abc"])}
        )


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(EDGE_BYTES))))
def test_stream_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = StreamDecoder(bytes)
    streamed = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert streamed == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_stream_decoder_emits_character_on_final_byte():
    decoder = StreamDecoder(bytes)
    assert [decoder.feed([byte]) for byte in "a🙂é".encode()] == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "é",
    ]


@pytest.mark.parametrize(
    "slot_bits, pool_size, again", [(16, 999, 2), (1, 999, 4), (16, 1, 6)]
)
def test_cached_tokenizer_output_is_independent_of_cache_size(
    slot_bits, pool_size, again
):
    cache_misses = []

    def tokenize(pieces):
        cache_misses.append(pieces)
        return np.array([len(piece) for piece in pieces]), np.ones(len(pieces), int)

    tokenizer = CachedPieceTokenizer(tokenize, slot_bits, pool_size)
    texts = pa.array(["a bb bb\0 bb", None, "a", f"a, {'x' * 30} {'x' * 31}"])
    for _ in range(2):
        ids, offsets = tokenizer.encode(texts)
        assert (ids.tolist(), offsets.tolist()) == (
            [1, 3, 4, 3, 1, 1, 1, 31, 32],
            [0, 4, 4, 5, 9],
        )
    assert list(map(len, cache_misses)) == [6, again]


def test_round_trips_edge_case_long_and_duplicate_rows_with_column_collisions(
    spark, ranks_path, expected
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 100_000)]),
        (None, "no id"),
        (3, "one"),
    ]
    docs = with_extra_columns(create_documents_df(spark, rows), "ids", "decoded")
    expected_rows = Counter(
        (doc_id, tuple(expected(text)), text or "") for doc_id, text in rows
    )
    two_step_df = bpe.decode(bpe.encode(docs, ranks_path), ranks_path)
    for result_df in (two_step_df, bpe.round_trip(docs, ranks_path)):
        assert (
            Counter(collect_rows(result_df, "doc_id", "ids", "decoded"))
            == expected_rows
        )


def test_invalid_input_decodes_to_replacement_characters(spark, ranks, ranks_path):
    # Synthetic ids and bytes, deliberately corrupted.
    id_rows = [(None,), ([ranks[b"a"], None, -1, 10**9, ranks[b"\xe2"]],)]
    decoded_df = bpe.decode(create_df(spark, "ids array<int>", id_rows), ranks_path)
    assert collect_column(decoded_df, "decoded") == ["", "a" + "�" * 4]
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff b").cast("string").alias("text")
    )
    assert collect_column(bpe.round_trip(invalid_utf8_df, ranks_path), "decoded") == [
        "a� b"
    ]


def test_empty_input(spark, ranks_path):
    assert bpe.round_trip(create_documents_df(spark, []), ranks_path).collect() == []
