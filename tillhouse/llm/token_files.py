"""Read and write a corpus as one Huffman-coded stream of token ids, sorted by ascending ``doc_id``.

A token folder contains three Parquet tables, which Spark commits safely on any file system:

``code``      A single row with the code length of every id and the number of ids per block.
``segments``  The stream, split into shards and then into segments of whole documents. Each segment
              stores its encoded ``bits``, each block's bit offset, and its document ids and sizes.
``shards``    Each shard's start offset in the stream. Written last, so it is the completion marker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from tillhouse.llm.arrays import to_binary_array, sizes_to_offsets
from tillhouse.llm.huffman import HuffmanCode, compute_code_lengths
from tillhouse.llm.packets import pack, unpack
from tillhouse.llm.pieces import CachedPieceTokenizer
from tillhouse.llm.tasks import (
    STEP_SETTINGS,
    Columns,
    map_batches,
    slice_bounds,
    with_computed_columns,
)
from tillhouse.llm.vocabularies import broadcast_vocabulary
from tillhouse.operators.joins import join_lookup
from tillhouse.session import session_settings
from tillhouse.sources.scratch import materialize, temporary_scratch

SEGMENT_SCHEMA = (
    "shard int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "checkpoints array<long>, bits binary"
)
_PIECES_PER_CALL = 128


class _Encoder:
    """Tokenizer wrapper that caches results per text piece for plain byte-level tokenizers."""

    def __init__(self, definition: bytes, special_as_text: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_as_text
        self._memo = (
            CachedPieceTokenizer(self._tokenize_pieces)
            if _splits_at_spaces(tokenizer)
            else None
        )
        vocabulary = tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def _ids(self, inputs: list, **options) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, add_special_tokens=False, **options
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return ids, sizes_to_offsets(
            np.array([len(encoding) for encoding in encodings])
        )

    def _tokenize_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        starts = range(0, len(pieces), _PIECES_PER_CALL)
        chunks = [pieces[start : start + _PIECES_PER_CALL] for start in starts]
        ids, _ = self._ids(chunks, is_pretokenized=True)
        piece_offsets = sizes_to_offsets(
            np.array([len(piece.encode()) for piece in pieces])
        )
        return ids, np.diff(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), piece_offsets)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._memo:
            return self._memo.encode(texts)
        return self._ids(texts.fill_null("").to_pylist())


def _splits_at_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            tokenizer.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(re.search(r"[\s.,]", token.content) for token in added_tokens)
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes, special_as_text: bool) -> _Encoder:
    return _Encoder(definition, special_as_text)


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    special_as_text: bool = False,
    max_code_length: int = 20,
    block_size: int = 128,
    segment_size: int = 2**18,
) -> None:
    """Tokenize each document in full, append ``eos_id``, and write the ids to a new token folder.

    If ``special_as_text`` is set, special token strings in the input are tokenized as ordinary
    text. A segment ends with the document that brings it to ``segment_size`` ids.

    Null or empty text produces only ``eos_id``, and invalid UTF-8 is replaced with U+FFFD. All rows
    are written, including duplicates. Ties on ``doc_id`` are broken by text hash, and null ids
    sort last. Other columns are ignored. Empty input produces a folder that reads back as empty.
    """
    spark = docs_df.sparkSession
    with temporary_scratch(spark):
        tokens_df = materialize(
            _tokenize(docs_df, tokenizer_path, eos_id, special_as_text)
        )
        with session_settings(spark, STEP_SETTINGS):
            lengths = compute_code_lengths(_count_ids(tokens_df), max_code_length)
            code_df = spark.range(1).select(
                F.lit(lengths.tobytes()).alias("lengths"),
                F.lit(block_size).alias("block_size"),
            )
            code_df.write.parquet(f"{path}/code")
            segments_df = _encode_segments(
                tokens_df, HuffmanCode(lengths), block_size, segment_size
            )
            segments_df.write.parquet(f"{path}/segments")
            _compute_shard_offsets(_read_segments(spark, path)).write.parquet(
                f"{path}/shards"
            )


def _tokenize(
    docs_df: DataFrame, tokenizer_path: str, eos_id: int, special_as_text: bool
) -> DataFrame:
    """Tokenize documents into packed ``ids``. Each slice's token counts go in its first row."""
    definition = broadcast_vocabulary(docs_df.sparkSession, tokenizer_path)

    def tokenize_slice(texts: pa.Array) -> Columns:
        ids, offsets = _get_encoder(definition.value, special_as_text).encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        sizes = np.diff(offsets) + 1
        counts = np.bincount(ids)
        null_padding = [None] * (len(texts) - 1)
        return {
            "n_tokens": sizes,
            "ids": list(map(pack, np.split(ids, np.cumsum(sizes)[:-1]))),
            "used": [np.flatnonzero(counts), *null_padding],
            "counts": [counts[counts > 0], *null_padding],
        }

    df = docs_df.select(
        F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash")
    )
    schema = "n_tokens long, ids binary, used array<long>, counts array<long>"
    return with_computed_columns(
        df, F.make_valid_utf8("text"), tokenize_slice, schema
    ).drop("text")


def _count_ids(tokens_df: DataFrame) -> np.ndarray:
    """Return each token id's corpus frequency. Collects at most one row per id to the driver."""
    counts_df = tokens_df.select(F.inline(F.arrays_zip("used", "counts")))
    ids, totals = (
        column.to_numpy()
        for column in counts_df.groupBy("used").sum("counts").toArrow()
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _encode_segments(
    tokens_df: DataFrame, code: HuffmanCode, block_size: int, segment_size: int
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for batch in batches:
            for start, end in slice_bounds(batch["n_tokens"].to_numpy(), segment_size):
                docs = batch.slice(start, end - start)
                ids = np.concatenate(
                    [unpack(packed, np.int32) for packed in docs["ids"].to_pylist()]
                )
                bits, checkpoints = code.encode(ids, block_size)
                yield {
                    "shard": [TaskContext.get().partitionId()],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": [docs["doc_id"].to_pylist()],
                    "doc_tokens": [docs["n_tokens"].to_numpy()],
                    "checkpoints": [checkpoints],
                    "bits": [bits],
                }
                offset += len(ids)

    # The last sort key exists only so that duplicate rows can be spread across shards.
    df = tokens_df.withColumn("copy", F.monotonically_increasing_id())
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash", "copy"]
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return map_batches(
        sorted_df.select("doc_id", "n_tokens", "ids"), encode, SEGMENT_SCHEMA
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SEGMENT_SCHEMA).parquet(f"{path}/segments")


def _compute_shard_offsets(segments_df: DataFrame) -> DataFrame:
    """Compute each shard's start offset. The unpartitioned window holds only one row per shard."""
    sizes_df = segments_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    return sizes_df.select("shard", start.alias("shard_start"))


def _open_token_folder(
    spark: SparkSession, path: str
) -> tuple[DataFrame, HuffmanCode, int]:
    """Return a folder's segments with absolute ``start`` offsets, Huffman code and block size."""
    lengths, block_size = spark.read.parquet(f"{path}/code").first()
    shards_df = spark.read.parquet(f"{path}/shards")
    joined_df = join_lookup(_read_segments(spark, path), shards_df, "shard", "inner")
    segments_df = joined_df.withColumn("start", F.col("shard_start") + F.col("offset"))
    return segments_df, HuffmanCode(np.frombuffer(lengths, np.uint8)), block_size


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token folder into ``doc_id``, ``start`` (stream offset), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers, including the EOS id.
    """
    segments_df, code, block_size = _open_token_folder(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment in _iter_rows(batches):
            ids = code.decode(
                segment["bits"], np.array(segment["checkpoints"]), block_size
            )
            offsets = sizes_to_offsets(np.array(segment["doc_tokens"]))
            yield {
                "doc_id": segment["doc_ids"],
                "start": segment["start"] + offsets[:-1],
                "n_tokens": segment["doc_tokens"],
                "ids": to_binary_array(ids.astype("<u4", copy=False), offsets),
            }

    return map_batches(
        segments_df, decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token ids at stream offsets ``[start, end)`` as chunks, each with its own ``start``.

    Only the blocks that overlap the range are decoded.
    """
    segments_df, code, block_size = _open_token_folder(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for segment in _iter_rows(batches):
            local_start = max(start - segment["start"], 0)
            local_end = min(end - segment["start"], segment["n_tokens"])
            checkpoints = segment["checkpoints"][
                local_start // block_size : -(-local_end // block_size)
            ]
            ids = code.decode(segment["bits"], np.array(checkpoints), block_size).view(
                np.int32
            )
            ids_in_range = ids[local_start % block_size :][: local_end - local_start]
            yield {"start": [segment["start"] + local_start], "ids": [ids_in_range]}

    overlap_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
    overlapping_df = segments_df.filter(F.greatest("start", F.lit(start)) < overlap_end)
    return map_batches(overlapping_df, decode, "start long, ids array<int>")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]
