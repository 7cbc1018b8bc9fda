"""Byte-level BPE encoding and decoding of a column. Neither needs a shuffle.

The rank file is read once and broadcast to the executors. Each Python worker compiles it into a
transducer, which it caches across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, sizes_to_offsets
from tillhouse.llm.pieces import CachedPieceTokenizer
from tillhouse.llm.tasks import Columns, with_computed_columns
from tillhouse.llm.transducer import StreamDecoder, Transducer, parse_ranks
from tillhouse.llm.vocabularies import broadcast_vocabulary

# The standard pre-tokenization pattern for byte-level BPE. Tokens never span two matches.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_ID_BATCH_SIZE = 4096


class Codec:
    """Encodes and decodes batches of a column using one rank file."""

    def __init__(self, rank_file: bytes):
        self._ranks = parse_ranks(rank_file)
        # A small cache is enough, as the transducer caches its own transitions.
        self._memo = CachedPieceTokenizer(self._tokenize, slot_bits=19, pool_size=2**22)
        self._unknown = max(self._ranks.values()) + 1
        token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (self._unknown + 1)
        for token, rank in self._ranks.items():
            token_bytes[rank] = token
        self._spellings = pa.array(token_bytes, pa.binary())

    @cached_property
    def _transducer(self) -> Transducer:
        return Transducer(self._ranks)

    def _tokenize(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        offsets = [0]
        encode = self._transducer.encode
        for piece in pieces:
            for match in SPLIT_PATTERN.findall(piece):
                encode(match.encode(), ids)
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.diff(offsets)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        return to_list_array(*self._memo.encode(texts))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
        offsets = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        decoder = StreamDecoder(self.spell)

        def decode_row(token_ids: np.ndarray) -> str:
            batches = (
                token_ids[i : i + _ID_BATCH_SIZE]
                for i in range(0, len(token_ids), _ID_BATCH_SIZE)
            )
            return "".join(map(decoder.feed, batches)) + decoder.finish()

        texts = (decode_row(ids[start:end]) for start, end in zip(offsets, offsets[1:]))
        return pa.array(texts, pa.string(), size=len(id_lists))

    def spell(self, ids: Sequence[int]) -> bytes:
        """Return the concatenated bytes of the tokens with the given ids."""
        token_bytes = self._spellings.take(pa.array(ids, pa.int32()))
        return token_bytes.buffers()[2][: token_bytes.total_values_length].to_pybytes()


@lru_cache(maxsize=1)
def _load_codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def _with_codec(
    df: DataFrame,
    ranks_path: str,
    input_col: Column,
    compute: Callable[[Codec, pa.Array], Columns],
    schema: str,
) -> DataFrame:
    rank_file = broadcast_vocabulary(df.sparkSession, ranks_path)
    return with_computed_columns(
        df,
        input_col,
        lambda batch: compute(_load_codec(rank_file.value), batch),
        schema,
    )


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``ids``, the token ids of the whole ``text``. There are no special tokens.

    Null or empty text yields no ids, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, so duplicates get the same ids and other columns have no effect. An existing
    ``ids`` column is replaced. Empty input returns an empty DataFrame.
    """

    def encode_batch(codec: Codec, texts: pa.Array) -> Columns:
        return {"ids": codec.encode(texts)}

    return _with_codec(
        docs, ranks_path, F.make_valid_utf8("text"), encode_batch, "ids array<int>"
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    A null list decodes to an empty string. Null ids, unknown ids and invalid UTF-8 sequences decode
    to U+FFFD.
    """

    def decode_batch(codec: Codec, ids: pa.Array) -> Columns:
        return {"decoded": codec.decode(ids)}

    return _with_codec(df, ranks_path, F.col("ids"), decode_batch, "decoded string")


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Apply ``encode`` and then ``decode``, in one pass through the Python workers instead of two."""

    def round_trip_batch(codec: Codec, texts: pa.Array) -> Columns:
        ids = codec.encode(texts)
        return {"ids": ids, "decoded": codec.decode(ids)}

    schema = "ids array<int>, decoded string"
    return _with_codec(
        docs, ranks_path, F.make_valid_utf8("text"), round_trip_batch, schema
    )
