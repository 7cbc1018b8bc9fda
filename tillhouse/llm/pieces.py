"""Cached tokenization that encodes each distinct piece of text once.

The byte-level BPE split pattern never lets a token cross from a non-whitespace character into
whitespace, or from a letter into a period or comma. Text can therefore be split at those boundaries
and each piece tokenized independently. Most pieces are words the worker has already seen.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    get_bytes_and_offsets,
    make_uint64_reader,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)
from tillhouse.llm.words import is_space

_KEY_WORDS = 3
_KEY_BYTES = 8 * _KEY_WORDS

# Maps pieces to their concatenated token IDs and the token count of each piece.
Tokenize = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def compute_piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets of text boundaries and of token boundaries evident from the UTF-8 bytes."""
    space_mask = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    np.greater(space_mask[1:], space_mask[:-1], out=is_boundary[1 : len(data)])
    # Non-ASCII whitespace is either two bytes starting with C2 or three starting with E1, E2 or E3.
    is_boundary[2:][data[:-1] == 0xC2] = False
    is_boundary[3:][data[:-2] - np.uint8(0xE1) <= 2] = False
    punct_idx = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    is_boundary[punct_idx] = (data[punct_idx - 1] | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class CachedPieceTokenizer:
    """Tokenizer that keeps recently seen pieces in a fixed-size, direct-mapped cache.

    Each piece maps to one slot, which stores its exact bytes and the location of its token IDs in a
    pool. Pieces too long for a slot are not cached. The cache is cleared when the pool is full.
    """

    def __init__(self, tokenize: Tokenize, slot_bits: int = 21, pool_size: int = 2**23):
        self._tokenize = tokenize
        self._slot_bits = slot_bits
        self._slots = np.zeros((2**slot_bits, _KEY_WORDS + 1), np.uint64)
        self._pool = np.empty(pool_size, np.int32)
        self._pooled = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and per-text offsets. The texts must be valid UTF-8."""
        data, text_offsets = get_bytes_and_offsets(texts)
        # The byte count is an upper bound on the token count.
        if self._pooled + len(data) > len(self._pool):
            self._slots.fill(0)
            self._pool, self._pooled = (
                np.empty(max(len(self._pool), len(data)), np.int32),
                0,
            )
        piece_offsets = compute_piece_offsets(data, text_offsets)
        keys = _build_cache_keys(data, piece_offsets)
        hashes = reduce(lambda acc, word: mix64(acc * GOLDEN_GAMMA + word), keys)
        slots = (hashes >> np.uint64(64 - self._slot_bits)).view(np.int64)
        *cached_keys, pool_refs = self._slots.take(slots, axis=0).T
        misses = np.flatnonzero(
            reduce(np.logical_or, map(np.not_equal, cached_keys, keys))
        )
        if len(misses):
            new_pieces = (
                to_binary_array(data, piece_offsets).take(misses).dictionary_encode()
            )
            pool_refs[misses] = self._add_to_pool(new_pieces.dictionary)[
                new_pieces.indices
            ]
            cacheable = misses[
                piece_offsets[misses + 1] - piece_offsets[misses] < _KEY_BYTES
            ]
            self._slots[slots[cacheable]] = np.column_stack(
                [col[cacheable] for col in (*keys, pool_refs)]
            )
        starts = pool_refs.view(np.int64) >> 32
        sizes = pool_refs.view(np.int64) & 0xFFFFFFFF
        first_pieces = np.searchsorted(piece_offsets, text_offsets)
        return (
            self._pool.take(concat_ranges(starts, sizes)),
            sizes_to_offsets(sizes)[first_pieces],
        )

    def _add_to_pool(self, pieces: pa.Array) -> np.ndarray:
        """Tokenize pieces into the pool and return ``offset << 32 | token_count`` for each."""
        token_ids, sizes = self._tokenize(pieces.cast(pa.string()).to_pylist())
        offsets = self._pooled + sizes_to_offsets(sizes)
        self._pool[self._pooled : offsets[-1]], self._pooled = token_ids, offsets[-1]
        return offsets[:-1] << 32 | sizes


def _build_cache_keys(data: np.ndarray, piece_offsets: np.ndarray) -> list[np.ndarray]:
    """Encode each piece as 64-bit words: its zero-padded leading bytes, then a length byte."""
    sizes = np.minimum(np.diff(piece_offsets), _KEY_BYTES)
    read = make_uint64_reader(data)
    prefix_sizes = np.minimum(sizes, _KEY_BYTES - 1)
    keys = [read(piece_offsets[:-1], prefix_sizes)]
    for offset in range(8, _KEY_BYTES, 8):
        long_idx = np.flatnonzero(prefix_sizes > offset)
        keys.append(np.zeros(len(sizes), np.uint64))
        keys[-1][long_idx] = read(
            piece_offsets[long_idx] + offset, prefix_sizes[long_idx] - offset
        )
    keys[-1] |= sizes.view(np.uint64) << np.uint64(56)
    return keys
